"""Sources and sinks: staged Parquet readers, the published-table store, JDBC."""
