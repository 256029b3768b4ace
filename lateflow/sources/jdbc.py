"""External relational databases: parallel range reads and truncate-then-append publishing.

``read_ranges`` reads a table in ``partitions`` parallel ranges of one column whose bounds come
from the data itself (a ``min``/``max`` pushed to the database), with a separate range for rows
whose column is NULL, so every row is read exactly once whatever the bounds. Timestamp bounds
are split evenly in time. ``publish`` empties a table and appends, keeping the
table, its declared types and the views that read it (``truncate`` rather than drop).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """Where and how to connect; ``properties`` carries user, password and driver."""

    url: str
    properties: dict


def _bounds(spark: SparkSession, conn: Connection, table: str, column: str):
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(conn.url, query, properties=conn.properties).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def range_predicates(column: str, lo, hi, partitions: int, quote=str) -> list[str]:
    """WHERE clauses that cover ``[lo, hi]`` in ``partitions`` adjacent ranges, plus NULLs.

    The first range is open below and the last open above, so rows outside stale bounds are
    still read once.
    """
    preds = []
    if lo is None or hi is None:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    if isinstance(lo, (int, float)):
        step = (hi - lo) / max(1, partitions)
        cuts = [lo + step * i for i in range(1, partitions)]
    else:
        span = hi - lo
        cuts = [lo + span * i / partitions for i in range(1, partitions)]
    edges = [None] + cuts + [None]
    for a, b in zip(edges[:-1], edges[1:]):
        conds = []
        if a is not None:
            conds.append(f"{column} >= {quote(a)}")
        if b is not None:
            conds.append(f"{column} < {quote(b)}")
        preds.append(" AND ".join(conds) if conds else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def _timestamp_literal(ts) -> str:
    return f"TIMESTAMP '{ts.isoformat(sep=' ')}'"


def read_ranges(
    spark: SparkSession,
    conn: Connection,
    table: str,
    column: str,
    partitions: int = 8,
    is_timestamp: bool = True,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in parallel ranges of ``column``; the row multiset does not depend on
    ``partitions`` or the bounds."""
    lo, hi = _bounds(spark, conn, table, column)
    quote = _timestamp_literal if is_timestamp else repr
    preds = range_predicates(column, lo, hi, partitions, quote)
    props = {**conn.properties, "fetchsize": str(fetch_size)}
    return spark.read.jdbc(conn.url, table, predicates=preds, properties=props)


def publish(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000) -> None:
    """Empty ``table`` and append ``df``, keeping the table definition and dependent views.

    Readers may briefly see an empty table; after the job they see only the new rows.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(conn.url, table, properties=conn.properties)
    )
