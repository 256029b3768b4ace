"""Intermediate tables in the shared checkpoint folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from lateflow.session import checkpoint_root

_written: list[tuple[SparkSession, str]] = []


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and return the table read back.

    The result no longer depends on the plan that made it: it is read as often as needed and does
    not change when tasks run again. The folders are removed when the driver's Python ends.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    _written.append((spark, path))
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@atexit.register
def _remove_written() -> None:
    while _written:
        spark, path = _written.pop()
        context = spark.sparkContext
        if context._jsc is None or context._jvm is None:
            continue
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
