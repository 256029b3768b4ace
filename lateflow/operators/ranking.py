"""Exact global positions in a total order, without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a single task. Here
the rows are range-partitioned on a unique sort key (so partitions stay balanced even when one
value of the leading column holds a third of the rows), numbered inside each partition in sorted
order, and shifted by the sizes of the partitions before them. Only the per-partition counts,
one row per partition, travel to a small window and back as a broadcast.

The numbered frame is cut from its lineage in the shared checkpoint folder first: it is read
twice (counts, then positions), and a range partitioning recomputed after an executor loss could
pick different bounds and so different positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.session import cut_lineage

_PARTITION_BITS = 33
_ROW_MASK = (1 << _PARTITION_BITS) - 1


def global_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    position: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position``: the 0-based index of each row in the order ``order``.

    ``order`` must be a unique key of ``df`` (add an id as the last tie-break), otherwise tied
    rows get arbitrary but distinct positions.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = df.columns
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered).withColumn("_pid", F.shiftright("_mid", _PARTITION_BITS))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return numbered.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))).alias(position)
    )


def total_before(df: DataFrame, order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows that come before a row in the order of ``order``.

    ``order`` must be unique in ``df``. As above, only one sum per partition is broadcast.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = cut_lineage(df.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_pid").agg(F.sum(value).alias("_n"))
    offsets = sums.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.coalesce(F.sum(value).over(inside), F.lit(0))).alias(total)
    )
