"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents stand in one order, each with the same
expected number of copies; a document is emitted once for every whole number that the running sum of
these expectations, started at a random offset, passes at it. The order goes by size, so what a source
gives misses its target by no more than its largest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.llm.storage import saved

#: Bits of `monotonically_increasing_id` that number the rows inside a partition.
ROW_BITS = 33


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text. Memory stays near the text's length."""
    shrunk = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.char_length(shrunk)).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row a source (source, source_size).

    Sources take the weights in turn, by code point with null last, and divide ``share`` times the size of
    all. No target is above ``most`` times its source; what that leaves over goes to the others by weight.
    A source is full at the level ``most * source_size / weight``, so the common level follows from sums
    over the sources in the order of these levels.
    """
    in_turn, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("__full", F.col("source").asc_nulls_last())
    every, before = Window.partitionBy(), by_level.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights))) + 1
    levels = (
        sizes.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("__cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("__full", F.col("__cap") / F.col("__weight"))
    )
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    open_weight = F.sum("__weight").over(every) - F.coalesce(F.sum("__weight").over(before), F.lit(0.0))
    common = F.max(F.when(F.col("__level") <= F.col("__full"), F.col("__level"))).over(every)
    leveled = levels.withColumn("__level", left / open_weight).withColumn("__common", common)
    target = F.least("__cap", F.coalesce(F.col("__common") * F.col("__weight"), F.col("__cap")))
    return leveled.select(*sizes.columns, target.alias("target"))


def mix(
    documents: DataFrame,
    size: Column,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    keep: tuple[str, ...] = (),
    seed: int = 42,
) -> DataFrame:
    """How often each document enters the mix: doc_id, source, ``keep``, size, source_size, target, copies.

    A document has at most ``most`` copies, rounded up. Documents of size 0 and of a null source take part
    like any other; repeated rows are documents of their own; an empty table gives an empty mix. Equal
    input gives an equal mix, however it is laid out. `emitted` repeats the rows.
    """
    own = documents.select("doc_id", "source", *keep, size.cast("long").alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    placed = saved(saved(own).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()))
    placed = placed.withColumn("__part", F.shiftright("__at", ROW_BITS))

    # one row for each source in each partition, so that a source of any size stays spread over tasks
    cells = saved(placed.groupBy("__part", "source").agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"), F.sum("size").alias("__size")))
    sizes = cells.groupBy("source").agg(F.sum("__size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "__source")
    plan = starts.join(targets, F.col("source").eqNullSafe(F.col("__source"))).select(
        F.col("__part").alias("__cell"), "__source", "__first", "__before", "source_size", "target"
    )

    found = placed.join(plan, (F.col("__part") == F.col("__cell")) & F.col("source").eqNullSafe(F.col("__source")))
    rank = (F.col("__at") - F.col("__first") + F.col("__before")).cast("decimal(18,0)")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast("decimal(17,16)")
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**6)) / 10**6).cast("decimal(7,6)")
    passed = lambda documents_before: F.floor(documents_before * expected + offset)
    copies = (passed((rank + 1).cast("decimal(18,0)")) - passed(rank)).cast("int")
    return found.select("doc_id", "source", *keep, "size", "source_size", "target", copies.alias("copies"))


def emitted(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as ``copies`` says, numbered from 1 in ``copy``."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
