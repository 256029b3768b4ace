"""Train/test splits that are exact, seeded and independent of partitioning and row order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lateflow.operators.features import labelled
from lateflow.operators.ranking import global_positions

_HASH_BITS = 53
# Leading hash bits by which rows are counted before the exact cut is looked for.
_RANGE_BITS = 12


def seeded_uniform(key: str, seed: int) -> F.Column:
    """A pseudo-random number in [0, 1) that depends only on the key value and the seed."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return h.bitwiseAND(F.lit((1 << _HASH_BITS) - 1)) / F.lit(float(1 << _HASH_BITS))


def time_split(prepared: DataFrame, train: float = 0.8) -> DataFrame:
    """Chronological split of the labelled rows: the first ``floor(train·n)`` are 'train'.

    Rows sort by order_date (NULL dates last), then order_id; the cut may fall inside a day.
    Returns the labelled rows with a ``split`` column added. Rows are counted per day, and only the
    order ids of the day that holds the cut are ranked.
    """
    rows = labelled(prepared)
    keys = rows.select("order_date", "order_id").persist()
    try:
        days = keys.groupBy("order_date").count().orderBy(F.asc_nulls_last("order_date")).collect()  # one row a day
        share = Fraction(train).limit_denominator(10**6)
        left = (sum(d["count"] for d in days) * share.numerator) // share.denominator
        in_train = F.lit(False)
        for day in days:
            if not left:
                break
            if day["count"] > left:
                on_day = F.col("order_date").eqNullSafe(F.lit(day["order_date"]))
                last = _row_at(keys.where(on_day).select("order_id"), left - 1)
                in_train = in_train | (on_day & (F.col("order_id") <= last["order_id"]))
                break
            left -= day["count"]
            before = F.lit(True) if day["order_date"] is None else F.col("order_date") <= F.lit(day["order_date"])
            in_train = F.coalesce(before, F.lit(False))
    finally:
        keys.unpersist()
    return rows.withColumn("split", F.when(in_train, "train").otherwise("test"))


def _row_at(rows: DataFrame, position: int) -> Row:
    """The row at a 0-based position when ``rows`` are sorted by all their columns."""
    return global_positions(rows, rows.columns, "_pos").where(F.col("_pos") == position).first()


def with_unlabelled(split: DataFrame, prepared: DataFrame) -> DataFrame:
    """The rows of a split and, with a NULL ``split``, those without a label, which no split holds."""
    rest = prepared.where(F.col("label").isNull())
    return split.unionByName(rest.withColumn("split", F.lit(None).cast("string")))


def stratified_quota(class_counts: dict[int, int], test: float) -> dict[int, int]:
    """Test rows per class: ``ceil(test·n)`` in all, split by largest remainder.

    Each class gets ``floor(t·n_c/n)`` or one more; leftover rows go to the largest remainders,
    ties to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    share = Fraction(test).limit_denominator(10**6)
    num, den = share.numerator, share.denominator
    t = -((-n * num) // den)
    base = {c: (t * k) // n for c, k in class_counts.items()}
    left = t - sum(base.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in by_remainder[:left]:
        base[c] += 1
    return base


def stratified_split(prepared: DataFrame, test: float = 0.25, seed: int = 42) -> DataFrame:
    """Seeded split of the labelled rows keeping the class shares; exactly ``ceil(test·n)`` test rows.

    Within each class the rows with the smallest seeded hash of order_id are 'test', so the
    result depends only on the seed and the data. Returns the labelled rows with ``split``. Rows are
    counted per class and range of hashes, and only those of the range that holds the cut are ranked.
    """
    rows = labelled(prepared)
    hashed = F.xxhash64(F.lit(seed), F.col("order_id"))
    keys = rows.select("label", hashed.alias("_h"), "order_id").persist()
    try:
        part = F.shiftright("_h", 64 - _RANGE_BITS)
        ranges = keys.groupBy("label", part.alias("part")).count().orderBy("label", "part").collect()  # 2**_RANGE_BITS a class
        counts: dict[int, int] = {}
        for r in ranges:
            counts[r["label"]] = counts.get(r["label"], 0) + r["count"]
        is_test = F.lit(False)
        for label, left in stratified_quota(counts, test).items():
            for r in (r for r in ranges if r["label"] == label):
                if 0 < left <= r["count"]:
                    inside = keys.where((F.col("label") == label) & (part == r["part"]))
                    last = _row_at(inside.select("_h", "order_id"), left - 1)
                    below = (hashed < last["_h"]) | ((hashed == last["_h"]) & (F.col("order_id") <= last["order_id"]))
                    is_test = is_test | ((F.col("label") == label) & below)
                left -= r["count"]
    finally:
        keys.unpersist()
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def approx_stratified_split(prepared: DataFrame, test: float = 0.25, seed: int = 42) -> DataFrame:
    """Independent seeded coin per labelled row: 'test' with probability ``test``.

    One pass and no shuffle, for inputs too large to rank; class shares hold in expectation and
    reruns on the same input agree.
    """
    return labelled(prepared).withColumn(
        "split", F.when(seeded_uniform("order_id", seed) < F.lit(test), "test").otherwise("train")
    )
