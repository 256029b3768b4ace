"""Bounded samples that do not depend on how a table is laid out."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """At most ``size`` rows with the smallest hashes of ``key``.

    Rows whose hash lies above twice the expected bound are dropped where they are read, so that what is
    sorted stays as small as the sample, however large the table is.
    """
    steps = 1 << 40
    bound = min(steps, math.ceil(2 * size / max(1, rows.count()) * steps))
    mark = F.xxhash64(*key)
    return rows.where(F.pmod(mark, F.lit(steps)) < bound).orderBy(F.pmod(mark, F.lit(steps)), *key).limit(size)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(doc_id, text, label) of at most ``size`` labels, taken by hash of the document's id.

    The labels are chosen before they meet the texts, so what is broadcast has ``size`` rows at most and
    no text is shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    return documents.select("doc_id", "text").join(F.broadcast(bounded_sample(known, size, "doc_id", label)), "doc_id")


def sampled_by_group(rows: DataFrame, size: int, group: str) -> DataFrame:
    """(text, group) of at most ``size`` rows of each group, those with the smallest hashes of their text.

    All groups are sampled in one pass. Each has its own bound on the hash, from its number of rows, so that
    a group of any size sends about twice its sample.
    """
    steps = 1 << 40
    mark = F.pmod(F.xxhash64("text"), F.lit(steps))
    share = F.least(F.lit(1.0), F.lit(2.0 * size) / F.count("*"))
    bounds = rows.groupBy(group).agg(F.ceil(share * steps).alias("__bound"))
    # one row a group is broadcast, and no text is shuffled that isn't near its group's sample
    near = rows.select("text", group, mark.alias("__mark")).join(F.broadcast(bounds), group).where(F.col("__mark") < F.col("__bound"))
    first = Window.partitionBy(group).orderBy("__mark", "text")
    return near.withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") <= size).select("text", group)
