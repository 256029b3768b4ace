"""Delay reasons whose spellings differ in case, white space or one typing error, brought together.

No two reasons are compared directly. Each form of five characters or more also appears once without each of
its characters. Forms that agree after losing the character at the same place differ in that character
only, and a form that equals another one's shortened form lacks one character of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.session import cut_lineage

#: The fewest characters at which one different character still means the same word.
LEAST_CHARACTERS = 5


def reason_groups(reasons: DataFrame) -> DataFrame:
    """Each reason with its group's most frequent spelling (ties: the first by code points) and total.

    Work grows with the square of a single reason's length, and in proportion to the number of reasons.
    """
    spaced = F.trim(F.regexp_replace(F.lower("reason"), r"(?U)\s+", " "))
    form = F.when(spaced == "", "unknown").otherwise(spaced)
    named = cut_lineage(reasons.select("reason", "occurrences", form.alias("form")).withColumn("id", F.md5("form")))
    groups = _groups(_links(named.select("id", "form").distinct()))
    grouped = named.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    totals = grouped.groupBy("group").agg(
        F.min(F.struct(-F.col("occurrences"), F.col("reason"))).alias("first"), F.sum("occurrences").alias("group_occurrences")
    )
    return grouped.join(totals, "group").select("reason", "occurrences", F.col("first.reason").alias("reason_group"), "group_occurrences")


def _links(forms: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of forms one character apart, enough to connect all that belong together."""
    length = F.char_length("form")
    without = lambda at: F.concat(F.substring("form", F.lit(1), at - 1), F.substring("form", at + 1, length))
    shorter = F.transform(F.sequence(F.lit(1), length), lambda at: F.struct(at.alias("at"), F.md5(without(at)).alias("rest")))
    long = forms.where(length >= LEAST_CHARACTERS)
    cut = cut_lineage(long.select("id", F.explode(shorter).alias("cut")).select("id", "cut.*"))
    shared = cut.groupBy("at", "rest").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    replaced = cut.join(shared, ["at", "rest"]).where("id <> b").select(F.col("id").alias("a"), "b")
    added = cut.join(long.select(F.col("id").alias("rest")), "rest", "left_semi").select(F.col("id").alias("a"), F.col("rest").alias("b"))
    return replaced.unionByName(added).distinct()


def _groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    In each round an id takes the smallest group among its neighbours, and then that group's own group, so
    long chains shrink quickly.
    """
    both = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    groups = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")).withColumnRenamed("a", "id"))
    while True:
        near = both.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near"))
        nearest = groups.join(near, "id").select("id", F.col("group").alias("before"), F.least("group", "near").alias("via"))
        onward = groups.select(F.col("id").alias("via"), F.col("group").alias("next"))
        moved = cut_lineage(nearest.join(onward, "via").select("id", "before", F.least("via", "next").alias("group")))
        groups = moved.select("id", "group")
        if moved.where("before <> group").isEmpty():
            return groups
