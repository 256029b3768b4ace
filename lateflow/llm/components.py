"""Connected components of an edge table by alternating star contractions, all on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.llm.storage import saved


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Connect each node's neighbours (larger ones, or smaller ones and itself) to its smallest one.

    The minimum is aggregated before the shuffle and joined back, so a node with very many
    neighbours is never gathered into one group.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if upward:
        found = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        found = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return found.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in ``edges`` (a, b); the component is the smallest id in it.

    Each round is stored, and the rounds end when the edges are stars that no longer change; their
    number grows with the logarithm of the largest component.
    """
    mark = [F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")]
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = edges.agg(*mark).first()
    while state["n"]:
        edges = saved(_star(_star(edges, upward=True), upward=False))
        before, state = state, edges.agg(*mark).first()
        if before == state:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
