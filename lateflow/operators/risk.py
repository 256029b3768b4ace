"""The risk queue and its views: scores joined to fact rows, banded, filtered and summarised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.expressions import risk_band, round_score, standin_score



def queue_order() -> list:
    """Highest score first (NULLs last), then order_id ascending."""
    return [F.desc_nulls_last("risk_score"), F.asc("order_id")]


def standin_scores(features: DataFrame) -> DataFrame:
    """Scores of the pinned linear scorer for every order of ``delay_features``.

    Used wherever a queue is wanted without a trained model; same schema as a model's scores.
    """
    return features.select(
        "order_id",
        "order_date",
        "store_id",
        "delivery_partner_id",
        standin_score("distance_km", "total_items").alias("delay_risk_score"),
    )


def risk_queue(scores: DataFrame, fact: DataFrame, on_date=None, ordered: bool = True) -> DataFrame:
    """Every fact row of a scored order with its score rounded to 4 places.

    Date, store, partner and distance come from the fact row; an order with two attempts gives
    two rows with one score. ``on_date`` optionally keeps one order date. The queue is sorted
    by score descending then order_id; pass ``ordered=False`` when a later step re-sorts,
    filters to a top-k or aggregates, so no global sort is paid for nothing.
    """
    s = scores.select("order_id", "delay_risk_score")
    f = fact.select("order_id", "order_date", "store_id", "delivery_partner_id", "distance_km")
    if on_date is not None:
        f = f.where(F.col("order_date") == F.lit(on_date))
    queue = f.join(s, "order_id", "inner").select(
        "order_id",
        "order_date",
        "store_id",
        "delivery_partner_id",
        round_score("delay_risk_score").alias("risk_score"),
        "distance_km",
    )
    return queue.orderBy(*queue_order()) if ordered else queue


def risk_bands(queue: DataFrame, high: float = 0.85, medium: float = 0.60) -> DataFrame:
    """Add High / Medium / Low on the rounded score; a missing score is Low."""
    return queue.withColumn("risk_band", risk_band("risk_score", high, medium))


def filter_queue(
    banded: DataFrame,
    bands: Sequence[str] = ("High", "Medium"),
    stores: Sequence[str] = (),
    partners: Sequence[str] = (),
) -> DataFrame:
    """AND of three exact IN-lists. No bands gives no rows; no stores or partners means all."""
    cond = F.col("risk_band").isin(list(bands)) if bands else F.lit(False)
    if stores:
        cond = cond & F.col("store_id").isin(list(stores))
    if partners:
        cond = cond & F.col("delivery_partner_id").isin(list(partners))
    return banded.where(cond)


def highest_risk(filtered: DataFrame, k: int = 200) -> DataFrame:
    """Top of the filtered queue: score desc, order_id, then distance desc with NULLs last."""
    return filtered.orderBy(*queue_order(), F.desc_nulls_last("distance_km")).limit(k)


def drilldown_candidates(queue: DataFrame, k: int = 500) -> DataFrame:
    """Ids of the ``k`` highest-risk orders of the unfiltered queue, ranked 1..k."""
    per_order = queue.groupBy("order_id").agg(F.max("risk_score").alias("risk_score"))
    head = per_order.orderBy(*queue_order()).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*queue_order())).alias("rank"), "order_id"
    )


def risk_histogram(filtered: DataFrame, bins: int = 30) -> DataFrame:
    """Equal bins on [0, 1], the last one closed; one row per non-empty bin.

    The score has 4 decimals, so its basis points are an integer and the bin is exact.
    """
    bp = F.round(F.col("risk_score") * F.lit(10000)).cast("bigint")
    b = F.least(F.lit(bins - 1), F.call_function("div", bp * F.lit(bins), F.lit(10000))).cast("int")
    return (
        filtered.where(F.col("risk_score").isNotNull() & ~F.isnan("risk_score"))
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("lower"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
            "orders",
        )
    )


def queue_facets(queue: DataFrame) -> DataFrame:
    """Distinct stores and partners of the queue, for filter pickers, sorted."""
    pairs = queue.select(
        F.explode(
            F.array(
                F.struct(F.lit("store").alias("facet"), F.col("store_id").alias("value")),
                F.struct(F.lit("partner").alias("facet"), F.col("delivery_partner_id").alias("value")),
            )
        ).alias("p")
    ).select("p.facet", "p.value")
    return pairs.where(F.col("value").isNotNull()).distinct().orderBy("facet", "value")


def order_drilldown(fact: DataFrame, scores: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Fact detail with the unrounded score for the given ids; unscored orders give no row."""
    ids = order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    detail = fact.join(ids, "order_id", "left_semi")
    return detail.join(scores.select("order_id", "delay_risk_score"), "order_id", "inner").select(
        "order_id",
        "order_date",
        "store_id",
        "delivery_partner_id",
        "distance_km",
        "delivery_time_minutes",
        "delay_minutes",
        "is_late",
        "delay_risk_score",
    )


def todays_risk_queue(banded: DataFrame, fact: DataFrame) -> DataFrame:
    """The banded queue on the fact's latest order date, highest risk first.

    The latest date is a one-row aggregate, so the equi-join against it is a broadcast.
    """
    latest = fact.agg(F.max("order_date").alias("_latest"))
    return (
        banded.join(F.broadcast(latest), banded["order_date"] == latest["_latest"], "inner")
        .drop("_latest")
        .orderBy(*queue_order())
    )
