"""Leak-free model features, one row per order.

History features describe an entity's *previous active day* only, so no row ever sees its own
label or anything later. Everything is keyed aggregation plus small windows over the daily
entity tables (entities × days rows), never a window over order-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.expressions import feature_array

FEATURE_TABLE_COLUMNS = (
    "order_id",
    "order_date",
    "store_id",
    "delivery_partner_id",
    "total_items",
    "items_value",
    "distance_km",
    "store_daily_deliveries",
    "store_daily_late_rate",
    "partner_daily_deliveries",
    "partner_daily_late_rate",
    "is_late",
)


def basket_features(items: DataFrame) -> DataFrame:
    """Per order: sum of quantity and exact sum of line value over its distinct lines.

    Exact repeats count once; NULLs are skipped (all-NULL gives NULL); zero and negative
    quantities count as they are. Orders absent elsewhere are kept. Copies of a line agree in
    every column, so lines are told apart on the columns summed; the scan and the shuffle carry
    nothing else. Rows are shuffled once, by order: that also brings the copies of a line together.
    """
    lines = items.select("order_id", "line_no", "quantity", "line_value").repartition("order_id")
    return (
        lines.distinct()
        .groupBy("order_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_items"),
            F.sum("line_value").cast("double").alias("items_value"),
        )
    )


def _previous_day(fact: DataFrame, key: str, prefix: str) -> DataFrame:
    daily = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(key, "order_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.try_divide(F.sum("is_late"), F.count("is_late")).alias("_rate"),
        )
    )
    w = Window.partitionBy(key).orderBy("order_date")
    return daily.select(
        key,
        "order_date",
        F.lag("_n").over(w).alias(f"{prefix}_daily_deliveries"),
        F.lag("_rate").over(w).cast("double").alias(f"{prefix}_daily_late_rate"),
    )


def store_history(fact: DataFrame) -> DataFrame:
    """Per (store, date with rows): row count and unrounded late rate of the store's previous
    active date; NULL on its first date. Changing outcomes on or after a date leaves that
    date's values unchanged."""
    return _previous_day(fact, "store_id", "store")


def partner_history(fact: DataFrame) -> DataFrame:
    """As ``store_history``, per delivery partner."""
    return _previous_day(fact, "delivery_partner_id", "partner")


def first_deliveries(fact: DataFrame) -> DataFrame:
    """Each order's fact row with the earliest promised_time (a NULL promise counts as latest).

    The fact is already hash-partitioned by order_id after its join, so this aggregation
    reuses that partitioning.
    """
    first = F.min(
        F.struct(
            F.col("promised_time").isNull().alias("_late_key"),
            "promised_time",
            "order_date",
            "store_id",
            "delivery_partner_id",
            "distance_km",
            "is_late",
        )
    ).alias("_d")
    return fact.groupBy("order_id").agg(first).select(
        "order_id",
        F.col("_d.promised_time").alias("promised_time"),
        F.col("_d.order_date").alias("order_date"),
        F.col("_d.store_id").alias("store_id"),
        F.col("_d.delivery_partner_id").alias("delivery_partner_id"),
        F.col("_d.distance_km").alias("distance_km"),
        F.col("_d.is_late").alias("is_late"),
    )


def delay_features(
    fact: DataFrame,
    basket: DataFrame,
    stores: DataFrame | None = None,
    partners: DataFrame | None = None,
) -> DataFrame:
    """One leak-free row per order of the fact; no value is filled in here.

    Distance and label come from the order's first delivery, basket size and value from
    ``basket_features``, and the four history columns from the store's and partner's previous
    active day. ``delay_minutes`` and ``delivery_time_minutes`` are never features.
    """
    stores = store_history(fact) if stores is None else stores
    partners = partner_history(fact) if partners is None else partners
    orders = first_deliveries(fact)
    out = (
        orders.join(basket.select("order_id", "total_items", "items_value"), "order_id", "left")
        .join(stores, ["store_id", "order_date"], "left")
        .join(partners, ["delivery_partner_id", "order_date"], "left")
    )
    return out.select(*FEATURE_TABLE_COLUMNS)


def prepare_features(features: DataFrame) -> DataFrame:
    """Model input: the 7 features as a zero-filled double array in fixed order, and the label.

    The label stays NULL when the outcome is unknown; such rows are scored and explained but
    never trained or evaluated on. Other values pass unchanged (a distance of -1 stays -1).
    """
    return features.select(
        "order_id",
        "order_date",
        "store_id",
        "delivery_partner_id",
        feature_array().alias("features"),
        F.col("is_late").cast("int").alias("label"),
    )


def labelled(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("label").isNotNull())
