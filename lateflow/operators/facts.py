"""The delivery fact: current deliveries joined to clean orders, with entities, delay and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.functions.expressions import clean_reason, delay_minutes, late_flag, partner_key, store_key

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "store_id",
    "delivery_partner_id",
    "order_date",
    "promised_time",
    "actual_time",
    "delivery_status",
    "reasons_if_delayed",
    "distance_km",
    "delivery_time_minutes",
    "delay_minutes",
    "is_late",
)


def entity_map(orders: DataFrame, stores: int = 50, partners: int = 200) -> DataFrame:
    """Stable store and partner per distinct order_id, from the MD5 of the id as stored.

    Both keys come from the same 32-bit hash, and since ``stores`` divides ``partners`` the
    partner decides the store. The map is a pure function of the id, so the fact computes it
    inline instead of joining it back.
    """
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return ids.select(
        "order_id",
        store_key("order_id", stores).alias("store_key"),
        partner_key("order_id", partners).alias("partner_key"),
    )


DELIVERY_VALUES = (
    "promised_time",
    "actual_time",
    "delivery_status",
    "reasons_if_delayed",
    "distance_km",
    "delivery_time_minutes",
)


def delivery_fact(orders: DataFrame, deliveries: DataFrame, entities: DataFrame | None = None) -> DataFrame:
    """One row per current delivery whose order exists; inner join on order_id.

    ``orders`` must hold one row per order_id (the clean output of ``ingest_orders``) and
    ``deliveries`` the current versions (``merge_delivery_updates``). Orders without deliveries
    and deliveries without orders give no row; an order with two attempts gives two rows. Pass
    ``entities`` to use a stored entity map instead of hashing inline. When ``deliveries``
    carries only some value columns, the fact has only the columns derivable from them.
    """
    o = orders.select("order_id", "customer_id", "order_date")
    carried = [c for c in DELIVERY_VALUES if c in deliveries.columns]
    joined = o.join(deliveries.select("order_id", *carried), "order_id", "inner")
    if entities is None:
        joined = joined.withColumn("store_id", store_key("order_id")).withColumn(
            "delivery_partner_id", partner_key("order_id")
        )
    else:
        e = entities.select(
            "order_id", F.col("store_key").alias("store_id"), F.col("partner_key").alias("delivery_partner_id")
        )
        joined = joined.join(e, "order_id", "inner")
    if "actual_time" in carried and "promised_time" in carried:
        joined = joined.withColumn("delay_minutes", delay_minutes()).withColumn("is_late", late_flag())
    return joined.select(*[c for c in FACT_COLUMNS if c in joined.columns])


def late_deliveries(fact: DataFrame) -> DataFrame:
    """Fact rows known to be late; unknown outcomes drop out."""
    return fact.where(F.col("is_late") == 1)


def late_delivery_list(fact: DataFrame) -> DataFrame:
    """Late deliveries for follow-up, with store, partner, delay and the cleaned reason."""
    return late_deliveries(fact).select(
        "order_id",
        "order_date",
        "store_id",
        "delivery_partner_id",
        "promised_time",
        "actual_time",
        "delay_minutes",
        clean_reason().alias("reason"),
    )


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Deliveries that one version of the fact adds to or changes in the one before.

    A delivery is (order_id, promised_time), a NULL promise being a value of its own; NULL equals NULL and
    NaN equals NaN. ``changed_columns`` keeps the fact's column order and is empty for 'added'.
    """
    old = before.select(*[F.col(c).alias(f"_{c}") for c in FACT_COLUMNS])
    same_delivery = (F.col("order_id") == F.col("_order_id")) & F.col("promised_time").eqNullSafe(F.col("_promised_time"))
    both = after.join(old, same_delivery, "left")
    known = F.col("_order_id").isNotNull()
    differing = F.array_compact(F.array(*[F.when(known & ~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in FACT_COLUMNS]))
    return both.withColumn("changed_columns", differing).where(~known | (F.size("changed_columns") > 0)).select(
        "order_id",
        "promised_time",
        F.when(known, "changed").otherwise("added").alias("change"),
        "changed_columns",
        F.col("_is_late").alias("late_before"),
        F.col("is_late").alias("late_after"),
        F.col("_delay_minutes").alias("delay_before"),
        F.col("delay_minutes").alias("delay_after"),
    )
