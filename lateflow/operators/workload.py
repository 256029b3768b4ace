"""Workload: how many orders were under way when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.expressions import wall_clock_micros
from lateflow.session import cut_lineage

MICROS_PER_HOUR = 3_600_000_000


def open_orders_at_placement(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per delivered order: the orders of its store and of its partner that were placed before it and still open.

    Store, partner, outcome and arrival come from the order's first promised delivery (one without a
    promise comes last), ``placed_at`` from ``orders``. Both comparisons are strict, so orders placed at
    the same instant do not count each other. Orders that never arrived are not counted, but have a row.
    """
    details = F.struct("store_id", "delivery_partner_id", "actual_time", "is_late")
    first = fact.groupBy("order_id").agg(F.min_by(details, F.struct(F.col("promised_time").isNull(), "promised_time")).alias("first"))
    placed = cut_lineage(first.select("order_id", "first.*").join(orders.select("order_id", "placed_at"), "order_id"))
    by_store = _open_at(placed, "store_id", "store_open_orders")
    by_partner = _open_at(placed, "delivery_partner_id", "partner_open_orders")
    return (
        placed.join(by_store, ["store_id", "placed_at"])
        .join(by_partner, ["delivery_partner_id", "placed_at"])
        .select("order_id", "store_id", "delivery_partner_id", "placed_at", "store_open_orders", "partner_open_orders", "is_late")
    )


def _open_at(placed: DataFrame, key: str, name: str) -> DataFrame:
    """Open orders per ``key`` at each instant at which it got an order.

    An order adds one after it was placed and takes it away on arrival. The running sum is taken within
    each hour and carried over from hour to hour, so that the busiest key is still many small sorts.
    """
    waits = F.coalesce(F.col("actual_time") > F.col("placed_at"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    starts = placed.select(key, "placed_at", waits.cast("bigint").alias("opened"), zero.alias("closed"), F.lit(True).alias("asked"))
    ends = placed.where(waits).select(key, F.col("actual_time").alias("placed_at"), zero.alias("opened"), F.lit(1).cast("bigint").alias("closed"), F.lit(False).alias("asked"))
    instants = (
        starts.unionByName(ends)
        .groupBy(key, "placed_at")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("asked").alias("asked"))
        .withColumn("hour", F.floor(wall_clock_micros("placed_at") / MICROS_PER_HOUR))
    )
    change = F.col("opened") - F.col("closed")
    hours = instants.groupBy(key, "hour").agg(F.sum(change).alias("change"))
    earlier_hours = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "hour", F.coalesce(F.sum("change").over(earlier_hours), zero).alias("carried"))
    earlier = Window.partitionBy(key, "hour").orderBy("placed_at").rowsBetween(Window.unboundedPreceding, -1)
    within = instants.withColumn("within", F.coalesce(F.sum(change).over(earlier), zero))
    still_open = F.col("carried") + F.col("within") - F.col("closed")
    return within.join(carried, [key, "hour"]).where("asked").select(key, "placed_at", still_open.alias(name))
