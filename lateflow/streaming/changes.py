"""Change logs of the delivery feed: what each day of arrivals changed in the daily KPI and the risk alerts.

Every calendar date of ``ingested_at`` is one batch. What is stored is, for each delivery and batch
date, the last version that arrived on that date. Both logs follow from these versions alone, so rows
may come in any order and any number of micro-batches, and a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.expressions import late_flag, partner_key, risk_band, round_score, standin_score, store_key
from lateflow.operators import kpis
from lateflow.operators.staging import DELIVERY_KEY
from lateflow.sources.store import TableStore
from lateflow.streaming.feeds import run_available
from lateflow.streaming.state import bucket_of

KPI_CHANGES = (
    "batch_date date, order_date date, deliveries bigint, late_deliveries bigint, on_time_rate double, avg_delay_minutes double"
)
ALERT_EVENTS = "batch_date date, order_id string, event string, store_id string, delivery_partner_id string, risk_score double"


def last_versions(rows: DataFrame) -> DataFrame:
    """The last version of each delivery on each batch date; at equal times a correction is newer."""
    last = F.max(F.struct("ingested_at", "correction", "actual_time", "distance_km")).alias("_v")
    return rows.groupBy(*DELIVERY_KEY, "batch_date", "bucket").agg(last).select(*DELIVERY_KEY, "batch_date", "_v.*", "bucket")


class VersionLog:
    """The stored versions, in buckets of orders so that a batch rewrites only those it touches."""

    name = "delivery_versions"

    def __init__(self, store: TableStore, buckets: int):
        self.store, self.buckets = store, store.setting("version_buckets", buckets)

    def apply(self, batch: DataFrame) -> tuple[list[int], DataFrame]:
        """Add a batch of feed rows; returns the touched buckets and all their versions."""
        dated = batch.withColumns({"batch_date": F.to_date("ingested_at"), "bucket": bucket_of("order_id", self.buckets)})
        rows = last_versions(dated)
        hit = sorted(r["bucket"] for r in dated.select("bucket").distinct().collect())
        if hit and self.store.exists(self.name):
            rows = last_versions(rows.unionByName(self.store.read(self.name, rows.schema).where(F.col("bucket").isin(hit))))
        if hit:
            # one order may have a large part of all deliveries: its bucket is written by several tasks
            rows = self.store.overwrite_partitions(rows, self.name, ["bucket"], spread_by=["promised_time"])
        return hit, rows.where(F.col("bucket").isin(hit))


def outcome_spans(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """KPI sums per order date, batch date and the batch date ``until`` which the versions hold."""
    following = Window.partitionBy(*DELIVERY_KEY).orderBy("batch_date")
    spans = versions.withColumn("until", F.lead("batch_date").over(following)).withColumn("is_late", late_flag())
    return kpis.daily_sums(spans.join(orders.select("order_id", "order_date"), "order_id"), ("batch_date", "until", "bucket"))


def daily_changes(spans: DataFrame) -> DataFrame:
    """One row per batch and order date whose daily KPI row is new or differs from the one before."""
    ended = spans.where(F.col("until").isNotNull()).select(
        F.col("until").alias("batch_date"), "order_date", *[(-F.col(c)).alias(c) for c in kpis.SUM_COLUMNS]
    )
    steps = spans.select("batch_date", "order_date", *kpis.SUM_COLUMNS).unionByName(ended)
    steps = kpis.combine_sums(steps, ["batch_date", "order_date"])
    in_order = Window.partitionBy("order_date").orderBy("batch_date")
    totals = steps.select(
        "batch_date", "order_date", *[F.sum(c).over(in_order).cast(steps.schema[c].dataType).alias(c) for c in kpis.SUM_COLUMNS]
    )
    daily = kpis.finish_daily(totals, ("batch_date",))
    row = F.struct(*[c for c in daily.columns if c != "batch_date"])
    before = daily.withColumn("_before", F.lag(row).over(in_order))
    return before.where(~row.eqNullSafe(F.col("_before"))).drop("_before")


def alert_events(versions: DataFrame, orders: DataFrame, basket: DataFrame) -> DataFrame:
    """One row per batch and order whose alert is raised or withdrawn.

    The score follows the order's first delivery. Per batch date only the version of the earliest
    promise is kept, and it counts if no earlier batch held an earlier promise.
    """
    promise = F.struct(F.col("promised_time").isNull().alias("none"), "promised_time")
    first = versions.groupBy("order_id", "bucket", "batch_date").agg(F.min(F.struct(promise.alias("promise"), "distance_km")).alias("_v"))
    in_order = Window.partitionBy("order_id").orderBy("batch_date")
    first = first.withColumn("_first", F.min("_v.promise").over(in_order)).where("_v.promise = _first")
    known = first.join(orders.select("order_id"), "order_id", "left_semi").join(basket.select("order_id", "total_items"), "order_id", "left")
    scored = known.withColumn("risk_score", round_score(standin_score("_v.distance_km", "total_items")))
    high = scored.withColumn("_high", risk_band("risk_score") == "High")
    changed = high.withColumn("_before", F.lag("_high", 1, False).over(in_order)).where("_high <> _before")
    return changed.select(
        "batch_date",
        "order_id",
        F.when(F.col("_high"), "raised").otherwise("withdrawn").alias("event"),
        store_key("order_id").alias("store_id"),
        partner_key("order_id").alias("delivery_partner_id"),
        "risk_score",
        "bucket",
    )


def _published(store: TableStore, name: str, columns: str) -> DataFrame:
    empty = store.spark.createDataFrame([], columns)
    return store.read(name).select(*empty.columns) if store.exists(name) else empty


def daily_changes_stream(feed: DataFrame, orders: DataFrame, store: TableStore, progress: str, buckets: int) -> DataFrame:
    """Publish the daily KPI rows that each batch date changes; returns the whole change log."""
    log = VersionLog(store, buckets)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        hit, versions = log.apply(batch.withColumn("correction", F.lit(0)))
        if hit:
            store.overwrite_partitions(outcome_spans(versions, orders), "kpi_spans", ["bucket"])
            if store.exists("kpi_spans"):
                store.replace(daily_changes(store.read("kpi_spans")), "kpi_changes")

    run_available(feed, handle, progress)
    return _published(store, "kpi_changes", KPI_CHANGES)


def alert_events_stream(
    feed: DataFrame, corrections: DataFrame, orders: DataFrame, basket: DataFrame, store: TableStore, progress: str, buckets: int
) -> DataFrame:
    """Publish the alerts that each batch date raises or withdraws; returns the whole event log."""
    log = VersionLog(store, buckets)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        hit, versions = log.apply(batch)
        if hit:
            # an empty row per bucket, so that a bucket whose last event is gone is rewritten too
            markers = store.spark.createDataFrame([(b,) for b in hit], "bucket int")
            events = alert_events(versions, orders, basket).unionByName(markers, allowMissingColumns=True)
            store.overwrite_partitions(events, "alert_events", ["bucket"])

    both = feed.withColumn("correction", F.lit(0)).unionByName(corrections.withColumn("correction", F.lit(1)))
    run_available(both, handle, progress)
    return _published(store, "alert_events", ALERT_EVENTS).where(F.col("order_id").isNotNull())
