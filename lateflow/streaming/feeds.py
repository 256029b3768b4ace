"""Structured Streaming jobs over the delivery feed and the case console.

Each job reads its source with ``readStream`` (files, in arrival order, any batch size), hands
every micro-batch to ``foreachBatch``, and folds it into stored state with the idempotent,
partition-local updates of ``lateflow.streaming.state``. Progress is kept in a checkpoint
folder, so a stopped job restarted on the same folder resumes where it left off, and a batch
replayed after a failure rewrites the same partitions with the same rows. ``run_available``
drives a job until the source is drained (``trigger(availableNow=True)``); the same query with a
processing-time trigger runs continuously.

Nothing is dropped for lateness: late rows simply rewrite the partitions they touch, which is
why no watermark is used.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateflow.functions.expressions import md5_uuid, risk_band, round_score, standin_score
from lateflow.operators import cases as case_ops
from lateflow.operators.features import first_deliveries
from lateflow.schemas import CASE_REQUESTS, CASE_UPDATES, DELAY_CASES
from lateflow.session import cut_lineage
from lateflow.sources.store import TableStore
from lateflow.streaming.state import DEFAULT_BUCKETS, ROWS_PER_PARTITION, DeliveryState, FactState, bucket_of


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one file) in arrival order."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A file stream needs a folder or a pattern; a one-file pattern streams just that file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], progress: str, name: str | None = None) -> None:
    """Run ``handler`` on every micro-batch until the source is drained, keeping progress."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", progress)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def delivery_merge_stream(
    feed: DataFrame, store: TableStore, progress: str, rows_per_bucket: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Upsert the feed into ``current_deliveries`` by delivery key; returns the final table."""
    state = DeliveryState(store, rows_per_bucket)
    run_available(feed, lambda batch, _id: state.apply(batch), progress)
    return state.current()


def daily_ontime_stream(
    feed: DataFrame, orders: DataFrame, store: TableStore, progress: str, rows_per_bucket: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Keep the daily on-time table current; every batch also publishes the new rows of the
    dates it changed to ``kpi_daily_changes`` (one partition per batch id)."""
    state = FactState(store, orders, rows_per_bucket)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = state.apply(batch)
        days = sorted({r[0] for r in touched}, key=lambda d: (d is None, d))
        if days:
            changed = state.daily().where(
                F.col("order_date").isin([d for d in days if d is not None])
                | (F.col("order_date").isNull() if None in days else F.lit(False))
            )
            store.overwrite_partitions(changed.withColumn("batch_id", F.lit(batch_id)), "kpi_daily_changes", ["batch_id"])

    run_available(feed, handle, progress)
    return state.daily()


def delay_reasons_stream(
    feed: DataFrame, orders: DataFrame, store: TableStore, progress: str, rows_per_bucket: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Keep late-delivery reason counts current; a delivery that stops being late leaves its
    old reason's count."""
    state = FactState(store, orders, rows_per_bucket)
    run_available(feed, lambda batch, _id: state.apply(batch), progress)
    return state.reasons()


class AlertState:
    """High-risk alerts per order, maintained from the fact state of the same store."""

    name = "risk_alerts"
    events = "risk_alert_events"

    def __init__(self, store: TableStore, facts: FactState, basket: DataFrame, buckets: int = DEFAULT_BUCKETS):
        self.store, self.facts, self.buckets = store, facts, store.setting("alert_buckets", buckets)
        self.basket = basket.select("order_id", "total_items")

    def current(self) -> DataFrame:
        if not self.store.exists(self.name):
            return self.store.spark.createDataFrame([], "order_id string, store_id string, delivery_partner_id string, risk_score double")
        return self.store.read(self.name).where(F.col("order_id").isNotNull()).select(
            "order_id", "store_id", "delivery_partner_id", "risk_score"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.facts.apply(batch)
        if not touched:
            return
        orders = batch.select("order_id").distinct()
        rows = self.facts.partitions(touched).join(orders, "order_id", "left_semi")
        first = first_deliveries(rows).join(self.basket, "order_id", "left")
        scored = first.select(
            "order_id",
            "store_id",
            "delivery_partner_id",
            round_score(standin_score("distance_km", "total_items")).alias("risk_score"),
        )
        high = scored.where(risk_band("risk_score") == "High").withColumn("bucket", bucket_of("order_id", self.buckets))
        hit = sorted(r[0] for r in orders.select(bucket_of("order_id", self.buckets)).distinct().collect())
        before = (
            self.store.read(self.name).where(F.col("bucket").isin(hit) & F.col("order_id").isNotNull())
            if self.store.exists(self.name)
            else high.limit(0)
        )
        kept = before.join(orders, "order_id", "left_anti")
        markers = self.store.spark.createDataFrame([(b,) for b in hit], "bucket int").select(
            F.lit(None).cast("string").alias("order_id"),
            F.lit(None).cast("string").alias("store_id"),
            F.lit(None).cast("string").alias("delivery_partner_id"),
            F.lit(None).cast("double").alias("risk_score"),
            "bucket",
        )
        after = kept.unionByName(high).unionByName(markers)
        if not self.store.exists(self.events) or not self._published(batch_id):
            raised = high.join(before.select("order_id"), "order_id", "left_anti").withColumn("event", F.lit("raised"))
            withdrawn = (
                before.join(orders, "order_id", "left_semi")
                .join(high.select("order_id"), "order_id", "left_anti")
                .withColumn("event", F.lit("withdrawn"))
            )
            events = raised.unionByName(withdrawn).drop("bucket").withColumn("batch_id", F.lit(batch_id))
            self.store.overwrite_partitions(events, self.events, ["batch_id"], spread_by=["order_id"])
        self.store.overwrite_partitions(after, self.name, ["bucket"])

    def _published(self, batch_id: int) -> bool:
        return self.store.read(self.events).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def risk_alerts_stream(
    feed: DataFrame,
    orders: DataFrame,
    basket: DataFrame,
    store: TableStore,
    progress: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Raise an alert while an order's stand-in score is in the High band, withdraw it when the
    order's first delivery changes and the score drops; returns the current alerts."""
    alerts = AlertState(store, FactState(store, orders), basket, buckets)
    run_available(feed, alerts.apply, progress)
    return alerts.current()


class CaseState:
    """Request and update logs, and the current cases folded from them, bucketed by case id.

    ``scores_of`` gives the scores of the orders in the frame passed to it. It is asked anew in every
    fold, so a request whose order is not scored yet waits among the rejected ones until it is.
    """

    def __init__(self, store: TableStore, scores_of: Callable[[DataFrame], DataFrame], buckets: int = DEFAULT_BUCKETS):
        self.store, self.buckets = store, store.setting("case_buckets", buckets)
        self.scores_of = scores_of

    def current(self) -> DataFrame:
        if not self.store.exists("delay_cases"):
            return self.store.spark.createDataFrame([], DELAY_CASES)
        return self.store.read("delay_cases").select(*case_ops.CASE_COLUMNS)

    def _log(self, rows: DataFrame, name: str, hit: list[int]) -> DataFrame:
        if self.store.exists(name):
            rows = rows.unionByName(self.store.read(name).where(F.col("bucket").isin(hit)))
        return self.store.overwrite_partitions(rows.distinct(), name, ["bucket"]).where(F.col("bucket").isin(hit))

    def apply(self, batch: DataFrame, _batch_id: int) -> None:
        requests = batch.where(F.col("kind") == "request").select(*CASE_REQUESTS.fieldNames())
        updates = batch.where(F.col("kind") == "update").select(*CASE_UPDATES.fieldNames())
        requests = requests.withColumn("bucket", bucket_of(md5_uuid("request_id"), self.buckets))
        updates = updates.withColumn("bucket", bucket_of("case_id", self.buckets))
        hit = sorted({int(r[0]) for r in requests.select("bucket").union(updates.select("bucket")).distinct().collect()})
        if hit:
            self._fold(self._log(requests, "case_request_log", hit), self._log(updates, "case_update_log", hit), hit)

    def accept_scored(self) -> None:
        """Open the cases of waiting requests whose orders have been scored since."""
        if not self.store.exists("rejected_case_requests"):
            return
        waiting = self.store.read("rejected_case_requests").where(F.col("reason") == case_ops.NOT_SCORED)
        if waiting.isEmpty():
            return
        scored = self.scores_of(waiting).where(F.col("delay_risk_score").isNotNull())
        hit = sorted(r[0] for r in waiting.join(scored, "order_id", "left_semi").select("bucket").distinct().collect())
        if hit:
            logs = [self.store.read(name).where(F.col("bucket").isin(hit)) for name in ("case_request_log", "case_update_log")]
            self._fold(*logs, hit)

    def _fold(self, requests: DataFrame, updates: DataFrame, hit: list[int]) -> None:
        """Rebuild the cases and both quarantines of some buckets from their logs."""
        scores = cut_lineage(self.scores_of(requests).select("order_id", "delay_risk_score"))
        created = case_ops.create_cases(requests.drop("bucket"), scores)
        base = created.clean
        if self.store.exists("delay_cases"):
            kept = case_ops.as_created(self.store.read("delay_cases").where(F.col("bucket").isin(hit)))
            base = kept.unionByName(base.join(kept.select("case_id"), "case_id", "left_anti"))
        folded = case_ops.update_case_status(base, updates.drop("bucket"))
        # Both quarantines read the stored cases, so they are written before the cases change.
        markers = self.store.spark.createDataFrame([(b,) for b in hit], "bucket int")
        rejected_req = created.quarantine.withColumn("bucket", bucket_of(md5_uuid("request_id"), self.buckets))
        rejected_upd = folded.quarantine.withColumn("bucket", bucket_of("case_id", self.buckets))
        for rows, name in ((rejected_req, "rejected_case_requests"), (rejected_upd, "rejected_case_updates")):
            blanks = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != "bucket"]
            self.store.overwrite_partitions(rows.unionByName(markers.select(*blanks, "bucket")), name, ["bucket"])
        self.store.overwrite_partitions(
            folded.clean.withColumn("bucket", bucket_of("case_id", self.buckets)), "delay_cases", ["bucket"]
        )


def case_event_stream(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Requests and status updates as one stream of tagged events."""
    req = requests.select(
        F.lit("request").alias("kind"),
        *[F.col(c) for c in CASE_REQUESTS.fieldNames()],
        F.lit(None).cast("string").alias("case_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    upd = updates.select(
        F.lit("update").alias("kind"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in CASE_REQUESTS.fields if f.name != "ts"],
        F.col("ts"),
        "case_id",
        "status",
        "seq",
    )
    return req.unionByName(upd)


def case_status_stream(
    requests: DataFrame,
    updates: DataFrame,
    scores_of: Callable[[DataFrame], DataFrame],
    store: TableStore,
    progress: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep ``delay_cases`` current from request and update streams in any order.

    An update that arrives before its case's request is logged and applied once the case exists. A
    request for an order without a score waits, and each run accepts those that have one by its end.
    """
    state = CaseState(store, scores_of, buckets)
    run_available(case_event_stream(requests, updates), state.apply, progress)
    state.accept_scored()
    return state.current()


def progress_folder(store: TableStore, name: str) -> str:
    return os.path.join(store.root, "_progress", name)
