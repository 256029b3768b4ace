"""Reports that also keep their table: each writes its result into the shared store and returns the stored rows.

The tables of one input folder lie together in the ``ops`` store, where the refresh job, the model
jobs and the queue views find them. Rows that staging or the case fold rejects go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lateflow.operators import cases, risk, staging
from lateflow.plans import inputs, modeling, reports
from lateflow.plans.jobs import job_store
from lateflow.sources.staged import read_case_requests, read_case_updates, read_deliveries, read_order_items, read_orders
from lateflow.streaming.state import DeliveryState


def _kept(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    return job_store(spark, "ops", data_dir).replace(rows, name)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staging.ingest_orders(read_orders(spark, data_dir))
    _kept(spark, data_dir, "quarantine_orders", staged.quarantine)
    return _kept(spark, data_dir, "staged_orders", staged.clean)


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staging.ingest_order_items(read_order_items(spark, data_dir))
    _kept(spark, data_dir, "quarantine_order_items", staged.quarantine)
    return _kept(spark, data_dir, "staged_order_items", staged.clean)


def merge_delivery_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored current deliveries; running it again changes nothing."""
    state = DeliveryState(job_store(spark, "ops", data_dir))
    state.apply(read_deliveries(spark, data_dir))
    return state.current()


def entity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir, "map_order_entities", reports.entity_map(spark, data_dir))


def delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir, "fact_delivery_enriched", reports.delivery_fact(spark, data_dir))


def daily_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir, "kpi_daily_ontime", reports.daily_ontime(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir, "kpi_store_scorecard", reports.store_scorecard(spark, data_dir))


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir, "kpi_partner_scorecard", reports.partner_scorecard(spark, data_dir))


def delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir, "kpi_delay_reasons", reports.delay_reasons(spark, data_dir))


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir, "ml_delay_features_noleak", reports.delay_features(spark, data_dir))


def score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table keeps its declared types, which the queue views rely on."""
    return job_store(spark, "ops", data_dir).reload(modeling.score_orders(spark, data_dir), "delivery_risk_scores")


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pinned trees have a store of their own, so that the shared one explains the trained model only."""
    return job_store(spark, "pinned_trees", data_dir).replace(modeling.top_drivers(spark, data_dir), "delivery_risk_explanations")


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_store(spark, "pinned_trees", data_dir).replace(modeling.global_importance(spark, data_dir), "shap_global_importance")


def _queue_view(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Store a queue of stand-in scores and publish it as a lasting view beside those of trained scores."""
    kept = _kept(spark, data_dir, name, rows)
    job_store(spark, "ops", data_dir).create_view(f"v_{name}", name, kept.columns)
    return kept.orderBy(*risk.queue_order())


def risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _queue_view(spark, data_dir, "standin_risk_queue", inputs.queue(spark, data_dir, ordered=False))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    banded = risk.risk_bands(inputs.queue(spark, data_dir, ordered=False))
    return _queue_view(spark, data_dir, "standin_risk_queue_banded", banded)


def create_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_case_requests(spark, data_dir)
    created = cases.create_cases(requests, inputs.scores_of(spark, data_dir, requests))
    _kept(spark, data_dir, "rejected_case_requests", created.quarantine)
    return created.clean


def update_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_case_requests(spark, data_dir)
    created = cases.create_cases(requests, inputs.scores_of(spark, data_dir, requests))
    folded = cases.update_case_status(created.clean, read_case_updates(spark, data_dir))
    _kept(spark, data_dir, "rejected_case_updates", folded.quarantine)
    return folded.clean
