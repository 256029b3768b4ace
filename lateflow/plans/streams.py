"""Streaming plans over the staged tables: the delivery feed and the case console read as
streams, static dimensions (clean orders, baskets) stored once beside the
state. Rerunning on the same folder resumes from the saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lateflow import schemas
from lateflow.plans import inputs
from lateflow.plans.jobs import job_store
from lateflow.sources.staged import staged_path
from lateflow.streaming import changes, feeds


#: Files of the feed that one micro-batch reads at most, so that a backlog comes in bounded steps.
FILES_PER_BATCH = 100


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.file_stream(spark, staged_path(data_dir, "stg_deliveries"), schemas.DELIVERIES, FILES_PER_BATCH)


def stream_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_delivery_merge", data_dir)
    return feeds.delivery_merge_stream(_feed(spark, data_dir), store, feeds.progress_folder(store, "feed"))


def stream_daily_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_daily_ontime", data_dir)
    orders = store.replace(inputs.clean_orders(spark, data_dir), "clean_orders")
    return feeds.daily_ontime_stream(_feed(spark, data_dir), orders, store, feeds.progress_folder(store, "feed"))


def stream_delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_delay_reasons", data_dir)
    orders = store.replace(inputs.clean_orders(spark, data_dir), "clean_orders")
    return feeds.delay_reasons_stream(_feed(spark, data_dir), orders, store, feeds.progress_folder(store, "feed"))


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_risk_alerts", data_dir)
    orders = store.replace(inputs.clean_orders(spark, data_dir), "clean_orders")
    basket = store.replace(inputs.basket(spark, data_dir), "basket_features")
    return feeds.risk_alerts_stream(
        _feed(spark, data_dir),
        orders,
        basket,
        store,
        feeds.progress_folder(store, "feed"),
        inputs.feed_buckets(spark, data_dir),
    )


def kpi_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rows of the daily KPI each day of arrivals changed, for consumers that keep their own copy."""
    store = job_store(spark, "kpi_daily_changes", data_dir)
    orders = store.replace(inputs.clean_orders(spark, data_dir), "clean_orders")
    return changes.daily_changes_stream(
        _feed(spark, data_dir), orders, store, feeds.progress_folder(store, "feed"), inputs.feed_buckets(spark, data_dir)
    )


def stream_risk_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk alerts raised and withdrawn per day of arrivals, deliveries and their corrections together."""
    store = job_store(spark, "stream_risk_alert_events", data_dir)
    orders = store.replace(inputs.clean_orders(spark, data_dir), "clean_orders")
    basket = store.replace(inputs.basket(spark, data_dir), "basket_features")
    corrections = feeds.file_stream(spark, staged_path(data_dir, "delivery_corrections"), schemas.DELIVERIES, FILES_PER_BATCH)
    return changes.alert_events_stream(
        _feed(spark, data_dir),
        corrections,
        orders,
        basket,
        store,
        feeds.progress_folder(store, "feed"),
        inputs.feed_buckets(spark, data_dir),
    )


def stream_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_case_status", data_dir)
    requests = feeds.file_stream(spark, staged_path(data_dir, "case_requests"), schemas.CASE_REQUESTS)
    updates = feeds.file_stream(spark, staged_path(data_dir, "case_updates"), schemas.CASE_UPDATES)
    scores_of = lambda orders: inputs.scores_of(spark, data_dir, orders)
    return feeds.case_status_stream(requests, updates, scores_of, store, feeds.progress_folder(store, "console"))
