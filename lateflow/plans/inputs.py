"""The shared front of every plan: staged files → clean orders, current deliveries, fact, features.

Each function takes the folder holding the staged Parquet tables and returns a lazy DataFrame;
Catalyst prunes the columns and pushes the filters of whatever plan is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lateflow.operators.facts import delivery_fact
from lateflow.operators.features import basket_features, delay_features, prepare_features
from lateflow.operators.risk import risk_queue, standin_scores
from lateflow.operators.staging import ingest_orders, merge_delivery_updates
from lateflow.sources.staged import read_case_requests, read_deliveries, read_order_items, read_orders


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_orders(read_orders(spark, data_dir)).clean


# Delivery columns behind the outcome KPIs, features and the queue: times (for delay and
# lateness) and distance. Reports that need reasons, status or durations ask for them.
OUTCOME_COLUMNS = ("promised_time", "actual_time", "distance_km")
REASON_COLUMNS = OUTCOME_COLUMNS + ("reasons_if_delayed",)


def current_deliveries(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return merge_delivery_updates(read_deliveries(spark, data_dir), columns=columns)


def fact(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The delivery fact; ``columns`` (delivery value columns) narrows what is scanned."""
    return delivery_fact(clean_orders(spark, data_dir), current_deliveries(spark, data_dir, columns))


def basket(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_features(read_order_items(spark, data_dir))


def features(spark: SparkSession, data_dir: str, fact_df: DataFrame | None = None) -> DataFrame:
    f = fact(spark, data_dir, OUTCOME_COLUMNS) if fact_df is None else fact_df
    return delay_features(f, basket(spark, data_dir))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_features(features(spark, data_dir))


def scores(spark: SparkSession, data_dir: str, fact_df: DataFrame | None = None) -> DataFrame:
    """Stand-in scores of every order of the feature table."""
    return standin_scores(features(spark, data_dir, fact_df))


def queue(spark: SparkSession, data_dir: str, ordered: bool) -> DataFrame:
    """Every fact row of a scored order with its stand-in score."""
    delivered = fact(spark, data_dir, OUTCOME_COLUMNS)
    return risk_queue(scores(spark, data_dir, delivered), delivered, ordered=ordered)


def case_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_case_requests(spark, data_dir).select("order_id")


def scores_of(spark: SparkSession, data_dir: str, order_ids: DataFrame) -> DataFrame:
    """Stand-in scores of the given orders only.

    The stand-in score depends on an order's own first delivery and basket alone, so orders,
    deliveries and basket lines are narrowed to the requested ids before any aggregation;
    the work grows with the requested orders, not with the whole history.
    """
    from pyspark.sql import functions as F

    ids = order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orders = clean_orders(spark, data_dir).join(ids, "order_id", "left_semi")
    feed = read_deliveries(spark, data_dir).join(ids, "order_id", "left_semi")
    f = delivery_fact(orders, merge_delivery_updates(feed, columns=OUTCOME_COLUMNS))
    items = read_order_items(spark, data_dir).join(ids, "order_id", "left_semi")
    return standin_scores(delay_features(f, basket_features(items)))


def feed_buckets(spark: SparkSession, data_dir: str) -> int:
    """Bucket count for state kept per delivery, about a million rows of the feed each."""
    from lateflow.streaming.state import buckets_for

    return buckets_for(read_deliveries(spark, data_dir).count(), 1)

