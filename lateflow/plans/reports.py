"""Read-only reports over the staged tables, one function per report: ``(spark, data_dir)``.

These are what the dashboard and the ops team query: staging checks, the fact, KPIs and the
risk queue views. Each builds a lazy plan; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lateflow.functions.expressions import round_score
from lateflow.operators import cases, facts, features as feat, kpis, reason_groups as grouping, risk, staging, workload
from lateflow.plans import inputs
from lateflow.sources.staged import read_case_requests, read_deliveries, read_order_items, read_orders

# Staging ------------------------------------------------------------------------------------


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.ingest_orders(read_orders(spark, data_dir)).clean


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.ingest_order_items(read_order_items(spark, data_dir)).clean


def order_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.order_key_check(read_orders(spark, data_dir))


def merge_delivery_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.merge_delivery_updates(read_deliveries(spark, data_dir))


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.orphan_deliveries(inputs.current_deliveries(spark, data_dir), read_orders(spark, data_dir))


# Fact and KPIs ----------------------------------------------------------------------------


def entity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.entity_map(read_orders(spark, data_dir))


def delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fact(spark, data_dir)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fact(spark, data_dir, inputs.OUTCOME_COLUMNS)


def _with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fact(spark, data_dir, inputs.REASON_COLUMNS)


def intervention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _outcomes(spark, data_dir)
    scores = inputs.scores(spark, data_dir, fact)
    banded = risk.risk_bands(scores.select("order_id", round_score("delay_risk_score").alias("risk_score")))
    requests = read_case_requests(spark, data_dir)
    created = cases.create_cases(requests, inputs.scores_of(spark, data_dir, requests)).clean
    return kpis.intervention_outcomes(feat.first_deliveries(fact), banded, created)


def sla_breach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.sla_breach_forecast(_outcomes(spark, data_dir))


def partner_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.partner_peer_comparison(_outcomes(spark, data_dir))


def open_orders_at_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.open_orders_at_placement(inputs.clean_orders(spark, data_dir), _outcomes(spark, data_dir))


def late_delivery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.late_delivery_list(_with_reasons(spark, data_dir))


def daily_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_ontime(_outcomes(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.store_scorecard(_outcomes(spark, data_dir))


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.partner_scorecard(_outcomes(spark, data_dir))


def delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.delay_reasons(_with_reasons(spark, data_dir))


def reason_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouping.reason_groups(delay_reasons(spark, data_dir))


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.latest_day(daily_ontime(spark, data_dir))


def trailing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.trailing_kpis(daily_ontime(spark, data_dir))


def ops_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.ops_headline(daily_ontime(spark, data_dir))


def ontime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.ontime_trend(daily_ontime(spark, data_dir))


def worst_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.worst_stores(store_scorecard(spark, data_dir))


def worst_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.worst_partners(partner_scorecard(spark, data_dir))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_reasons(delay_reasons(spark, data_dir))


# Features -----------------------------------------------------------------------------------


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.basket(spark, data_dir)


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.store_history(_outcomes(spark, data_dir))


def partner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.partner_history(_outcomes(spark, data_dir))


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.features(spark, data_dir)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.model_input(spark, data_dir)


# Risk queue -------------------------------------------------------------------------------


def risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.queue(spark, data_dir, ordered=True)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_bands(inputs.queue(spark, data_dir, ordered=True))


def filter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.filter_queue(risk.risk_bands(inputs.queue(spark, data_dir, ordered=False)))


def highest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.highest_risk(filter_queue(spark, data_dir))


def drilldown_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.drilldown_candidates(inputs.queue(spark, data_dir, ordered=False))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_histogram(filter_queue(spark, data_dir))


def queue_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.queue_facets(inputs.queue(spark, data_dir, ordered=False))


def order_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = inputs.case_order_ids(spark, data_dir)
    fact = inputs.fact(spark, data_dir, inputs.OUTCOME_COLUMNS + ("delivery_time_minutes",))
    return risk.order_drilldown(fact, inputs.scores_of(spark, data_dir, ids), ids)


def todays_risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _outcomes(spark, data_dir)
    banded = risk.risk_bands(risk.risk_queue(inputs.scores(spark, data_dir, fact), fact, ordered=False))
    return risk.todays_risk_queue(banded, fact)
