"""Batch jobs that publish tables: the daily refresh, incremental KPIs, model jobs, case sync.

Each job takes the staged-data folder and a ``TableStore`` (by default a folder under the
session's shared tables root) and returns the rows its contract names, read back from what it
wrote. Every job is a full recomputation or an idempotent fold, so running it again, or again
after a stop part-way, leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow import __version__
from lateflow.operators import backtest, cases, explain, facts, features, kpis, metrics, models, splits, staging
from lateflow.operators.boosting import BoostedParams, fit_boosted, save_boosted
from lateflow.plans import inputs
from lateflow.sources.staged import read_case_requests, read_case_updates, read_corrections, read_deliveries, read_orders
from lateflow.sources.store import TableStore, init_tables, publish_queue
from lateflow.streaming.state import FactState


def job_store(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    """The store of one job over one input folder: ``<tables root>/<job>-<digest>``, the digest
    taken over the folder and the library version, so reruns resume the same state."""
    digest = hashlib.md5(f"{__version__}:{data_dir.rstrip('/')}".encode("utf-8")).hexdigest()[:10]
    return TableStore.for_session(spark, f"{job}-{digest}")


def ops_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Full rebuild: key check, entity map, fact, the four KPI tables and the orphan report.

    Conflicting order ids are quarantined and left out; the fact is written once, and one
    scan of it gives the sums of all KPI tables. Orders and deliveries are each brought to one row
    per key once, and all tables are made from these rows. Returns the new fact.
    """
    store = store or job_store(spark, "ops", data_dir)
    loads = staging.order_loads(read_orders(spark, data_dir)).persist()
    current = staging.merge_delivery_updates(read_deliveries(spark, data_dir)).persist()
    try:
        staged = staging.staged_loads(loads)
        store.replace(staging.repeated_loads(loads), "order_key_check")
        store.replace(staged.quarantine, "quarantine_orders")
        store.replace(facts.entity_map(loads), "map_order_entities")
        store.replace(staging.orphan_deliveries(current, loads), "orphan_deliveries")
        fact = store.replace(facts.delivery_fact(staged.clean, current), "fact_delivery_enriched")
    finally:
        loads.unpersist()
        current.unpersist()
    tables = kpis.kpi_tables(store.replace(kpis.kpi_sums(fact), "kpi_sums"))
    store.replace(tables["order_date"], "kpi_daily_ontime")
    store.replace(tables["store_id"], "kpi_store_scorecard")
    store.replace(tables["delivery_partner_id"], "kpi_partner_scorecard")
    store.replace(tables["reason"], "kpi_delay_reasons")
    return fact


def fact_revisions(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the fact from the feed alone and then with the rider app's corrections; returns what changed.

    Both are versions of one table, and the comparison reads them as published.
    """
    store = store or job_store(spark, "revisions", data_dir)
    orders, feed = inputs.clean_orders(spark, data_dir), read_deliveries(spark, data_dir)
    store.replace(facts.delivery_fact(orders, staging.merge_delivery_updates(feed)), "delivery_fact")
    first = store.versions("delivery_fact")[-1]
    corrected = staging.merge_corrected(feed, read_corrections(spark, data_dir))
    after = store.replace(facts.delivery_fact(orders, corrected), "delivery_fact")
    return facts.fact_changes(store.read("delivery_fact", version=first), after)


def incremental_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-03-01 00:00:00",
    store: TableStore | None = None,
) -> DataFrame:
    """Build the daily table from rows ingested before ``cutoff``, then fold in the rest.

    The fold rewrites only the (date, bucket) partitions and the dates the new rows touch, so
    dates untouched by new rows keep their stored rows; the result equals ``daily_ontime``
    over all rows. A later run goes on from the stored table and folds the rows in again, which
    changes nothing but what new rows touch.
    """
    store = store or job_store(spark, "incremental_kpis", data_dir)
    feed = read_deliveries(spark, data_dir)
    at = F.lit(dt.datetime.fromisoformat(cutoff).isoformat(sep=" ")).cast("timestamp_ntz")
    state = FactState(store, inputs.clean_orders(spark, data_dir))
    if not store.exists(state.daily_name):  # the last table that a rebuild writes
        state.rebuild(feed.where(F.col("ingested_at") < at))
    state.apply(feed.where(F.col("ingested_at") >= at))
    return state.daily()


# Models ----------------------------------------------------------------------------------------


def logistic_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stratified split, fit on 'train', evaluate on 'test', score every order, publish.

    The fact and the model input are stored first, and each later step reads them there. Writes ``delivery_risk_scores`` (without the split), the hold-out AUC and classification
    report, and publishes the queue. Returns one row per order with its split.
    """
    store = store or job_store(spark, "ops", data_dir)
    fact = store.replace(inputs.fact(spark, data_dir), "fact_delivery_enriched")
    prepared = store.replace(features.prepare_features(inputs.features(spark, data_dir, fact)), "ml_model_input")
    with_split = splits.with_unlabelled(splits.stratified_split(prepared), prepared)
    model = models.train_logistic(with_split.where(F.col("split") == "train"))
    scored = with_split.withColumn("delay_risk_score", model.probability())
    scored = store.replace(scored.drop("features"), "logistic_scored")
    test = scored.where(F.col("split") == "test").select(
        "order_id", F.col("delay_risk_score").alias("score"), "label"
    )
    store.replace(metrics.roc_auc(test), "logistic_holdout_auc")
    store.replace(metrics.classification_report(metrics.predict_late(test)), "logistic_classification_report")
    store.reload(
        scored.select("order_id", "order_date", "store_id", "delivery_partner_id", "delay_risk_score"),
        "delivery_risk_scores",
    )
    publish_queue(store)
    return scored.select("order_id", "order_date", "store_id", "delivery_partner_id", "delay_risk_score", "split")


def logistic_backtest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Score every week by a model of the weeks before it; each week's AUC goes to ``logistic_backtest_auc``."""
    store = store or job_store(spark, "backtest", data_dir)
    prepared = store.replace(inputs.model_input(spark, data_dir), "ml_model_input")
    scored = store.replace(backtest.logistic_backtest(prepared), "logistic_backtest")
    store.replace(metrics.roc_auc_by(scored, "week"), "logistic_backtest_auc")
    return scored


def _publish_scores(store: TableStore, scores: DataFrame) -> None:
    """Reload the score table, and the queue that follows from it wherever there is a fact to rank."""
    store.reload(scores, "delivery_risk_scores")
    if store.exists("fact_delivery_enriched"):
        publish_queue(store)


def boosted_job(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    params: BoostedParams = BoostedParams(),
) -> DataFrame:
    """Time split, fit, evaluate, save the model, score, explain the top five, publish.

    Reloads ``delivery_risk_scores`` in place (keeping its schema), writes
    ``delivery_risk_explanations`` and ``shap_global_importance`` and the hold-out AUC.
    Returns the explanation rows.
    """
    store = store or job_store(spark, "ops", data_dir)
    return _publish_boosted(store, store.replace(inputs.model_input(spark, data_dir), "ml_model_input"), params)


def _publish_boosted(store: TableStore, prepared: DataFrame, params: BoostedParams) -> DataFrame:
    split = splits.time_split(prepared)
    model = fit_boosted(split.where(F.col("split") == "train"), params)
    save_boosted(model, store.spark, models.model_folder(store.root, "boosted"))
    scores = prepared.select("order_id", "order_date", "store_id", "delivery_partner_id", model.probability().alias("delay_risk_score"))
    _publish_scores(store, scores)
    test = split.where(F.col("split") == "test").select("order_id", "label", model.probability().alias("score"))
    store.replace(metrics.roc_auc(test), "boosted_holdout_auc")
    explanations = store.replace(explain.top_drivers(explain.tree_shap(prepared, explain.trees_of(model))), "delivery_risk_explanations")
    store.replace(explain.global_importance(explanations), "shap_global_importance")
    return explanations


def ops_daily_run(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    params: BoostedParams = BoostedParams(),
) -> DataFrame:
    """The whole day's work over one set of tables: refresh, features, boosted scores, explanations, views.

    Each step reads what the one before it stored. Returns the banded queue as a new session reads it
    from the published view.
    """
    store = store or job_store(spark, "ops", data_dir)
    init_tables(store)
    fact = ops_refresh(spark, data_dir, store)
    table = store.replace(features.delay_features(fact, inputs.basket(spark, data_dir)), "ml_delay_features_noleak")
    _publish_boosted(store, store.replace(features.prepare_features(table), "ml_model_input"), params)
    return spark.newSession().table("v_today_risk_queue_banded")


def retrain_job(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    params: BoostedParams = BoostedParams(),
) -> DataFrame:
    """Fit a candidate on newer orders and publish its scores if it does at least as well as the current model.

    The current model knows the first 60 per cent of the labelled orders, the candidate the first 80;
    both are judged by AUC on the rest. Without a defined AUC the current model stays. Writes both AUCs
    to ``retrain_auc``, saves the model kept and reloads ``delivery_risk_scores``.
    """
    store = store or job_store(spark, "ops", data_dir)
    prepared = store.replace(inputs.model_input(spark, data_dir), "retrain_input")
    split = splits.time_split(prepared, 0.8)
    training = {"current": splits.time_split(prepared, 0.6), "candidate": split}
    with ThreadPoolExecutor(len(training)) as pool:  # one fit's tasks run while the other's sums are put together
        fits = {name: pool.submit(fit_boosted, rows.where("split = 'train'"), params) for name, rows in training.items()}
        fitted = {name: fit.result() for name, fit in fits.items()}
    scored = splits.with_unlabelled(split, prepared)
    scored = scored.withColumns({f"{name}_score": model.probability() for name, model in fitted.items()})
    scored = store.replace(scored.drop("features"), "retrain_scored")
    test = scored.where("split = 'test'")
    found = [metrics.roc_auc(test, f"{name}_score").select(F.lit(name).alias("model"), "*") for name in fitted]
    auc = {row["model"]: row["auc"] for row in store.replace(found[0].unionByName(found[1]), "retrain_auc").collect()}
    better = auc["candidate"] is not None and auc["candidate"] >= auc["current"]
    kept = "candidate" if better else "current"
    save_boosted(fitted[kept], spark, models.model_folder(store.root, "boosted"))
    published = scored.withColumn("delay_risk_score", F.col(f"{kept}_score"))
    _publish_scores(store, published.select("order_id", "order_date", "store_id", "delivery_partner_id", "delay_risk_score"))
    return published.select("order_id", "label", "split", "current_score", "candidate_score", "delay_risk_score")


# Cases -----------------------------------------------------------------------------------------


def case_sync(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Accept requests, apply updates, write ``delay_cases`` and quarantine bad input.

    Cases already in the stored table keep their creation snapshot (so re-scoring orders later
    never changes ``risk_score_at_creation``); new requests are scored now. The status fold is
    recomputed from the whole update log, so replays and reruns give the same table.
    """
    store = store or job_store(spark, "cases", data_dir)
    requests = read_case_requests(spark, data_dir)
    return _sync_cases(store, requests, read_case_updates(spark, data_dir), inputs.scores_of(spark, data_dir, requests))


def _sync_cases(store: TableStore, requests: DataFrame, updates: DataFrame, scores: DataFrame) -> DataFrame:
    """Fold requests and updates into the store's cases; those it has already keep their score at creation."""
    created = cases.create_cases(requests, scores)
    base = created.clean
    if store.exists("delay_cases"):
        kept = cases.as_created(store.read("delay_cases"))
        base = kept.unionByName(base.join(kept.select("case_id"), "case_id", "left_anti"))
    folded = cases.update_case_status(base, updates)
    store.replace(created.quarantine, "rejected_case_requests")
    store.replace(folded.quarantine, "rejected_case_updates")
    return store.replace(folded.clean, "delay_cases")


def ops_console_run(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    params: BoostedParams = BoostedParams(),
) -> DataFrame:
    """The daily run, and after it the case console over the same tables.

    New cases take their order's published score; the scores of requested orders are looked up once.
    Returns every scored order with its risk, main driver and cases, as a new session reads it from the
    view ``v_order_console``.
    """
    store = store or job_store(spark, "ops", data_dir)
    ops_daily_run(spark, data_dir, store, params)
    scores, requests = store.read("delivery_risk_scores"), read_case_requests(spark, data_dir)
    asked = scores.join(requests.select("order_id").distinct(), "order_id", "left_semi").persist()
    try:
        current = _sync_cases(store, requests, read_case_updates(spark, data_dir), asked)
    finally:
        asked.unpersist()
    console = store.replace(cases.order_console(scores, store.read("delivery_risk_explanations"), current), "order_console")
    store.create_view("v_order_console", "order_console", console.columns)
    return spark.newSession().table("v_order_console")
