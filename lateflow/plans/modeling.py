"""Model plans, one per report: splits, evaluation, training, scoring and explanations.

Where a trained model is not the point (queue views, evaluation of the pipeline itself), the
pinned linear scorer and the pinned two-tree ensemble stand in, so results are exact and
reproducible.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.functions.expressions import standin_score_from_features
from lateflow.operators import explain, metrics, models, splits
from lateflow.operators.boosting import BoostedModel, BoostedParams, fit_boosted, load_boosted, save_boosted
from lateflow.operators.features import labelled
from lateflow.plans import inputs
from lateflow.session import tables_root
from lateflow.sources.store import TableStore, path_exists


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.model_input(spark, data_dir)


def _split_ids(split: DataFrame) -> DataFrame:
    return split.select("order_id", "split")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_ids(splits.time_split(_prepared(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_ids(splits.stratified_split(_prepared(spark, data_dir)))


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_ids(splits.approx_stratified_split(_prepared(spark, data_dir)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.standardize_stats(labelled(_prepared(spark, data_dir)))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.train_logistic(labelled(_prepared(spark, data_dir))).coefficients(spark)


def score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    model = models.train_logistic(labelled(prepared))
    return models.score_with(model, prepared)


def _standin_scored(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("score", standin_score_from_features("features"))


def predict_late(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _standin_scored(labelled(_prepared(spark, data_dir)))
    return metrics.predict_late(scored).select("order_id", "score", "prediction", "label")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = splits.time_split(_standin_scored(_prepared(spark, data_dir)))
    return split.where(F.col("split") == "test")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_test_rows(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_binned(_test_rows(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(metrics.predict_late(_test_rows(spark, data_dir)))


# Boosted trees ---------------------------------------------------------------------------


def _stored_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input, stored once for splitting, fitting, scoring and explaining."""
    folder = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return TableStore.for_session(spark, f"modeling-{folder}").replace(_prepared(spark, data_dir), "model_input")


def _model_path(spark: SparkSession, data_dir: str, params: BoostedParams) -> str:
    """The folder of the model for this input and these parameters."""
    key = hashlib.md5(f"{data_dir.rstrip('/')} {params}".encode()).hexdigest()[:10]
    return models.model_folder(tables_root(spark), f"boosted-{key}")


def _fitted(prepared: DataFrame, path: str, params: BoostedParams) -> tuple[DataFrame, BoostedModel]:
    """Time split of the stored model input, and the model fitted on its 'train' rows and saved."""
    split = splits.time_split(prepared)
    model = fit_boosted(split.where(F.col("split") == "train"), params)
    save_boosted(model, prepared.sparkSession, path)
    return split, model


def train_boosted(spark: SparkSession, data_dir: str, params: BoostedParams = BoostedParams()) -> DataFrame:
    split, model = _fitted(_stored_input(spark, data_dir), _model_path(spark, data_dir, params), params)
    return split.where(F.col("split") == "test").select("order_id", "label", model.probability().alias("score"))


def boosted_model_trees(spark: SparkSession, data_dir: str, params: BoostedParams = BoostedParams()) -> DataFrame:
    """The nodes of the fitted model's trees, as they are saved."""
    path = _model_path(spark, data_dir, params)
    _fitted(_stored_input(spark, data_dir), path, params)
    return load_boosted(spark, path).nodes(spark)


def explain_trained_model(spark: SparkSession, data_dir: str, params: BoostedParams = BoostedParams()) -> DataFrame:
    """Contributions under the saved model, which is fitted first where there is none yet."""
    path, prepared = _model_path(spark, data_dir, params), _stored_input(spark, data_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        _fitted(prepared, path, params)
    return explain.tree_shap(prepared, explain.trees_of(load_boosted(spark, path)))


def model_roundtrip(spark: SparkSession, data_dir: str, params: BoostedParams = BoostedParams()) -> DataFrame:
    """Score every order before saving and after reloading the saved model folder in a new
    session (sharing the cluster), as a separate scoring job would."""
    path, prepared = _model_path(spark, data_dir, params), _stored_input(spark, data_dir)
    _, model = _fitted(prepared, path, params)
    loaded = load_boosted(spark.newSession(), path)
    return prepared.select("order_id", model.probability().alias("score_saved"), loaded.probability().alias("score_loaded"))


# Explanations with the pinned ensemble ------------------------------------------------------


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.tree_shap(_prepared(spark, data_dir), explain.pinned_trees())


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.top_drivers(tree_shap(spark, data_dir))


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.global_importance(top_drivers(spark, data_dir))


def global_importance_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.global_importance_full(tree_shap(spark, data_dir))


def order_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of the orders named in case requests; Shapley values are computed for those
    orders only (their features still come from the full history)."""
    ids = inputs.case_order_ids(spark, data_dir).where(F.col("order_id").isNotNull()).distinct()
    named = _prepared(spark, data_dir).join(ids, "order_id", "left_semi")
    drivers = explain.top_drivers(explain.tree_shap(named, explain.pinned_trees()))
    return explain.order_explanations(drivers, ids)
