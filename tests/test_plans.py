"""Plan shapes that matter at scale: bounded top-k, no Python outside the Shapley operator,
pruned scans, and global windows only over bounded inputs."""

from __future__ import annotations

import pytest

from lateflow.plans import casework, modeling, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
SHAPLEY = {"tree_shap", "top_drivers", "global_importance", "global_importance_full", "order_explanations"}
TOP_K = {"highest_risk", "drilldown_candidates", "worst_stores", "worst_partners", "top_reasons", "latest_day"}


def _plan(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _names(module):
    return [n for n in dir(module) if not n.startswith("_") and getattr(getattr(module, n), "__module__", "") == module.__name__]


REPORTS = [(reports, n) for n in _names(reports)] + [(casework, n) for n in _names(casework)]
MODEL_REPORTS = [
    (modeling, n)
    for n in ("predict_late", "standardize", "tree_shap", "top_drivers", "global_importance", "global_importance_full", "order_explanations")
]


@pytest.mark.parametrize("module,name", REPORTS + MODEL_REPORTS, ids=lambda v: getattr(v, "__name__", v))
def test_python_only_in_the_shapley_operator(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in SHAPLEY), name


@pytest.mark.parametrize("name", sorted(TOP_K))
def test_top_k_is_bounded(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    if "Window [" in plan:
        # the rank is numbered over the k kept rows only
        window_at = plan.index("Window [")
        assert plan.index("TakeOrderedAndProject") > window_at


def test_queue_sorts_once_by_range(spark, sf0001):
    plan = _plan(reports.risk_queue(spark, sf0001))
    assert plan.count("rangepartitioning") == 1


def test_kpi_scans_skip_unused_delivery_columns(spark, sf0001):
    plan = _plan(reports.daily_ontime(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "promised_time" in line]
    assert scans and all("reasons_if_delayed" not in s and "delivery_status" not in s for s in scans)


def test_baskets_take_one_shuffle(spark, sf0001):
    assert _plan(reports.basket_features(spark, sf0001)).count("Exchange hashpartitioning") == 1
