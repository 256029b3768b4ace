"""Exact positions, splits and hold-out metrics against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lateflow.operators import metrics, splits
from lateflow.operators.ranking import global_positions
from lateflow.operators.splits import stratified_quota
from lateflow.plans import inputs


def test_positions_with_a_hot_leading_key(spark):
    rng = random.Random(3)
    rows = [(("hot" if rng.random() < 0.4 else f"k{rng.randrange(50)}"), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, id string").repartition(7)
    got = {r.id: r.position for r in global_positions(df, ["k", "id"], partitions=6).collect()}
    expected = {row[1]: i for i, row in enumerate(sorted(rows))}
    assert got == expected


def test_quota_largest_remainder():
    assert stratified_quota({0: 3, 1: 1}, 0.25) == {0: 1, 1: 0}
    q = stratified_quota({0: 8940, 1: 5648}, 0.25)
    t = math.ceil(0.25 * 14588)
    assert sum(q.values()) == t
    for c, n in {0: 8940, 1: 5648}.items():
        assert q[c] in (t * n // 14588, t * n // 14588 + 1)


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return inputs.model_input(spark, sf001).cache()


def test_time_split(prepared):
    lab = prepared.where(F.col("label").isNotNull())
    n = lab.count()
    split = splits.time_split(prepared)
    assert split.count() == n
    train = split.where(F.col("split") == "train")
    assert train.count() == (n * 4) // 5
    key = F.struct(F.col("order_date").isNull().alias("undated"), "order_date", "order_id")
    last_train = train.agg(F.max(key)).first()[0]
    first_test = split.where(F.col("split") == "test").agg(F.min(key)).first()[0]
    assert tuple(last_train) < tuple(first_test)


def test_stratified_split_is_exact_and_stable(prepared):
    split = splits.stratified_split(prepared)
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n0 = counts[(0, "train")] + counts[(0, "test")]
    n1 = counts[(1, "train")] + counts[(1, "test")]
    n = n0 + n1
    t = -(-n // 4)
    assert counts[(0, "test")] + counts[(1, "test")] == t
    for c, nc in ((0, n0), (1, n1)):
        assert counts[(c, "test")] in (t * nc // n, t * nc // n + 1)
    again = splits.stratified_split(prepared.repartition(5).orderBy(F.rand(1)))
    assert sorted(map(tuple, split.select("order_id", "split").collect())) == sorted(
        map(tuple, again.select("order_id", "split").collect())
    )


def test_approx_split_within_bounds(prepared):
    split = splits.approx_stratified_split(prepared)
    for c in (0, 1):
        rows = split.where(F.col("label") == c)
        nc, test = rows.count(), rows.where(F.col("split") == "test").count()
        assert abs(test - 0.25 * nc) <= 4 * math.sqrt(0.1875 * nc) + 1


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_exact_and_binned(spark):
    rng = random.Random(5)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(600)]
    df = spark.createDataFrame([(f"o{i}", s, y) for i, (s, y) in enumerate(rows)], "order_id string, score double, label int")
    (exact,) = metrics.roc_auc(df).collect()
    assert exact.auc == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert (exact.test_rows, exact.late_rows) == (600, sum(y for _, y in rows))
    (binned,) = metrics.roc_auc_binned(df).collect()
    assert abs(binned.auc - exact.auc) <= 0.005
    one_class = df.where(F.col("label") == 1)
    assert metrics.roc_auc(one_class).first().auc is None


def test_classification_report(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {r.label: r for r in metrics.classification_report(df).collect()}
    assert got["1"].precision == pytest.approx(3 / 5) and got["1"].recall == pytest.approx(3 / 4)
    assert got["0"].precision == pytest.approx(4 / 5) and got["0"].recall == pytest.approx(4 / 6)
    assert got["accuracy"].f1 == pytest.approx(7 / 10) and got["accuracy"].precision is None
    f1_1, f1_0 = 2 * 0.6 * 0.75 / 1.35, 2 * 0.8 * (4 / 6) / (0.8 + 4 / 6)
    assert got["macro avg"].f1 == pytest.approx((f1_0 + f1_1) / 2)
    assert got["weighted avg"].f1 == pytest.approx((6 * f1_0 + 4 * f1_1) / 10)
    assert all(r.support == 10 for k, r in got.items() if k not in ("0", "1"))
    none_predicted = spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")
    zero = {r.label: r for r in metrics.classification_report(none_predicted).collect()}
    assert zero["1"].precision == 0.0 and zero["1"].f1 == 0.0
