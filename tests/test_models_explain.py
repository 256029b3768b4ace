"""Model invariants: logistic fit vs Newton's method, Shapley values vs brute force."""

from __future__ import annotations

import datetime
import functools
import gc
import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lateflow.operators import boosting, explain, metrics, models, splits
from lateflow.operators.boosting import BoostedParams, BoostedTree, best_splits, fit_boosted, load_boosted, save_boosted
from lateflow.operators.explain import Node
from lateflow.operators.features import labelled
from lateflow.plans import inputs, modeling
from lateflow.schemas import FEATURES


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    return inputs.model_input(spark, sf0001).cache()


def _newton(x, y, c=1.0, iters=60):
    """Minimise C·Σ logloss + ½|w|² (intercept free) by Newton's method."""
    n, k = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[k, k] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = c * a.T @ (p - y) + reg @ beta
        hess = c * (a.T * (p * (1 - p))) @ a + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton(spark, prepared):
    train = labelled(prepared)
    model = models.train_logistic(train)
    rows = train.select("features", "label").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1.0
    assert np.allclose(model.standardizer.means, mean, rtol=1e-9, atol=1e-9)
    assert np.allclose(model.standardizer.scales, scale, rtol=1e-9)
    beta = _newton((x - mean) / scale, y)
    got = np.array(list(model.weights) + [model.intercept])
    assert np.all(np.abs(got - beta) <= np.maximum(1e-4 * np.abs(beta), 1e-6))
    scored = models.score_with(model, prepared).select("delay_risk_score").collect()
    assert all(0.0 < r[0] < 1.0 for r in scored)


def _worth(row, coalition, trees):
    total = 0.0
    for tree in trees:
        def go(nid):
            node = tree[nid]
            if node.is_leaf:
                return node.value
            if node.feature in coalition:
                return go(node.left if row[node.feature] <= node.threshold else node.right)
            left, right = tree[node.left], tree[node.right]
            return (left.cover * go(node.left) + right.cover * go(node.right)) / node.cover

        total += go(0)
    return total


def _brute_force(row, trees, m=7):
    phi = np.zeros(m)
    for j in range(m):
        others = [i for i in range(m) if i != j]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[j] += w * (_worth(row, set(s) | {j}, trees) - _worth(row, set(s), trees))
    return phi


def _random_tree(rng, depth):
    nodes = {}

    def build(nid, d, cover):
        if d == depth or rng.random() < 0.2:
            nodes[nid] = Node(cover, value=rng.uniform(-1, 1))
            return nid + 1
        share = rng.uniform(0.2, 0.8)
        left = nid + 1
        nxt = build(left, d + 1, cover * share)
        right = nxt
        nxt = build(right, d + 1, cover * (1 - share))
        nodes[nid] = Node(cover, feature=rng.randrange(3), threshold=rng.uniform(0, 1), left=left, right=right)
        return nxt

    build(0, 0, 100.0)
    return nodes


def test_pinned_example_and_drivers(spark):
    x = np.zeros((1, 7))
    x[0, 0], x[0, 2], x[0, 4] = 150, 3, 0.6
    tables = explain.as_arrays(explain.build_leaf_tables(explain.pinned_trees()))
    phi = explain.contributions(x, tables)[0]
    assert np.allclose(phi, [0.7, 0, 1.5, 0, 0.75, 0, 0])
    assert tables["base_value"] == pytest.approx(-0.2)
    rows = spark.createDataFrame([("o", [float(v) for v in x[0]], [float(v) for v in phi], -0.2)], "order_id string, values array<double>, contributions array<double>, base_value double")
    ranked = [r.feature for r in explain.top_drivers(rows).orderBy("rank").collect()]
    assert ranked == [
        "distance_km",
        "store_daily_late_rate",
        "total_items",
        "partner_daily_late_rate",
        "partner_daily_deliveries",
    ]
    directions = [r.direction for r in explain.top_drivers(rows).orderBy("rank").collect()]
    assert directions == ["increases_risk"] * 3 + ["decreases_risk"] * 2


def test_random_trees_match_brute_force():
    rng = random.Random(11)
    trees = [_random_tree(rng, 4) for _ in range(4)]
    x = np.array([[rng.uniform(0, 1) for _ in range(7)] for _ in range(6)])
    tables = explain.build_leaf_tables(trees)
    phi = explain.contributions(x, explain.as_arrays(tables))
    for r in range(len(x)):
        assert np.allclose(phi[r], _brute_force(x[r], trees), atol=1e-9)
    assert np.allclose(phi.sum(axis=1) + tables.base_value, explain.margin(x, trees), atol=1e-9)


def test_trained_model_explanations(spark, prepared, scratch_dir):
    split = splits.time_split(prepared)
    params = BoostedParams(trees=15)
    path = save_boosted(fit_boosted(split.where(F.col("split") == "train"), params), spark, f"{scratch_dir}/model")
    model = load_boosted(spark, path)
    trees = explain.trees_of(model)
    assert len(trees) == 15
    shap = explain.tree_shap(prepared, trees)
    scored = shap.join(prepared.select("order_id", "features"), "order_id").withColumn("score", model.probability())
    rows = scored.collect()
    assert len(rows) == prepared.count()
    for r in rows:
        assert r.base_value + sum(r.contributions) == pytest.approx(math.log(r.score / (1 - r.score)), abs=1e-6)
    x = np.array(rows[0]["values"])
    assert np.allclose(rows[0]["contributions"], _brute_force(x, trees), atol=1e-9)
    used = {n.feature for t in trees for n in t.values() if not n.is_leaf}
    for r in rows[:50]:
        assert all(r.contributions[j] == 0.0 for j in range(7) if j not in used)


def test_model_roundtrip_scores_equal(spark, sf0001):
    rows = modeling.model_roundtrip(spark, sf0001, BoostedParams(trees=5)).collect()
    assert rows and all(r.score_saved == r.score_loaded and 0.0 <= r.score_saved <= 1.0 for r in rows)
    again = modeling.model_roundtrip(spark, sf0001, BoostedParams(trees=5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_history_features_do_not_leak(spark, sf0001):
    from lateflow.operators import features as feat

    fact = inputs.fact(spark, sf0001).cache()
    day = datetime.date(2024, 2, 15)
    flipped = fact.withColumn(
        "is_late", F.when(F.col("order_date") >= F.lit(day), 1 - F.col("is_late")).otherwise(F.col("is_late"))
    )
    for history in (feat.store_history, feat.partner_history):
        before = {tuple(r) for r in history(fact).where(F.col("order_date") <= F.lit(day)).collect()}
        after = {tuple(r) for r in history(flipped).where(F.col("order_date") <= F.lit(day)).collect()}
        assert before == after


def test_newton_and_lbfgs_agree(spark, prepared):
    train = labelled(prepared)
    a = models.train_logistic(train)
    b = models.train_logistic(train, solver="lbfgs")
    got, ref = np.array(a.weights + (a.intercept,)), np.array(b.weights + (b.intercept,))
    assert np.all(np.abs(got - ref) <= np.maximum(1e-4 * np.abs(ref), 1e-6))


def test_driver_impact_order(spark):
    rows = spark.createDataFrame(
        [("o", 1, "distance_km", 3.0, 1.5, "increases_risk"), ("o", 2, "total_items", 9.0, -0.7, "decreases_risk")],
        "order_id string, rank int, feature string, feature_value double, shap_value double, direction string",
    )
    got = [(r.feature, r.abs_impact) for r in explain.driver_impact(rows).collect()]
    assert got == [("total_items", 0.7), ("distance_km", 1.5)]


def test_boosted_fits_repeat_and_reach_their_accuracy(spark, sf001):
    params = BoostedParams(trees=40, rate=0.2)
    first = modeling.train_boosted(spark, sf001, params)
    scores = {r["order_id"]: r["score"] for r in first.collect()}
    again = {r["order_id"]: r["score"] for r in modeling.train_boosted(spark, sf001, params).repartition(3).collect()}
    assert scores == again
    assert metrics.roc_auc(first.select("order_id", "score", "label")).first()["auc"] >= 0.70


def test_boosted_trees_follow_their_rows(spark, prepared):
    """Row counts and leaf values of every tree, recomputed row by row with plain numpy."""
    train = labelled(prepared)
    model = fit_boosted(train, BoostedParams(trees=12))
    nodes = {(r.tree, r.node): r for r in model.nodes(spark).collect()}
    rows = train.collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows], float)
    total = np.zeros(len(rows))
    for t in range(1, 13):
        digests = [int(hashlib.md5(f"{r.order_id}:{t}".encode()).hexdigest()[:8], 16) for r in rows]
        own, p = np.array(digests) % 10 != 0, 1 / (1 + np.exp(-total))
        reached, leaf = {1: np.ones(len(rows), bool)}, np.zeros(len(rows))
        assert len({r.feature for (tree, _), r in nodes.items() if tree == t} - {None}) <= 6
        for node in sorted(n for tree, n in nodes if tree == t):
            found, here = nodes[t, node], reached[node]
            assert found.rows == (here & own).sum()
            if found.feature is None:
                at = here & own
                assert found.value == pytest.approx(0.05 * (y - p)[at].sum() / (1 + (p * (1 - p))[at].sum()), abs=1e-6)
                leaf[here] = found.value
            else:
                low = x[:, FEATURES.index(found.feature)] <= found.threshold
                reached[2 * node], reached[2 * node + 1] = here & low, here & ~low
        total += leaf
    again = fit_boosted(train.repartition(7), BoostedParams(trees=12))
    assert again.nodes(spark).exceptAll(model.nodes(spark)).count() == 0


def test_rows_of_a_tree_are_kept_unpacked(spark, prepared, monkeypatch):
    levels, grow = [], boosting._grow
    monkeypatch.setattr(boosting, "_grow", lambda drawn, *rest: levels.append(drawn.getStorageLevel()) or grow(drawn, *rest))
    fit_boosted(labelled(prepared), BoostedParams(trees=2))
    assert len(levels) == 2 and all(level.deserialized and level.useDisk for level in levels)


def test_rows_of_a_fit_are_kept_in_small_blocks(spark, prepared, monkeypatch):
    """A partition is many blocks, which give the same trees as one."""
    train, sizes, grow = labelled(prepared), [], boosting._grow
    whole = fit_boosted(train, BoostedParams(trees=6)).nodes(spark).collect()
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "_grow", lambda drawn, *rest: sizes.extend(drawn.map(lambda rows: len(rows.gradient)).collect()) or grow(drawn, *rest))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "40")
    try:
        assert fit_boosted(train, BoostedParams(trees=6)).nodes(spark).collect() == whole
    finally:
        spark.conf.set(batch, before)
    assert len(sizes) > 12 and max(sizes) <= 100


def test_workers_spare_their_imports_from_collection(spark):
    def spared(_: int) -> int:
        boosting.settle()
        return gc.get_freeze_count()

    assert spark.sparkContext.parallelize([0], 1).map(spared).first() > 0


def test_best_split_is_the_best_of_all():
    draw = np.random.default_rng(4)
    sums = np.stack([draw.integers(-50, 50, (3, 2, 6)), draw.integers(1, 30, (3, 2, 6)), draw.integers(1, 9, (3, 2, 6))])
    sums[:, 1:] = sums[:, :1]  # every feature adds up to the same node
    sums[:, 1:] = sums[:, 1:, :, ::-1] + 0
    unit = float(1 << 30)
    found = best_splits((sums * unit).astype(np.int64), np.array([1, 2]), 1.0, 1.0)
    for node, (feature, at, left) in enumerate(found):
        worth = lambda part: part[0] ** 2 / (part[1] + 1)
        gain = {}
        for f in (1, 2):
            for k in range(5):
                a, b = sums[:, f, node, : k + 1].sum(1), sums[:, f, node, k + 1 :].sum(1)
                gain[f, k] = worth(a) + worth(b) - worth(a + b)
        assert gain[feature, at] == pytest.approx(max(gain.values()))
        assert list(left / unit) == list(sums[:, feature, node, : at + 1].sum(1))


def test_a_tree_without_a_gain_is_one_leaf(spark):
    rows = spark.createDataFrame([(f"o{k}", [1.0] * 7, 1) for k in range(30)], "order_id string, features array<double>, label int")
    (tree,) = fit_boosted(rows, BoostedParams(trees=1)).trees
    assert isinstance(tree, BoostedTree) and list(np.flatnonzero(tree.rows)) == [1] and tree.value[1] > 0


def test_only_the_smaller_of_two_siblings_is_summed(monkeypatch):
    """Below the root, a level asks for one child of each split, and for no more than half of the rows."""
    asked = []
    summed = boosting.Drawn.sums
    monkeypatch.setattr(boosting.Drawn, "sums", lambda self, tree, nodes, *rest: asked.append((nodes, summed(self, tree, nodes, *rest))) or asked[-1][1])

    class Rows(list):
        map = lambda self, work: Rows(work(rows) for rows in self)
        reduce = lambda self, add: functools.reduce(add, self)
        getNumPartitions = lambda self: len(self)

    draw = np.random.default_rng(1)
    bins = draw.integers(0, 16, (7, 5000)).astype(np.uint8)
    gradient = np.rint(((bins[2] > 11) - 0.25 + 0.1 * (bins[0] > 3)) * boosting.UNIT / 2).astype(np.int32)
    part = boosting.Drawn(bins, gradient, np.full(5000, boosting.UNIT / 4, np.int32))
    tree = BoostedTree.empty(4)
    boosting._grow(Rows([part, part]), tree, np.arange(7), 16, BoostedParams())
    assert asked[0][0] == [1] and len(asked) > 1
    for nodes, sums in asked[1:]:
        assert len({node >> 1 for node in nodes}) == len(nodes)
        assert sums[2, 0].sum() <= 5000
    ends = np.bincount(tree.nodes_of(bins), minlength=32) * 2
    leaves = np.flatnonzero((tree.rows > 0) & (tree.feature < 0))
    assert (tree.rows[leaves] == ends[leaves]).all()


def test_deep_trees_are_explained_by_few_tables():
    """A tree of depth 4 takes two look-ups a row, not one per leaf; deeper ones stay exact."""
    rng = random.Random(5)
    full = {k: Node(cover=16.0 / (1 << ((k + 1).bit_length() - 1)), value=rng.uniform(-1, 1)) for k in range(31)}
    for k in range(15):
        full[k] = Node(full[k].cover, feature=rng.randrange(7), threshold=rng.random(), left=2 * k + 1, right=2 * k + 2)
    assert [len(table) for table in explain.build_leaf_tables([full]).tables] == [256, 256]
    trees = [full, _random_tree(rng, 7), _random_tree(rng, 6)]
    x = np.array([[rng.uniform(0, 1) for _ in range(7)] for _ in range(5)])
    phi = explain.contributions(x, explain.as_arrays(explain.build_leaf_tables(trees)))
    for r in range(len(x)):
        assert np.allclose(phi[r], _brute_force(x[r], trees), atol=1e-9)
