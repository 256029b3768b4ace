"""Exact path-dependent tree Shapley values for a tree ensemble, distributed over Arrow batches.

The worth of a coalition S for one tree is its output with the features outside S averaged
over both branches by training cover. For one leaf of value v whose path constrains the
features D (|D| = d), let ``o_j`` say whether the row meets every condition on feature j and
``z_j`` be the product of the cover ratios of those conditions. The leaf adds to feature j

    v · (o_j − z_j) · Σ_{S ⊆ D∖{j}} |S|!(d−|S|−1)!/d! · Π_{i∈S} o_i · Π_{i∉S} z_i

and ``Σ v·Π z`` to the base value (Lundberg, Erion & Lee, arXiv:1802.03888). The contribution
depends on the row only through the d-bit pattern of ``o``, which follows from the outcomes of the
splits on the way to the leaf. Neighbouring leaves share most of these splits, so each group of leaves
under at most 8 splits gets one table with the summed contributions for every pattern of outcomes. The
tables are made once, on the driver; their size is bounded by the model (two for a tree of depth 4, with
256 × 7 numbers each). They are broadcast once, and each executor looks rows up with numpy, a whole Arrow
batch at a time. Nothing about the data is collected.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.functions.codes import value_codes
from lateflow.operators.boosting import BoostedModel
from lateflow.schemas import FEATURES


@dataclass
class Node:
    """One tree node. Internal nodes route ``x[feature] <= threshold`` to ``left``."""

    cover: float
    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    left: int = -1
    right: int = -1

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


# A tree is a dict of node id -> Node, rooted at id 0; leaf values are in log-odds.
Tree = dict


#: Splits by whose outcomes one table is looked up.
GROUP_SPLITS = 8

#: Rows explained together, so that they stay in a core's cache.
ROW_BLOCK = 4096


@dataclass(frozen=True)
class LeafTables:
    """Lookup tables of an ensemble, one per group of leaves."""

    bounds: list[np.ndarray]  # per feature, all thresholds in ascending order
    splits: list[list[tuple[int, int]]]  # per group, feature and threshold (by its place in ``bounds``) of each split
    tables: list[np.ndarray]  # per group, (2**splits, n_features): contributions by outcomes, bit k set if split k goes right
    base_value: float


def _groups(tree: Tree):
    """Yield (split ids, leaf ids) for groups of leaves that together depend on few splits."""
    stack = [(0, [])]
    while stack:
        top, above = stack.pop()
        inner, leaves, below = [], [], [top]
        while below:
            nid = below.pop()
            node = tree[nid]
            (leaves if node.is_leaf else inner).append(nid)
            below += [] if node.is_leaf else [node.right, node.left]
        if len(above) + len(inner) <= GROUP_SPLITS or not inner:
            yield above + inner, leaves
        else:
            stack += [(tree[top].right, [*above, top]), (tree[top].left, [*above, top])]


def _paths(tree: Tree):
    """Yield (leaf id, {feature: (conditions, z)}) for every leaf; a condition is a split id and whether it goes right."""
    stack = [(0, {})]
    while stack:
        nid, cons = stack.pop()
        node = tree[nid]
        if node.is_leaf:
            yield nid, cons
            continue
        for child, goes_right in ((node.left, False), (node.right, True)):
            met, z = cons.get(node.feature, ((), 1.0))
            ratio = tree[child].cover / node.cover if node.cover > 0 else 0.5
            stack.append((child, cons | {node.feature: ((*met, (nid, goes_right)), z * ratio)}))


def _leaf_contributions(values: np.ndarray, z: np.ndarray) -> np.ndarray:
    """(leaves, 2**slots, slots): what each leaf adds to the features of its path, by pattern of ``o``."""
    n, slots = z.shape
    weights = [math.factorial(s) * math.factorial(slots - s - 1) / math.factorial(slots) for s in range(slots)]
    out = np.zeros((n, 1 << slots, slots))
    for pattern in range(1 << slots):
        o = np.array([(pattern >> k) & 1 for k in range(slots)], dtype=float)
        for k in range(slots):
            others = [i for i in range(slots) if i != k]
            total = np.zeros(n)
            for mask in range(1 << len(others)):
                members = [others[b] for b in range(len(others)) if (mask >> b) & 1]
                term = np.full(n, weights[len(members)])
                for i in others:
                    term = term * (o[i] if i in members else z[:, i])
                total += term
            out[:, pattern, k] = values * (o[k] - z[:, k]) * total
    return out


def build_leaf_tables(trees: list[Tree], n_features: int = len(FEATURES)) -> LeafTables:
    paths = {(t, nid): cons for t, tree in enumerate(trees) for nid, cons in _paths(tree)}
    slots = max([len(cons) for cons in paths.values()] + [1])
    z = np.ones((len(paths), slots))  # a slot without a feature always fits and adds nothing
    for i, cons in enumerate(paths.values()):
        z[i, : len(cons)] = [ratio for _, ratio in cons.values()]
    values = np.array([trees[t][nid].value for t, nid in paths])
    by_leaf = dict(zip(paths, _leaf_contributions(values, z)))
    inner = [node for tree in trees for node in tree.values() if not node.is_leaf]
    bounds = [np.unique([node.threshold for node in inner if node.feature == f]) for f in range(n_features)]
    splits, tables = [], []
    for t, tree in enumerate(trees):
        for asked, leaves in _groups(tree):
            outcomes = np.arange(1 << len(asked))
            goes_right = {nid: (outcomes >> k & 1).astype(bool) for k, nid in enumerate(asked)}
            table = np.zeros((len(outcomes), n_features))
            for nid in leaves:
                cons = paths[t, nid]
                pattern = np.full(len(outcomes), (1 << slots) - (1 << len(cons)))
                for k, (conditions, _) in enumerate(cons.values()):
                    pattern += np.logical_and.reduce([goes_right[at] == right for at, right in conditions]).astype(int) << k
                table[:, list(cons)] += by_leaf[t, nid][pattern, : len(cons)]
            splits.append([(tree[nid].feature, int(np.searchsorted(bounds[tree[nid].feature], tree[nid].threshold))) for nid in asked])
            tables.append(table)
    return LeafTables(bounds, splits, tables, float(np.sum(values * np.prod(z, axis=1))))


def contributions(x: np.ndarray, t: dict) -> np.ndarray:
    """Shapley contributions (rows × features) of a dense feature matrix.

    ``t`` holds the fields of ``LeafTables`` by name.
    """
    out = np.zeros((len(x), len(t["bounds"])))
    for at in range(0, len(x), ROW_BLOCK):
        codes, own = value_codes(x[at : at + ROW_BLOCK], t["bounds"]), out[at : at + ROW_BLOCK]
        for splits, table in zip(t["splits"], t["tables"]):
            outcomes = np.zeros(len(own), np.min_scalar_type(len(table) - 1))
            for k, (feature, bound) in enumerate(splits):
                outcomes |= (codes[feature] > bound).astype(outcomes.dtype) << k
            own += table.take(outcomes, 0)
    return out


def as_arrays(t: LeafTables) -> dict:
    """The tables as plain lists and numpy arrays, the form shipped to executors."""
    return dict(vars(t))


def margin(x: np.ndarray, trees: list[Tree]) -> np.ndarray:
    """Ensemble output (sum of leaf values) per row, by walking each tree."""
    total = np.zeros(x.shape[0])
    for tree in trees:
        for r in range(x.shape[0]):
            nid = 0
            while not tree[nid].is_leaf:
                node = tree[nid]
                nid = node.left if x[r, node.feature] <= node.threshold else node.right
            total[r] += tree[nid].value
    return total


def tree_shap(prepared: DataFrame, trees: list[Tree], features: str = "features") -> DataFrame:
    """Per row: the zero-filled feature values, their contributions and the base value."""
    tables = build_leaf_tables(trees)
    shared = prepared.sparkSession.sparkContext.broadcast(as_arrays(tables))

    @F.arrow_udf("array<double>")
    def explained(rows: pa.Array) -> pa.Array:
        t = shared.value
        x = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), len(t["bounds"]))
        ends = np.arange(len(rows) + 1, dtype=np.int32) * x.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(contributions(x, t).ravel()))

    once = explained.asNondeterministic()  # worked out once a row, however often a report refers to it
    values = F.col(features).cast("array<double>")
    return prepared.select(
        "order_id", values.alias("values"), once(values).alias("contributions"), F.lit(tables.base_value).alias("base_value")
    )


for _name in (__name__, value_codes.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_name])


# Pinned and trained ensembles ----------------------------------------------------------------


def pinned_trees() -> list[Tree]:
    """A fixed two-tree model in log-odds, used to check explanations without training.

    Tree 0: distance_km <= 2.5 → -1.0 [cover 60]; else total_items <= 100 → 0.0 [20], else 2.0 [20].
    Tree 1: store_daily_late_rate <= 0.5 → -0.25 [75], else 0.75 [25].
    """
    distance, items, store_rate = FEATURES.index("distance_km"), FEATURES.index("total_items"), FEATURES.index(
        "store_daily_late_rate"
    )
    tree0 = {
        0: Node(100, feature=distance, threshold=2.5, left=1, right=2),
        1: Node(60, value=-1.0),
        2: Node(40, feature=items, threshold=100, left=3, right=4),
        3: Node(20, value=0.0),
        4: Node(20, value=2.0),
    }
    tree1 = {
        0: Node(100, feature=store_rate, threshold=0.5, left=1, right=2),
        1: Node(75, value=-0.25),
        2: Node(25, value=0.75),
    }
    return [tree0, tree1]


def trees_of(model: BoostedModel) -> list[Tree]:
    """The trees of a fitted model; a node's cover is the number of training rows that reached it."""
    trees = []
    for fitted in model.trees:
        tree = {}
        for k in np.flatnonzero(fitted.rows):
            inner = bool(fitted.feature[k] >= 0)
            tree[int(k) - 1] = Node(
                cover=float(fitted.rows[k]),
                value=0.0 if inner else float(fitted.value[k]),
                feature=int(fitted.feature[k]),
                threshold=float(fitted.threshold[k]),
                left=2 * int(k) - 1 if inner else -1,
                right=2 * int(k) if inner else -1,
            )
        trees.append(tree)
    return trees


# Explanation tables ----------------------------------------------------------------------


def top_drivers(shap_rows: DataFrame, k: int = 5) -> DataFrame:
    """Per order, the k features of largest |contribution|; ties go to the higher position.

    Done with array expressions on each row, so no shuffle and no window. A contribution of
    exactly 0 is 'decreases_risk'.
    """
    names = F.array(*[F.lit(n) for n in FEATURES])
    entries = F.transform(
        F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)),
        lambda i: F.struct(
            F.abs(F.col("contributions")[i]).alias("a"),
            i.alias("pos"),
            F.col("values")[i].alias("v"),
            F.col("contributions")[i].alias("c"),
        ),
    )
    top = F.slice(F.sort_array(entries, asc=False), 1, k)
    return shap_rows.select("order_id", F.posexplode(top).alias("r", "e")).select(
        "order_id",
        (F.col("r") + 1).cast("int").alias("rank"),
        F.element_at(names, F.col("e.pos") + 1).alias("feature"),
        F.col("e.v").alias("feature_value"),
        F.col("e.c").alias("shap_value"),
        F.when(F.col("e.c") > 0, F.lit("increases_risk")).otherwise(F.lit("decreases_risk")).alias("direction"),
    )


def global_importance(explanations: DataFrame) -> DataFrame:
    """Mean |shap_value| per feature over the stored top-k rows only (overstates weak features)."""
    return (
        explanations.groupBy("feature")
        .agg(F.avg(F.abs("shap_value")).alias("abs_shap"))
        .orderBy(F.desc("abs_shap"), F.asc("feature"))
    )


def global_importance_full(shap_rows: DataFrame) -> DataFrame:
    """Mean |contribution| of every feature over all orders, zeros included: one pass, 7 rows."""
    means = shap_rows.agg(*[F.avg(F.abs(F.col("contributions")[i])).alias(f"f{i}") for i in range(len(FEATURES))])
    table = F.array(
        *[F.struct(F.lit(n).alias("feature"), F.col(f"f{i}").alias("abs_shap")) for i, n in enumerate(FEATURES)]
    )
    return means.select(F.explode(table).alias("r")).select("r.*").orderBy(F.desc("abs_shap"), F.asc("feature"))


def driver_impact(explanations: DataFrame) -> DataFrame:
    """Drivers with ``abs_impact = |shap_value|``, smallest impact first (the bar-chart order);
    ties by order then rank."""
    return explanations.withColumn("abs_impact", F.abs("shap_value")).orderBy("abs_impact", "order_id", "rank")


def order_explanations(explanations: DataFrame, order_ids: DataFrame) -> DataFrame:
    """The ranked drivers of the given orders, with ``abs_impact``, by order then rank."""
    ids = order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (
        explanations.join(ids, "order_id", "left_semi")
        .withColumn("abs_impact", F.abs("shap_value"))
        .orderBy("order_id", "rank")
    )
