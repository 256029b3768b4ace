"""Second-order boosted trees on log loss, grown from histograms that the executors sum up.

Feature values are put into at most 256 bins once. For every level of a tree each partition adds up the
gradients, second derivatives and rows of its own rows by node, feature and bin; only these sums, whose size
does not depend on the data, travel, and the driver picks the splits from them. A split's gain and a leaf's
value carry the L2 penalty. Sums are whole numbers (fixed-point), so that neither the layout of the rows nor
the order of addition can change a tree.

Each row's running total is kept beside its bins and brought up to date every few trees; what a tree needs of
its rows is worked out once and kept until it is grown. These steps form a chain from the input, so what a lost executor held is worked out again.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.functions.codes import value_codes
from lateflow.functions.digests import md5_leads, text_words
from lateflow.schemas import FEATURES

#: Units of one in the fixed-point sums.
UNIT = float(1 << 30)

#: Trees after which the rows' totals are brought up to date.
REFRESH = 4

#: Rows are kept as they are, since every tree reads them several times; packing them costs more than the sums.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER

#: Rows kept and worked on together: they stay in a core's cache, and while one such block is summed the next one is read.
BLOCK_ROWS = 1 << 15

#: Rows from which bin bounds are read.
BOUND_ROWS = 100_000

#: Rows from which another core is worth its task, and rows of one partition at most on average.
CORE_ROWS, PARTITION_ROWS = 5_000, 1_000_000

TREE_NODES = "tree int, node int, feature string, threshold double, rows long, value double"


@dataclass(frozen=True)
class BoostedParams:
    """``subsample`` and ``colsample`` are the shares of rows and features that each tree sees."""

    trees: int = 300
    depth: int = 4
    rate: float = 0.05
    subsample: float = 0.9
    colsample: float = 0.9
    penalty: float = 1.0
    least_weight: float = 1.0
    seed: int = 42
    max_bins: int = 256


@dataclass
class BoostedTree:
    """A tree as arrays over its nodes: 1 is the root, 2k and 2k + 1 are the children of k; a leaf has feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    rows: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> "BoostedTree":
        size = 2 << depth
        return cls(np.full(size, -1), np.zeros(size), np.zeros(size, np.int64), np.zeros(size))

    def nodes_of(self, x: np.ndarray) -> np.ndarray:
        """The node where each row ends; ``x`` has a line per feature."""
        kind = np.min_scalar_type(len(self.feature) - 1)

        def below(node: int) -> np.ndarray | int:
            if self.feature[node] < 0:
                return node
            left, right = below(2 * node), below(2 * node + 1)
            goes_right = np.negative((x[self.feature[node]] > self.threshold[node]).astype(kind))  # all bits or none
            return left ^ (goes_right & (left ^ right))

        return np.broadcast_to(np.asarray(below(1), kind), x.shape[1])

    def add_to(self, total: np.ndarray, x: np.ndarray) -> None:
        total += self.value[self.nodes_of(x)]


@dataclass
class Block:
    """Some rows of one partition: ids, bins, labels, running totals, and which of the next trees each row takes part in.

    Ids stand in groups of one length, as ``text_words`` has them; bins have a line per feature; bit k of
    ``takes_part`` is for the k-th of the next trees.
    """

    ids: list[tuple[int, np.ndarray]]
    bins: np.ndarray
    label: np.ndarray
    total: np.ndarray
    takes_part: np.ndarray

    def totals(self, trees: list[BoostedTree]) -> np.ndarray:
        """The totals with ``trees`` added."""
        total = self.total.copy()
        for tree in trees:
            tree.add_to(total, self.bins)
        return total

    def advanced(self, trees: list[BoostedTree], first: int, subsample: float) -> "Block":
        """The block with ``trees`` added to the totals, ready for the trees from number ``first`` on."""
        return Block(self.ids, self.bins, self.label, self.totals(trees), sampled(self.ids, first, subsample))

    def drawn(self, trees: list[BoostedTree]) -> "Drawn":
        """The rows of the tree that follows ``trees``."""
        settle()
        rows = np.flatnonzero(self.takes_part >> len(trees) & 1)
        p = 1 / (1 + np.exp(-self.totals(trees)[rows]))
        gradient, curvature = self.label[rows] - p, p * (1 - p)
        return Drawn(self.bins.take(rows, 1), *(np.rint(part * UNIT).astype(np.int32) for part in (gradient, curvature)))


@dataclass
class Drawn:
    """The rows that one tree is grown from: bins, and gradient and second derivative in fixed-point units."""

    bins: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray

    def sums(self, growing: BoostedTree, nodes: list[int], offered: np.ndarray, bins: int) -> np.ndarray:
        """Gradient, second derivative and rows of each (offered feature, node of ``nodes``, bin)."""
        settle()
        out = np.zeros((3, len(offered), len(nodes) * bins), np.int64)
        place_of = np.full(len(growing.feature), -1)
        place_of[nodes] = np.arange(len(nodes)) * bins
        x, weights = self.bins, (self.gradient, self.curvature)
        first: np.ndarray | int = 0
        if nodes != [1]:
            first = place_of[growing.nodes_of(x)]
            rows = np.flatnonzero(first >= 0)
            first, x, weights = first[rows], x.take(rows, 1), tuple(w[rows] for w in weights)
        gradient, curvature = (w.astype(float) for w in weights)
        for k, f in enumerate(offered):
            place = x[f].astype(np.int64) + first
            out[0, k] = np.bincount(place, gradient, out.shape[2])
            out[1, k] = np.bincount(place, curvature, out.shape[2])
            out[2, k] = np.bincount(place, minlength=out.shape[2])
        return out.reshape(3, len(offered), len(nodes), bins)


@cache
def settle() -> None:
    """Spare what this process has imported from garbage collection, which Python workers run after every task."""
    gc.freeze()


def sampled(ids: list[tuple[int, np.ndarray]], first: int, subsample: float) -> np.ndarray:
    """Whether each row takes part in the trees from number ``first`` on, by digest of its id and the tree's number."""
    ten = round(10 * (1 - subsample))
    found = []
    for length, words in ids:
        takes_part = np.zeros(words.shape[1], np.uint16)
        for k in range(REFRESH):
            takes_part |= (md5_leads(words, length, b":%d" % (first + k)) % 10 >= ten).astype(np.uint16) << k
        found.append(takes_part)
    return np.concatenate(found)


def best_splits(sums: np.ndarray, offered: np.ndarray, penalty: float, least_weight: float) -> list[tuple[int, int, np.ndarray] | None]:
    """For each node the feature and bin with the largest gain, and the sums left of it; None if nothing gains.

    A side needs ``least_weight`` second derivative. Equal gains go to the first feature and bin.
    """
    left = np.cumsum(sums, 3)[:, :, :, :-1]
    whole = sums[:, 0].sum(2)  # every feature's bins add up to the node
    right = whole[:, None, :, None] - left
    worth = lambda part: (part[0] / UNIT) ** 2 / (part[1] / UNIT + penalty)
    gain = worth(left) + worth(right) - worth(whole)[None, :, None]
    allowed = (np.minimum(left[1], right[1]) >= least_weight * UNIT) & (np.minimum(left[2], right[2]) > 0)
    gain = np.where(allowed & np.isin(np.arange(len(gain)), offered)[:, None, None], gain, 0.0)
    out = []
    for node in range(gain.shape[1]):
        feature, at = np.unravel_index(np.argmax(gain[:, node]), gain[:, node].shape)
        out.append((int(feature), int(at), left[:, feature, node, at]) if gain[feature, node, at] > 1e-9 else None)
    return out


@dataclass
class BoostedModel:
    """Fitted trees with thresholds in feature values; a row's score is the sigmoid of its leaves' sum."""

    trees: list[BoostedTree]

    def probability(self, features: str | Column = "features") -> Column:
        inner = [(f, t) for tree in self.trees for f, t in zip(tree.feature, tree.threshold) if f >= 0]
        bounds = [np.unique([t for own, t in inner if own == f]) for f in range(len(FEATURES))]
        coded = lambda tree: [int(np.searchsorted(bounds[f], t)) if f >= 0 else 0 for f, t in zip(tree.feature, tree.threshold)]
        trees = [replace(tree, threshold=np.array(coded(tree))) for tree in self.trees]

        @F.arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            x = value_codes(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(bounds)), bounds)
            total = np.zeros(len(rows))
            for tree in trees:
                tree.add_to(total, x)
            return pa.array(1 / (1 + np.exp(-total)))

        return score(features)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """One row per node; inner nodes have feature and threshold, leaves have value."""
        rows = []
        for number, tree in enumerate(self.trees, 1):
            for node in np.flatnonzero(tree.rows):
                inner = tree.feature[node] >= 0
                name, bound = (FEATURES[tree.feature[node]], float(tree.threshold[node])) if inner else (None, None)
                rows.append((number, int(node), name, bound, int(tree.rows[node]), None if inner else float(tree.value[node])))
        return spark.createDataFrame(rows, TREE_NODES)

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "BoostedModel":
        found = nodes.toPandas()  # as many rows as the model has nodes
        trees = []
        for _, own in found.groupby("tree"):
            tree = BoostedTree.empty(max(0, int(own["node"].max()).bit_length() - 1))
            at = own["node"].to_numpy()
            tree.feature[at] = [-1 if name is None or name != name else FEATURES.index(name) for name in own["feature"]]
            tree.threshold[at], tree.value[at] = own["threshold"].fillna(0.0), own["value"].fillna(0.0)
            tree.rows[at] = own["rows"]
            trees.append(tree)
        return cls(trees)


def _bounds(rows: DataFrame, params: BoostedParams) -> list[np.ndarray]:
    """Per feature the values that may become thresholds: quantiles of rows taken by hash of their id."""
    share = min(1.0, BOUND_ROWS / max(1, rows.count()))
    mark = F.pmod(F.xxhash64(F.lit(params.seed), "order_id"), F.lit(1 << 20))
    taken = rows.where(mark <= share * (1 << 20)).select("features").toArrow()["features"].combine_chunks()
    x = taken.flatten().to_numpy(zero_copy_only=False).reshape(len(taken), -1)
    steps = np.linspace(0, 1, params.max_bins + 1)[1:-1]
    return [np.unique(np.quantile(column, steps, method="inverted_cdf")) if len(column) else np.zeros(0) for column in x.T]


def fit_boosted(train: DataFrame, params: BoostedParams = BoostedParams()) -> BoostedModel:
    """Fit on (order_id, features, label); rows without a label take no part.

    A row sits out a tree by digest of its order_id and the tree's number, and each tree is offered a random
    choice of features. The same rows and parameters give the same trees, however the rows are laid out.
    """
    rows = train.where(F.col("label").isNotNull()).select("order_id", "features", F.col("label").cast("double").alias("label"))
    context = rows.sparkSession.sparkContext
    total = rows.count()
    tasks = max(1, min(context.defaultParallelism, total // CORE_ROWS), -(-total // PARTITION_ROWS))
    rows = rows.repartition(tasks, "order_id").persist(KEPT)
    bounds = _bounds(rows, params)
    if not bounds:
        raise ValueError("no labelled training rows")
    width, bins = len(bounds), max(len(b) for b in bounds) + 1
    kind = np.min_scalar_type(bins - 1)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            binned = np.stack([np.searchsorted(b, x[:, f]) for f, b in enumerate(bounds)]).astype(kind)
            ids, label = [i.encode() for i in batch.column(0).to_pylist()], batch.column(2).to_numpy().astype(np.uint8)
            lengths = np.array([len(i) for i in ids])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                parts = text_words([ids[k] for k in own]), binned[:, own], label[own]
                values = [pa.array([length], pa.int32()), *(pa.array([part.tobytes()], pa.binary()) for part in parts)]
                yield pa.RecordBatch.from_arrays(values, ["length", "ids", "bins", "label"])

    def opened(parts: Iterator) -> Iterator[Block]:
        found: dict[int, list[tuple]] = {}
        held = 0

        def whole() -> Block:
            ids = [(length, np.concatenate([own[0] for own in group], 1)) for length, group in found.items()]
            x, label = (np.concatenate([own[k] for group in found.values() for own in group], -1) for k in (1, 2))
            return Block(ids, x, label, np.zeros(len(label)), sampled(ids, 1, params.subsample))

        for r in parts:
            label = np.frombuffer(r["label"], np.uint8)
            if found and held + len(label) > BLOCK_ROWS:
                yield whole()
                found, held = {}, 0
            lines = [np.frombuffer(r[name], own).reshape(-1, len(label)) for name, own in (("ids", "<u4"), ("bins", kind))]
            found.setdefault(r["length"], []).append((*lines, label))
            held += len(label)
        if found:
            yield whole()

    blocks = rows.mapInArrow(block, "length int, ids binary, bins binary, label binary").rdd.mapPartitions(opened).persist(KEPT)
    draw = np.random.default_rng(params.seed)
    fitted: list[BoostedTree] = []  # thresholds are bins until the end
    recent: list[BoostedTree] = []
    held = [blocks]
    for number in range(1, params.trees + 1):
        if len(recent) == REFRESH:
            advance = lambda b, trees=recent, first=number: b.advanced(trees, first, params.subsample)
            held.append(held[-1].map(advance).persist(KEPT))
            recent = []
        offered = np.sort(draw.permutation(width)[: max(1, int(params.colsample * width))])
        tree = BoostedTree.empty(params.depth)
        drawn = held[-1].map(lambda b, trees=recent: b.drawn(trees)).persist(KEPT)
        _grow(drawn, tree, offered, bins, params)
        drawn.unpersist()
        fitted.append(tree)
        recent = [*recent, tree]
        if len(held) > 1:
            held.pop(0).unpersist()
    held[-1].unpersist()
    rows.unpersist()
    for tree in fitted:
        tree.threshold = np.array([bounds[f][int(t)] if f >= 0 else 0.0 for f, t in zip(tree.feature, tree.threshold)])
    return BoostedModel(fitted)


def _grow(drawn, tree: BoostedTree, offered: np.ndarray, bins: int, params: BoostedParams) -> None:
    """Split level by level.

    Of two siblings only the smaller one is summed up; the other is what it leaves of their parent. Leaves
    take their sums from the split above them, so they cost no further pass.
    """
    value = lambda part: params.rate * float(part[0] / UNIT) / (params.penalty + float(part[1] / UNIT))

    def sums_of(nodes: list[int]) -> dict[int, np.ndarray]:
        partial = drawn.map(lambda rows: rows.sums(tree, nodes, offered, bins))
        sums = partial.treeReduce(np.add) if drawn.getNumPartitions() > 64 else partial.reduce(np.add)
        return {node: sums[:, :, k] for k, node in enumerate(nodes)}

    level = sums_of([1])
    whole = level[1][:, 0].sum(1)
    tree.rows[1], tree.value[1] = whole[2], value(whole)
    for depth in range(1, params.depth + 1):
        smaller = []
        splits = best_splits(np.stack([*level.values()], 2), np.arange(len(offered)), params.penalty, params.least_weight)
        for (node, sums), split in zip(level.items(), splits):
            if split is None:
                continue
            feature, at, left = split
            right = sums[:, 0].sum(1) - left
            tree.feature[node], tree.threshold[node], tree.value[node] = offered[feature], at, 0.0
            for child, part in ((2 * node, left), (2 * node + 1, right)):
                tree.rows[child], tree.value[child] = part[2], value(part)
            smaller.append(2 * node + int(right[2] < left[2]))
        if not smaller or depth == params.depth:
            return
        summed = sums_of(smaller)
        level = summed | {node ^ 1: level[node >> 1] - own for node, own in summed.items()}


def save_boosted(model: BoostedModel, spark: SparkSession, path: str) -> str:
    """Write the model folder, replacing any earlier one."""
    model.nodes(spark).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_boosted(spark: SparkSession, path: str) -> BoostedModel:
    return BoostedModel.from_nodes(spark.read.schema(TREE_NODES).parquet(path))
