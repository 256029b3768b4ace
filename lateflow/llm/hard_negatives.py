"""Hard negatives for embedding training, found exactly with R-trees.

For every anchor the nearest rows of its own label are its positives; its hard negatives are the best
rows of other labels whose score lies in a window below a positive's. Vectors lie in R-trees packed by
sort-tile-recursive order. A node's bounding box gives an interval of inner products for each query, and
a queue takes the node with the highest bound first: a node is left out once its interval misses the
window or stays strictly below the k-th best found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.llm.storage import saved

#: Vectors in a leaf, in one tree at most on average, and queries that walk a tree together.
LEAF, TREE_ROWS, TOGETHER = 256, 100_000, 1024

NONE = np.iinfo(np.int64).min


@dataclass
class Tree:
    """An R-tree over the rows of ``vectors``: boxes of all nodes, and their children or rows."""

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[list[int]]
    rows: list[np.ndarray]


def packed_tree(vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """Sort by one coordinate, cut into equal tiles, and go on with the next coordinate inside each."""
    low, high, children, rows = [], [], [], []

    def add(own: np.ndarray, coordinate: int) -> int:
        node = len(low)
        low.append(vectors[own].min(0))
        high.append(vectors[own].max(0))
        children.append([])
        rows.append(own)
        if len(own) > leaf and coordinate < vectors.shape[1]:
            leaves = -(-len(own) // leaf)
            tiles = max(2, int(np.ceil(round(leaves ** (1 / (vectors.shape[1] - coordinate)), 9))))
            own = own[np.argsort(vectors[own, coordinate], kind="stable")]
            children[node] = [add(part, coordinate + 1) for part in np.array_split(own, tiles)]
        return node

    add(np.arange(len(vectors)), 0)
    return Tree(vectors, np.array(low), np.array(high), children, rows)


def best_rows(
    tree: Tree, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, own: np.ndarray, label: np.ndarray, least: np.ndarray, most: np.ndarray, same: bool, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's ``k`` highest scores from ``least`` to ``most``; the smaller id first among equal ones.

    ``same`` asks for rows of the query's own label without the query itself, else for rows of other labels.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    upper = up @ tree.high.T + down @ tree.low.T
    lower = up @ tree.low.T + down @ tree.high.T
    held = [np.zeros(0, np.int64)] * 3
    worst = np.full(len(queries), NONE)  # the k-th best score so far
    queue = [(-float(upper[:, 0].max()), 0)]
    while queue:
        _, node = heapq.heappop(queue)
        open_for = np.flatnonzero((upper[:, node] >= np.maximum(worst, least)) & (lower[:, node] <= most))
        if not len(open_for):
            continue
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-float(upper[open_for, child].max()), child))
            continue
        rows = tree.rows[node]
        scores = (queries[open_for] @ tree.vectors[rows].T).astype(np.int64)
        fits = (scores >= np.maximum(worst, least)[open_for, None]) & (scores <= most[open_for, None])
        fits &= (labels[rows] == label[open_for, None]) == same
        if same:
            fits &= ids[rows] != own[open_for, None]
        q, r = np.nonzero(fits)
        if not len(q):
            continue
        query, row, score = (np.concatenate(x) for x in zip(held, (open_for[q], ids[rows[r]], scores[q, r])))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        held = [x[place < k] for x in (query, row, score)]
        full = place == k - 1
        worst[query[full]] = score[full]
    return held[0], held[1], held[2]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing components at the end of a shorter one are 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(rows: DataFrame, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every query in every block: anchor, positive, found, score."""
    sizes = rows.agg(F.max("block").alias("last"), F.max(F.size("vector")).alias("width"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).first()
    last, width, largest = sizes["last"] or 0, sizes["width"] or 0, sizes["largest"] or 0
    kind = np.float64 if width * largest**2 < 1 << 53 else np.int64  # doubles hold these products exactly and multiply faster
    columns = ["block", "query", "id", "label", "vector", "positive", "least", "most"]
    everywhere = queries.withColumns({"query": F.lit(1), "block": F.explode(F.sequence(F.lit(0), F.lit(last)))})
    blanks = {c: F.lit(None).cast("long") for c in ("positive", "least", "most")}
    both = rows.withColumns({"query": F.lit(0), **blanks}).select(*columns).unionByName(everywhere.select(*columns))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a block come before its queries: they are gathered into a tree, which the queries then walk."""
        block, gathered, tree = None, [], None
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "query")], 1)
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1), len(marks)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if marks[a, 0] != block:
                    block, gathered, tree = marks[a, 0], [], None
                part = batch.slice(a, b - a)
                number = lambda c, missing: part.column(c).fill_null(missing).to_numpy(zero_copy_only=False)
                if not marks[a, 1]:
                    gathered.append((number("id", 0), number("label", 0), _matrix(part.column("vector"), width).astype(kind)))
                    continue
                if tree is None:
                    if not gathered:
                        continue
                    ids, labels, vectors = (np.concatenate(x) for x in zip(*gathered))
                    tree, gathered = packed_tree(vectors), [(ids, labels, vectors)]
                own, label, vectors = number("id", 0), number("label", 0), _matrix(part.column("vector"), width).astype(kind)
                least, most = number("least", NONE), number("most", np.iinfo(np.int64).max)
                for c in range(0, len(own), TOGETHER):
                    s = slice(c, c + TOGETHER)
                    query, found, score = best_rows(tree, ids, labels, vectors[s], own[s], label[s], least[s], most[s], same, k)
                    at = pa.array(query + c)
                    yield pa.RecordBatch.from_arrays([part.column("id").take(at), part.column("positive").take(at), pa.array(found), pa.array(score)], ["anchor", "positive", "found", "score"])

    tasks = both.repartitionByRange(last + 1, "block").sortWithinPartitions("block", "query")
    return tasks.mapInArrow(walk, "anchor long, positive long, found long, score long")


def _first(found: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` best of each group over all blocks, with their rank from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scaled(embedding: Column, scale: int = 256) -> Column:
    """Whole-number components ``floor(scale * x)``; null if the vector or any component is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of all rows that ``anchors`` marks, over rows (id, label, vector of whole numbers).

    A row's score is its inner product with the anchor. An anchor's positives are its ``positives`` best
    other rows of the same label; for each, the ``negatives`` best rows of other labels follow whose score is
    within ``window`` per cent of the positive's. Fewer are returned where there are fewer. Rows with a null
    id, label or vector take no part; of rows with one id, the smallest counts. Equal vectors are rows of
    their own, and shorter vectors count as 0 where others go on. Inner products must fit 64 bits.
    """
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").where("id is not null and label is not null and vector is not null")
    usable = saved(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*"))
    trees = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-usable.count() // TREE_ROWS))
    slabs = saved(usable.repartitionByRange(trees, F.get("vector", F.lit(0)), "id").withColumn("block", F.spark_partition_id()))

    asked = slabs.where(anchors).drop("block").withColumns({c: F.lit(None).cast("long") for c in ("positive", "least", "most")})
    near = saved(_first(_search(slabs, asked, True, positives), positives, "anchor").select(F.col("anchor").alias("id"), F.col("found").alias("positive"), F.col("score").alias("positive_score")))

    exact = "cast(positive_score as decimal(19, 0))"  # a percentage of a score may pass 64 bits
    bounds = {"least": F.expr(f"({window[0]} * {exact} + 99) div 100"), "most": F.expr(f"{window[1]} * {exact} div 100")}
    below = asked.select("id", "label", "vector").join(near.where("positive_score >= 0").withColumns(bounds), "id")
    found = _first(_search(slabs, below, False, negatives), negatives, "anchor", "positive")
    scores = near.select(F.col("id").alias("anchor"), "positive", "positive_score")
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
