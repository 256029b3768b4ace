"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Documents with equal shingle sets are first merged. Signatures of the rest are banded; within each
bucket every member is compared with the bucket's smallest one, which settles most groups of copies,
whatever their size, with one comparison a member. Members still apart are compared with another
one, a different one in each of their buckets. What then remains is compared across the groups of each
bucket, in blocks of signatures, so that no pair of a bucket goes unexamined. Each comparison reads
the signatures batch by batch and stops once the posterior probability of reaching the threshold
falls below the chosen miss probability; survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.llm.components import components
from lateflow.llm.storage import saved
from lateflow.llm.text import FOLDED, gathered, hashes, mixed, shingles, slices, words

#: Signature values a document has, and how many are compared before each decision.
SIGNATURE, BATCH = 128, 32

#: Bucket members whose signatures meet in one task when a bucket still holds several groups.
BLOCK_ROWS = 256

_SEEDS = np.random.default_rng(11).integers(0, 2**64, (2, SIGNATURE), np.uint64) | np.uint64(1)


def bands_for(similarity: float, miss: float) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at ``similarity`` shares none with probability ``miss`` at most."""
    for rows in range(SIGNATURE, 0, -1):
        if (1 - similarity**rows) ** (SIGNATURE // rows) <= miss:
            return SIGNATURE // rows, rows
    raise ValueError(f"{SIGNATURE} values can't find pairs at similarity {similarity} with miss probability {miss}")


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared batches, the fewest equal values with which a pair may go on.

    With a uniform prior, m equal values of n give the similarity a Beta(m + 1, n - m + 1) posterior;
    its mass above the threshold is a binomial tail.
    """
    bounds = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        terms = [math.comb(n + 1, k) * similarity**k * (1 - similarity) ** (n + 1 - k) for k in range(n + 2)]
        bounds.append(next(m for m in range(n + 1) if sum(terms[: m + 1]) >= miss))
    return bounds


def surviving(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Which row pairs of two signature matrices pass every batch's bound."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, least in enumerate(bounds):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal[alive] += (left[alive, part] == right[alive, part]).sum(1)
        alive = alive[equal[alive] >= least]
    return alive


def _signature(found: np.ndarray) -> np.ndarray:
    least = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for a in range(0, len(found), 1 << 12):
        part = found[a : a + (1 << 12)]
        np.minimum(least, ((part ^ _SEEDS[0][:, None]) * _SEEDS[1][:, None]).min(1), out=least)
    return (mixed(least) >> np.uint64(48)).astype(np.uint16)


def _matrix(column: pa.Array) -> np.ndarray:
    raw = column.cast(pa.large_binary()) if not isinstance(column, pa.ChunkedArray) else column.combine_chunks().cast(pa.large_binary())
    first = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset] if len(raw) else 0
    return np.frombuffer(raw.buffers()[2] or b"", np.uint16, offset=first, count=len(raw) * SIGNATURE).reshape(-1, SIGNATURE)


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets of ``size``-word shingles) and signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in slices(batch.column(1)):
                starts, ends, first = words(data, bounds)
                every, at = shingles(hashes(data, starts, ends, FOLDED), first, size)
                counts, ids, signatures = [], [], []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                    own = np.unique(every[a:b])
                    counts.append(len(own))
                    ids.append(own.sum(dtype=np.uint64).tobytes() + mixed(own).sum(dtype=np.uint64).tobytes() if len(own) else None)
                    signatures.append(_signature(own).tobytes() if len(own) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "signature"],
                )

    return documents.select("doc_id", "text").mapInArrow(sketch, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id binary, signature binary")


def _buckets(distinct: DataFrame, bands: int, rows: int) -> DataFrame:
    """(bucket, id) for every band of every signature."""

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(1))[:, : bands * rows].reshape(-1, bands, rows).astype(np.uint64)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), values.shape[:2])
            for k in range(rows):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            owner = pa.array(np.repeat(np.arange(len(values)), bands))
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), batch.column(0).take(owner)], ["bucket", "id"])

    return distinct.select("id", "signature").mapInArrow(banded, "bucket long, id long")


def _with_signature(pairs: DataFrame, distinct: DataFrame, side: str) -> DataFrame:
    return pairs.join(distinct.select(F.col("id").alias(side), F.col("signature").alias(f"of_{side}")), side)


def _compared(pairs: DataFrame, distinct: DataFrame, bounds: list[int]) -> DataFrame:
    """Those of the pairs (a, b) that survive the sequential comparison."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = pa.array(surviving(_matrix(batch.column(2)), _matrix(batch.column(3)), bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(alive), batch.column(1).take(alive)], ["a", "b"])

    both = _with_signature(_with_signature(pairs, distinct, "a"), distinct, "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _across(members: DataFrame, bounds: list[int], percent: int) -> DataFrame:
    """Links (a, b) between different components of each bucket: (bucket, id, component, signature, shingles).

    Members meet in blocks, and a task returns only the pairs whose full sets are similar enough.
    """
    blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    put = members.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("id", "bucket"), "blocks"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(F.least("block", k).alias("low"), F.greatest("block", k).alias("high")))
    spread = put.withColumn("cell", F.explode(meets)).select("bucket", "cell.low", "cell.high", "block", "id", "component", "signature", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        low, high, block = table["low"][0].as_py(), table["high"][0].as_py(), table["block"].to_numpy()
        ids, groups, signs = table["id"].to_numpy(), table["component"].to_numpy(), _matrix(table["signature"])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        first = np.cumsum(sizes) - sizes
        names, term = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.zeros(len(names), np.int64)
        right = np.flatnonzero(block == high)
        found = [np.zeros((0, 2), np.int64)]
        for i in np.flatnonzero(block == low):
            others = right[(groups[right] != groups[i]) & ((low != high) | (ids[right] > ids[i]))]
            others = others[surviving(np.broadcast_to(signs[i], (len(others), SIGNATURE)), signs[others], bounds)]
            if len(others):
                mine = term[first[i] : first[i] + sizes[i]]
                own[mine] = 1
                both = np.add.reduceat(own[term[gathered(first[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others])
                own[mine] = 0
                near = others[100 * both >= percent * (sizes[i] + sizes[others] - both)]
                found.append(np.stack([np.full(len(near), ids[i]), ids[near]], 1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs.max(1, initial=-(2**63)), "b": pairs.min(1, initial=2**63 - 1)})

    return spread.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _full_sets(documents: DataFrame, named: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the documents named by ``named`` (doc_id); shingles are sorted 64-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in slices(batch.column(1)):
                starts, ends, first = words(data, bounds)
                every, at = shingles(hashes(data, starts, ends, FOLDED), first, size)
                held = [np.unique(every[a:b]).tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(held)), pa.array(held, pa.binary())], ["id", "shingles"])

    texts = documents.select("doc_id", "text").join(named.distinct(), "doc_id").dropDuplicates(["doc_id"])
    return saved(texts.mapInArrow(sets, "id long, shingles binary"))


def confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (left, right) in enumerate(zip(batch.column(2), batch.column(3))):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * both >= percent * (len(left) + len(right) - both):
                    kept.append(i)
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(kept, pa.int64())) for k in (0, 1)], ["a", "b"])

    found = _full_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), size)
    both = pairs.join(found.toDF("a", "of_a"), "a").join(found.toDF("b", "of_b"), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def _unsettled(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """(bucket, id, component) of the buckets that still hold several components."""
    members = shared.select("bucket", "id").join(grouped, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    several = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    return saved(members.join(several, "bucket"))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents link when their sets of ``size``-word shingles (words without ASCII white space, A-Z
    lower-cased) have a Jaccard similarity of ``percent`` per cent or more. ``component_id`` is the
    smallest doc_id reachable over links, ``kept`` marks it. A text with fewer words is one shingle;
    a null, empty or blank text has none and links to nothing. A doc_id that occurs in several rows
    gets a row for each, and its own rows with different texts are not compared with each other.
    ``miss`` bounds both the chance that banding overlooks a pair at the threshold and the posterior
    probability at which a comparison is given up. An empty table gives an empty result.
    """
    sketch = saved(sketches(documents, size))
    distinct = saved(sketch.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "signature")).alias("one")).select("set_id", F.col("one.doc_id").cast("long").alias("id"), "one.signature"))
    bounds = least_matches(percent / 100, miss)
    buckets = _buckets(distinct, *bands_for(percent / 100, miss))
    centres = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").drop("last")
    shared = saved(buckets.join(centres, "bucket"))
    pairs = shared.where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    links = saved(confirmed(_compared(pairs, distinct, bounds), documents, size, percent))
    grouped = components(links)

    members = _unsettled(shared, grouped)
    other = members.groupBy("bucket").agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", "bucket")).alias("one"))
    pairs = members.join(other, "bucket").where("component <> one.component")
    pairs = pairs.select(F.greatest("id", "one.id").alias("a"), F.least("id", "one.id").alias("b")).distinct()
    links = saved(links.unionByName(confirmed(_compared(pairs, distinct, bounds), documents, size, percent)))
    grouped = components(links)

    rest = _unsettled(shared, grouped)
    sets = _full_sets(documents, rest.select(F.col("id").alias("doc_id")), size)
    more = saved(_across(rest.join(distinct.select("id", "signature"), "id").join(sets, "id"), bounds, percent))
    grouped = components(links.unionByName(more))

    of_set = distinct.join(grouped, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    out = sketch.join(of_set, "set_id", "left")
    component = F.coalesce(F.col("component").cast(sketch.schema["doc_id"].dataType), F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
