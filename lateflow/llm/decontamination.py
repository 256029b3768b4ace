"""Finding benchmark items in a corpus by latent semantic retrieval.

Documents become overlapping passages over the benchmark's words; those with too few of every item's
rarest words for any match are left out. A randomised singular value
decomposition of the TF-IDF matrix of passages and items, computed on Spark, gives a latent space in
which passages are compared with all items; candidates must then share a long enough common
subsequence of words with the item and, where its answer is known, most of that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.llm.storage import saved
from lateflow.llm.text import NO_LETTER, gathered, hashes, lowered, slices, words

#: Items searched for at once; what tasks receive is bounded by this, and larger benchmarks take several turns.
ITEMS = 500

#: Dimensions beyond the number of items that the random projection keeps.
SPARE = 16


@dataclass
class Items:
    """Benchmark items as sequences of term numbers, with their answers' terms (none where no answer is known)."""

    ids: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    answers: list[np.ndarray]


def _named(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    found = []
    for _, bounds, data in slices(texts):
        starts, ends, first = words(data, bounds, NO_LETTER)
        names = hashes(lowered(data), starts, ends)
        found += [names[a:b] for a, b in zip(first[:-1], first[1:])]
    return found


def read_items(block: pa.Table) -> Items:
    """Items (item_id, text, answer) that have any word."""
    names, answers = _named(block["text"]), _named(block["answer"])
    used = [i for i, n in enumerate(names) if len(n)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(names[i] for i in used), *(answers[i] for i in used)]))
    number = lambda own: np.searchsorted(vocabulary, own)
    return Items(block["item_id"].to_numpy()[used], vocabulary, [number(names[i]) for i in used], [number(answers[i]) for i in used])


def _document_share(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The share of all documents that holds each term, of at least one document; tasks send one count a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            sums[-1] += batch.num_rows
            for _, bounds, data in slices(batch.column(0)):
                starts, ends, first = words(data, bounds, NO_LETTER)
                term, hit = _looked_up(hashes(lowered(data), starts, ends), vocabulary)
                row = np.searchsorted(first, hit, "right") - 1
                sums[:-1] += np.bincount(np.unique(row * len(vocabulary) + term) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["term", "n"])

    sums = np.zeros(len(vocabulary) + 1)
    for term, n in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect():
        sums[term] = n
    return np.maximum(1, sums[:-1]) / max(1, sums[-1])


def _looked_up(names: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers of the names that are in the vocabulary, and where those stand.

    A small table over the names' first bits rules out nearly all other words before the search.
    """
    possible = np.zeros(1 << 18, bool)
    possible[(vocabulary >> np.uint64(46)).astype(np.int64)] = True
    hit = np.flatnonzero(possible[(names >> np.uint64(46)).astype(np.int64)])
    term = np.minimum(np.searchsorted(vocabulary, names[hit]), len(vocabulary) - 1)
    right = vocabulary[term] == names[hit]
    return term[right], hit[right]


@dataclass
class Keys:
    """Each item's rarest terms, of which every match holds some, as lists of (item, term) by term."""

    first: np.ndarray
    items: np.ndarray
    needed: np.ndarray


def rare_keys(items: Items, share: np.ndarray, subsequence: float, spare: float = 0.2) -> Keys:
    """So many of each item's rarest terms that a match, whatever it leaves out, holds at least a share ``spare`` of them.

    A match may lack (1 - subsequence) of the item's words. At most ``gone`` different terms fit into
    those, so of ``gone + n`` terms at least n are always there. No match is lost by asking for them.
    """
    pairs, needed = [np.zeros((0, 2), np.int64)], []
    for k, own in enumerate(items.terms):
        terms, counts = np.unique(own, return_counts=True)
        gone = int((np.cumsum(np.sort(counts)) <= len(own) - np.ceil(subsequence * len(own))).sum())
        keys = terms[np.argsort(share[terms], kind="stable")][: gone + max(2, int(np.ceil(spare * len(own))))]
        needed.append(len(keys) - gone)
        pairs.append(np.stack([keys, np.full(len(keys), k)], 1))
    pairs = np.concatenate(pairs)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    return Keys(np.searchsorted(pairs[:, 0], np.arange(len(share) + 1)), pairs[:, 1], np.array(needed))


def _passages(documents: DataFrame, items: Items, keys: Keys, window: int) -> DataFrame:
    """(doc_id, start, terms): windows of ``2 * window`` words, one every ``window``, with enough keys of any item.

    ``terms`` has the vocabulary's terms in order; other words can't be part of any match.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def possible(term: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """The passages in which some item has as many different keys as it needs."""
        counts = keys.first[term + 1] - keys.first[term]
        item = keys.items[gathered(keys.first[term], counts)]
        found = np.unique(np.stack([np.repeat(passage, counts), item, np.repeat(term, counts)], 1) @ np.array([len(keys.needed) * len(items.vocabulary), len(items.vocabulary), 1]))
        both, hits = np.unique(found // len(items.vocabulary), return_counts=True)
        return np.unique(both[hits >= keys.needed[both % len(keys.needed)]] // len(keys.needed))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in slices(batch.column(1)):
                starts, ends, first = words(data, bounds, NO_LETTER)
                term, hit = _looked_up(hashes(lowered(data), starts, ends), items.vocabulary)
                counts = np.maximum(1, -(-np.diff(first) // window) - 1)
                before = np.cumsum(counts) - counts
                key = np.flatnonzero(keys.first[term + 1] > keys.first[term])
                owner = np.searchsorted(first, hit[key], "right") - 1
                place = (hit[key] - first[owner]) // window
                late, early = place < counts[owner], place > 0  # a word lies in the window that it opens and the one before
                passage = np.concatenate([(before[owner] + place)[late], (before[owner] + place - 1)[early]])
                kept = possible(np.concatenate([term[key][late], term[key][early]]), passage)
                owner = np.searchsorted(before, kept, "right") - 1
                start = (kept - before[owner]) * window
                begin = first[owner] + start
                low, high = np.searchsorted(hit, begin), np.searchsorted(hit, np.minimum(begin + 2 * window, first[owner + 1]))
                held = [term[a:b].astype(np.int32).tobytes() for a, b in zip(low, high)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + row)), pa.array(start), pa.array(held, pa.binary())], ["doc_id", "start", "terms"])

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, terms binary")


def _weighted(sequences: list[np.ndarray], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF rows of unit length as (row, term, value)."""
    row = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    both, counts = np.unique(row * len(weight) + np.concatenate([np.zeros(0, np.int64), *sequences]), return_counts=True)
    row, term = (both // len(weight)).astype(np.int64), (both % len(weight)).astype(np.int64)
    value = (1 + np.log(counts)) * weight[term]
    return row, term, value / np.sqrt(np.bincount(row, value**2, len(sequences)))[row]


def _times(rows: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, matrix: np.ndarray) -> np.ndarray:
    """Sparse rows times a dense matrix, some rows at a time."""
    row, term, value = rows
    out = np.zeros((n, matrix.shape[1]))
    at = np.searchsorted(row, np.arange(n + 1))
    for a in range(0, n, 256):
        own = slice(at[a], at[min(n, a + 256)])
        if own.stop > own.start:
            first = np.flatnonzero(np.diff(row[own], prepend=-1))
            out[row[own][first]] = np.add.reduceat(value[own, None] * matrix[term[own]], first)
    return out


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in column]


def _summed(passages: DataFrame, weight: np.ndarray, basis: np.ndarray, gram: bool) -> np.ndarray:
    """Over all passages A: A'A times the basis or, for ``gram``, the basis' Gram matrix under A'A.

    Every task sends one row for each row of the result, and Spark adds them up.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1] if gram else basis.shape[0], basis.shape[1]))
        for batch in batches:
            for a in range(0, batch.num_rows, 2048):
                own = _sequences(batch.column(0).slice(a, 2048))
                rows = _weighted(own, weight)
                latent = _times(rows, len(own), basis)
                if gram:
                    total += latent.T @ latent
                    continue
                order = np.argsort(rows[1], kind="stable")
                total += _times((rows[1][order], rows[0][order], rows[2][order]), len(total), latent)
        filled = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(list(total[filled]), pa.list_(pa.float64()))], ["row", "part"])

    parts = passages.select("terms").mapInArrow(add, "row long, part array<double>")
    sums = parts.groupBy("row").agg(F.array(*(F.sum(F.col("part")[k]) for k in range(basis.shape[1]))).alias("sums"))
    out = np.zeros((basis.shape[1] if gram else basis.shape[0], basis.shape[1]))
    for row, values in sums.collect():  # a row a term of one block of items
        out[row] = values
    return out


def latent_space(passages: DataFrame, items: Items, weight: np.ndarray) -> np.ndarray:
    """Projection of terms onto the leading right singular vectors of all passages and items."""
    size = min(len(weight), len(items.ids) + SPARE)
    own = _weighted(items.terms, weight)
    dense = np.zeros((len(items.ids), len(weight)))
    dense[own[0], own[1]] = own[2]
    start = np.random.default_rng(5).standard_normal((len(weight), size))
    start[:, : len(dense)] = dense.T[:, :size]
    start, _ = np.linalg.qr(start)
    basis, _ = np.linalg.qr(_summed(passages, weight, start, gram=False) + dense.T @ (dense @ start) + 1e-3 * start)
    latent = dense @ basis
    values, turn = np.linalg.eigh(_summed(passages, weight, basis, gram=True) + latent.T @ latent)
    return basis @ turn[:, values > 1e-9 * max(1.0, values.max(initial=0))]


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one row of the table at a time."""
    best = np.zeros(len(right) + 1, np.int64)
    for x in left:
        np.maximum.accumulate(np.maximum(best, np.concatenate([[0], best[:-1] + (right == x)])), out=best)
    return int(best[-1])


def contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 64, cosine: float = 0.3, subsequence: float = 0.7, answer: float = 0.5) -> DataFrame:
    """(doc_id, item_id, start, cosine, subsequence) for each document and benchmark item found in it.

    ``benchmark`` has item_id, text and, where known, answer. A passage of a document holds an item if
    their cosine in the latent space reaches ``cosine``, the longest common subsequence covers
    ``subsequence`` of the item's words, and ``answer`` of the answer's words occur; items without an
    answer, or with one without words, are judged by the other two. ``start`` is the word where the best passage begins; ties go to the first.
    Words are runs of letters, Latin capitals lower-cased. Items and texts without words are never found. Items of
    more than ``window`` words are searched with a window of their own length. Repeated rows of a
    document count once.
    """
    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", F.lit(None).cast("string"))
    kinds = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, start long, cosine double, subsequence double"
    found = documents.sparkSession.createDataFrame([], kinds)
    items_at = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text", "answer")
    last = None
    while True:
        rest = items_at if last is None else items_at.where(F.col("item_id") > last)
        block = rest.dropDuplicates(["item_id"]).orderBy("item_id").limit(ITEMS).toArrow()
        if not block.num_rows:
            return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("subsequence", "cosine", (-F.col("start")).alias("start"))).alias("best")).select("doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.cosine", "best.subsequence")
        last = block["item_id"][-1].as_py()
        items = read_items(block)
        if len(items.ids):
            found = found.unionByName(_search(documents, items, max(window, *map(len, items.terms)), kinds, cosine, subsequence, answer))


def _search(documents: DataFrame, items: Items, window: int, kinds: str, cosine: float, subsequence: float, answer: float) -> DataFrame:
    share = _document_share(documents, items.vocabulary)
    weight = np.log(1 / np.maximum(share, 1e-9)).clip(0.05, 20)
    passages = saved(_passages(documents, items, rare_keys(items, share, subsequence), window))
    space = latent_space(passages, items, weight)
    targets = _times(_weighted(items.terms, weight), len(items.ids), space)
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-12)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2048):
                own = _sequences(batch.column(2).slice(a, 2048))
                latent = _times(_weighted(own, weight), len(own), space)
                near = latent @ targets.T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
                hits = []
                for i, k in np.argwhere(near >= cosine):
                    item = items.terms[k]
                    if np.isin(item, own[i]).sum() < subsequence * len(item) or np.isin(items.answers[k], own[i]).sum() < answer * len(items.answers[k]):
                        continue
                    share_found = common_subsequence(item, own[i]) / len(item)
                    if share_found >= subsequence:
                        hits.append((a + i, items.ids[k], near[i, k], share_found))
                at = pa.array([h[0] for h in hits], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), pa.array([h[1] for h in hits], pa.int64()), batch.column(1).take(at), *(pa.array([h[c] for h in hits], pa.float64()) for c in (2, 3))],
                    ["doc_id", "item_id", "start", "cosine", "subsequence"],
                )

    return passages.mapInArrow(search, kinds)
