"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Every word of the examples has its place in the vectors; how rarely the whole corpus has it and how far it
goes with the toxic label are its weight. Examples lie in blocks, and for every word the index knows its
largest weight in each block. These give a bound on the similarity that a block can hold, so a search skips
blocks that can't reach the nearest found so far and still returns exactly the nearest. Their votes,
weighted by similarity, are the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.llm.samples import bounded_sample
from lateflow.llm.text import NO_LETTER, gathered, hashes, lowered, mixed, slices, words

BLOCK = 64

#: Examples that hold a common word, for which weights are kept as a table instead of lists.
COMMON = 200

#: Least part of a word's weight that doesn't depend on the label.
FLOOR = 0.05

#: Terms of single texts after which their totals are merged.
MERGED = 1_000_000

#: Texts that are compared with the examples at once.
TOGETHER = 256

#: Similarity that the overall share of toxic examples counts for among the votes.
PRIOR = 0.1

#: Byte lengths of the stems that stand beside whole words, for inflected and compound forms.
STEMS = range(4, 10)


def terms_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(row, name) of every word without digits and punctuation, then of each stem that a longer word begins with, and the number of words."""
    data = lowered(data)
    starts, ends, first = words(data, bounds, NO_LETTER)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    rows, opens, closes = [row], [starts], [ends]
    for n in STEMS:
        longer = np.flatnonzero(ends - starts > n)
        rows, opens, closes = [*rows, row[longer]], [*opens, starts[longer]], [*closes, starts[longer] + n]
    names = hashes(data, np.concatenate(opens), np.concatenate(closes))
    names[len(row) :] = mixed(names[len(row) :])  # a stem is another term than the word spelt like it
    return np.concatenate(rows), names, len(row)


def term_counts(data: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of every word of the sorted vocabulary in a slice, by row and term."""
    row, names, _ = terms_of(data, bounds)
    term = np.minimum(np.searchsorted(vocabulary, names), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[term] == names)
    both, counts = np.unique(row[hit] * len(vocabulary) + term[hit], return_counts=True)
    return both // len(vocabulary), both % len(vocabulary), counts


@dataclass
class Examples:
    """Labelled examples in a block-max inverted index; ``share`` is the share of toxic ones among all.

    Examples are numbered so that similar ones share a block; the last block is filled up with empty ones.
    Common words have a column in ``table`` (by ``column``, -1 for all others), with their largest weights by
    block in ``largest``. All other words have lists: those of word t stand from ``first[t]`` on in ``example`` and
    ``value``.
    """

    vocabulary: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    share: float
    empty_share: float
    column: np.ndarray
    table: np.ndarray
    largest: np.ndarray
    first: np.ndarray
    example: np.ndarray
    value: np.ndarray

    def nearest(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k nearest examples of each row; among equal ones, the first. Cosine 0 is none."""
        n, size = int(rows.max()) + 1, len(self.table)
        common = self.column[terms] >= 0
        asked = np.zeros((n, self.table.shape[1]), np.float32)
        asked[rows[common], self.column[terms[common]]] = weights[common]
        listed = np.flatnonzero(~common)
        lengths = self.first[terms[listed] + 1] - self.first[terms[listed]]
        at = gathered(self.first[terms[listed]], lengths)
        place = np.repeat(rows[listed] * size, lengths) + self.example[at]
        partial = np.bincount(place, np.repeat(weights[listed], lengths) * self.value[at], n * size).astype(np.float32).reshape(n, size)
        bound = asked @ self.largest.T + partial.reshape(n, -1, BLOCK).max(2) + np.float32(1e-6)
        best, score = np.zeros((n, k), np.int64), np.zeros((n, k), np.float32)
        for block in np.argsort(-bound.max(0), kind="stable"):
            open_rows = np.flatnonzero(bound[:, block] > score[:, -1] + np.float32(1e-6))
            if not len(open_rows):
                continue
            own = slice(block * BLOCK, (block + 1) * BLOCK)
            here = asked[open_rows] @ self.table[own].T + partial[open_rows, own]
            better = here.max(1) > score[open_rows, -1] - np.float32(1e-6)
            if not better.any():
                continue
            open_rows = open_rows[better]
            found = np.concatenate([score[open_rows], here[better]], 1)
            number = np.concatenate([best[open_rows], np.broadcast_to(np.arange(own.start, own.stop), (len(open_rows), BLOCK))], 1)
            order = np.lexsort((number, -np.round(found, 6)), axis=1)[:, :k]
            best[open_rows], score[open_rows] = np.take_along_axis(number, order, 1), np.take_along_axis(found, order, 1)
        return best, score

    def votes(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, list[list[int]]]:
        """Score and the nearest examples' ids of each row. Votes are weighted by similarity; the overall share has the weight PRIOR."""
        weights = (1 + np.log(counts)) * self.weight[terms]
        weights = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        best, likeness = self.nearest(rows, terms, weights, k)
        score = ((likeness * self.toxic[best]).sum(1) + PRIOR * self.share) / (likeness.sum(1) + PRIOR)
        evidence = [[int(i) for i in self.ids[own[near > 0]]] for own, near in zip(best[:, :3], likeness[:, :3])]
        return score, evidence


def _document_counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and of those holding each term, over all rows. Counts travel as arrays, a few for each task."""
    part = 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            sums[-1] += batch.num_rows
            for _, bounds, data in slices(batch.column(0)):
                _, term, _ = term_counts(data, bounds, vocabulary)
                sums[:-1] += np.bincount(term, minlength=len(vocabulary))
        starts = range(0, len(sums), part)
        held = pa.array([sums[a : a + part].tobytes() for a in starts], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(starts), pa.int64()), held], ["first", "n"])

    def total(group: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(n.as_py(), np.int64) for n in group["n"])
        return pa.table({"first": group["first"][:1], "n": pa.array([sums.tobytes()], pa.binary())})

    kind = "first long, n binary"
    found = np.zeros(len(vocabulary) + 1, np.int64)
    for row in documents.select("text").mapInArrow(count, kind).groupBy("first").applyInArrow(total, kind).collect():
        own = np.frombuffer(row["n"], np.int64)
        found[row["first"] : row["first"] + len(own)] = own
    return int(found[-1]), found[:-1]


def _term_totals(texts: pa.ChunkedArray, toxic: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each term of the texts with how many texts and toxic texts hold it, and whether it is a stem.

    Totals are merged as they come, so memory follows the number of different terms.
    """
    names, totals, waiting, size, row = np.zeros(0, np.uint64), np.zeros((3, 0)), [], 0, 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate([names, *(x for x, _ in waiting)]), return_inverse=True)
        values = np.concatenate([totals, *(x for _, x in waiting)], 1)
        return found, np.stack([np.bincount(place, v, len(found)) for v in values])

    for _, bounds, data in slices(texts):
        of, found, whole = terms_of(data, bounds)
        _, once = np.unique(mixed(found + mixed(of.astype(np.uint64) + np.uint64(1))), return_index=True)  # once a text
        waiting.append((found[once], np.stack([np.ones(len(once)), toxic[of[once] + row], (once >= whole).astype(float)])))
        size, row = size + len(once), row + len(bounds) - 1
        if size > MERGED:
            (names, totals), waiting, size = merged(), [], 0
    names, totals = merged()
    return names, totals[0], totals[1], totals[2]


def fit_examples(labelled: DataFrame, documents: DataFrame, sample: int = 8000, full_lift: float = 5.0) -> Examples | None:
    """Index at most ``sample`` labelled rows (doc_id, text, toxic), taken by hash of the text.

    All words of these examples are terms. A term that occurs in more toxic examples than their share lets
    expect weighs more, up to a likelihood ratio worth ``full_lift`` standard deviations; stems are terms from
    there on. Document counts cover all of ``documents``. Returns None when no labelled row has a word.
    """
    usable = labelled.where("text is not null and toxic is not null and doc_id is not null")
    taken = bounded_sample(usable.select("doc_id", "text", "toxic"), sample, "text", "doc_id").toArrow()
    toxic = taken["toxic"].to_numpy().astype(float)
    every, both, inside, stems = _term_totals(taken["text"], toxic)
    if not len(every):
        return None
    expected = both * toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = [np.where(n > 0, n * np.log(n / e), 0) for n, e in ((inside, expected), (both - inside, both - expected))]
    lift = np.where(inside > expected, np.sqrt(2 * np.maximum(gain[0] + gain[1], 0)), 0)
    kept = (stems == 0) | (lift > full_lift)
    vocabulary, tie = every[kept], np.clip(lift[kept] / full_lift, 0, 1) ** 3
    total, held = _document_counts(documents, vocabulary)
    weight = np.log((1 + total) / (1 + held)) + 1e-3
    weight *= FLOOR + (1 - FLOOR) * tie

    rows, terms, values, row = [], [], [], 0
    for _, bounds, data in slices(taken["text"]):
        own, of, counts = term_counts(data, bounds, vocabulary)
        rows, terms, values, row = [*rows, own + row], [*terms, of], [*values, (1 + np.log(counts)) * weight[of]], row + len(bounds) - 1
    rows, terms, values = np.concatenate(rows), np.concatenate(terms), np.concatenate(values)
    values = values / np.sqrt(np.bincount(rows, values**2, len(toxic)))[rows]
    return indexed(vocabulary, weight, taken["doc_id"].to_numpy(), toxic, rows, terms, values)


def indexed(vocabulary: np.ndarray, weight: np.ndarray, ids: np.ndarray, toxic: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> Examples:
    """The index of examples given as (row, term, value) entries of unit vectors."""
    held = np.bincount(terms, minlength=len(vocabulary))
    column = np.full(len(vocabulary), -1)
    common = np.flatnonzero(held > COMMON)
    column[common] = np.arange(len(common))
    # examples whose weightiest common words agree lie together, which keeps the blocks' bounds tight
    in_table = np.flatnonzero(column[terms] >= 0)
    table = np.zeros((len(toxic), len(common)), np.float32)
    table[rows[in_table], column[terms[in_table]]] = values[in_table]
    used = np.bincount(rows, minlength=len(toxic)) > 0
    top = table.argmax(1) if len(common) else np.zeros(len(toxic), int)
    order = np.lexsort((np.arange(len(toxic)), top, toxic))
    order = order[used[order]]
    number = np.full(len(toxic), -1)
    number[order] = np.arange(len(order))
    size = max(BLOCK, -(-len(order) // BLOCK) * BLOCK)
    padded = np.zeros((size, len(common)), np.float32)
    padded[: len(order)] = table[order]
    listed = np.flatnonzero(column[terms] < 0)
    listed = listed[np.argsort(terms[listed], kind="stable")]
    fill = np.zeros(size - len(order))
    empty = (toxic[~used].sum() + toxic.mean()) / ((~used).sum() + 1)
    return Examples(
        vocabulary,
        weight,
        np.concatenate([ids[order], fill.astype(ids.dtype)]),
        np.concatenate([toxic[order], fill]),
        float(toxic.mean()),
        float(empty),
        column,
        padded,
        padded.reshape(size // BLOCK, BLOCK, len(common)).max(1),
        np.concatenate([[0], np.cumsum(np.bincount(terms[listed], minlength=len(vocabulary)))]),
        number[rows[listed]],
        values[listed].astype(np.float32),
    )


def toxicity(documents: DataFrame, examples: Examples | None, nearest: int = 25) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (doc_ids of the nearest examples) of every row.

    A text without any word of the examples, an empty or a null one scores as examples without one
    do; without a fitted index every score is 0.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    if examples is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"), F.lit(None).cast("array<long>").alias("evidence"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in slices(batch.column(1)):
                scores, evidence = np.full(len(bounds) - 1, examples.empty_share), [[] for _ in bounds[1:]]
                rows, terms, counts = term_counts(data, bounds, examples.vocabulary)
                for a in range(0, len(scores), TOGETHER):
                    own = slice(*np.searchsorted(rows, [a, a + TOGETHER]))
                    known, number = np.unique(rows[own], return_inverse=True)
                    if len(known):
                        scores[known], found = examples.votes(number, terms[own], counts[own], nearest)
                        for k, ids in zip(known, found):
                            evidence[k] = ids
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, evidence array<long>")
