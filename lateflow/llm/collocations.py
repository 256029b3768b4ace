"""Collocations: phrases whose words occur together far more often than apart, counted exactly.

Counting follows the vertical partitioning of suffix trees. Prefixes are counted first, one word and then
two words long; only frequent ones get a subtree. Prefixes are dealt into groups that fit a memory budget,
and one that is too frequent for a group is extended by another word. Every group then builds the subtrees
of its own suffixes, cut at the longest phrase, apart from all others, and reads each phrase's count from
the totals of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateflow.llm.storage import saved
from lateflow.llm.text import EXACT, gathered, hashes, mixed, slices, words

#: Occurrences of suffixes that one group holds on average; a prefix with more is extended.
GROUP_SUFFIXES = 1_000_000

#: Different names that a task counts before it sends their counts on.
HELD = 500_000

#: Texts whose equal suffixes are counted together before they are sent on.
TOGETHER = 1000

#: Largest filter of frequent prefixes, in bits. Beyond it more suffixes are sent; counts stay exact.
FILTER_BITS = 1 << 27

#: Characters that end a piece; no phrase goes across them. Words end there and at blanks and tabs.
PIECE_END = np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
GAP = PIECE_END.copy()
GAP[[9, 32]] = True


@dataclass
class Pieces:
    """The words of some texts: lower-case bytes with one blank after each word, and each word's place in them."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    followed: np.ndarray  # whether the next word stands in the same piece
    seed: np.ndarray  # hash of the word's language

    def names(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A 64-bit name of the phrases from word ``first`` to word ``last``, by language."""
        return mixed(hashes(self.data, self.start[first], self.end[last], EXACT) + self.seed[first])

    def texts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        return _strings(self.data, self.start[first], self.end[last])


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data[gathered(start, end - start)])])


def _seeds(languages: pa.Array) -> np.ndarray:
    found = [mixed(hashes(data, bounds[:-1], bounds[1:], EXACT)) for _, bounds, data in slices(languages)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def pieces_of(texts: pa.Array, languages: pa.Array) -> Iterator[tuple[int, Pieces]]:
    """(first row, words) of whole texts, a slice at a time."""
    seeds = _seeds(languages)
    for first_row, bounds, data in slices(texts):
        starts, ends, first = words(data, bounds, GAP)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        breaks = np.concatenate([[0], np.cumsum(PIECE_END[data])])
        followed = np.zeros(len(starts), bool)
        followed[:-1] = (row[1:] == row[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
        lengths = ends - starts
        at = np.concatenate([[0], np.cumsum(lengths + 1)])
        joined = np.full(at[-1], 32, np.uint8)
        joined[gathered(at[:-1], lengths)] = (data + np.uint8(32) * ((data >= 65) & (data < 91)))[gathered(starts, lengths)]
        yield first_row, Pieces(joined, at[:-1], at[:-1] + lengths, row, followed, seeds[first_row + row])


@dataclass
class Filter:
    """Which names may be frequent: a bit for each, in a table of bounded size."""

    bits: np.ndarray

    def holds(self, names: np.ndarray) -> np.ndarray:
        slot = names & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def filter_of(names: DataFrame) -> Filter:
    """The filter of a table with a ``name`` column; about 16 bits a name, at most `FILTER_BITS` in all."""
    size = 64
    while size < min(FILTER_BITS, 16 * names.count()):
        size *= 2
    slots = names.select(F.col("name").bitwiseAND(F.lit(size - 1)).alias("slot"))
    one = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()  # bounded by FILTER_BITS
    bits = np.zeros(size // 64, np.uint64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return Filter(bits)


def tallied(parts: Iterator[np.ndarray], held: int = HELD) -> Iterator[pa.RecordBatch]:
    """name and n over all parts, as few rows as about ``held`` counters allow."""
    names, n, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every, place = np.unique(np.concatenate([names, *(x for x, _ in waiting)]), return_inverse=True)
        return every, np.bincount(place, np.concatenate([n, *(x for _, x in waiting)]), len(every)).astype(np.int64)

    for part in parts:
        waiting.append(np.unique(part, return_counts=True))
        size += len(waiting[-1][0])
        if size > held:
            (names, n), waiting, size = merged(), [], 0
            if len(names) > held:
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["name", "n"])
                names, n = names[:0], n[:0]
    names, n = merged()
    yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["name", "n"])


def _prefix_counts(texts: DataFrame, frequent: Filter | None = None) -> DataFrame:
    """name and n of all words, or with ``frequent`` of all pairs of such words that follow each other in a piece."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, found in pieces_of(batch.column(0), batch.column(1)):
                every = np.arange(len(found.start))
                own = found.names(every, every)
                if frequent is None:
                    yield own
                else:
                    known = frequent.holds(own)
                    first = np.flatnonzero(found.followed[:-1] & known[:-1] & known[1:])
                    yield found.names(first, first + 1)

    count = lambda batches: tallied(names(batches))
    return texts.mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))


def _suffixes(texts: DataFrame, words_kept: Filter, pairs_kept: Filter, extended: np.ndarray, groups: int, longest: int) -> DataFrame:
    """group, lang, phrase and n: suffixes that begin with a frequent pair and go on as long as pairs are frequent.

    Frequent words stand among them by themselves, and an empty phrase counts all words of a language.
    """

    def rows_of(texts: pa.Array, languages: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
        """Name, prefix, row, phrase and count of the different suffixes of each slice."""
        for row, found in pieces_of(texts, languages):
            every = np.arange(len(found.start))
            names, one, n = np.unique(found.names(every, every), return_index=True, return_counts=True)
            kept = words_kept.holds(names)
            yield names[kept], names[kept], row + found.row[one[kept]], found.texts(one[kept], one[kept]), n[kept]

            before = np.flatnonzero(found.followed)
            pairs = np.zeros(len(found.start) + longest, np.uint64)
            goes_on = np.zeros(len(pairs), bool)
            pairs[before] = found.names(before, before + 1)
            goes_on[before] = pairs_kept.holds(pairs[before])
            first = np.flatnonzero(goes_on)
            last, more = first + 1, np.ones(len(first), bool)
            for k in range(1, longest - 1):
                more &= goes_on[first + k]
                last = last + more
            names, one, n = np.unique(found.names(first, last), return_index=True, return_counts=True)
            first, last = first[one], last[one]
            prefix = pairs[first]
            longer = np.isin(prefix, extended) & (last > first + 1)
            prefix[longer] = found.names(first[longer], first[longer] + 2)
            yield names, prefix, row + found.row[first], found.texts(first, last), n

            languages_in, one, n = np.unique(found.seed, return_index=True, return_counts=True)
            yield languages_in, languages_in, row + found.row[one], pa.array([""] * len(one), pa.string()), n

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, TOGETHER) for whole in batches for a in range(0, whole.num_rows, TOGETHER)):
            parts = list(rows_of(batch.column(0), batch.column(1)))
            if parts:
                name, prefix, row, n = (np.concatenate([part[k] for part in parts]) for k in (0, 1, 2, 4))
                _, one, place = np.unique(name, return_index=True, return_inverse=True)
                phrases = pa.concat_arrays([part[3] for part in parts]).take(pa.array(one))
                group = pa.array((prefix[one] % np.uint64(groups)).astype(np.int64))
                total = pa.array(np.bincount(place, n, len(one)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([group, batch.column(1).take(pa.array(row[one])), phrases, total], ["group", "lang", "phrase", "n"])

    return texts.mapInArrow(cut, "group long, lang string, phrase string, n long")


def _subtrees(suffixes: DataFrame, extended: np.ndarray, least: int, longest: int) -> DataFrame:
    """lang, phrase and n of the nodes of all groups' subtrees that occur ``least`` times.

    A prefix that was extended has suffixes in several groups, so its parts are returned whatever they hold.
    """

    def build(group: pa.Table) -> pa.Table:
        languages, n = group["lang"].combine_chunks(), group["n"].to_numpy()
        seeds = _seeds(languages)
        phrases, counts, owners = [], [], []
        for _, bounds, data in slices(group["phrase"], 1 << 62):
            blanks = np.append(np.flatnonzero(data == 32), len(data))
            before = np.searchsorted(blanks, bounds[:-1])
            inside = np.searchsorted(blanks[:-1], bounds[1:]) - before  # blanks of each suffix
            for size in range(1, longest + 1):
                rows = np.flatnonzero(inside >= size - 1 if size > 1 else inside == 0)  # words were counted by themselves
                start = bounds[rows]
                end = np.where(inside[rows] >= size, blanks[np.minimum(before[rows] + size - 1, len(blanks) - 1)], bounds[rows + 1])
                names, one, node = np.unique(mixed(hashes(data, start, end, EXACT) + seeds[rows]), return_index=True, return_inverse=True)
                total = np.bincount(node, n[rows], len(names)).astype(np.int64)
                kept = (total >= least) | np.isin(names, extended) | (start[one] == end[one])
                phrases.append(_strings(data, start[one[kept]], end[one[kept]]))
                owners.append(languages.take(pa.array(rows[one[kept]])))
                counts.append(pa.array(total[kept]))
        return pa.table([pa.chunked_array(x, kind) for x, kind in ((owners, pa.string()), (phrases, pa.string()), (counts, pa.int64()))], ["lang", "phrase", "n"])

    nodes = suffixes.groupBy("group").applyInArrow(build, "lang string, phrase string, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def phrase_counts(texts: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times: lang, phrase, n.

    The empty phrase counts all words of a language. ``texts`` has text and lang, neither null. Occurrences
    may overlap; none goes across the end of a piece.
    """
    single = filter_of(saved(_prefix_counts(texts).where(F.col("n") >= least)))
    pairs = saved(_prefix_counts(texts, single).where(F.col("n") >= least))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    above = pairs.where(F.col("n") > GROUP_SUFFIXES).select("name").toArrow()["name"]  # at most total / GROUP_SUFFIXES
    extended = above.to_numpy().astype(np.int64).view(np.uint64)
    suffixes = _suffixes(texts, single, filter_of(pairs), extended, 2 * total // GROUP_SUFFIXES + 64, longest)
    return saved(_subtrees(suffixes, extended, least, longest))


def _parts(words_of: str, sizes: str) -> str:
    """SQL for all contiguous parts of a word array with the given numbers of words."""
    return f"flatten(transform({sizes}, w -> transform(sequence(1, size({words_of}) - w + 1), i -> array_join(slice({words_of}, i, w), ' '))))"


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words that occurs a times, at least ``least``, is cut in two where
    2000000 * a / (l + r) is smallest, l and r being how often the parts occur; that is its score. Phrases
    that stand inside a longer one occurring ``inside_percent`` as often are left out. ``n`` counts the
    language's words. A-Z count as a-z; a null text is empty, a null language `und`; repeated rows count as
    often as they occur. Languages without such phrases, and empty tables, give no rows.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counts = phrase_counts(texts, least, longest)
    totals = counts.where("phrase = ''").select("lang", "n")
    found = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = F.expr(
        "flatten(transform(sequence(1, size(words) - 1), k -> array("
        "named_struct('k', k, 'front', true, 'part', array_join(slice(words, 1, k), ' ')),"
        "named_struct('k', k, 'front', false, 'part', array_join(slice(words, k + 1, size(words)), ' ')))))"
    )
    parts = found.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    halves = parts.join(counts.withColumnRenamed("phrase", "part"), ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
    halves = halves.agg(F.max(F.when(F.col("front"), F.col("n"))).alias("l"), F.max(F.when(~F.col("front"), F.col("n"))).alias("r"))
    score = F.expr("cast(2000000 as decimal(18, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(20, 0))")
    scored = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = found.where(F.size("words") > 2).select("lang", "a", F.explode(F.expr(_parts("words", "sequence(2, size(words) - 1)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
