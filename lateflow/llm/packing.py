"""Packing documents into fixed-length token sequences by best-fit decreasing.

Every text is tokenised with a closing id and cut into full windows and one rest. Rests of equal
length are interchangeable, so the whole packing follows from how many there are of each length:
the plan is made from that histogram (at most one count per length, at any corpus size), and every
piece then finds its sequence from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lateflow.llm.storage import saved
from lateflow.llm.text import EXACT, gathered, hashes, slices

#: Distinct words whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000

#: Places of the table that finds them, a power of two well above their number.
PLACES = 1 << 21

#: Words looked up at once; with those remembered they always fit into the table.
BLOCK = 500_000

#: Pieces for each bucket in which pieces of one length are numbered.
BUCKET_ROWS = 100_000


class WordTokens:
    """Ids of texts, tokenising every distinct word once.

    Byte-level BPE splits texts before a single blank that stands between two non-blank
    characters, whatever surrounds them, so the parts between such places can be looked up.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        self.forget()

    def forget(self) -> None:
        self.words = self.used = 0
        self.key = np.zeros(PLACES, np.uint64)
        self.word = np.zeros(PLACES, np.int32)
        self.start = np.zeros(REMEMBERED + 1, np.int64)
        self.ids = np.zeros(8 * REMEMBERED, np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each remembered word, or -1 (open addressing, all keys at once)."""
        out = np.full(len(keys), -1, np.int64)
        at, open_keys = np.arange(len(keys)), keys
        place = (keys & np.uint64(PLACES - 1)).astype(np.int64)
        while len(at):
            there = self.key[place]
            hit = there == open_keys
            out[at[hit]] = self.word[place[hit]]
            on = ~hit & (there != 0)
            at, open_keys, place = at[on], open_keys[on], (place[on] + 1) & (PLACES - 1)
        return out

    def parts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte bounds of the parts; a part never spans two rows."""
        before = np.zeros(len(data) + 3, np.uint8)
        before[3:] = data
        one, two, three = before[2:-1], before[1:-2], before[:-3]
        letter = (one > 32) & (one < 127) | (one > 127) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3))
        cut = ((data == 32) | (data == 10)) & letter
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(data))

    def learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        found = [x.ids for x in self.tokenizer.encode_batch_fast([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        first, used = self.words, self.used
        self.words, self.used = first + len(found), used + int(lengths.sum())
        if self.words > len(self.start) - 1:
            self.start = np.resize(self.start, 2 * self.words)
        if self.used > len(self.ids):
            self.ids = np.resize(self.ids, 2 * self.used)
        self.start[first + 1 : self.words + 1] = used + np.cumsum(lengths)
        self.ids[used : self.used] = np.fromiter(chain.from_iterable(found), np.uint32, self.used - used)
        at, place = np.arange(len(keys)), (keys & np.uint64(PLACES - 1)).astype(np.int64)
        while len(at):
            free = np.flatnonzero(self.key[place] == 0)
            _, one = np.unique(place[free], return_index=True)
            won = free[one]
            self.key[place[won]], self.word[place[won]] = keys[at[won]], first + at[won]
            on = np.ones(len(at), bool)
            on[won] = False
            at, place = at[on], (place[on] + 1) & (PLACES - 1)

    def encode(self, data: np.ndarray, bounds: np.ndarray, closing: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, each row's followed by ``closing``, and the rows' bounds among them."""
        starts, ends = self.parts(data, bounds)
        keys = hashes(data, starts, ends, EXACT) | np.uint64(1)  # 0 marks a free place
        counts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for a in range(0, len(keys), BLOCK):
            own = slice(a, a + BLOCK)
            if self.words > REMEMBERED:
                self.forget()
            word = self.find(keys[own])
            new = np.flatnonzero(word < 0)
            if len(new):
                unseen, one = np.unique(keys[own][new], return_index=True)
                self.learn(data, unseen, starts[own][new[one]], ends[own][new[one]])
                word[new] = self.find(keys[own][new])
            counts.append(self.start[word + 1] - self.start[word])
            found.append(self.ids[gathered(self.start[word], counts[-1])])
        before = np.concatenate([[0], np.cumsum(np.concatenate(counts))])[np.searchsorted(starts, bounds)]
        rows = np.arange(len(bounds) - 1)
        out = np.full(before[-1] + len(rows), closing, np.uint32)
        free = np.ones(len(out), bool)
        free[before[1:] + rows] = False
        out[free] = np.concatenate(found)
        return out, before + np.arange(len(bounds))


@cache
def _words_of(tokenizer_file: str, special_as_text: bool) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokens(tokenizer_file, special_as_text)


def tokenize(documents: DataFrame, tokenizer_file: str, window: int, closing: int = 0, special_as_text: bool = False) -> DataFrame:
    """Pieces of at most ``window`` ids of every text: doc_id, start, length, doc_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit values. A null text counts as empty and gives the
    closing id alone. Strings of the tokenizer's special tokens get those tokens' ids, as in a plain call of
    the tokenizer; with ``special_as_text`` they are text like any other. The tokenizer file must lie at the same path on every machine.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _words_of(tokenizer_file, special_as_text)
        for batch in batches:
            for row, bounds, data in slices(batch.column(1)):
                ids, at = encoder.encode(data, bounds, closing)
                total = np.diff(at)
                count = -(-total // window)
                owner = np.repeat(np.arange(len(total)), count)
                start = gathered(np.zeros(len(count), np.int64), count) * window
                length = np.minimum(total[owner] - start, window)
                cuts = np.append(at[owner] + start, len(ids)).astype(np.int32) * 4
                held = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + row)), pa.array(start), pa.array(length), pa.array(total[owner]), held],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


class TightestWindow:
    """Segment tree over remaining capacities: which is the smallest open one of at least a given size?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def at_least(self, size: int) -> int | None:
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of piece lengths.

    Returns rows (length, first rank, pieces a sequence, first sequence, offset): from that rank on,
    pieces of that length go so many to a sequence, into consecutive sequences, from that offset.
    The next piece of the same length fits tightest where the last one went, so whole runs of equal
    windows are filled at once; the number of rows depends on the capacity, not on the counts.
    """
    windows: dict[int, list[tuple[int, int]]] = defaultdict(list)
    tree, rows, sequences = TightestWindow(capacity), [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            windows[room].append((first, n))
            tree.mark(room, True)

    for size in sorted((s for s in counts if s > 0), reverse=True):
        rank, left = 0, counts[size]
        while left:
            room = tree.at_least(size)
            if room is None:
                room, first = capacity, sequences
                n = -(-left // (capacity // size))
                sequences += n
            else:
                first, n = windows[room].pop()
                tree.mark(room, bool(windows[room]))
            each = room // size
            whole = min(n, left // each)
            rows.append((size, rank, each, first, capacity - room))
            taken, rest = whole * each, 0
            put(room - each * size, first, whole)
            if whole < n and left > taken:
                rest = left - taken
                put(room - rest * size, first + whole, 1)
                taken, whole = left, whole + 1
            put(room, first + whole, n - whole)
            rank, left = rank + taken, left - taken
    return np.array(rows, np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Add ``rank``: a gapless number from 0 among all pieces of the same length.

    Pieces of one length are numbered in buckets, then shifted by the sizes of earlier buckets, so a
    length that very many pieces share is spread over tasks.
    """
    buckets = max(256, total // BUCKET_ROWS)
    put = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = put.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    order = [c for c, kind in put.dtypes if c not in ("length", "bucket") and not kind.startswith("map")]
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order)) - 1
    return put.withColumn("own", own).join(shifts, ["length", "bucket"]).withColumn("rank", F.col("own") + F.col("shift")).drop("own", "shift", "bucket")


def pack(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, start and length (1 to ``window``).

    Pieces in a sequence lie gaplessly from offset 0. Repeated rows are packed as often as they occur;
    an empty table gives an empty result. ``pieces`` is read several times: pass a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row a length
    plan = best_fit_plan(counts, window)
    ranked = _numbered(pieces, sum(counts.values()))
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.int64(1) << 50  # beyond any rank, so that (length, rank) is one sortable number
        keys = plan[:, 0] * reach + plan[:, 1]
        order = np.argsort(keys)
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, each, sequence, offset = plan[order[np.searchsorted(keys[order], length * reach + rank, "right") - 1]].T
            step = rank - first
            added = [pa.array(sequence + step // each), pa.array(offset + step % each * length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-2]), *added], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 1024, closing: int = 0, carry: dict[str, Column] | None = None, special_as_text: bool = False) -> DataFrame:
    """Tokenise and pack all documents; one row for each piece.

    ``carry`` names what each piece takes along, as columns over the pieces of `tokenize`; by default
    its ``ids``. Carrying a digest instead keeps the tokens out of the shuffle.
    """
    carry = {"ids": F.col("ids")} if carry is None else carry
    pieces = tokenize(documents, tokenizer_file, window, closing, special_as_text)
    return pack(saved(pieces.select("doc_id", "start", "length", *(c.alias(n) for n, c in carry.items()), "doc_tokens")), window)
