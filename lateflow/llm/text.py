"""Words of whole Arrow text columns as numpy arrays, without a Python loop over words.

A slice holds the UTF-8 bytes of some rows in one array. Words are maximal runs without ASCII
white space; each gets a 64-bit hash from one running sum over the slice (a polynomial in an odd
base modulo 2**64 over random letter codes, then mixed), so the cost is a few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

#: All ASCII but letters, for words without digits and punctuation.
NO_LETTER = np.arange(256) < 128
NO_LETTER[65:91] = NO_LETTER[97:123] = False

#: A random code for each byte; FOLDED gives A-Z the codes of a-z.
EXACT = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, at least n of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + (1 << 16)), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other (a finaliser, one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte bounds of the rows, bytes) for runs of rows of about ``limit`` bytes.

    Rows are never split: a longer text is a slice of its own. Null counts as the empty text.
    """
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]]
        row = end


def words(data: np.ndarray, bounds: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of non-``blank`` bytes, and for each row the number before it (plus the total)."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(blank[data], out=solid[1:-1])
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = bounds[1:-1]
    inner = inner[inner < len(data)]
    opens[inner] = solid[inner + 1]
    inner = inner[inner > 0]
    closes[inner - 1] = solid[inner]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with the capital letters of Latin-1 in lower case (those of ASCII as well)."""
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + np.uint8(32) * (capital | (data >= 65) & (data < 91))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they lie."""
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(of_words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within rows, and for each row the number before it.

    A row with fewer words has its whole sequence as its one shingle; a row without words has none.
    """
    counts = np.diff(first)
    total = len(of_words)
    runs = np.zeros(total, np.uint64)
    for k in range(size):
        runs[: total - k] += mixed(of_words[k:] + np.uint64(k + 1)) if total > k else 0
    full = np.ones(total, bool)
    for k in range(1, size):
        at = first[1:] - k
        full[at[(counts >= k)]] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = of_words[first[row] : first[row + 1]]
        runs[first[row]] = sum(int(x) for x in mixed(own + np.arange(1, len(own) + 1, dtype=np.uint64))) % (1 << 64)
        full[first[row]] = True
    kept = np.concatenate([[0], np.cumsum(full)])
    return mixed(runs[full]), kept[first]


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - starts, lengths)
