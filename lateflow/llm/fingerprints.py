"""Document fingerprints by locally consistent parsing.

A text is a sequence of byte names. At each level, runs of one name become one symbol, deterministic
coin tossing gives neighbouring symbols different small labels, and the labels' local maxima cut the
sequence into phrases, which get names for the next level. Where a phrase ends depends only on a few
symbols around it, so equal stretches of two texts get equal phrases inside, whatever precedes them.
"""

from __future__ import annotations

import pyarrow as pa
import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lateflow.llm.text import EXACT, hashes, mixed, slices

#: Phrases count from this level on (about 30 bytes and more), up to the level of the whole text.
FIRST_LEVEL = 3

#: Minima that stand for the set of phrases, 16 bits each.
MINIMA = 128

_SEEDS = np.random.default_rng(13).integers(0, 2**64, (2, MINIMA), np.uint64) | np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _tossed(names: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Labels below 8 for a sequence without equal neighbours: twice the lowest bit in which a name
    differs from the one before it, plus that bit, repeated until the labels are small."""
    for _ in range(4):
        before = np.roll(names, 1)
        before[opens] = ~names[opens]
        low = (names ^ before) & (~(names ^ before) + np.uint64(1))
        place = np.log2(low.astype(np.float64)).astype(np.uint64)
        names = place * np.uint64(2) + ((names >> place) & np.uint64(1))
    return names


def _parsed(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level's phrases, and the rows' bounds among them."""
    n = len(names)
    opens = np.zeros(n, bool)
    opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    run = opens | (names != np.roll(names, 1))
    at = np.flatnonzero(run)
    length = np.diff(np.append(at, n)).astype(np.uint64)
    names, opens = np.where(length > 1, mixed(names[at] + length * _ODD), names[at]), opens[at]
    labels = _tossed(names, opens)
    left, right = np.roll(labels, 1), np.roll(labels, -1)
    peak = (labels > left) & (labels >= right) & ~np.roll(opens, 1)
    cut = np.flatnonzero(opens | peak)
    place = np.arange(len(names)) - np.repeat(cut, np.diff(np.append(cut, len(names))))
    phrases = mixed(np.add.reduceat(mixed(names + (place + 1).astype(np.uint64) * _ODD), cut))
    return phrases, np.searchsorted(cut, np.searchsorted(at, bounds))


def signatures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every row of a slice, the minima over its phrases of all levels from FIRST_LEVEL on."""
    least = np.full((len(bounds) - 1, MINIMA), 2**64 - 1, np.uint64)
    names, at, level, rows = mixed(data.astype(np.uint64) + _ODD), bounds, 0, np.arange(len(bounds) - 1)
    whole = hashes(data, bounds[:-1], bounds[1:], EXACT)
    while len(names) and len(rows):
        names, at = _parsed(names, at)
        level += 1
        if level >= FIRST_LEVEL:
            for row, a, b in zip(rows.tolist(), at[:-1].tolist(), at[1:].tolist()):
                for k in range(a, b, 4096):
                    np.minimum(least[row], ((names[k : min(b, k + 4096), None] ^ _SEEDS[0]) * _SEEDS[1]).min(0), out=least[row])
            going = np.diff(at) > 1
            kept = np.repeat(going, np.diff(at))
            names, rows, at = names[kept], rows[going], np.concatenate([[0], np.cumsum(np.diff(at)[going])])
    np.minimum(least, (whole[:, None] ^ _SEEDS[0]) * _SEEDS[1], out=least)
    return (mixed(least) >> np.uint64(48)).astype(">u2")


def fingerprint(text: Column) -> Column:
    """Hexadecimal fingerprint of a text; equal texts have equal ones. Null counts as the empty text."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        found = [row.tobytes().hex() for _, bounds, data in slices(texts) for row in signatures(data, bounds)]
        return pa.array(found, pa.string())

    return of(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, from 0 to 1 (equal texts: 1)."""

    @F.arrow_udf("double")
    def of(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(bytes.fromhex("".join(x.to_pylist())), ">u2").reshape(-1, MINIMA) for x in (lefts, rights))
        same = (a == b).mean(1)
        return pa.array(2 * same / (1 + same))

    return of(left, right)
