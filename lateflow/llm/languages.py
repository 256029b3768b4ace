"""Language identification with bit-sliced n-gram filters.

Every language has a Bloom filter of its frequent byte n-grams. The filters lie side by side: one
table whose entries hold a bit for each language, in as many 32-bit words as that takes, so that a few
look-ups return all languages that contain an n-gram. A text's language is the one that contains most
of its n-grams, after the hits expected from false positives are taken off. If that language contains
far fewer of them than of its own texts' n-grams, the text is in none of the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.llm.samples import sampled_by_group
from lateflow.llm.text import NO_LETTER, mixed, slices

GRAM = 5
UNKNOWN = "und"

#: Entries of the filter table (a power of two) and look-ups for each n-gram.
ENTRIES, LOOKUPS = 1 << 18, 3

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[NO_LETTER] = 32
_LOWER[65:91] += 32


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixed 64-bit names of all n-grams that hold a letter, and the rows' bounds among them."""
    letters = _LOWER[data]
    n = max(0, len(data) - GRAM + 1)
    names = np.zeros(n, np.uint64)
    for k in range(GRAM):
        names = names * np.uint64(256) + letters[k : k + n]
    kept = names != sum(32 << (8 * k) for k in range(GRAM))
    for k in range(1, GRAM):
        across = bounds[1:-1] - k
        kept[across[(across >= 0) & (across < n)]] = False
    before = np.concatenate([[0], np.cumsum(kept), np.full(GRAM, kept.sum())])
    return mixed(names[kept]), before[np.minimum(bounds, len(before) - 1)]


def _entries(names: np.ndarray) -> list[np.ndarray]:
    return [((names >> np.uint64(20 * k)) & np.uint64(ENTRIES - 1)).astype(np.int64) for k in range(LOOKUPS)]


@dataclass
class LanguageFilters:
    """``table`` has a row for every 32 languages; ``least`` is the share of n-grams that a language's texts exceed."""

    languages: list[str]
    table: np.ndarray
    false_share: np.ndarray
    least: np.ndarray

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the n-grams that each language contains, and all its n-grams."""
        names, at = grams(data, bounds)
        first, *others = _entries(names)
        hits = np.empty((len(bounds) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            if k % 32 == 0:
                masks = self.table[k // 32][first]
                for more in others:
                    masks &= self.table[k // 32][more]
            hits[:, k] = np.diff(np.concatenate([[0], np.cumsum((masks >> np.uint32(k % 32)) & np.uint32(1), dtype=np.int64)])[at])
        return hits, np.diff(at)


def fit_filters(labelled: DataFrame, sample: int = 400, frequent: int = 4000) -> LanguageFilters:
    """Fit filters on (text, lang), at most ``sample`` texts of each language.

    The sample is taken by hash of the text, so it doesn't depend on the table's layout. A language's filter
    holds its ``frequent`` commonest n-grams, each text counting an n-gram once, so that stray foreign
    passages don't enter. A language's least share is half of what all but the lowest hundredth of its
    texts reach with n-grams that other texts of the language hold too; one with a single text has none.
    """
    usable = labelled.where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in usable.select("lang").distinct().collect())  # one row a language
    table = np.zeros((-(-len(languages) // 32), ENTRIES), np.uint32)
    false_share, least = np.zeros(len(languages)), np.zeros(len(languages))
    taken = sampled_by_group(usable, sample, "lang").toArrow()  # at most ``sample`` texts a language
    for k, language in enumerate(languages):
        texts = taken.filter(pc.equal(taken["lang"], language))["text"]
        seen = []
        for _, bounds, data in slices(texts):
            names, at = grams(data, bounds)
            seen += [names[a:b] for a, b in zip(at[:-1], at[1:])]
        names, counts = np.unique(np.concatenate([np.unique(own) for own in seen]), return_counts=True)
        kept = np.argsort(-counts, kind="stable")[:frequent]
        own_table, bit = table[k // 32], np.uint32(k % 32)
        for entries in _entries(names[kept]):
            own_table[entries] |= np.uint32(1) << bit
        false_share[k] = ((own_table >> bit) & np.uint32(1)).mean() ** LOOKUPS
        common = names[kept[counts[kept] > 1]]
        least[k] = np.quantile([np.isin(own, common).mean() for own in seen if len(own)] or [0.0], 0.01) / 2
    return LanguageFilters(languages, table, false_share, least)


def language(text: Column, filters: LanguageFilters) -> Column:
    """The language of a text as a struct of ``lang``, ``score``, ``share`` and ``nearest``.

    ``score`` is the winner's share of all languages' corrected hits, ``share`` the part of the text's
    n-grams that the winner contains; both go from 0 to 1. A text with no more than the winner's least
    share is `und`; ``nearest`` names the winner all the same. A null text and one without any letter are `und` with score and share 0, as is any
    text of an unfitted model.
    Ties go to the first language in alphabetical order.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("share"), F.lit(UNKNOWN).alias("nearest"))
    if not filters.languages:
        return unknown

    @F.arrow_udf("lang string, score double, share double, nearest string")
    def predict(texts: pa.Array) -> pa.Array:
        winners, nearest, scores, shares = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
        for _, bounds, data in slices(texts):
            hits, total = filters.counts(data, bounds)
            right = np.maximum(hits - total[:, None] * filters.false_share, 0) / (1 - filters.false_share)
            share = np.clip(right.max(1) / np.maximum(total, 1), 0, 1)
            winner = right.argmax(1)
            winners.append(np.where(share > filters.least[winner], winner, len(filters.languages)))
            nearest.append(winner)
            shares.append(share)
            scores.append(np.clip(right.max(1) / np.maximum(right.sum(1), 1e-9), 0, 1))
        names = pa.array([*filters.languages, UNKNOWN], pa.string())
        found, best = (names.take(pa.array(np.concatenate(x))) for x in (winners, nearest))
        return pa.StructArray.from_arrays([found, pa.array(np.concatenate(scores)), pa.array(np.concatenate(shares)), best], ["lang", "score", "share", "nearest"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
