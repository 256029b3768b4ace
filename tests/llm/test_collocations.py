"""Collocations against a direct count over invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lateflow.llm import collocations as module
from lateflow.llm.collocations import collocations
from lateflow.llm.text import slices

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in found.items():
        inside = any(
            other == lang and len(longer) > len(words) and 100 * b >= 80 * a and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), b in found.items()
        )
        cuts = [(2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if not inside:
            out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


def invented(n: int) -> list[tuple]:
    """Made-up texts over few words, with a passage that many share, odd separators and nulls."""
    draw = random.Random(3)
    words = ["the", "The", "of", "city", "é", "É", "a\x01b", "x", "new", "york", " "]
    texts = []
    for i in range(n):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "? "]) for _ in range(draw.randrange(60)))
        texts.append((text + ("one two three four five one two three" if i % 3 == 0 else ""), draw.choice(["en", "en", "en-US", None, ""])))
    return texts + [(None, "en"), ("", None), (" \t.", "fr")]


@pytest.mark.parametrize("group_suffixes, longest", [(1_000_000, 4), (40, 4), (40, 3)])
def test_equals_a_direct_count(spark, monkeypatch, group_suffixes, longest):
    monkeypatch.setattr(module, "GROUP_SUFFIXES", group_suffixes)
    monkeypatch.setattr(module, "slices", lambda texts, limit=500: slices(texts, limit))  # many slices a batch
    rows = invented(300)
    documents = spark.createDataFrame([(*row, "other") for row in rows], "text string, lang string, n string").repartition(5)
    found = collocations(documents, least=10, longest=longest, top=40)
    assert found.columns == COLUMNS
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows, 10, longest, 40))


def test_without_phrases(spark):
    schema = "text string, lang string"
    assert collocations(spark.createDataFrame([], schema)).collect() == []
    assert collocations(spark.createDataFrame([("one two", "en"), (None, None)], schema)).collect() == []
