"""Mixing sources: targets against step-by-step sharing, and what the mix takes against the targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lateflow.llm.mixing import emitted, mix, word_count


def shared(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left, free = left - sum(most * sizes[s] for s in full), free - full
    return target


def test_sources_come_near_their_targets(spark):
    draw = random.Random(5)
    names = ["hot"] * 8 + ["b", "é", "Z", "", None, "tiny"]
    rows = [(i % 900, draw.choice(names[: 13 if i % 50 else 14]), " ".join(["w"] * draw.choice([0, 1, 3, 40, 200])), i) for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, target long").repartition(7)
    mixed = mix(documents, word_count(F.col("text")), [5, 2, 1])
    found = mixed.collect()
    assert len(found) == len(rows)
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        assert 0 <= r.copies <= 2
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(shared(sizes)[r.source])
        assert abs(taken[r.source] - r.target) <= 200  # the largest document
    again = mix(documents.repartition(3), word_count(F.col("text")), [5, 2, 1])
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert emitted(mixed).count() == sum(r.copies for r in found)


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string"
    assert mix(spark.createDataFrame([], schema), word_count(F.col("text")), [1]).collect() == []
    rows = [(None, None, None), (1, None, " \n"), (1, None, " \n")]
    found = mix(spark.createDataFrame(rows, schema), word_count(F.col("text")), [1]).collect()
    assert [(r["size"], r.target) for r in found] == [(0, 0.0)] * 3


def test_word_count(spark):
    texts = ["", " ", "a", " a\tb c \x0b d\r\n", "w " * 5000, None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(word_count(F.col("text"))).collect()] == [0, 0, 1, 3, 5000, 0]
