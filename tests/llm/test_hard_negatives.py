"""Hard negatives against scores of all pairs, over invented vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lateflow.llm.hard_negatives import best_rows, hard_negatives, packed_tree, scaled


def expected(rows, anchors, positives, negatives, window):
    rows = [r for r in rows if None not in r]
    out = []
    for a, label, vector in (r for r in rows if anchors(r[0])):
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, _, v in rows}
        order = lambda ids: sorted(ids, key=lambda i: (-score[i], i))
        for p in order(i for i, other, _ in rows if other == label and i != a)[:positives]:
            fits = (i for i, other, _ in rows if other != label and window[0] * score[p] <= 100 * score[i] <= window[1] * score[p])
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(order(fits)[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [9, 10**9])
def test_equals_all_pairs(spark, scale):
    draw = random.Random(11)
    rows = [(i, draw.choice([0, 1, 1, 2]), [draw.randrange(-scale, scale) for _ in range(6 - (i % 40 == 3))]) for i in range(700)]
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(60)] + [(5000, None, [1] * 6), (5001, 1, None), (5002, 9, [0] * 6)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>").withColumn("block", F.lit("other"))
    found = hard_negatives(table.repartition(6), F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, lambda i: i % 10 == 0, 5, 3, (50, 95))


def test_a_tree_leaves_boxes_out_and_misses_nothing():
    draw = np.random.default_rng(2)
    vectors = np.concatenate([draw.integers(-5, 5, (400, 4)) + centre for centre in ([90, 0, 0, 0], [0, 90, 0, 0], [-90, 0, 0, 0])]).astype(float)
    tree = packed_tree(vectors, leaf=32)
    leaves = [own for own, inner in zip(tree.rows, tree.children) if not inner]
    assert sorted(np.concatenate(leaves)) == list(range(1200)) and max(map(len, leaves)) <= 32
    ids, labels, query = np.arange(1200), np.zeros(1200, int), np.array([[10.0, 1, 0, 0]])
    one = lambda value: np.array([value])
    _, found, score = best_rows(tree, ids, labels, query, one(-1), one(0), one(-(10**9)), one(800), True, 5)
    every = (query @ vectors.T)[0].astype(int)
    best = sorted((i for i in ids if every[i] <= 800), key=lambda i: (-every[i], i))[:5]
    assert list(found) == best and list(score) == [every[i] for i in best]


def test_odd_vectors(spark):
    rows = [([0.5, -0.001],), (None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([],)]
    found = spark.createDataFrame(rows, "x array<float>").select(scaled(F.col("x"))).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, []]
    empty = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives(empty, F.col("id") % 2 == 0).collect() == []
    same = spark.createDataFrame([(0, 1, [1]), (2, 1, [1])], "id long, label int, vector array<long>")
    assert hard_negatives(same, F.col("id") % 2 == 0).collect() == []
