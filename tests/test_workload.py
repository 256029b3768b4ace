"""Open orders at placement, partners against their peers, and distances of any size, on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lateflow.operators import kpis, workload

FACT = "order_id long, store_id string, delivery_partner_id string, promised_time timestamp_ntz, actual_time timestamp_ntz, is_late int"


def test_open_orders_match_a_pairwise_count(spark):
    chance = random.Random(7)
    start = dt.datetime(1969, 12, 30, 22)
    orders, fact = [], []
    for i in range(120):
        store = chance.choice("aab")
        placed = start + dt.timedelta(minutes=20 * chance.randrange(200))
        wait = chance.choice([None, -30, 0, 20, 90, 3000])
        arrived = None if wait is None else placed + dt.timedelta(minutes=wait)
        orders.append((i, placed))
        fact.append((i, store, store + chance.choice("12"), placed, arrived, None if wait is None else int(wait > 20)))
        if i % 10 == 0:  # a second attempt and one without a promise, neither of which counts
            fact.append((i, store, "x", placed + dt.timedelta(days=1), placed + dt.timedelta(days=9), 1))
            fact.append((i, store, "x", None, placed + dt.timedelta(days=9), None))
    found = workload.open_orders_at_placement(spark.createDataFrame(orders, "order_id long, placed_at timestamp_ntz"), spark.createDataFrame(fact, FACT))
    first = {}
    for row in fact:
        first.setdefault(row[0], row)
    placed_at = dict(orders)

    def still_open(order: int, column: int) -> int:
        at, key = placed_at[order], first[order][column]
        return sum(r[column] == key and placed_at[i] < at and r[4] is not None and r[4] > at for i, r in first.items())

    rows = {r.order_id: (r.store_open_orders, r.partner_open_orders) for r in found.collect()}
    assert rows == {i: (still_open(i, 1), still_open(i, 2)) for i in first}
    assert found.count() == 120 and max(n for n, _ in rows.values()) > 3


def test_open_orders_of_no_orders(spark):
    orders = spark.createDataFrame([], "order_id long, placed_at timestamp_ntz")
    assert workload.open_orders_at_placement(orders, spark.createDataFrame([], FACT)).count() == 0


def test_partners_like_their_peers_have_ratio_one(spark):
    day = lambda n: None if n is None else dt.date(2024, 1, n)
    # (partner, day, late, on time); partner c works alone on its last day, and nobody is late on the third
    counts = [("a", 1, 1, 1), ("b", 1, 2, 2), ("a", 2, 1, 3), ("c", 2, 2, 6), ("c", 4, 5, 0), ("b", 3, 0, 2), ("d", 3, 0, 1), ("a", None, 1, 0)]
    rows = [("s", p, day(d), int(i < late)) for p, d, late, fine in counts for i in range(late + fine)] + [("s", "a", day(1), None)]
    fact = spark.createDataFrame(rows, "store_id string, delivery_partner_id string, order_date date, is_late int")
    found = {r.delivery_partner_id: tuple(r)[2:] for r in kpis.partner_peer_comparison(fact).collect()}
    assert found == {"a": (6, 2, 2.0, 1.0), "b": (6, 2, 2.0, 1.0), "c": (8, 2, 2.0, 1.0), "d": (1, 0, 0.0, None)}


@pytest.mark.parametrize("given, mean", [([3e18, 1.0], 1.5e18), ([1e300, None], 1e300), ([float("nan"), 2.375], 2.38), ([-1.0, 0.0], -0.5)])
def test_distances_of_any_size_count(spark, given, mean):
    at = dt.datetime(2024, 1, 1)
    fact = spark.createDataFrame([("p", at, at, 0, km) for km in given], "delivery_partner_id string, promised_time timestamp_ntz, actual_time timestamp_ntz, is_late int, distance_km double")
    assert kpis.partner_scorecard(fact).first().avg_distance_km == pytest.approx(mean, rel=1e-15)
