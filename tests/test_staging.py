"""Staging laws: repeats collapse, conflicts are quarantined, the delivery merge is order-free."""

from __future__ import annotations

import datetime as dt

from lateflow import schemas
from lateflow.operators import staging
from tests.compare import normalise, sort_key

T = dt.datetime


def _rows(df):
    return sorted(normalise([tuple(r) for r in df.collect()]), key=sort_key)


def test_ingest_orders_repeats_and_conflicts(spark):
    d = dt.date(2024, 1, 1)
    raw = spark.createDataFrame(
        [
            ("a", "c1", d, T(2024, 1, 1)),
            ("a", "c1", d, T(2024, 1, 1)),
            ("b", None, None, T(2024, 1, 1)),
            ("b", None, None, T(2024, 1, 1)),
            ("c", "c1", d, T(2024, 1, 1)),
            ("c", "c2", d, T(2024, 1, 1)),
            ("C", "c3", d, T(2024, 1, 1)),
        ],
        schemas.ORDERS,
    )
    staged = staging.ingest_orders(raw)
    assert sorted(r.order_id for r in staged.clean.collect()) == ["C", "a", "b"]
    assert [(r.order_id, r.copies) for r in staged.quarantine.collect()] == [("c", 2)]
    check = {r.order_id: (r.copies, r.variants) for r in staging.order_key_check(raw).collect()}
    assert check == {"a": (2, 1), "b": (2, 1), "c": (2, 2)}
    assert _rows(staging.ingest_orders(raw.repartition(5).union(raw)).clean) == _rows(staged.clean)


def test_order_loads_serve_staging_and_key_check(spark):
    d, at = dt.date(2024, 1, 1), T(2024, 1, 1)
    rows = [("a", "c1", d, at)] * 3 + [("b", None, None, at)] * 2 + [("c", "c1", d, at), ("c", None, d, at), ("c", None, d, at), ("e", "c1", None, at)]
    raw = spark.createDataFrame(rows, schemas.ORDERS)
    loads, staged = staging.order_loads(raw), staging.ingest_orders(raw)
    found = staging.staged_loads(loads)
    for mine, expected in ((found.clean, staged.clean), (found.quarantine, staged.quarantine), (staging.repeated_loads(loads), staging.order_key_check(raw))):
        assert mine.dtypes == expected.dtypes and _rows(mine) == _rows(expected) != []


def _feed(spark, rows):
    return spark.createDataFrame(
        [(o, p, a, s, None, 1.0, None, i) for o, p, a, s, i in rows], schemas.DELIVERIES
    )


def test_merge_latest_version_wins_even_with_fewer_values(spark):
    p = T(2024, 1, 1, 10)
    feed = _feed(
        spark,
        [
            ("o1", p, T(2024, 1, 1, 10, 5), "Delayed", T(2024, 1, 1, 11)),
            ("o1", p, None, "Pending", T(2024, 1, 1, 12)),
            ("o1", None, None, "Failed", T(2024, 1, 1, 9)),
            ("o1", None, T(2024, 1, 1, 13), "On Time", T(2024, 1, 1, 13)),
            ("o2", p, T(2024, 1, 1, 10), "On Time", T(2024, 1, 1, 11)),
            ("o2", p, T(2024, 1, 1, 10), "On Time", T(2024, 1, 1, 11)),
        ],
    )
    got = {(r.order_id, r.promised_time): r.delivery_status for r in staging.merge_delivery_updates(feed).collect()}
    assert got == {("o1", p): "Pending", ("o1", None): "On Time", ("o2", p): "On Time"}


def test_merge_is_associative_and_order_free(spark, sf001):
    from lateflow.sources.staged import read_deliveries

    feed = read_deliveries(spark, sf001)
    a, b = feed.randomSplit([0.5, 0.5], seed=7)
    whole = _rows(staging.merge_delivery_updates(feed))
    assert _rows(staging.merge_delivery_updates(b, staging.merge_delivery_updates(a))) == whole
    assert _rows(staging.merge_delivery_updates(feed.union(b).repartition(3))) == whole


def test_orphans(spark):
    p = T(2024, 1, 1, 10)
    feed = _feed(spark, [("o1", p, None, "Pending", p), ("O1", p, None, "Pending", p)])
    orders = spark.createDataFrame([("o1", "c", None, p)], schemas.ORDERS)
    assert [r.order_id for r in staging.orphan_deliveries(feed, orders).collect()] == ["O1"]
