"""Intervention outcomes and the forecast of late deliveries, on small invented rows and by their laws."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

from lateflow.operators import kpis
from lateflow.plans import reports


def test_first_case_decides_the_intervention(spark):
    noon, early, late = (dt.datetime(2024, 1, 5, h) for h in (12, 9, 15))
    orders = spark.createDataFrame(
        [(1, noon, 1), (2, noon, 0), (3, noon, 1), (4, None, None), (5, noon, 0)], "order_id long, promised_time timestamp_ntz, is_late int"
    )
    bands = spark.createDataFrame([(i, "High") for i in range(1, 6)], "order_id long, risk_band string")
    cases = spark.createDataFrame([(1, early), (1, late), (3, noon), (4, early), (5, early)], "order_id long, created_at timestamp_ntz")
    found = {r["intervention"]: tuple(r)[2:] for r in kpis.intervention_outcomes(orders, bands, cases).collect()}
    assert found == {"in time": (2, 2, 0.5), "none": (1, 1, 0.0), "too late": (1, 1, 1.0), "unknown": (1, 0, None)}


def test_every_order_has_one_intervention(spark, sf0001):
    rows = reports.intervention_outcomes(spark, sf0001).collect()
    assert sum(r["orders"] for r in rows) == reports.delay_features(spark, sf0001).count()
    assert len({(r["risk_band"], r["intervention"]) for r in rows}) == len(rows)


def test_forecast_is_the_median_of_earlier_days(spark):
    day = lambda n: None if n is None else dt.date(2024, 1, n)
    late = [("a", 1, 3), ("a", 2, 0), ("a", 4, 5), ("b", 4, 1), ("b", None, 2)]
    rows = [(s, day(d), int(i < n)) for s, d, n in late for i in range(n + 1)]
    fact = spark.createDataFrame(rows, "store_id string, order_date date, is_late int")
    found = {(r["store_id"], r["order_date"].day): tuple(r)[2:] for r in kpis.sla_breach_forecast(fact).collect()}
    assert found == {("a", 1): (3, None), ("a", 2): (0, 3.0), ("a", 4): (5, 0.0), ("a", 5): (None, 3.0), ("b", 4): (1, None), ("b", 5): (None, 1.0)}
    assert kpis.sla_breach_forecast(fact.limit(0)).count() == 0


def test_forecast_beats_the_previous_day(spark, sf001):
    by_store = defaultdict(list)
    for r in reports.sla_breach_forecast(spark, sf001).where("late_deliveries is not null").collect():
        by_store[r["store_id"]].append((r["order_date"], r["late_deliveries"], r["expected_late_deliveries"]))
    own, previous = [], []
    for rows in by_store.values():
        rows.sort()
        own += [abs(n - expected) for _, n, expected in rows[1:]]
        previous += [abs(b[1] - a[1]) for a, b in zip(rows, rows[1:])]
    assert len(own) >= 1000 and statistics.fmean(own) <= statistics.fmean(previous)
