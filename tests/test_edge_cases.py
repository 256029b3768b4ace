"""Hand-worked edge cases: delays, lateness, daily KPIs, reasons, rounding, bands, histogram."""

from __future__ import annotations

import datetime as dt

import pytest

from lateflow import schemas
from lateflow.functions.expressions import risk_band, round_ratio, round_score
from lateflow.operators import facts, kpis, risk, staging
from pyspark.sql import functions as F

T = dt.datetime
D = dt.date


def _deliveries(spark):
    ten = T(2024, 1, 1, 10)
    rows = [
        ("o1", ten, T(2024, 1, 1, 10, 5), " Traffic "),
        ("o2", ten, T(2024, 1, 1, 9, 57), "Traffic"),
        ("o3", ten, ten, ""),
        ("o4", ten, None, None),
        ("o5", T(2024, 1, 2, 10), T(2024, 1, 2, 10, 0, 30), "  "),
        ("o6", T(2024, 1, 2, 10), T(2024, 1, 2, 10, 10), None),
        ("o7", None, T(2024, 1, 5, 10), None),
        ("o9", ten, ten, None),
    ]
    full = [(o, p, a, "On Time", r, 1.0, None, T(2024, 1, 1, 12)) for o, p, a, r in rows]
    return spark.createDataFrame(full, schemas.DELIVERIES)


def _orders(spark):
    dates = {"o1": D(2024, 1, 1), "o2": D(2024, 1, 1), "o3": D(2024, 1, 1), "o4": D(2024, 1, 1)}
    dates.update({"o5": D(2024, 1, 2), "o6": D(2024, 1, 2), "o7": D(2024, 1, 5), "o8": D(2024, 1, 5)})
    return spark.createDataFrame(
        [(o, "c", d, T(2024, 1, 1)) for o, d in dates.items()], schemas.ORDERS
    )


@pytest.fixture()
def fact(spark):
    return facts.delivery_fact(_orders(spark), staging.merge_delivery_updates(_deliveries(spark)))


def test_delay_and_lateness(fact):
    got = {r.order_id: (r.delay_minutes, r.is_late) for r in fact.collect()}
    assert got == {
        "o1": (5.0, 1),
        "o2": (-3.0, 0),
        "o3": (0.0, 0),
        "o4": (None, None),
        "o5": (0.5, 1),
        "o6": (10.0, 1),
        "o7": (None, None),
    }


def test_daily_ontime(fact):
    got = {r.order_date: tuple(r)[1:] for r in kpis.daily_ontime(fact).collect()}
    assert got == {
        D(2024, 1, 1): (4, 1, 0.6667, 0.67),
        D(2024, 1, 2): (2, 2, 0.0, 5.25),
        D(2024, 1, 5): (1, None, None, None),
    }


def test_reasons_headline_and_trailing(fact):
    reasons = {r.reason: r.occurrences for r in kpis.delay_reasons(fact).collect()}
    assert reasons == {"Unknown": 2, "Traffic": 1}
    daily = kpis.daily_ontime(fact)
    assert [tuple(r) for r in kpis.latest_day(daily).collect()] == [(D(2024, 1, 5), 1, None)]
    (t,) = kpis.trailing_kpis(daily).collect()
    assert t.on_time_7d == pytest.approx(4 / 7)
    assert t.avg_delay_7d == pytest.approx((0.67 + 5.25) / 2)
    (h,) = kpis.ops_headline(daily).collect()
    assert (h.latest_date, h.latest_deliveries, h.latest_late_deliveries, h.latest_on_time_rate) == (
        D(2024, 1, 5),
        1,
        None,
        None,
    )
    assert kpis.trailing_kpis(daily.where(F.lit(False))).count() == 0
    assert kpis.ops_headline(daily.where(F.lit(False))).count() == 0


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 160), (159, 160), (1, 2), (-1, 2), (5, 0), (2, 3)], "p long, q long")
    got = [r[0] for r in df.select(round_ratio(F.col("p"), F.col("q"), 4)).collect()]
    assert got == [0.0063, 0.9938, 0.5, -0.5, None, 0.6667]
    on_time = df.select(round_ratio(F.col("q") - F.col("p"), F.col("q"), 4)).collect()[1][0]
    assert on_time == 0.0063


def test_bands_on_rounded_scores(spark):
    df = spark.createDataFrame([(0.84995,), (0.84994,), (0.59995,), (0.59994,), (None,), (float("nan"),)], "s double")
    got = [r[0] for r in df.select(risk_band(round_score("s"))).collect()]
    assert got == ["High", "Medium", "Medium", "Low", "Low", "Low"]


def test_histogram_and_filter(spark):
    q = spark.createDataFrame(
        [("a", 1.0, "s1", "p1"), ("b", 0.0, "s1", "p2"), ("c", 0.5, "s2", "p1"), ("d", None, "s2", "p2")],
        "order_id string, risk_score double, store_id string, delivery_partner_id string",
    )
    banded = risk.risk_bands(q)
    hist = {r.bin: r.orders for r in risk.risk_histogram(banded).collect()}
    assert hist == {29: 1, 0: 1, 15: 1}
    assert risk.filter_queue(banded, bands=[]).count() == 0
    assert risk.filter_queue(banded, bands=["High", "Low"], stores=[]).count() == 4
    assert risk.filter_queue(banded, bands=["Low"], stores=["s2"], partners=["p2"]).count() == 1


def test_entity_examples(spark):
    df = spark.createDataFrame([("1",), ("2",), ("2",)], "order_id string")
    got = {r.order_id: (r.store_key, r.partner_key) for r in facts.entity_map(df).collect()}
    assert got == {"1": ("store_011", "partner_161"), "2": ("store_006", "partner_006")}


def test_partner_decides_store(spark, sf0001):
    from lateflow.plans import reports

    rows = reports.entity_map(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert (int(r.partner_key[-3:]) - 1) % 50 == int(r.store_key[-3:]) - 1


def test_reasons_keep_case_tabs_and_scripts(spark):
    rows = [
        ("a", "traffic"),
        ("b", "Traffic"),
        ("c", "Traffic\t"),
        ("d", "\u00a0Traffic"),
        ("e", "  Traffic  "),
        ("f", "   "),
    ]
    fact = spark.createDataFrame(
        [(o, 1, r) for o, r in rows], "order_id string, is_late int, reasons_if_delayed string"
    )
    got = {r.reason: r.occurrences for r in kpis.delay_reasons(fact).collect()}
    assert got == {"traffic": 1, "Traffic": 2, "Traffic\t": 1, "\u00a0Traffic": 1, "Unknown": 1}


def test_delay_ignores_session_time_zone(spark):
    from lateflow.functions.expressions import delay_minutes

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [(T(2024, 3, 10, 1, 30), T(2024, 3, 10, 3, 30, 0, 250)), (T(2024, 11, 3, 0, 59), T(2024, 11, 3, 1, 1))],
            "p timestamp_ntz, a timestamp_ntz",
        )
        got = [r[0] for r in df.select(delay_minutes("a", "p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [120 + 250 / 60_000_000, 2.0]
