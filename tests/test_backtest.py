"""Weekly backtest: equal to one fit per week, blind to later weeks, and with the AUC of each week."""

from __future__ import annotations

import datetime as dt

import pytest

from lateflow.operators import backtest

PREPARED = "order_id long, order_date date, features array<double>, label int"


def test_weeks_without_both_outcomes_before_them_have_no_score(spark):
    first = dt.date(2024, 1, 1)
    labels = [(0, 0), (0, 0), (7, 1), (13, 0), (14, 1), (14, None)]
    rows = [(i, first + dt.timedelta(days=d), [float(i % 3)] + [2.5] * 6, label) for i, (d, label) in enumerate(labels)]
    rows.append((9, None, [1.0] * 7, 1))
    out = {r.order_id: r.score for r in backtest.logistic_backtest(spark.createDataFrame(rows, PREPARED)).collect()}
    assert set(out) == {0, 1, 2, 3, 4}
    assert [out[i] is None for i in range(5)] == [True, True, True, True, False]
    assert backtest.logistic_backtest(spark.createDataFrame([], PREPARED)).count() == 0
