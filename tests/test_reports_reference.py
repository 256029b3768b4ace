"""Every report with reference SQL gives the same rows as DuckDB on the staged tables."""

from __future__ import annotations

import os

import pytest

from lateflow.plans import casework, jobs, modeling, reference_sql, reports
from tests import compare

MODULES = (reports, modeling, casework, jobs)
# Streams are checked with several batches, a replay and a restart in test_streams.
REPORTS = sorted(
    n.lower() for n in dir(reference_sql) if n.isupper() and not n.startswith(("_", "STREAM_"))
)


def _plan(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def connection(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, sf001, connection, name):
    problem = compare.diff(_plan(name)(spark, sf001), connection, getattr(reference_sql, name.upper()))
    assert problem is None, problem


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale factors")
    con = compare.duck(odd)
    for name in ("delivery_fact", "daily_ontime", "partner_scorecard", "delay_features", "risk_bands", "update_case_status"):
        problem = compare.diff(_plan(name)(spark, odd), con, getattr(reference_sql, name.upper()))
        assert problem is None, (name, problem)
