"""Case folding: hand-worked status histories, quarantines, replays and re-scoring."""

from __future__ import annotations

import datetime as dt

from lateflow import schemas
from lateflow.operators import cases

T0 = dt.datetime(2024, 1, 1, 9)
T1, T2, T3 = (T0 + dt.timedelta(hours=h) for h in (1, 2, 3))


def _requests(spark, rows):
    return spark.createDataFrame(rows, schemas.CASE_REQUESTS)


def _scores(spark):
    return spark.createDataFrame([(f"o{i}", 0.5 + i / 100) for i in range(1, 7)], "order_id string, delay_risk_score double")


def _cases_by_request(spark):
    # made-up console requests for the test
    reqs = [(f"r{i}", f"o{i}", "Medium", "", "", T0) for i in range(1, 6)]
    created = cases.create_cases(_requests(spark, reqs), _scores(spark)).clean
    ids = {r.order_id: r.case_id for r in created.collect()}
    return created, ids


def test_status_histories(spark):
    created, ids = _cases_by_request(spark)
    updates = [
        (ids["o2"], "In Progress", T1, 1),
        (ids["o2"], "Resolved", T2, 2),
        (ids["o3"], "Resolved", T1, 1),
        (ids["o3"], "Open", T2, 2),
        (ids["o4"], "Resolved", T1, 1),
        (ids["o4"], "Open", T2, 2),
        (ids["o4"], "Resolved", T3, 3),
        (ids["o5"], "Cancelled", T1, 1),
        ("00000000-0000-0000-0000-000000000000", "Resolved", T1, 1),
        (ids["o5"], "resolved", T2, 2),
    ]
    upd = spark.createDataFrame(list(reversed(updates)) + updates[:2], schemas.CASE_UPDATES)
    folded = cases.update_case_status(created, upd)
    got = {r.order_id: (r.status, r.updated_at, r.resolved_at) for r in folded.clean.collect()}
    assert got == {
        "o1": ("Open", T0, None),
        "o2": ("Resolved", T2, T2),
        "o3": ("Open", T2, T1),
        "o4": ("Resolved", T3, T3),
        "o5": ("Cancelled", T1, None),
    }
    reasons = sorted(r.reason for r in folded.quarantine.collect())
    assert reasons == ["invalid status", "unknown case"]
    assert sorted(r.order_id for r in cases.list_cases(folded.clean, "Open").collect()) == ["o1", "o3"]
    assert cases.list_cases(folded.clean, "All").count() == 5


def test_requests_are_validated_and_idempotent(spark):
    # made-up console requests, with a retry, a bad priority and an unscored order
    reqs = [
        ("r1", "o1", None, None, "note", T0),
        ("r1", "o1", None, None, "note", T0),
        ("r2", "o2", "URGENT", "a", "", T0),
        ("r3", "o9", "Low", "a", "", T0),
        ("r4", "o1", " Medium", "a", "", T0),
        ("r5", "o1", "Low", "  ", "", T0),
    ]
    out = cases.create_cases(_requests(spark, reqs), _scores(spark))
    created = {r.case_id: r for r in out.clean.collect()}
    assert len(created) == 2
    first = created[_md5_uuid("r1")]
    assert (first.priority, first.status, first.assigned_to, first.notes) == ("High", "Open", None, "note")
    assert first.created_at == first.updated_at == T0 and first.resolved_at is None
    assert created[_md5_uuid("r5")].assigned_to == "  "
    reasons = {r.request_id: r.reason for r in out.quarantine.collect()}
    assert reasons == {"r2": "invalid priority", "r3": "order has no risk score", "r4": "invalid priority"}


def _md5_uuid(text: str) -> str:
    import hashlib

    h = hashlib.md5(text.encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
