"""Published-table store, views over it, and the range split of parallel database reads."""

from __future__ import annotations

import datetime as dt
import os
import threading

from lateflow import schemas
from lateflow.sources.jdbc import range_predicates


def test_range_predicates_cover_every_value_once():
    preds = range_predicates("x", 0, 100, 4)
    assert len(preds) == 5 and preds[-1] == "x IS NULL"
    values = list(range(-5, 110, 3))

    def holds(v, pred):
        if "IS" in pred:
            return False
        for part in pred.split(" AND "):
            _, op, bound = part.split(" ")
            if (op == ">=" and not v >= float(bound)) or (op == "<" and not v < float(bound)):
                return False
        return True

    for v in values:
        assert sum(holds(v, p) for p in preds) == 1
    ts = range_predicates("t", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), 2, lambda t: repr(str(t)))
    assert ts[0] == "t < '2024-01-03 00:00:00'" and ts[1] == "t >= '2024-01-03 00:00:00'"
