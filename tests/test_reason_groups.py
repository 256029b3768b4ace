"""Grouped delay reasons equal a pairwise comparison, on invented spellings and on the staged tables."""

from __future__ import annotations

import random
import re

from lateflow.operators.reason_groups import reason_groups
from lateflow.plans import reports


def _form(reason: str) -> str:
    return re.sub(r"\s+", " ", reason.lower()).strip() or "unknown"


def _linked(a: str, b: str) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def _expected(counts: dict) -> dict:
    groups: list[set] = []
    for reason in counts:
        near = [g for g in groups if any(_linked(_form(reason), _form(other)) for other in g)]
        groups = [g for g in groups if g not in near] + [set().union({reason}, *near)]
    out = {}
    for group in groups:
        first = min(group, key=lambda r: (-counts[r], r))
        out |= {r: (counts[r], first, sum(counts[m] for m in group)) for r in group}
    return out


def _found(reasons) -> dict:
    rows = reason_groups(reasons).collect()
    assert len(rows) == len({r.reason for r in rows})
    return {r.reason: tuple(r)[1:] for r in rows}


def test_invented_spellings(spark):
    chance = random.Random(3)
    reasons = ["Traffic", "TRAFFIC", "Trafic", "rain", "ruin", " Rain ", "\t", "Unknown", "Unknwon", "Ünknown", "aaaaa", "aaaaaa", "aaaaaaaa"]
    long = "the rider waited at the gate " * 60
    reasons += [long, long + "x", long.replace("gate", "date", 1), "b" + long[1:-3]]
    word = "abcabcab"
    for _ in range(60):  # a chain of single changes, and words around it
        at = chance.randrange(len(word))
        word = word[:at] + chance.choice("abc") + word[at + chance.choice([0, 1, 1]) :]
        reasons.append(word)
    counts = {r: chance.randrange(1, 5) for r in reasons}
    found = _found(spark.createDataFrame(list(counts.items()), "reason string, occurrences long"))
    assert found == _expected(counts)
    assert found["Trafic"][1:] == found["TRAFFIC"][1:] and found["rain"][1] != found["ruin"][1]


def test_no_reasons(spark):
    assert _found(spark.createDataFrame([], "reason string, occurrences long")) == {}


def test_staged_reasons(spark, sf001):
    counts = {r.reason: r.occurrences for r in reports.delay_reasons(spark, sf001).collect()}
    rows = {r.reason: tuple(r)[1:] for r in reports.reason_groups(spark, sf001).collect()}
    assert rows == _expected(counts)
