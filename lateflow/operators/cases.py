"""Intervention cases as an event log folded to current state.

Cases are never updated in place: a case is created from a console request and its status is
the fold of its status updates in ``(ts, seq)`` order. The case id is derived from the request
id, so a retried or replayed request can never open a second case, and the fold is a keyed
aggregation (``max`` of a struct), so arrival order and repeats of updates do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.functions.expressions import md5_uuid, risk_band, round_score
from lateflow.operators.staging import Staged
from lateflow.schemas import CASE_STATUSES, DELAY_CASES, PRIORITIES

CASE_COLUMNS = tuple(f.name for f in DELAY_CASES.fields)

#: Why a request waits: it is accepted as soon as its order is scored.
NOT_SCORED = "order has no risk score"


def _one_per_key(rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    values = [c for c in rows.columns if c not in key]
    row = F.struct(*[F.col(c) for c in values])
    per_key = rows.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    agree = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.where(agree).select(*key, *[F.col("_lo")[c].alias(c) for c in values])
    conflicts = per_key.where(~agree).select(*key, *[F.col("_lo")[c].alias(c) for c in values])
    return clean, conflicts


def create_cases(requests: DataFrame, scores: DataFrame, default_priority: str = "High") -> Staged:
    """One open case per distinct request, with a snapshot of the order's unrounded score.

    A NULL priority becomes ``default_priority``; a request is rejected (and quarantined with
    the reason) if its priority is then not exactly High, Medium or Low, if its order has no
    score, or if copies of its request id disagree. Assignee and notes pass exactly as given.
    """
    distinct, conflicts = _one_per_key(requests, ["request_id"])
    with_priority = distinct.withColumn("priority", F.coalesce(F.col("priority"), F.lit(default_priority)))
    scored = with_priority.join(
        scores.select("order_id", F.col("delay_risk_score").alias("_score")), "order_id", "left"
    )
    valid_priority = F.col("priority").isin(list(PRIORITIES))
    has_score = F.col("_score").isNotNull()
    accepted = scored.where(valid_priority & has_score).select(
        md5_uuid("request_id").alias("case_id"),
        "order_id",
        F.col("_score").alias("risk_score_at_creation"),
        "priority",
        F.lit("Open").alias("status"),
        "assigned_to",
        "notes",
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
    )
    reason = F.when(~valid_priority, F.lit("invalid priority")).otherwise(F.lit(NOT_SCORED))
    rejected = scored.where(~(valid_priority & has_score)).select(
        "request_id", "order_id", "priority", "ts", reason.alias("reason")
    )
    conflicting = conflicts.select(
        "request_id", "order_id", "priority", "ts", F.lit("conflicting copies of one request").alias("reason")
    )
    return Staged(accepted, rejected.unionByName(conflicting))


def as_created(cases: DataFrame) -> DataFrame:
    """Cases as they were before their first status update, for folding the whole update log again."""
    return cases.withColumns(
        {
            "status": F.lit("Open"),
            "updated_at": F.col("created_at"),
            "resolved_at": F.lit(None).cast("timestamp_ntz"),
        }
    ).select(*CASE_COLUMNS)


def update_case_status(cases: DataFrame, updates: DataFrame) -> Staged:
    """Current state of every case after its valid status updates, in ``(ts, seq)`` order.

    ``status`` is the last update's (Open without updates), ``updated_at`` its ts (else
    created_at), ``resolved_at`` the ts of the last Resolved update, kept when a later update
    reopens the case. Updates with a status outside the four values, or naming no case, change
    nothing and are quarantined with the reason.
    """
    distinct, conflicts = _one_per_key(updates, ["case_id", "seq"])
    valid_status = F.col("status").isin(list(CASE_STATUSES))
    known = cases.select("case_id")
    applied = distinct.where(valid_status).join(known, "case_id", "left_semi")
    per_case = applied.groupBy("case_id").agg(
        F.max(F.struct("ts", "seq", "status")).alias("_last"),
        F.max(F.when(F.col("status") == "Resolved", F.col("ts"))).alias("_resolved"),
    )
    current = cases.join(per_case, "case_id", "left").select(
        "case_id",
        "order_id",
        "risk_score_at_creation",
        "priority",
        F.coalesce(F.col("_last.status"), F.col("status")).alias("status"),
        "assigned_to",
        "notes",
        "created_at",
        F.coalesce(F.col("_last.ts"), F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("_resolved"), F.col("resolved_at")).alias("resolved_at"),
    )
    bad_status = distinct.where(~valid_status).withColumn("reason", F.lit("invalid status"))
    unknown = (
        distinct.where(valid_status).join(known, "case_id", "left_anti").withColumn("reason", F.lit("unknown case"))
    )
    conflicting = conflicts.withColumn("reason", F.lit("conflicting copies of one update"))
    rejected = bad_status.unionByName(unknown).unionByName(conflicting).select("case_id", "seq", "status", "ts", "reason")
    return Staged(current, rejected)


def list_cases(current: DataFrame, status: str | None = "Open") -> DataFrame:
    """Current cases of one status; ``None`` or 'All' lists every case."""
    if status is None or status == "All":
        return current
    return current.where(F.col("status") == F.lit(status))


def order_console(scores: DataFrame, explanations: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per scored order: rounded score, band, the driver that moves the score most, and its cases.

    Active cases are open or in progress; both counts are 0 for an order without cases.
    """
    main = explanations.where(F.col("rank") == 1).select("order_id", F.col("feature").alias("main_driver"))
    active = F.count_if(F.col("status").isin("Open", "In Progress"))
    counts = cases.groupBy("order_id").agg(F.count("*").alias("cases"), active.alias("active_cases"))
    rated = scores.select("order_id", round_score("delay_risk_score").alias("risk_score"))
    return (
        rated.withColumn("risk_band", risk_band("risk_score"))
        .join(main, "order_id", "left")
        .join(counts, "order_id", "left")
        .fillna(0, ["cases", "active_cases"])
        .select("order_id", "risk_score", "risk_band", "main_driver", "cases", "active_cases")
    )
