"""Column expressions: exact rounding, delay arithmetic, hashing, scoring and banding."""

from lateflow.functions.expressions import (
    clean_reason,
    delay_micros,
    delay_minutes,
    feature_array,
    late_flag,
    md5_uuid,
    partner_key,
    risk_band,
    round_ratio,
    round_score,
    standin_score,
    store_key,
    zero_filled,
)

__all__ = [
    "clean_reason",
    "delay_micros",
    "delay_minutes",
    "feature_array",
    "late_flag",
    "md5_uuid",
    "partner_key",
    "risk_band",
    "round_ratio",
    "round_score",
    "standin_score",
    "store_key",
    "zero_filled",
]
