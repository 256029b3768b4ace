"""Declared schemas of the staged inputs and of every published table.

Staged files are always read with these schemas, so a file whose column types drift fails
loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Staged inputs ----------------------------------------------------------------------------

ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_date", DateType()),
    ("placed_at", TimestampNTZType()),
)

DELIVERIES = _schema(
    ("order_id", StringType()),
    ("promised_time", TimestampNTZType()),
    ("actual_time", TimestampNTZType()),
    ("delivery_status", StringType()),
    ("reasons_if_delayed", StringType()),
    ("distance_km", DoubleType()),
    ("delivery_time_minutes", DoubleType()),
    ("ingested_at", TimestampNTZType()),
)

ORDER_ITEMS = _schema(
    ("order_id", StringType()),
    ("line_no", IntegerType()),
    ("sku_id", StringType()),
    ("quantity", LongType()),
    ("unit_price", DecimalType(18, 2)),
    ("line_value", DecimalType(18, 2)),
    ("added_at", TimestampNTZType()),
)

CASE_REQUESTS = _schema(
    ("request_id", StringType()),
    ("order_id", StringType()),
    ("priority", StringType()),
    ("assigned_to", StringType()),
    ("notes", StringType()),
    ("ts", TimestampNTZType()),
)

CASE_UPDATES = _schema(
    ("case_id", StringType()),
    ("status", StringType()),
    ("ts", TimestampNTZType()),
    ("seq", LongType()),
)

# Published tables -------------------------------------------------------------------------

ENTITY_MAP = _schema(
    ("order_id", StringType()),
    ("store_key", StringType()),
    ("partner_key", StringType()),
)

DELIVERY_FACT = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("store_id", StringType()),
    ("delivery_partner_id", StringType()),
    ("order_date", DateType()),
    ("promised_time", TimestampNTZType()),
    ("actual_time", TimestampNTZType()),
    ("delivery_status", StringType()),
    ("reasons_if_delayed", StringType()),
    ("distance_km", DoubleType()),
    ("delivery_time_minutes", DoubleType()),
    ("delay_minutes", DoubleType()),
    ("is_late", IntegerType()),
)

DAILY_ONTIME = _schema(
    ("order_date", DateType()),
    ("deliveries", LongType()),
    ("late_deliveries", LongType()),
    ("on_time_rate", DoubleType()),
    ("avg_delay_minutes", DoubleType()),
)

RISK_SCORES = _schema(
    ("order_id", StringType()),
    ("order_date", DateType()),
    ("store_id", StringType()),
    ("delivery_partner_id", StringType()),
    ("delay_risk_score", DoubleType()),
)

RISK_EXPLANATIONS = _schema(
    ("order_id", StringType()),
    ("rank", IntegerType()),
    ("feature", StringType()),
    ("feature_value", DoubleType()),
    ("shap_value", DoubleType()),
    ("direction", StringType()),
)

GLOBAL_IMPORTANCE = _schema(("feature", StringType()), ("abs_shap", DoubleType()))

DELAY_CASES = _schema(
    ("case_id", StringType()),
    ("order_id", StringType()),
    ("risk_score_at_creation", DoubleType()),
    ("priority", StringType()),
    ("status", StringType()),
    ("assigned_to", StringType()),
    ("notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("resolved_at", TimestampNTZType()),
)

# The seven model features, in the fixed order every model and explanation uses.
FEATURES = (
    "total_items",
    "items_value",
    "distance_km",
    "store_daily_deliveries",
    "store_daily_late_rate",
    "partner_daily_deliveries",
    "partner_daily_late_rate",
)

# Allowed values of the categorical columns of cases and the risk queue.
PRIORITIES = ("High", "Medium", "Low")
CASE_STATUSES = ("Open", "In Progress", "Resolved", "Cancelled")
RISK_BANDS = ("High", "Medium", "Low")
