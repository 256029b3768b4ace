"""Staging: turn raw loads into one trustworthy row per key.

Every operator here is a single hash aggregation on the key with map-side partial aggregation,
so exact double loads and a hot key collapse before the shuffle instead of piling into one task.
Conflicts are detected with ``min(struct) <=> max(struct)`` per key (equal iff all copies agree,
NULLs counting as equal) rather than by collecting the copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_KEY = ("order_id", "promised_time")


class Staged(NamedTuple):
    """A cleaned table and the rows set aside, with the reason."""

    clean: DataFrame
    quarantine: DataFrame


def _dedupe_by_key(raw: DataFrame, key: list[str], what: str) -> Staged:
    values = [c for c in raw.columns if c not in key]
    row = F.struct(*[F.col(c) for c in values])
    per_key = raw.groupBy(*key).agg(
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.count(F.lit(1)).alias("copies"),
    )
    agree = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.where(agree).select(*key, *[F.col("_lo")[c].alias(c) for c in values])
    quarantine = per_key.where(~agree).select(
        *key, "copies", F.lit(f"conflicting rows for one {what}").alias("reason")
    )
    return Staged(clean, quarantine)


def ingest_orders(raw_orders: DataFrame) -> Staged:
    """One row per order_id. Exact repeats collapse; ids whose copies disagree are quarantined.

    Values pass unchanged (no trimming, NULLs stay NULL), so the result does not depend on row
    order or on how often a row repeats, and reloading the same input gives the same table.
    """
    return _dedupe_by_key(raw_orders, ["order_id"], "order_id")


def ingest_order_items(raw_items: DataFrame) -> Staged:
    """One row per (order_id, line_no); lines whose copies disagree are quarantined.

    Lines of orders that exist nowhere else are kept: staging does not check orders.
    """
    return _dedupe_by_key(raw_items, ["order_id", "line_no"], "order line")


def order_key_check(raw_orders: DataFrame) -> DataFrame:
    """Order ids loaded more than once: ``copies`` rows, ``variants`` distinct rows among them.

    ``variants`` is 1 for exact repeats and more for a conflict; NULLs compare equal. Two
    partial aggregations: distinct rows, then per id.
    """
    rows = raw_orders.groupBy(*raw_orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy("order_id")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
    )


def order_loads(raw_orders: DataFrame) -> DataFrame:
    """Per order id: how often it was loaded (``copies``), in how many ``variants``, and one ``row`` of them.

    What ``ingest_orders`` and ``order_key_check`` find each on their own, for jobs that need both.
    """
    values = F.struct(*[F.col(c) for c in raw_orders.columns if c != "order_id"])
    rows = raw_orders.groupBy(*raw_orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.groupBy("order_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"), F.min(values).alias("row")
    )


def staged_loads(loads: DataFrame) -> Staged:
    """As ``ingest_orders``, from ``order_loads``."""
    reason = F.lit("conflicting rows for one order_id").alias("reason")
    return Staged(
        loads.where(F.col("variants") == 1).select("order_id", "row.*"),
        loads.where(F.col("variants") > 1).select("order_id", "copies", reason),
    )


def repeated_loads(loads: DataFrame) -> DataFrame:
    """As ``order_key_check``, from ``order_loads``."""
    return loads.where(F.col("copies") > 1).select("order_id", "copies", "variants")


def merge_delivery_updates(
    feed: DataFrame, current: DataFrame | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Latest version of each delivery attempt, keyed by (order_id, promised_time).

    The version with the greatest ``ingested_at`` wins, even if it carries fewer values. A NULL
    promised_time is one key value of its own. Rows equal in key and ingested_at are copies, so
    the struct max (ingested_at first) picks one deterministically. Merging is a max over a set,
    hence idempotent, order-free and associative: merge(A ∪ B) = merge(merge(A), B).

    ``columns`` limits the carried value columns to those a caller needs; Catalyst cannot prune
    fields out of the aggregated struct, so this is what keeps wide unused columns (free-text
    reasons) out of the scan.
    """
    rows = feed if current is None else current.unionByName(feed)
    others = [c for c in rows.columns if c not in DELIVERY_KEY and c != "ingested_at"]
    if columns is not None:
        others = [c for c in others if c in columns]
        rows = rows.select(*DELIVERY_KEY, *others, "ingested_at")
    latest = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in others])).alias("_v")
    return rows.groupBy(*DELIVERY_KEY).agg(latest).select(
        "order_id",
        "promised_time",
        *[F.col("_v")[c].alias(c) for c in others],
        F.col("_v")["ingested_at"].alias("ingested_at"),
    )


def merge_corrected(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Latest versions over the feed and its corrections together; of versions that tie, the correction is newer."""
    own, later = (rows.select(F.lit(k).alias("_correction"), "*") for k, rows in enumerate((feed, corrections)))
    return merge_delivery_updates(own.unionByName(later)).drop("_correction")


def orphan_deliveries(current_deliveries: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Current deliveries whose order_id matches no staged order (exact, case-sensitive)."""
    known = raw_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return current_deliveries.join(known, "order_id", "left_anti").select(
        "order_id", "promised_time", "ingested_at", "delivery_status"
    )
