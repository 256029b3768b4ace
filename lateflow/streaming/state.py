"""Incrementally maintained state for the delivery feed, shared by batch folds and streams.

Two stored tables carry the state, both partitioned so that a batch rewrites only what it
touches:

* ``current_deliveries``: the latest version of every delivery attempt, partitioned by a hash
  bucket of its key.
* ``fact_state``: the current fact rows (with the ingested_at of their version), partitioned
  by (order_date, bucket), and beside it ``kpi_daily_sums`` and ``kpi_reason_counts``, the
  additive KPI sums and late-reason counts of each of those partitions.

Applying a batch merges it into the touched partitions (latest ingested_at wins, so a version
older than the stored one never overwrites it), recomputes the sums of exactly those
partitions from their merged rows, and rewrites the daily rows of the touched dates from the
stored sums. Every step is recomputed from stored state rather than adjusted by deltas, so
replaying a batch after a stop part-way changes nothing: no row is counted twice or lost.

State starts with one bucket and grows by extendible hashing: a bucket that has become too large is
split by further bits of the hash, and all others stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lateflow.functions.expressions import clean_reason, delay_minutes, late_flag, partner_key, store_key
from lateflow.operators import kpis
from lateflow.operators.facts import FACT_COLUMNS
from lateflow.operators.staging import DELIVERY_KEY, merge_delivery_updates
from lateflow.schemas import DELIVERIES
from lateflow.session import cut_lineage
from lateflow.sources.store import TableStore

DEFAULT_BUCKETS = 8
# Size at which a bucket is split, in rows.
ROWS_PER_PARTITION = 1_000_000
# Most hash bits by which buckets are told apart; rows of one key can't be split further.
MOST_BITS = 24


class GrowingBuckets:
    """Buckets of a stored table, read from its partitions (the last partition column is ``bucket``).

    Bucket 1 holds every hash. A bucket that is split gives way to two that also look at the next bit:
    bucket ``2**bits + rest`` holds the hashes whose last ``bits`` bits are ``rest``. ``group`` names the
    partition column, if any, within which a table has buckets of its own.
    """

    def __init__(self, store: TableStore, name: str, key: Sequence[str], group: str | None = None):
        self.store, self.name, self.key, self.group = store, name, list(key), group
        self.split: set[str] = set()
        if store.exists(name):
            for part in store.contents(name).parts:
                if part:
                    above, bucket = self.parse(part)
                    self._mark_above(above, bucket)

    @staticmethod
    def parse(part: str) -> tuple[str, int]:
        """The group (as in a partition path) and the bucket of a partition."""
        above, bucket = part.rsplit("bucket=", 1)
        return above.rstrip("/").split("=", 1)[-1], int(bucket)

    def _mark_above(self, group: str, bucket: int) -> None:
        bits = bucket.bit_length() - 1
        for k in range(bits):
            self.split.add(f"{group}/{(1 << k) + (bucket & ((1 << k) - 1))}")

    def mark_split(self, group: str, bucket: int, rows: int, limit: int) -> None:
        """Split a bucket by as many bits as bring its rows below the limit on average."""
        bits = bucket.bit_length() - 1
        wanted = min(MOST_BITS, bits + max(1, (-(-rows // limit) - 1).bit_length()))
        rest = bucket - (1 << bits)
        for more in range(1 << (wanted - bits)):
            self._mark_above(group, (1 << wanted) + (more << bits) + rest)

    def column(self) -> Column:
        """The bucket of a row: the first one on the way down that has not been split."""
        hashed = F.xxhash64(*self.key)
        group = F.coalesce(F.col(self.group).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) if self.group else F.lit("")
        levels: dict[int, list[str]] = {}
        for node in self.split:
            levels.setdefault(int(node.rsplit("/", 1)[1]).bit_length() - 1, []).append(node)
        found = F.lit(None).cast("int")
        for bits in range(len(levels), -1, -1):
            bucket = (hashed.bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(1 << bits)).cast("int")
            if bits in levels:
                inside = F.concat(group, F.lit("/"), bucket.cast("string")).isin(sorted(levels[bits]))
                found = F.when(~inside, bucket).otherwise(found)
            else:
                found = bucket
        return found


def buckets_for(rows: int, days: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Bucket count that keeps a (date, bucket) partition near ``rows_per_partition`` rows."""
    per_day = rows / max(1, days)
    return int(max(1, -(-per_day // rows_per_partition)))


def bucket_of(order_id: Column | str, buckets: int) -> Column:
    c = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _partition_filter(rows: list, date_col: str = "order_date") -> Column:
    """Rows of the listed (date, bucket) pairs; NULL dates handled explicitly."""
    cond = F.lit(False)
    by_date: dict = {}
    for r in rows:
        by_date.setdefault(r[0], set()).add(int(r[1]))
    for day, buckets in by_date.items():
        on_day = F.col(date_col).isNull() if day is None else (F.col(date_col) == F.lit(day))
        cond = cond | (on_day & F.col("bucket").isin(sorted(buckets)))
    return cond


def _folder(day: dt.date | None) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()


def _pair(part: str) -> tuple[dt.date | None, int]:
    """The order date and bucket of a partition path."""
    day, bucket = GrowingBuckets.parse(part)
    return (None if day == _folder(None) else dt.date.fromisoformat(day)), bucket


def _dates_filter(days: Iterable, date_col: str = "order_date") -> Column:
    days = list(days)
    dated = [d for d in days if d is not None]
    cond = F.col(date_col).isin(dated) if dated else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(date_col).isNull()
    return cond


class DeliveryState:
    """The current-deliveries table, merged batch by batch (``merge_delivery_updates``)."""

    name = "current_deliveries"

    def __init__(self, store: TableStore, rows_per_bucket: int = ROWS_PER_PARTITION):
        self.store, self.limit = store, rows_per_bucket
        self.schema = StructType(DELIVERIES.fields + [StructField("bucket", IntegerType())])

    def current(self) -> DataFrame:
        return self.store.read(self.name, self.schema).drop("bucket")

    def _buckets(self) -> GrowingBuckets:
        return GrowingBuckets(self.store, self.name, DELIVERY_KEY)

    def apply(self, batch: DataFrame) -> None:
        buckets = self._buckets()
        deliveries = F.approx_count_distinct(F.xxhash64(*DELIVERY_KEY)).alias("deliveries")
        touched = {r["bucket"]: r["deliveries"] for r in batch.groupBy(buckets.column().alias("bucket")).agg(deliveries).collect()}
        if not touched:
            return
        stored = None
        if self.store.exists(self.name):
            stored = self.store.read(self.name, self.schema).where(F.col("bucket").isin([*touched])).drop("bucket")
        # one task writes a bucket, so those that the batch alone would overfill are split before it is written
        early = [bucket for bucket, rows in touched.items() if rows > self.limit and bucket < 1 << MOST_BITS]
        for bucket in early:
            buckets.mark_split("", bucket, touched[bucket], self.limit)
        merged = merge_delivery_updates(batch, stored).withColumn("bucket", buckets.column())
        written = self.store.overwrite_partitions(merged, self.name, ["bucket"], replaces=[f"bucket={bucket}" for bucket in early])
        parts = self.store.contents(self.name).parts
        new = [buckets.parse(part)[1] for part, version in parts.items() if version == max(parts.values())]
        sizes = written.where(F.col("bucket").isin(new)).groupBy("bucket").count()
        full = sizes.where((F.col("count") > self.limit) & (F.col("bucket") < 1 << MOST_BITS)).collect()
        if full:
            for r in full:
                buckets.mark_split("", r["bucket"], r["count"], self.limit)
            moved = written.where(F.col("bucket").isin([r["bucket"] for r in full])).withColumn("bucket", buckets.column())
            self.store.overwrite_partitions(moved, self.name, ["bucket"], replaces=[f"bucket={r['bucket']}" for r in full])
        self.store.remove_replaced(self.name)


class FactState:
    """Current fact rows and their KPI sums, for a static table of clean orders."""

    fact_name = "fact_state"
    sums_name = "kpi_daily_sums"
    reasons_name = "kpi_reason_counts"
    daily_name = "kpi_daily_ontime"

    def __init__(self, store: TableStore, orders: DataFrame, rows_per_bucket: int = ROWS_PER_PARTITION):
        self.store, self.limit = store, rows_per_bucket
        self.buckets = GrowingBuckets(store, self.fact_name, ["order_id"], "order_date")
        self.orders = orders.select("order_id", "customer_id", "order_date")
        fact = self._fact_rows(store.spark.createDataFrame([], DELIVERIES))
        sums = kpis.daily_sums(fact, ("bucket",))
        self.schemas = {
            self.fact_name: fact.schema,
            self.sums_name: sums.schema,
            self.reasons_name: self._reason_counts(fact).schema,
            self.daily_name: kpis.finish_daily(kpis.combine_sums(sums, ["order_date"])).schema,
        }

    def _read(self, name: str) -> DataFrame:
        """A stored table with its declared types; a partition column may hold nothing but NULL."""
        return self.store.read(name, self.schemas[name])

    # Reading --------------------------------------------------------------------------------

    def fact(self) -> DataFrame:
        """The current fact, with the columns of ``delivery_fact``."""
        return self._read(self.fact_name).select(*FACT_COLUMNS)

    def daily(self) -> DataFrame:
        cols = ["order_date", "deliveries", "late_deliveries", "on_time_rate", "avg_delay_minutes"]
        return self._read(self.daily_name).select(*cols)

    def reasons(self) -> DataFrame:
        """Late deliveries per cleaned reason over the whole current fact."""
        counts = self._read(self.reasons_name).where(F.col("reason").isNotNull())
        return counts.groupBy("reason").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))

    # Writing --------------------------------------------------------------------------------

    def _fact_rows(self, deliveries: DataFrame) -> DataFrame:
        d = deliveries.select(*DELIVERIES.fieldNames())
        rows = self.orders.join(d, "order_id", "inner")
        return rows.select(
            "order_id",
            "customer_id",
            store_key("order_id").alias("store_id"),
            partner_key("order_id").alias("delivery_partner_id"),
            "order_date",
            "promised_time",
            "actual_time",
            "delivery_status",
            "reasons_if_delayed",
            "distance_km",
            "delivery_time_minutes",
            delay_minutes().alias("delay_minutes"),
            late_flag().alias("is_late"),
            "ingested_at",
            self.buckets.column().alias("bucket"),
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in ("order_id", "promised_time", "ingested_at")]
        best = F.max(F.struct("ingested_at", *others)).alias("_v")
        return rows.groupBy("order_id", "promised_time").agg(best).select(
            "order_id", "promised_time", "_v.*"
        ).select(*rows.columns)

    def apply(self, batch: DataFrame) -> list:
        """Fold a batch of feed rows in; returns the touched (order_date, bucket) partitions."""
        self._follow([])
        new_rows = cut_lineage(self._fact_rows(merge_delivery_updates(batch)))
        touched = [tuple(r) for r in new_rows.select("order_date", "bucket").distinct().collect()]  # partitions, not rows
        if not touched:
            return []
        cond = _partition_filter(touched)
        rows = new_rows
        if self.store.exists(self.fact_name):
            rows = rows.unionByName(self._read(self.fact_name).where(cond).select(*new_rows.columns))
        self.store.overwrite_partitions(self._latest(rows), self.fact_name, ["order_date", "bucket"])
        self._follow(touched)
        days = sorted({r[0] for r in touched}, key=lambda d: (d is None, d))
        self._refresh_daily(days)
        touched = self._split(touched)
        for name in (self.fact_name, self.sums_name, self.reasons_name, self.daily_name):
            self.store.remove_replaced(name)
        return touched

    def _follow(self, touched: list) -> None:
        """Bring sums and reason counts in line with the fact: touched partitions, and those that a split
        made or removed (also one in an earlier run that stopped before it came here)."""
        if not self.store.exists(self.fact_name):
            return
        now = set(self.store.contents(self.fact_name).parts) - {""}
        for name, count in ((self.sums_name, lambda part: kpis.daily_sums(part, ("bucket",))), (self.reasons_name, self._reason_counts)):
            held = set(self.store.contents(name).parts) - {""} if self.store.exists(name) else set()
            due = {*touched, *map(_pair, now - held)}
            if due or held - now:
                part = self._read(self.fact_name).where(_partition_filter(list(due)))
                self.store.overwrite_partitions(count(part), name, ["order_date", "bucket"], replaces=sorted(held - now))

    def _split(self, touched: list) -> list:
        """Split the touched partitions that hold too many rows; returns the partitions that now hold theirs."""
        sums = self._read(self.sums_name).where(_partition_filter(touched) & (F.col("deliveries") > self.limit))
        full = {(r["order_date"], r["bucket"]): r["deliveries"] for r in sums.collect()}
        full = {pair: rows for pair, rows in full.items() if pair[1] < 1 << MOST_BITS}
        if not full:
            return touched
        for (day, bucket), rows in full.items():
            self.buckets.mark_split(_folder(day), bucket, rows, self.limit)
        moved = self._read(self.fact_name).where(_partition_filter(list(full))).withColumn("bucket", self.buckets.column())
        gone = [f"order_date={_folder(day)}/bucket={bucket}" for day, bucket in full]
        before = set(self.store.contents(self.fact_name).parts)
        self.store.overwrite_partitions(moved, self.fact_name, ["order_date", "bucket"], replaces=gone)
        self._follow([])
        made = set(self.store.contents(self.fact_name).parts) - before
        return [pair for pair in touched if pair not in full] + [_pair(part) for part in made]

    def partitions(self, touched: list) -> DataFrame:
        """The stored fact rows of the given (order_date, bucket) partitions."""
        return self._read(self.fact_name).where(_partition_filter(touched))

    @staticmethod
    def _reason_counts(part: DataFrame) -> DataFrame:
        """Late rows per cleaned reason, plus one empty marker row per partition so that a
        partition whose last late delivery stopped being late is rewritten too."""
        late = (
            part.where(F.col("is_late") == 1)
            .groupBy("order_date", "bucket", clean_reason().alias("reason"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        markers = part.select("order_date", "bucket").distinct().select(
            "order_date", "bucket", F.lit(None).cast("string").alias("reason"), F.lit(0).cast("bigint").alias("occurrences")
        )
        return late.unionByName(markers)

    def rebuild(self, feed: DataFrame) -> None:
        """Replace all state with the fold of ``feed`` (a full recomputation)."""
        self.buckets.split.clear()
        rows = self._fact_rows(merge_delivery_updates(feed))
        fact = self.store.replace(rows, self.fact_name, ["order_date", "bucket"])
        sums = self.store.replace(kpis.daily_sums(fact, ("bucket",)), self.sums_name, ["order_date", "bucket"])
        self.store.replace(self._reason_counts(fact), self.reasons_name, ["order_date", "bucket"])
        self._split([_pair(part) for part in self.store.contents(self.fact_name).parts if part])
        self.store.replace(kpis.finish_daily(kpis.combine_sums(sums, ["order_date"])), self.daily_name, ["order_date"])

    def _refresh_daily(self, days: list) -> None:
        sums = self._read(self.sums_name).where(_dates_filter(days))
        daily = kpis.finish_daily(kpis.combine_sums(sums, ["order_date"]))
        self.store.overwrite_partitions(daily, self.daily_name, ["order_date"])
