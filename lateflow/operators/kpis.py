"""Operational KPIs over the delivery fact: daily on-time, scorecards, reasons and headlines.

All grouping is on one key with partial (map-side) aggregation. Means are kept as exact sums
(counts, microseconds, nano-kilometres in ``decimal(38,0)``) and rounded once at the end, so a
table can also be maintained incrementally from its sums (see ``daily_sums``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lateflow.functions.expressions import (
    DISTANCE_UNITS_PER_KM,
    MICROS_PER_MINUTE,
    clean_reason,
    delay_micros,
    exact_km_units,
    round_ratio,
)
from lateflow.operators.facts import late_deliveries
from lateflow.session import cut_lineage

_WIDE = DecimalType(38, 0)


def _outcome_sums(micros: Column | None = None) -> list[Column]:
    """Additive, NULL-free sums behind every outcome KPI, so partial sums can be combined.

    ``micros`` is the delay where it has been worked out already.
    """
    micros = delay_micros().cast(_WIDE) if micros is None else micros
    return [
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.coalesce(F.col("is_late"), F.lit(0))).cast("bigint").alias("late_sum"),
        F.count("is_late").alias("known_outcomes"),
        F.coalesce(F.sum(micros), F.lit(0).cast(_WIDE)).alias("delay_micros_sum"),
        F.count(micros).alias("delay_count"),
    ]


SUM_COLUMNS = ("deliveries", "late_sum", "known_outcomes", "delay_micros_sum", "delay_count")


def combine_sums(partial: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial sums (for example per date and bucket) to the grain ``keys``."""
    return partial.groupBy(*keys).agg(
        *[F.sum(c).cast(_WIDE if c == "delay_micros_sum" else "bigint").alias(c) for c in SUM_COLUMNS]
    )


def _late_rate(on_time: bool = False, digits: int = 4) -> Column:
    late, known = F.col("late_sum"), F.col("known_outcomes")
    return round_ratio(known - late if on_time else late, known, digits)


def _mean_delay(digits: int = 2) -> Column:
    return round_ratio(
        F.col("delay_micros_sum"), F.col("delay_count").cast(_WIDE) * F.lit(MICROS_PER_MINUTE), digits
    )


def daily_sums(fact: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Additive per-date sums behind the daily KPI; NULL dates form one group."""
    return fact.groupBy("order_date", *extra_keys).agg(*_outcome_sums())


def finish_daily(sums: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily KPI columns from ``daily_sums``: rates rounded to 4 places, delay to 2."""
    return sums.select(
        *extra_keys,
        "order_date",
        "deliveries",
        F.when(F.col("known_outcomes") > 0, F.col("late_sum")).cast("bigint").alias("late_deliveries"),
        _late_rate(on_time=True).alias("on_time_rate"),
        _mean_delay().alias("avg_delay_minutes"),
    )


def daily_ontime(fact: DataFrame) -> DataFrame:
    """Per order_date: all rows, late rows, 1 − mean(known is_late), mean known delay.

    Unknown outcomes count in ``deliveries`` only; a date with no known outcome has NULL
    rate and delay. Dates without deliveries give no row.
    """
    return finish_daily(daily_sums(fact))


def store_scorecard(fact: DataFrame, rate_digits: int = 4) -> DataFrame:
    """Per store: deliveries, late rate and mean delay. No minimum volume."""
    return _finish_stores(fact.groupBy("store_id").agg(*_outcome_sums()), rate_digits)


def _finish_stores(sums: DataFrame, rate_digits: int = 4) -> DataFrame:
    return sums.select("store_id", "deliveries", _late_rate(digits=rate_digits).alias("late_rate"), _mean_delay().alias("avg_delay_minutes"))


def intervention_outcomes(orders: DataFrame, banded: DataFrame, created: DataFrame) -> DataFrame:
    """Late rate per risk band and timing of the first case: do the bands hold, and do cases help?

    ``orders`` are first deliveries, ``banded`` gives each order's risk band, ``created`` the cases.
    An order's intervention is 'none' without a case, 'unknown' without a promised time, 'in time'
    if its first case was created before that time, else 'too late'.
    """
    first_case = created.groupBy("order_id").agg(F.count("*").alias("cases"), F.min("created_at").alias("created_at"))
    timing = (
        F.when(F.col("cases").isNull(), "none")
        .when(F.col("promised_time").isNull(), "unknown")
        .when(F.col("created_at") < F.col("promised_time"), "in time")
        .otherwise("too late")
    )
    rows = orders.join(banded.select("order_id", "risk_band"), "order_id").join(first_case, "order_id", "left")
    sums = rows.groupBy("risk_band", timing.alias("intervention")).agg(
        F.count("*").alias("orders"),
        F.count("is_late").alias("known_outcomes"),
        F.sum(F.coalesce("is_late", F.lit(0))).cast("bigint").alias("late_sum"),
    )
    return sums.select("risk_band", "intervention", "orders", "known_outcomes", _late_rate().alias("late_rate"))


def sla_breach_forecast(fact: DataFrame, days: int = 28) -> DataFrame:
    """Late deliveries per store and date, each forecast from earlier dates only, and the coming day's forecast.

    The forecast is the (lower) median of the store's counts on its last ``days`` dates with
    deliveries, NULL on its first one. The coming day follows the last date of all stores; its own
    count is NULL. Deliveries without a date are left out.
    """
    late = F.count_if(F.col("is_late") == 1).alias("late_deliveries")
    past = cut_lineage(fact.where(F.col("order_date").isNotNull()).groupBy("store_id", "order_date").agg(late))
    last = past.agg(F.max("order_date")).first()[0]
    coming = past.select("store_id").distinct().select(
        "store_id", F.date_add(F.lit(last).cast("date"), 1).alias("order_date"), F.lit(None).cast("bigint").alias("late_deliveries")
    )
    earlier = Window.partitionBy("store_id").orderBy("order_date").rowsBetween(-days, -1)
    counts = F.sort_array(F.collect_list("late_deliveries").over(earlier))
    median = F.get(counts, F.floor((F.size(counts) - 1) / 2).cast("int"))
    return past.unionByName(coming).withColumn("expected_late_deliveries", median.cast("double"))


def partner_scorecard(fact: DataFrame, rate_digits: int = 4) -> DataFrame:
    """Per delivery partner: as the store scorecard, plus mean distance to 2 places.

    Each distance is read in its shortest decimal form and summed exactly, so 2.37 counts as
    2.37; sentinel and implausible distances count as given. Those from 1e18 km on are summed as doubles.
    """
    return _finish_partners(fact.groupBy("delivery_partner_id").agg(*_outcome_sums(), *_distance_sums()), rate_digits)


def _distance_sums(units: Column | None = None) -> list[Column]:
    units = exact_km_units() if units is None else units
    far = F.when(units.isNull() & ~F.isnan("distance_km"), F.col("distance_km"))
    return [F.sum(units).alias("km_sum"), F.count(units).alias("km_count"), F.sum(far).alias("far_sum"), F.count(far).alias("far_count")]


def _finish_partners(sums: DataFrame, rate_digits: int = 4) -> DataFrame:
    exact_mean = round_ratio(F.col("km_sum"), F.col("km_count").cast(_WIDE) * F.lit(DISTANCE_UNITS_PER_KM), 2)
    near_sum = F.coalesce(F.col("km_sum").cast("double") / DISTANCE_UNITS_PER_KM, F.lit(0.0))
    far_mean = F.round((near_sum + F.col("far_sum")) / (F.col("km_count") + F.col("far_count")), 2)
    return sums.select(
        "delivery_partner_id",
        "deliveries",
        _late_rate(digits=rate_digits).alias("late_rate"),
        _mean_delay().alias("avg_delay_minutes"),
        F.when(F.col("far_count") > 0, far_mean).otherwise(exact_mean).alias("avg_distance_km"),
    )


#: What the sums of ``kpi_sums`` are grouped by, one table each.
KPI_KEYS = ("order_date", "store_id", "delivery_partner_id", "reason")


def kpi_sums(fact: DataFrame) -> DataFrame:
    """The sums behind the daily KPI, both scorecards and the delay reasons, from one scan of the fact.

    ``grouped_by`` names the column that a row belongs to. What is summed is worked out once a delivery,
    not once for each of the four groupings.
    """
    rows = fact.select(
        *KPI_KEYS[:3], clean_reason().alias("reason"), "is_late", "distance_km",
        delay_micros().cast(_WIDE).alias("_micros"), exact_km_units().alias("_units"),
    )
    grouped_by = F.coalesce(*[F.when(F.grouping(key) == 0, F.lit(key)) for key in KPI_KEYS])
    return rows.groupingSets([[key] for key in KPI_KEYS], *KPI_KEYS).agg(
        grouped_by.alias("grouped_by"), *_outcome_sums(F.col("_micros")), *_distance_sums(F.col("_units"))
    )


def kpi_tables(sums: DataFrame) -> dict[str, DataFrame]:
    """The four KPI tables from stored ``kpi_sums``, by the key of each."""
    of = {key: sums.where(F.col("grouped_by") == key) for key in KPI_KEYS}
    return {
        "order_date": finish_daily(of["order_date"]),
        "store_id": _finish_stores(of["store_id"]),
        "delivery_partner_id": _finish_partners(of["delivery_partner_id"]),
        "reason": of["reason"].where("late_sum > 0").select("reason", F.col("late_sum").alias("occurrences")),
    }


def partner_peer_comparison(fact: DataFrame) -> DataFrame:
    """Each partner's late deliveries against those expected from the other partners of its store on the same dates.

    A delivery's expectation is the share of late ones among its peers: the known outcomes of the other
    partners with its store and date. Deliveries without peers, outcome or date are left out. The ratio is
    NULL where no late delivery was expected.
    """
    known = fact.where(F.col("is_late").isNotNull() & F.col("order_date").isNotNull())
    days = known.groupBy("store_id", "order_date", "delivery_partner_id").agg(
        F.count("*").alias("n"), F.sum("is_late").cast("bigint").alias("late")
    )
    everyone = Window.partitionBy("store_id", "order_date")  # one row per partner, however many deliveries
    peers = F.sum("n").over(everyone) - F.col("n")
    late_peers = F.sum("late").over(everyone) - F.col("late")
    compared = days.select("*", peers.alias("peers"), late_peers.alias("late_peers")).where("peers > 0")
    expected = F.col("expected_late_deliveries")
    return (
        compared.groupBy("delivery_partner_id", "store_id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.sum("late").alias("late_deliveries"),
            F.sum(F.col("n") * F.col("late_peers") / F.col("peers")).alias("expected_late_deliveries"),
        )
        .withColumn("late_ratio", F.when(expected > 0, F.col("late_deliveries") / expected))
    )


def delay_reasons(fact: DataFrame) -> DataFrame:
    """Late deliveries per cleaned reason; the counts add up to the late fact rows."""
    return (
        late_deliveries(fact)
        .groupBy(clean_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _ranked(top: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Sort, keep the first k, and number them 1..k. The window runs over at most k rows."""
    head = top.orderBy(*order)
    if k is not None:
        head = head.limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def worst_stores(stores: DataFrame, k: int | None = 10) -> DataFrame:
    """Stores by late rate, then mean delay (both descending, NULLs last), then id."""
    order = [F.desc_nulls_last("late_rate"), F.desc_nulls_last("avg_delay_minutes"), F.asc("store_id")]
    return _ranked(stores, order, k).select(
        "rank", "store_id", "deliveries", "late_rate", "avg_delay_minutes"
    )


def worst_partners(partners: DataFrame, k: int | None = 10) -> DataFrame:
    """Partners by late rate, then mean delay (both descending, NULLs last), then id."""
    order = [
        F.desc_nulls_last("late_rate"),
        F.desc_nulls_last("avg_delay_minutes"),
        F.asc("delivery_partner_id"),
    ]
    return _ranked(partners, order, k).select(
        "rank", "delivery_partner_id", "deliveries", "late_rate", "avg_delay_minutes", "avg_distance_km"
    )


def top_reasons(reasons: DataFrame, k: int | None = 12) -> DataFrame:
    """Most frequent reasons; ties by reason in code-point order."""
    order = [F.desc("occurrences"), F.asc("reason")]
    return _ranked(reasons, order, k).select("rank", "reason", "occurrences")


def ontime_trend(daily: DataFrame) -> DataFrame:
    """On-time rate by date, ascending, the NULL-date row last; gaps are not filled."""
    return daily.select("order_date", "on_time_rate").orderBy(F.asc_nulls_last("order_date"))


def _dated(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("order_date").isNotNull())


def latest_day(daily: DataFrame) -> DataFrame:
    """Counts of the most recent dated row; no row when nothing is dated."""
    return (
        _dated(daily)
        .orderBy(F.desc("order_date"))
        .limit(1)
        .select("order_date", "deliveries", "late_deliveries")
    )


def _last_rows(daily: DataFrame, n: int) -> DataFrame:
    return _dated(daily).orderBy(F.desc("order_date")).limit(n)


def _trailing_columns() -> list[Column]:
    return [
        (
            F.lit(1.0)
            - F.sum(F.coalesce(F.col("late_deliveries"), F.lit(0))) / F.sum("deliveries")
        ).alias("on_time_7d"),
        F.avg("avg_delay_minutes").alias("avg_delay_7d"),
    ]


def trailing_kpis(daily: DataFrame, n: int = 7) -> DataFrame:
    """Over the last ``n`` dated rows (rows, not calendar days).

    ``on_time_7d`` divides by all deliveries, so unknown outcomes count as on time here;
    ``avg_delay_7d`` is the unweighted mean of the rounded daily delays.
    """
    return (
        _last_rows(daily, n)
        .agg(F.count(F.lit(1)).alias("_rows"), *_trailing_columns())
        .where(F.col("_rows") > 0)
        .select("on_time_7d", "avg_delay_7d")
    )


def ops_headline(daily: DataFrame, n: int = 7) -> DataFrame:
    """One row: the latest day's counts and rate with the trailing on-time rate and delay."""
    latest = F.max_by(
        F.struct("order_date", "deliveries", "late_deliveries", "on_time_rate"), F.col("order_date")
    )
    return (
        _last_rows(daily, n)
        .agg(F.count(F.lit(1)).alias("_rows"), latest.alias("_latest"), *_trailing_columns())
        .where(F.col("_rows") > 0)
        .select(
            F.col("_latest.order_date").alias("latest_date"),
            F.col("_latest.deliveries").alias("latest_deliveries"),
            F.col("_latest.late_deliveries").alias("latest_late_deliveries"),
            F.col("_latest.on_time_rate").alias("latest_on_time_rate"),
            "on_time_7d",
            "avg_delay_7d",
        )
    )
