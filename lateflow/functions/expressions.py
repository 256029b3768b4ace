"""Column expressions shared by the operators. All of them run inside the JVM.

Rounding follows decimal arithmetic, half away from zero, applied once to the exact value:
a ratio p/q is rounded in integers as ``sign(p) * ((2|p|·10^d + q) div 2q) / 10^d``. Doing it
on doubles would round some exact halves the wrong way (159/160 is the classic case).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lateflow.schemas import FEATURES

_WIDE = DecimalType(38, 0)
MICROS_PER_MINUTE = 60_000_000
# Distances are summed as integer nano-kilometres after reading each one in decimal form.
DISTANCE_UNITS_PER_KM = 1_000_000_000


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to ``digits`` places; NULL when den is 0 or NULL.

    Both operands are integers (or integral decimals); the arithmetic is exact at scale 0.
    """
    scale = 10**digits
    n = col_or(num).cast(_WIDE)
    q = col_or(den).cast(_WIDE)
    k = F.call_function("div", F.abs(n) * F.lit(2 * scale) + q, q * F.lit(2))
    return F.when(q.isNull() | (q == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        F.signum(n) * k.cast("double") / F.lit(float(scale))
    )


MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp (``timestamp_ntz``).

    Built from the calendar fields, so no session time zone (and no daylight-saving shift)
    enters: a difference of two such values is the true elapsed wall-clock time.
    """
    t = col_or(ts)
    day = F.unix_date(F.to_date(t)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        day * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def delay_micros(actual: Column | str = "actual_time", promised: Column | str = "promised_time") -> Column:
    """Signed microseconds from promised to actual time; NULL if either is missing."""
    return wall_clock_micros(actual) - wall_clock_micros(promised)


def delay_minutes(actual: Column | str = "actual_time", promised: Column | str = "promised_time") -> Column:
    """Signed fractional minutes late (early is negative), exact to the microsecond."""
    return delay_micros(actual, promised) / F.lit(float(MICROS_PER_MINUTE))


def late_flag(actual: Column | str = "actual_time", promised: Column | str = "promised_time") -> Column:
    """1 if delivered strictly after the promise, 0 otherwise, NULL when either time is NULL.

    The recorded delivery status is deliberately ignored: it is often stale.
    """
    a, p = col_or(actual), col_or(promised)
    return F.when(a.isNull() | p.isNull(), F.lit(None).cast("int")).otherwise((a > p).cast("int"))


def clean_reason(reason: Column | str = "reasons_if_delayed") -> Column:
    """Strip leading/trailing U+0020 only; NULL or empty becomes 'Unknown'. Case is kept."""
    return F.coalesce(F.nullif(F.trim(col_or(reason)), F.lit("")), F.lit("Unknown"))


def order_hash(order_id: Column | str = "order_id") -> Column:
    """First 32 bits of the MD5 of the UTF-8 id, as a non-negative bigint."""
    return F.conv(F.substring(F.md5(col_or(order_id)), 1, 8), 16, 10).cast("bigint")


def _numbered(prefix: str, number: Column) -> Column:
    """The prefix and at least three digits; as ``format_string`` has it, but several times faster."""
    digits = number.cast("string")
    return F.concat(F.lit(prefix), F.coalesce(F.lpad(digits, F.greatest(F.length(digits), F.lit(3)), F.lit("0")), F.lit("null")))


def store_key(order_id: Column | str = "order_id", stores: int = 50) -> Column:
    return _numbered("store_", F.pmod(order_hash(order_id), F.lit(stores)) + 1)


def partner_key(order_id: Column | str = "order_id", partners: int = 200) -> Column:
    return _numbered("partner_", F.pmod(order_hash(order_id), F.lit(partners)) + 1)


def md5_uuid(text: Column | str) -> Column:
    """MD5 of the UTF-8 text in lower-case hex, grouped 8-4-4-4-12 like a UUID."""
    h = F.md5(col_or(text))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def zero_filled(c: Column | str) -> Column:
    """A feature value as double, with NULL and NaN read as 0."""
    x = col_or(c).cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def feature_array(prefix: str = "") -> Column:
    """The seven model features, zero-filled, in their fixed order."""
    return F.array(*[zero_filled(F.col(prefix + name)) for name in FEATURES])


def standin_score(distance_km: Column | str = "distance_km", total_items: Column | str = "total_items") -> Column:
    """Pinned linear scorer used where no trained model is wanted: sigmoid(0.8·km + 0.02·items − 5)."""
    z = F.lit(0.8) * zero_filled(distance_km) + F.lit(0.02) * zero_filled(total_items) - F.lit(5.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def round_score(score: Column | str, digits: int = 4) -> Column:
    """Score read in its shortest decimal form and rounded half away from zero.

    Spark's ``round`` on a double does exactly that; NaN becomes NULL.
    """
    s = col_or(score)
    return F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(F.round(s, digits))


def risk_band(score: Column | str, high: float = 0.85, medium: float = 0.60) -> Column:
    """High / Medium / Low on inclusive thresholds; a missing or NaN score is Low."""
    s = col_or(score)
    valid = s.isNotNull() & ~F.isnan(s)
    return (
        F.when(valid & (s >= F.lit(high)), F.lit("High"))
        .when(valid & (s >= F.lit(medium)), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def exact_km_units(distance_km: Column | str = "distance_km") -> Column:
    """A distance as an exact integer count of 1e-9 km, read from its decimal form; NULL from 1e18 km on."""
    x = col_or(distance_km)
    d = F.when(F.isnan(x), F.lit(None)).otherwise(x).try_cast(DecimalType(27, 9))
    return (d * F.lit(DISTANCE_UNITS_PER_KM)).cast(_WIDE)


def standin_score_from_features(features: Column | str = "features") -> Column:
    """The pinned linear scorer read from the zero-filled feature array (same value as
    ``standin_score`` on the raw columns)."""
    f = col_or(features)
    z = F.lit(0.8) * f[2] + F.lit(0.02) * f[0] - F.lit(5.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
