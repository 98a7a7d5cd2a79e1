"""Small column helpers: type normalisation, rounding, guarded division, hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of vehicle_type before comparing.
WHITESPACE = " \t\n\r\f\x0b"
# Vehicle types a clean reading may carry.
KNOWN_TYPES = ["car", "bus", "truck", "motorcycle"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_type(c: str | Column = "vehicle_type") -> Column:
    """vehicle_type trimmed of white space and lower-cased; null stays null."""
    return F.lower(F.trim(col(c), F.lit(WHITESPACE)))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the value as written in decimal.

    The double is first taken to nine decimals, so 95.555 stored as
    95.55499999999999 still rounds up to 95.56.
    """
    return F.round(col(c).cast("decimal(38,9)"), digits).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(col(num), col(den))


def hour_start(ts: str | Column = "timestamp") -> Column:
    """Start of the hour of a zone-less timestamp, still zone-less."""
    t = col(ts)
    return F.timestamp_add("HOUR", F.hour(t), F.to_date(t).cast("timestamp_ntz"))


def period_start(unit: str, ts: str | Column = "timestamp") -> Column:
    """Start of the ``hour``, ``day``, ``week`` (Monday) or ``month`` of a zone-less timestamp, still zone-less."""
    if unit not in ("hour", "day", "week", "month"):
        raise ValueError(f"no such period: {unit}")
    if unit == "hour":
        return hour_start(ts)
    day = F.to_date(col(ts))
    return (day if unit == "day" else F.trunc(day, unit)).cast("timestamp_ntz")


def hour_index(ts: str | Column = "timestamp") -> Column:
    """Hours since 1970-01-01 00:00 of a zone-less timestamp (a long bucket key)."""
    t = col(ts)
    return F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(t)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds (with fraction) since 1970-01-01 of a zone-less timestamp."""
    t = col(ts)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t) / 1e6
