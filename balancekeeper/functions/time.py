"""Epoch-millisecond conversions, exact for times before 1970 too."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_millis(ts) -> Column:
    """Timestamp to epoch milliseconds (floor for sub-millisecond parts)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(t.cast("timestamp"))


def from_millis(ms) -> Column:
    """Epoch milliseconds, negative values included, to a timestamp."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(m)


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone.

    Text that names no zone gets ``+00:00``; a plain date is its midnight.
    """
    t = text.strip()
    if len(t) == 10:  # a plain date begins at midnight
        t += " 00:00:00"
    has_zone = t.endswith("Z") or "+" in t[10:] or t[10:].count("-") > 0 or t.upper().endswith("UTC")
    return F.lit(t if has_zone else f"{t}+00:00").cast("timestamp")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The start of the UTC hour of a timestamp, as a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_hour_of_day(ts) -> Column:
    """Hour of the day (0 to 23) in UTC."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")
