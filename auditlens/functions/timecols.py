"""Time helpers that do not depend on the session time zone.

All buckets are epoch-aligned, as ``bin()`` in the audit dashboards is, and
hours, days and weekdays are those of UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _units(col: Column | str, seconds: int) -> Column:
    """Whole epoch-aligned units of ``seconds`` before the time (exact integers)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_c(col))
    return ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("long")


def utc_hour(col: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(_units(col, 3600), F.lit(24)).cast("int")


def utc_date(col: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(_units(col, 86400).cast("int"))


def utc_weekday(col: Column | str) -> Column:
    """Day of week in UTC, 0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(utc_date(col)) - 1).cast("int")


def bucket_start(col: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding the time."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def night(col: Column | str, end_hour: int = 6, start_hour: int = 18) -> Column:
    """True at night: UTC hour before ``end_hour`` or from ``start_hour`` on."""
    h = utc_hour(col)
    return (h < end_hour) | (h >= start_hour)


def as_utc(ts: datetime | str) -> datetime:
    """Normalise an instant to an aware UTC datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    t = as_utc(ts)
    micros = int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def floor_to(ts: datetime, seconds: int) -> datetime:
    """The instant floored to an epoch-aligned multiple of ``seconds``."""
    t = as_utc(ts)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = int((t - epoch) / timedelta(microseconds=1))
    step = seconds * MICROS_PER_SECOND
    return epoch + timedelta(microseconds=micros - micros % step)
