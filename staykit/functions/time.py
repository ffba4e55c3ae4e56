"""Calendar and time-zone column functions.

Instants are ``timestamp`` columns.  Local calendar days are derived from the
instant's microseconds shifted by the zone's offset at that instant, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staykit.schema import DEFAULT_ZONE

_MICROS_PER_DAY = 86_400_000_000

# Season of a check-in month: June to August is peak, April, May, September
# and October are shoulder months, the rest is low season.
PEAK_MONTHS = (6, 7, 8)
SHOULDER_MONTHS = (4, 5, 9, 10)


def _zone(tz) -> Column:
    return tz if isinstance(tz, Column) else F.lit(tz)


def local_date(ts: Column, tz=DEFAULT_ZONE) -> Column:
    """Calendar date of an instant in the zone ``tz`` (a name or a column)."""
    shifted = F.unix_micros(F.from_utc_timestamp(ts, _zone(tz)))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_midnight(day: Column, tz=DEFAULT_ZONE) -> Column:
    """The instant at which calendar day ``day`` begins in the zone ``tz``."""
    utc_midnight = F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY))
    return F.to_utc_timestamp(utc_midnight, _zone(tz))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def nights(check_in: Column, check_out: Column) -> Column:
    """Days from check-in to check-out (stays are half-open)."""
    return F.datediff(check_out, check_in)


def season(month: Column) -> Column:
    return (F.when(month.isin(*PEAK_MONTHS), F.lit("peak"))
            .when(month.isin(*SHOULDER_MONTHS), F.lit("shoulder"))
            .otherwise(F.lit("low")))


def lead_time_days(booked_at: Column, check_in: Column, tz=DEFAULT_ZONE) -> Column:
    """Days from the local booking date to check-in; negative when booked late."""
    return F.datediff(check_in, local_date(booked_at, tz))


def plus_hours(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def as_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def as_instant(value) -> _dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        dt = value
    else:
        dt = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=_dt.timezone.utc)
    return dt.astimezone(_dt.timezone.utc)


def instant_literal(value) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    dt = as_instant(value)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (dt - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
