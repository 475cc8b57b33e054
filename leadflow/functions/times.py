"""Time helpers: explicit `as_of`, local business days and rounded ages.

Reports never read the clock.  "Now" is the `as_of` argument and "today" is
the local date of `as_of` in `tz`.  The expressions below do not depend on
the session time zone: local dates are computed from epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Montevideo"
# End of the period covered by the bundled snapshot tables; pass `as_of` for live use.
SNAPSHOT_AS_OF = datetime(2026, 12, 1, 2, 59, 59, tzinfo=timezone.utc)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc(value: datetime | str | None) -> datetime:
    """An aware UTC datetime from a datetime or ISO text; None means the snapshot time."""
    if value is None:
        return SNAPSHOT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def day_bounds(as_of: datetime, tz: str = DEFAULT_TZ) -> tuple[datetime, datetime]:
    """UTC instants of local midnight of `as_of`'s local day and of the next midnight."""
    local = utc(as_of).astimezone(ZoneInfo(tz))
    start = datetime(local.year, local.month, local.day, tzinfo=ZoneInfo(tz))
    end = start + timedelta(days=1)
    end = datetime(end.year, end.month, end.day, tzinfo=ZoneInfo(tz))
    return start.astimezone(timezone.utc), end.astimezone(timezone.utc)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for an aware datetime (independent of the session zone)."""
    micros = int((utc(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def local_micros(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch microseconds of the local wall-clock time of an instant."""
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """The local calendar date of an instant."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_label(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """`dd/MM HH:mm` of an instant in local time."""
    micros = local_micros(ts, tz)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hours = F.floor(of_day / F.lit(3_600 * MICROS_PER_SECOND)).cast("int")
    minutes = F.floor(F.pmod(of_day, F.lit(3_600 * MICROS_PER_SECOND)) / F.lit(60 * MICROS_PER_SECOND)).cast("int")
    day = local_date(ts, tz)
    return F.when(ts.isNotNull(), F.format_string(
        "%02d/%02d %02d:%02d", F.dayofmonth(day), F.month(day), hours, minutes))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def rounded_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`, halves away from zero; NULL if either is NULL."""
    d = micros_between(start, end)
    mag = F.floor((F.abs(d) + F.lit(MICROS_PER_SECOND // 2)) / F.lit(MICROS_PER_SECOND))
    return (F.when(d < 0, -mag).otherwise(mag)).cast("long")


def minus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(round(seconds * MICROS_PER_SECOND))))


def plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * MICROS_PER_SECOND))))
