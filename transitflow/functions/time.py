"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitflow.schemas import TIME_FORMAT

# The first second of year 1 and the last of year 9999: what Spark's dates and times can show.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch(seconds: Column | str) -> Column:
    """The epoch seconds if they lie in the years 1 to 9999, else NULL (a count of milliseconds, say)."""
    s = _col(seconds)
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), s)


def format_epoch(seconds: Column | str, fmt: str = TIME_FORMAT, tz: str = "UTC") -> Column:
    """Epoch seconds as wall-clock text in ``tz`` (default UTC), e.g. ``2025-11-03 08:00:00``; NULL if there is no such time.

    Independent of the session time zone: the seconds are added to the epoch as
    a zone-less timestamp and, for other zones, converted from UTC.
    """
    s = valid_epoch(seconds)
    wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), s.cast("decimal(18,6)"))
    if tz != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    return F.date_format(wall, fmt)


def epoch_instant(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(valid_epoch(seconds))


def lag_seconds(instant: Column | str, seconds: Column | str) -> Column:
    """Seconds from epoch ``seconds`` to an instant, as a double; any 64-bit number of seconds will do."""
    since = _col(seconds).cast("decimal(20,0)") * 1_000_000
    return (F.unix_micros(_col(instant)).cast("decimal(20,0)") - since).cast("double") / F.lit(1e6)


def floor_epoch(seconds: Column | str, width: int) -> Column:
    """Epoch seconds rounded down to a multiple of ``width`` (floor, also for negatives)."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(width))


def epoch_hour(seconds: Column | str) -> Column:
    """The UTC hour that holds the epoch second, as a TIMESTAMP instant."""
    return F.timestamp_seconds(floor_epoch(valid_epoch(seconds), 3600))


def instant_hour(ts: Column | str) -> Column:
    """A TIMESTAMP instant truncated to its UTC hour."""
    return F.timestamp_seconds(floor_epoch(F.unix_seconds(_col(ts)), 3600))


def epoch_day(seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(valid_epoch(seconds) / F.lit(86400)).cast("int"))


def instant_day(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return epoch_day(F.unix_seconds(_col(ts)))


def epoch_micros(ts: Column | str) -> Column:
    """A TIMESTAMP instant as microseconds since the epoch."""
    return F.unix_micros(_col(ts))
