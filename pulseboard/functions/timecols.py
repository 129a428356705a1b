"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / _HOUR) * _HOUR)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in minutes, as a double with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours, as a double with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3_600_000_000.0)
