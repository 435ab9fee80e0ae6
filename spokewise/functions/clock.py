"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` that contains the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of length ``seconds``."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the total elapsed time from ``start`` to ``end`` in whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, preserving sub-second precision."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, or null for None."""
    return timestamp_micros(lit(micros).cast("bigint"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def format_date_key(timestamp: Column | str) -> Column:
    """Format the UTC date as ``yyyyMMdd``."""
    return replace(utc_date(timestamp).cast("string"), lit("-"))


def time_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the partition columns of an hourly table, ``ymd`` and two-digit ``hh``, for ``withColumns``."""
    return {
        "ymd": format_date_key(timestamp),
        "hh": lpad(hour_of_day(timestamp).cast("string"), 2, "0"),
    }
