"""Strict parsing of strings into typed values, and small numeric helpers.

Malformed values become null. These functions never raise on bad data and do not
depend on the session's ANSI mode or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_int(text: Column, dtype: str = "int", *, padded: bool = True) -> Column:
    """Cast optionally signed ASCII digits to ``dtype``, or null on overflow. ``padded`` allows surrounding spaces."""
    int_pattern = r"[+-]?[0-9]+"
    return when(
        matches(text, f" *{int_pattern} *" if padded else int_pattern),
        text.try_cast(dtype),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return when(matches(text, f"{_DATE} {_CLOCK}"), _parse_utc_timestamp(text))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-style timestamp: ``T`` or space separator, up to six decimals, optional offset (default UTC)."""
    naive_pattern = rf"{_DATE}[ T]{_CLOCK}(\.[0-9]{{1,6}})?"
    return when(matches(text, naive_pattern), _parse_utc_timestamp(text)).when(
        matches(text, naive_pattern + _ZONE), text.try_cast("timestamp")
    )


def _parse_utc_timestamp(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast("timestamp")


def split_signed(delta: Column) -> tuple[Column, Column]:
    """Split a delta into its positive and negative parts, both as non-negative 32-bit integers.

    Both parts are zero if the delta is null or overflows 32 bits.
    """
    delta_long = delta.cast("bigint")
    return greatest(delta_long.try_cast("int"), lit(0)), greatest(
        (-delta_long).try_cast("int"), lit(0)
    )


def sum_or_zero(measure: Column | str) -> Column:
    """Sum a column, treating nulls as 0 so that the result is never null."""
    return coalesce(F.sum(measure), lit(0))


def latest_non_null(value_col: str, order_by: Column | str) -> Column:
    """Aggregate to the last non-null value of ``value_col``, ordered by ``order_by``."""
    order_col = col(order_by) if isinstance(order_by, str) else order_by
    return max_by(value_col, when(col(value_col).isNotNull(), order_col))


def random_int(key: Column, low: int, high: int, seed: int) -> Column:
    """Generate a uniform pseudo-random integer between ``low`` and ``high``, inclusive.

    The value is derived from a hash of the row's key. Unlike ``rand``, it is independent of
    partitioning, so it is deterministic across task retries.
    """
    if high < low:
        raise ValueError(f"empty range: {low} to {high}")
    return lit(low) + pmod(xxhash64(lit(seed), key), lit(high - low + 1))
