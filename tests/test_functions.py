"""Test type parsing, date/time functions and user-defined rules."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from spokewise.functions.clock import time_partition_columns
from spokewise.functions.geo import parse_position
from spokewise.functions.rules import native, per_batch, per_value
from spokewise.functions.scalars import (
    cast_int,
    parse_event_time,
    parse_timestamp,
    random_int,
    split_signed,
)
from tests.builders import at, make_df, collect_rows


def assert_column_function(spark, column_fn, cases: dict, dtype: str = "string"):
    df = make_df(spark, [(value,) for value in cases], f"value {dtype}")
    assert dict(collect_rows(df.select("value", column_fn(col("value"))))) == cases


def test_cast_int_accepts_only_ascii_integers_in_int32_range(spark):
    valid = {"7": 7, "007": 7, " +7 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [
        "17.0",
        "12.7",
        "1e3",
        "2147483648",
        "",
        "- 1",
        "7\n",
        "\t7",
        "٧",
        "0x1",
        None,
    ]
    assert_column_function(spark, cast_int, valid | dict.fromkeys(invalid))


def test_parse_timestamp_requires_valid_datetime_in_exact_format(spark):
    texts = ["2024-02-29 23:59:59", "2025-03-09 02:30:00", "1500-01-01 00:00:00"]
    valid = {text: datetime.fromisoformat(text) for text in texts}
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-3-1 10:00:00",
        "2025-03-01",
    ]
    invalid += [
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00\n",
        "2025-03-01 10:00:00.0",
        "0000-01-01 00:00:00",
        None,
    ]
    assert_column_function(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_parse_event_time_accepts_fractional_seconds_and_utc_offset(spark):
    valid = dict.fromkeys(
        ["2025-03-01 10:00:00", "2025-03-01T10:00:00Z", "2025-03-01 06:30:00-03:30"],
        at(),
    )
    valid["2025-03-01T19:00:00.000001+09:00"] = at(seconds=0.000001)
    invalid = [
        "2025-03-01T10:00:00.1234567",
        "2025-03-01T10:00:00+0900",
        "2025-03-01 10:00",
        "2025-03-01 10:00:00 UTC",
    ]
    assert_column_function(spark, parse_event_time, valid | dict.fromkeys(invalid))


def test_split_signed_returns_zeros_on_null_or_overflow(spark):
    cases = {
        3: [3, 0],
        -2: [0, 2],
        0: [0, 0],
        None: [0, 0],
        2**31 - 1: [2**31 - 1, 0],
        2**31: [0, 0],
        -(2**31): [0, 0],
    }
    assert_column_function(
        spark, lambda delta: array(*split_signed(delta)), cases, "bigint"
    )


def test_time_partitions_are_utc_and_zero_padded(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30): ["20250309", "02"],
        datetime(1969, 12, 31, 23, 59, 59, 5): ["19691231", "23"],
    }
    assert_column_function(
        spark,
        lambda ts: array(*time_partition_columns(ts).values()),
        cases,
        "timestamp",
    )


def test_parse_position_requires_plain_decimal_coordinates_in_range(spark):
    valid = {
        "-12.5": Decimal("-12.5"),
        "90": 90,
        "0.28" + "9" * 40: Decimal("0.289999999999999"),
    }
    invalid = ["0.0", "90." + "0" * 30 + "1", "1e1", ".5", "5.", " 5", "NaN", None]
    assert_column_function(
        spark,
        lambda lat: parse_position(lat, lit("0"))["lat"],
        valid | dict.fromkeys(invalid),
    )


def test_random_int_does_not_depend_on_partitioning(spark):
    def generate_rows(num_partitions, seed):
        return sorted(
            collect_rows(
                spark.range(0, 500, 1, num_partitions).select(
                    "id", random_int(col("id"), 1, 3, seed)
                )
            )
        )

    assert (
        generate_rows(1, seed=1) == generate_rows(7, seed=1) != generate_rows(1, seed=2)
    )
    assert {value for _, value in generate_rows(1, seed=1)} == {1, 2, 3}


@pytest.mark.parametrize("wrap", [native, per_value, per_batch])
def test_rule_wrappers_handle_nulls_and_overflow_consistently(spark, wrap):
    rule = wrap(lambda age, year: year - age)
    cases = {30: 1995, -5: 2030, None: None, 2**31 - 1: 2026 - 2**31, -(2**31): None}
    assert_column_function(spark, lambda age: rule(age, 2025), cases, "int")
