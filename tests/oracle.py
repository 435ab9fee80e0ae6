"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokewise.plans.cross_checks import expand_sql

Job = Callable[[SparkSession, str], DataFrame]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet dataset in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for dataset in Path(data_dir).glob("*.parquet"):
        files = dataset / "*.parquet" if dataset.is_dir() else dataset
        connection.execute(
            f"CREATE VIEW {dataset.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query and return its normalized rows. The SQL may reference the cross-check queries."""
    return to_normalized_rows(run_sql(expand_sql(sql), data_dir))


def to_normalized_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, with timestamps normalized to naive UTC."""
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return list(zip(*columns))


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the query result."""
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(to_normalized_rows(actual), to_normalized_rows(expected))


@contextmanager
def run_side_by_side(
    spark: SparkSession, jobs: Iterable[Job], data_dir: str
) -> Iterator[dict[Job, Future]]:
    """Run jobs concurrently in separate Spark sessions, since one job on small data leaves most cores idle."""

    def run_job(job: Job) -> pa.Table:
        return job(spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)
