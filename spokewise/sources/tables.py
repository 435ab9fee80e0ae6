"""Batch table readers and helpers for running SQL over temporary views."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

ViewScope = Literal["session", "global"]


def as_struct(schema: str | StructType) -> StructType:
    """Convert a DDL string or ``StructType`` to a schema with every field nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset ``name`` in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def read_table(
    spark: SparkSession, name: str, database: str | None = None
) -> DataFrame:
    """Read a catalog table, resolving an unqualified name against ``database`` or the current database."""
    if database is None:
        return spark.table(name)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.table(name)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Build a small, possibly empty, DataFrame with the given schema from literals embedded in the query plan.

    Unlike ``createDataFrame``, this needs no Python worker, and the optimizer knows the size of the result.
    """
    fields = as_struct(schema).fields
    structs = [
        struct(
            *[
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, fields, strict=True)
            ]
        )
        for row in rows or [[None] * len(fields)]
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs))).limit(len(rows))


@contextmanager
def named_view(
    rows: DataFrame, name: str, scope: ViewScope = "session"
) -> Iterator[None]:
    """Register a DataFrame as a temporary view and drop it on exit. Global views are created in ``global_temp``."""
    catalog = rows.sparkSession.catalog
    create_view, drop_view = {
        "session": (rows.createOrReplaceTempView, catalog.dropTempView),
        "global": (rows.createOrReplaceGlobalTempView, catalog.dropGlobalTempView),
    }[scope]
    create_view(name)
    try:
        yield
    finally:
        drop_view(name)


def sql_over_views(
    sql: str, scope: ViewScope = "session", **tables: DataFrame
) -> DataFrame:
    """Run a SQL query with each DataFrame registered as a temporary view named after its keyword argument.

    The query runs in the DataFrames' own session. This matters for micro-batches, whose session-scoped
    views are not visible to the session that started the stream.
    """
    with ExitStack() as stack:
        for name, df in tables.items():
            stack.enter_context(named_view(df, name, scope))
        return next(iter(tables.values())).sparkSession.sql(sql)
