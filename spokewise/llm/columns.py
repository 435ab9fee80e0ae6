"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from spokewise.sources.tables import read_dataset

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` dataset, repartitioning it if most cores would otherwise be idle."""
    docs = read_dataset(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        2 * len(docs.inputFiles()) > parallelism
        or 2 * docs.select(spark_partition_id()).distinct().count() > parallelism
    ):
        return docs
    return docs.repartition(parallelism, "doc_id")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_cols,
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def matches(text: Column, pattern: str | Column) -> Column:
    """Extract all non-overlapping matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` assigns a document to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def row_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different ``content_cols`` values."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )


def join_results(
    docs: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns of ``docs`` by left-joining ``results_df``, which must have at most one row per key.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match. Other columns
    of ``docs`` pass through unchanged, regardless of name.
    """
    temp_col = "_" * max(map(len, docs.columns)) + "found"
    nested_df = results_df.select(struct(*results_df.columns).alias(temp_col))
    return (
        docs.join(nested_df, join_key == col(temp_col)["key"], "left")
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )
