"""Merge and upsert new rows into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from spokewise.functions.scalars import sum_or_zero


def merge_additive(
    state: DataFrame, delta: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures from both inputs into one row per key, treating null as 0.

    ``delta`` may contain duplicate keys: they are partially aggregated before the shuffle.
    """
    combined = state.select(*keys, *measures).unionByName(
        delta.select(*keys, *measures)
    )
    return combined.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in measures]
    )


def upsert_non_null(
    state: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert column by column, overwriting only with non-null values. Keys without an update are unchanged.

    Both inputs must have the same columns and one row per key. Key comparison is null-safe.
    """
    old = state.alias("old")
    new = updates.alias("new")
    joined = old.join(
        new, [col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys], "full"
    )
    return joined.select(
        *[coalesce(f"new.{name}", f"old.{name}").alias(name) for name in state.columns]
    )


def upsert_rows(state: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert whole rows: an update replaces the existing row, including with nulls. Each input is read once."""
    value_cols = [name for name in state.columns if name not in keys]
    combined = state.withColumn("_is_new", lit(False)).unionByName(
        updates.withColumn("_is_new", lit(True))
    )
    latest = combined.groupBy(*keys).agg(
        max_by(struct(*value_cols), "_is_new").alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*state.columns)
