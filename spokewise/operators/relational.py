"""Filters, rankings and counts that are safe on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lit, row_number, upper


def equals_all(**values) -> Column:
    """Return whether every named column equals its given value exactly. Null never matches."""
    return reduce(
        and_, [col(name) == lit(value) for name, value in values.items()], lit(True)
    )


def in_ignore_case(column: str, values: Iterable[str]) -> Column:
    """Return whether the column matches one of ``values`` after upper-casing both. Whitespace is not trimmed."""
    return upper(column).isin([value.upper() for value in values])


def any_positive(columns: Sequence[str]) -> Column:
    """Return whether at least one of the columns is greater than zero."""
    return reduce(or_, [col(name) > 0 for name in columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark applies the limit map-side before the shuffle, so each task sends at most one row per key
    regardless of the number of duplicates.
    """
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows per key according to ``order_by``, numbered from 1 in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1. Only those rows reach the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def drilldown_counts(
    df: DataFrame, total_col: str, filters: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the total count in ``total_col`` and a count per filter, applying the filters cumulatively.

    All counts are computed in a single pass, so no caching is needed.
    """
    cumulative_filters = zip(filters, accumulate(filters.values(), and_))
    return df.agg(
        count("*").alias(total_col),
        *[count_if(condition).alias(name) for name, condition in cumulative_filters],
    )
