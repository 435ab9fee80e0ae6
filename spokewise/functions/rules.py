"""Wrappers that apply a user-defined integer rule as a native expression, Python UDF or pandas UDF.

A rule is a function ``rule(value, *args)``. Each wrapper turns it into a function
``(column, *args) -> column`` with the same semantics: nulls propagate, and results that overflow
32 bits become null. Prefer :func:`native`, which runs entirely in the JVM, then :func:`per_batch`.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, udf, when

ColumnRule = Callable[..., Column]


def native(rule: Callable[..., Column]) -> ColumnRule:
    """Wrap a rule written with native column expressions."""

    def apply(column: Column, *args) -> Column:
        return when(
            column.isNotNull(), rule(column.cast("bigint"), *args).try_cast("int")
        )

    return apply


def per_value(rule: Callable[..., int | None]) -> ColumnRule:
    """Wrap a scalar Python rule in an Arrow-optimised UDF."""

    def apply(column: Column, *args) -> Column:
        def call(value):
            result = None if value is None else rule(value, *args)
            return result if result is not None and -(2**31) <= result < 2**31 else None

        return udf(call, "int", useArrow=True)(column)

    return apply


def per_batch(rule: Callable[..., pd.Series]) -> ColumnRule:
    """Wrap a rule in a pandas UDF. The rule must map a Series of 64-bit integers to one of the same length."""

    def apply(column: Column, *args) -> Column:
        def call(values: pd.Series) -> pd.Series:
            return pd.Series(rule(values.astype("Int64"), *args))

        return when(
            column.isNotNull(), pandas_udf(call, "bigint")(column).try_cast("int")
        )

    return apply
