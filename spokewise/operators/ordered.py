"""Window operators over ordered rows.

:func:`with_previous_value` and :func:`with_run_numbers` use one window partition per key. They are for
series with one row per key and second, whose length is bounded by the time range regardless of key skew
in the raw log. Use :func:`with_running_aggregates` for sequences without such a bound.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    last,
    lit,
    spark_partition_id,
    when,
)

from spokewise.operators.layout import cut_lineage
from spokewise.session import shuffle_partitions

RunningAggregate = tuple[Callable[[str], Column], Column]


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add ``prev_value`` and ``prev_time`` from the key's most recent preceding row with a non-null value."""
    preceding_frame = before(Window.partitionBy(*keys).orderBy(time_col))
    observed_at = when(col(value_col).isNotNull(), col(time_col))
    return df.withColumns(
        {
            "prev_value": last(value_col, ignorenulls=True).over(preceding_frame),
            "prev_time": last(observed_at, ignorenulls=True).over(preceding_frame),
        }
    )


def with_run_numbers(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add ``run_no``, which increments at every row of the ordered window where ``continues_run`` is false or null."""
    flagged = df.withColumn("run_no", when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run_no", F.sum("run_no").over(cumulative_frame(window)))


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``block``, which splits the rows into similarly sized ``order_by`` ranges for :func:`with_running_aggregates`.

    Range partition boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    num_blocks = shuffle_partitions(df.sparkSession)
    return cut_lineage(
        df.repartitionByRange(num_blocks, *order_by).withColumn(
            "block", spark_partition_id()
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key without sending all of a key's rows, or the whole table, to one task.

    ``aggregates`` maps each new column to ``(F.sum, F.min or F.max, input)``. ``block`` must be non-decreasing
    in ``order_by`` order. Each block is aggregated to one row; a window over those rows computes the aggregate
    of all preceding blocks, and that prefix is prepended to the block's own rows.
    """
    block_rows = df.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggregates.items()}}
    )
    block_totals = block_rows.groupBy(*keys, "_block").agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
    )

    def aggregate_over(input_df: DataFrame, frame: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()}
        )

    prefix_totals = aggregate_over(
        block_totals, before(Window.partitionBy(*keys).orderBy("_block"))
    )
    combined = block_rows.withColumn("_is_row", lit(True)).unionByName(
        prefix_totals, allowMissingColumns=True
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_first("_is_row"), *order_by
    )
    return (
        aggregate_over(
            combined,
            cumulative_frame(block_window) if inclusive else before(block_window),
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )
