"""Mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from spokewise.operators.merge import merge_additive
from spokewise.operators.relational import top_rows


def summarise_partitions(
    items: DataFrame, key_col: str, count_col: str, num_counters: int
) -> DataFrame:
    """Build a Misra-Gries summary of each partition without a shuffle. Keys must be non-null strings.

    Each partition emits at most ``num_counters`` rows, plus a null-key row with its total item count.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({key_col: pa.string(), count_col: pa.int64()})
        summary, total = schema.empty_table(), 0
        for batch in batches:
            combined = pa.concat_tables(
                [
                    summary,
                    pa.table([batch[key_col], pa.repeat(1, len(batch))], schema=schema),
                ]
            )
            sums = (
                combined.group_by(key_col, use_threads=False)
                .aggregate([(count_col, "sum")])
                .rename_columns(schema.names)
            )
            decrement = (
                sums[count_col].sort("descending")[num_counters]
                if len(sums) > num_counters
                else 0
            )
            summary = pa.table(
                [sums[key_col], pc.subtract(sums[count_col], decrement)], schema=schema
            )
            summary = summary.filter(pc.greater(summary[count_col], 0))
            total = total + len(batch)
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total]], schema=schema)

    return items.select(key_col).mapInArrow(
        summarise, f"{key_col} string, {count_col} bigint"
    )


def merge_frequent_items(
    summary: DataFrame,
    new_counts: DataFrame,
    key_col: str,
    count_col: str,
    num_counters: int,
) -> DataFrame:
    """Merge new counts into a Misra-Gries summary of at most ``num_counters`` rows.

    Every counter is decremented by the largest evicted count. After any sequence of merges, a count is
    underestimated by at most ``total / (num_counters + 1)`` and never overestimated (Agarwal et
    al., "Mergeable Summaries", 2012).
    """
    top_items = top_rows(
        merge_additive(summary, new_counts, [key_col], [count_col]),
        [desc(count_col), key_col],
        num_counters + 1,
    )
    decrement = F.max(
        when(col("rank_no") > num_counters, col(count_col)).otherwise(0)
    ).over(Window.partitionBy())
    return top_items.select(
        key_col, (col(count_col) - decrement).alias(count_col)
    ).filter(col(count_col) > 0)
