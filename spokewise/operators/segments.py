"""Split a periodic feed into segments at feed-wide inactivity gaps.

Although gaps are feed-wide, the records never need a global sort. Ticks are whole seconds, so those
within one slot of ``max_gap + 1`` seconds always share a segment. Records are aggregated map-side to
one row per slot, and only the slots are sorted: 144 rows a day for a ten-minute gap, regardless of
the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from spokewise.functions.clock import period_index, seconds_between
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.ordered import with_run_numbers

SLOT_SCHEMA = (
    "slot bigint, first_tick timestamp, last_tick timestamp, first_keyed_tick timestamp"
)


def slot_index(tick_col: str, max_gap: int) -> Column:
    """Return the index of the slot that contains a tick."""
    return period_index(tick_col, max_gap + 1).alias("slot")


def aggregate_slots(
    records: DataFrame,
    tick_col: str,
    is_keyed: Column,
    max_gap: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate each non-empty slot to its first and last tick, first tick matching ``is_keyed``, and ``extra_aggs``."""
    return (
        records.dropna(subset=[tick_col])
        .groupBy(slot_index(tick_col, max_gap))
        .agg(
            F.min(tick_col).alias("first_tick"),
            F.max(tick_col).alias("last_tick"),
            F.min(when(is_keyed, col(tick_col))).alias("first_keyed_tick"),
            *extra_aggs,
        )
    )


def merge_slots(existing_slots: DataFrame, new_slots: DataFrame) -> DataFrame:
    """Merge the slot aggregates from two parts of a feed into one row per slot."""
    return (
        existing_slots.unionByName(new_slots)
        .groupBy("slot")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.min("first_keyed_tick").alias("first_keyed_tick"),
        )
    )


def assign_segments(slots: DataFrame, max_gap: int) -> DataFrame:
    """Add each slot's ``gap_seconds`` since the previous tick, its ``segment_no`` and the segment's ``warmup_tick``.

    The warm-up tick is the segment's first keyed tick, which has no earlier tick to be compared with.
    """
    time_window = Window.orderBy("first_tick")
    with_gaps = slots.withColumn(
        "gap_seconds", seconds_between(lag("last_tick").over(time_window), "first_tick")
    )
    segmented = with_run_numbers(
        with_gaps, time_window, col("gap_seconds") <= max_gap
    ).withColumnRenamed("run_no", "segment_no")
    return segmented.withColumn(
        "warmup_tick", F.min("first_keyed_tick").over(Window.partitionBy("segment_no"))
    )


def attach_warmup(
    df: DataFrame,
    segmented_slots: DataFrame,
    tick_col: str,
    max_gap: int,
    *extra_cols: str,
) -> DataFrame:
    """Join keyed rows to their slot to add ``warmup_tick``, which also identifies the segment, and ``extra_cols``."""
    lookup = broadcast_if_small(
        segmented_slots.select("slot", "warmup_tick", *extra_cols)
    )
    return (
        df.select("*", slot_index(tick_col, max_gap)).join(lookup, "slot").drop("slot")
    )


def drop_warmup(df: DataFrame, tick_col: str) -> DataFrame:
    """Keep only the rows after their segment's warm-up tick."""
    return df.filter(col(tick_col) > col("warmup_tick"))
