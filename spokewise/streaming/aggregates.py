"""Stateful streaming aggregations. Each gives the same result on a batch DataFrame.

All use map-side partial aggregation, so a hot key shuffles only one row per task. State is evicted
only with a watermark; otherwise it grows with the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    session_window,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    window,
)

from spokewise.functions.clock import DAY
from spokewise.functions.scalars import sum_or_zero

# Without this setting Spark shuffles every event of a key to one task before it builds sessions.
MERGE_SESSIONS_MAP_SIDE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_MICROS_BEFORE_1970 = 2000 * 366 * DAY * 1_000_000


def no_data_batch_settings(enabled: bool) -> dict[str, str]:
    """Return the config that controls whether Spark runs no-data micro-batches to apply a new watermark.

    These batches also advance the late-data threshold, which makes results depend on pauses and restarts.
    """
    return {"spark.sql.streaming.noDataMicroBatches.enabled": str(enabled).lower()}


def running_totals(
    events: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key, treating nulls as 0."""
    return events.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in measures]
    )


def window_counts(
    events: DataFrame, time_col: str, key: str, duration: str, slide: str | None = None
) -> DataFrame:
    """Count events per key in epoch-aligned, half-open windows, tumbling unless a shorter ``slide`` is given."""
    counts_df = events.groupBy(window(time_col, duration, slide), key).count()
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return counts_df.select(*bounds, key, "count")


def watermarked_counts(
    events: DataFrame, time_col: str, key: str, duration: str, delay: str
) -> DataFrame:
    """Count events per key in tumbling windows with a watermark.

    Once event time is ``delay`` past a window's end, its state is evicted and its late events are dropped.
    The late-data threshold for micro-batch N is based on events up to micro-batch N - 2. Spark's initial
    watermark is the Unix epoch, so timestamps are shifted forward by a whole number of windows and then back.
    """
    window_micros = unix_micros(
        timestamp_seconds(lit(0)) + lit(duration).cast("interval")
    )
    shift_micros = (
        _MICROS_BEFORE_1970 + window_micros - _MICROS_BEFORE_1970 % window_micros
    )
    shifted_df = events.withColumn(
        time_col, timestamp_micros(unix_micros(time_col) + shift_micros)
    )
    counts_df = window_counts(
        shifted_df.withWatermark(time_col, delay), time_col, key, duration
    )
    bounds = "window_start", "window_end"
    return counts_df.withColumns(
        {bound: timestamp_micros(unix_micros(bound) - shift_micros) for bound in bounds}
    )


def sessions(events: DataFrame, time_col: str, key: str, gap_seconds: int) -> DataFrame:
    """Sessionize events per key, grouping consecutive events that are at most ``gap_seconds`` apart."""
    return (
        events.groupBy(key, session_window(time_col, f"{gap_seconds} seconds"))
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            count("*").alias("count"),
        )
        .drop("session_window")
    )
