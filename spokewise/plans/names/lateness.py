"""Late-event audit: count the events a watermark could drop, to choose the delay for windowed counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_seconds,
)

from spokewise.functions.clock import MINUTE, period_index
from spokewise.functions.scalars import sum_or_zero
from spokewise.operators.ordered import with_range_blocks, with_running_aggregates
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.plans.names.events import TIMED_PERSON_LOG, person_events
from spokewise.sources.topics import read_log

CANDIDATE_DELAY_MINUTES = (0, 5, 15, 30, 60, 120, 240, 1440)


def lateness_audit(
    events: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Count the late events and affected windows for each candidate watermark delay.

    An event is late if an earlier record had an event time at least the delay past the end of its window.
    The high-water mark is a running maximum of event time over the whole log, computed block by block.
    """
    window_end = ((period_index("evn_ts", window_seconds) + 1) * window_seconds).alias(
        "window_end"
    )
    records = events.groupBy(*ARRIVAL_ORDER).agg(
        unix_seconds(F.max("evn_ts")).alias("newest"),
        collect_list(window_end).alias("window_ends"),
    )
    running_max = {"high_mark": (F.max, col("newest"))}
    with_max_ts = with_running_aggregates(
        with_range_blocks(records, ARRIVAL_ORDER),
        [],
        ARRIVAL_ORDER,
        col("block"),
        running_max,
        inclusive=False,
    )

    lateness_seconds = col("high_mark") - col("window_end")
    late_columns = {delay: f"late_{index}" for index, delay in enumerate(delay_minutes)}
    window_stats = (
        with_max_ts.select("high_mark", explode("window_ends").alias("window_end"))
        .groupBy("window_end")
        .agg(
            count("*").alias("events"),
            *[
                count_if(lateness_seconds >= delay * MINUTE).alias(column)
                for delay, column in late_columns.items()
            ],
        )
    )
    delay_stats = [
        struct(
            lit(delay).alias("delay_minutes"),
            sum_or_zero("events").alias("event_cnt"),
            sum_or_zero(column).alias("late_cnt"),
            count_if(col(column) > 0).alias("window_cnt"),
        )
        for delay, column in late_columns.items()
    ]
    return window_stats.agg(array(*delay_stats).alias("verdicts")).select(
        inline("verdicts")
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the timed person log for late events under each candidate watermark delay."""
    return lateness_audit(person_events(read_log(spark, data_dir, TIMED_PERSON_LOG)))
