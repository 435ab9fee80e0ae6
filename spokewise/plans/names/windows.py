"""Counts per name over event-time windows and sessions, with and without a watermark.

Where ``location`` accepts an output callback, it is called with each micro-batch instead of writing to a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import HOUR, period_index
from spokewise.plans.names.events import (
    TIMED_NAME_LOG,
    TIMED_PERSON_LOG,
    person_events,
    timed_names,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable, hash_partition
from spokewise.sources.replay import stored_log, unordered_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.aggregates import (
    MERGE_SESSIONS_MAP_SIDE,
    no_data_batch_settings,
    sessions,
    watermarked_counts,
    window_counts,
)
from spokewise.streaming.runner import (
    LIVE_CAP,
    Output,
    append_to,
    for_each_batch,
    ordered_by,
    replace_in,
    upsert_into,
)

WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, name string, count bigint"
)
SESSION_SCHEMA = "name string, first_ts timestamp, last_ts timestamp, count bigint"

# Including name in the sort key lets a skewed window be split across several tasks.
WINDOW_ORDER = ("window_start", "name")


def start_window_counts(
    spark: SparkSession,
    source: RecordSource,
    location: str | Output,
    progress: str,
    *,
    length: str = "5 minutes",
    slide: str | None = None,
    cap: int | None = LIVE_CAP,
    every: str | None = None,
) -> StreamingQuery:
    """Emit the complete counts per window and name, in window order, after each micro-batch.

    There is no watermark, so late events are always counted and window state is never evicted.
    """
    counts = window_counts(
        timed_names(source.stream(spark, progress, cap)),
        "evn_ts",
        "name",
        length,
        slide,
    )
    output = (
        location
        if callable(location)
        else replace_in(VersionedTable(spark, location, WINDOW_SCHEMA))
    )
    return for_each_batch(
        counts, ordered_by(WINDOW_ORDER, output), progress, mode="complete", every=every
    )


def start_sliding_counts(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    progress: str,
    *,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    cap: int | None = LIVE_CAP,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert sliding-window counts per name into a table, rewriting only the partitions of hours that changed."""
    counts = window_counts(
        timed_names(source.stream(spark, progress, cap)),
        "evn_ts",
        "name",
        length,
        slide,
    )
    hour_partition = hash_partition(period_index("window_start", HOUR), 4096)
    output = upsert_into(
        VersionedTable(spark, location, WINDOW_SCHEMA), WINDOW_ORDER, hour_partition
    )
    return for_each_batch(counts, output, progress, mode="update", every=every)


def _resolve_output(
    spark: SparkSession, location: str | Output, progress: str
) -> Output:
    return (
        location
        if callable(location)
        else append_to(ParquetTable(spark, location, WINDOW_SCHEMA), progress)
    )


def start_watermarked_counts(
    spark: SparkSession,
    source: RecordSource,
    location: str | Output,
    progress: str,
    *,
    length: str = "5 minutes",
    delay: str = "1 hour",
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's updated counts to a changelog in window order, evicting state after ``delay``."""
    counts = watermarked_counts(
        person_events(source.stream(spark, progress, cap)),
        "evn_ts",
        "name",
        length,
        delay,
    )
    output = ordered_by(WINDOW_ORDER, _resolve_output(spark, location, progress))
    return for_each_batch(
        counts,
        output,
        progress,
        mode="update",
        every=every,
        options=no_data_batch_settings(False),
    )


def latest_window_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest changelog count per window and name. Counts only increase, so the latest is the maximum."""
    changelog = ParquetTable(spark, location, WINDOW_SCHEMA).read()
    return changelog.groupBy("window_start", "window_end", "name").agg(
        F.max("count").alias("count")
    )


def start_closed_windows(
    spark: SparkSession,
    source: RecordSource,
    location: str | Output,
    progress: str,
    *,
    length: str = "5 minutes",
    delay: str = "1 hour",
    drain: bool = False,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each finalized window count once, when event time has advanced ``delay`` past the window's end.

    Windows closed by one micro-batch are emitted by the next. Set ``drain`` on the final run
    over a source to also emit the windows closed by its last micro-batch.
    """
    counts = watermarked_counts(
        person_events(source.stream(spark, progress, cap)),
        "evn_ts",
        "name",
        length,
        delay,
    )
    output = _resolve_output(spark, location, progress)
    return for_each_batch(
        counts, output, progress, every=every, options=no_data_batch_settings(drain)
    )


def start_name_sessions(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    progress: str,
    *,
    gap_seconds: int = 600,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write all session windows per name after each micro-batch. A late event may merge two sessions."""
    events = person_events(source.stream(spark, progress, cap)).dropna(subset=["name"])
    output = replace_in(VersionedTable(spark, location, SESSION_SCHEMA))
    counts = sessions(events, "evn_ts", "name", gap_seconds)
    return for_each_batch(
        counts,
        output,
        progress,
        mode="complete",
        every=every,
        options=MERGE_SESSIONS_MAP_SIDE,
    )


def _replay_windows(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> DataFrame:
    workspace = Workspace(spark, "window_counts")
    source = unordered_log(data_dir, TIMED_NAME_LOG)
    start_query(
        spark, source, workspace.output, workspace.progress, cap=None
    ).awaitTermination()
    return VersionedTable(spark, workspace.output, WINDOW_SCHEMA).read()


def name_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timed name log and return counts per name in five-minute tumbling windows."""
    return _replay_windows(spark, data_dir, start_window_counts)


def name_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timed name log and return counts per name in 15-minute windows that slide every five minutes."""
    return _replay_windows(spark, data_dir, start_sliding_counts)


def name_watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timed person log in hourly micro-batches and return five-minute counts with a one-hour watermark."""
    workspace = Workspace(spark, "watermarked_counts")
    source = stored_log(data_dir, TIMED_PERSON_LOG, period=HOUR)
    start_watermarked_counts(
        spark, source, workspace.output, workspace.progress
    ).awaitTermination()
    return latest_window_counts(spark, workspace.output)


def name_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timed person log in hourly micro-batches and return the finalized five-minute counts."""
    workspace = Workspace(spark, "closed_windows")
    source = stored_log(data_dir, TIMED_PERSON_LOG, period=HOUR)
    start_closed_windows(
        spark, source, workspace.output, workspace.progress, drain=True
    ).awaitTermination()
    return ParquetTable(spark, workspace.output, WINDOW_SCHEMA).read()


def name_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timed person log and return the sessions for each name."""
    workspace = Workspace(spark, "name_sessions")
    source = unordered_log(data_dir, TIMED_PERSON_LOG)
    start_name_sessions(
        spark, source, workspace.output, workspace.progress
    ).awaitTermination()
    return VersionedTable(spark, workspace.output, SESSION_SCHEMA).read()
