"""Streaming flow table that handles late snapshots by recomputing the rows they affect.

After each micro-batch, the table matches the batch result for all records received so far. A row is *affected* if
its reading is new, if the previous reading it is compared with is new, or if a segment boundary moved past it.
The days in the micro-batch are recomputed first, each from its earliest hour in the batch. Any other affected row
must be a station's first count of a day or fall on a former warm-up tick, so the same pass maintains a small table
of each day's first and last counts (edges). That table and the calendar determine what else to recompute. Only hourly
partitions with an affected row are overwritten. New records never delete a row, and a retry overwrites the same hours.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    concat,
    inline,
    lag,
    last,
    lead,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import (
    DAY,
    HOUR,
    format_date_key,
    hour_of_day,
    period_index,
    time_partition_columns,
)
from spokewise.operators.layout import cached
from spokewise.operators.ordered import before
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.operators.relational import first_per_key
from spokewise.operators.segments import (
    SLOT_SCHEMA,
    attach_warmup,
    assign_segments,
    merge_slots,
)
from spokewise.plans.stations.flow import (
    FLOW_SCHEMA,
    MAX_GAP_SECONDS,
    flow_table,
    measure_flow,
    reported_flow,
    build_snapshot_calendar,
)
from spokewise.plans.stations.snapshots import (
    HOURLY,
    READING_KEY,
    READING_SCHEMA,
    SNAPSHOT_LOG,
    VALUE_FIELDS,
    deduplicate_snapshots,
    parse_snapshots,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import stored_log
from spokewise.sources.tables import as_struct
from spokewise.sources.topics import RecordSource
from spokewise.streaming.runner import (
    append_to,
    for_each_batch,
    held_with_values,
    write_concurrently,
)

# Identifies a station's readings within one segment. All windows over the history use this key, so they share one sort.
_SERIES_KEY = ("stt_id", "warmup_tick")


def start_flow_repair(
    spark: SparkSession,
    source: RecordSource,
    table_name: str,
    location: str,
    progress: str,
    *,
    max_gap: int = MAX_GAP_SECONDS,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps the flow table correct regardless of how late snapshots arrive."""
    target_table = flow_table(spark, table_name, location).create()
    calendar_table = VersionedTable(spark, f"{progress}/calendar", SLOT_SCHEMA)
    append_history = append_to(_history_table(spark, progress), progress)

    def overwrite_affected_hours(
        flagged_df: DataFrame,
        should_recompute: Column,
        edges_table: ParquetTable | None = None,
    ) -> None:
        """Overwrite the recomputed hours that contain an affected row, and update ``edges_table`` if given."""
        projected_df = flagged_df.select(
            *as_struct(FLOW_SCHEMA).names,
            "warmup_tick",
            "batch_id",
            "affected",
            "is_edge",
        )
        hour = period_index("crt_dttm", HOUR)
        affected_hour = when(col("affected"), hour)
        with held_with_values(
            projected_df, affected_hour, progress, cap, apart="is_edge"
        ) as (flow_df, hours):
            target_table.replace_partitions(
                reported_flow(flow_df).filter(hour.isin(hours))
            )
            # Write the edges last, because writing to a table invalidates every cache derived from it.
            if edges_table:
                edges_table.replace_partitions(
                    _get_day_boundaries(flow_df.filter("is_edge"), should_recompute)
                )

    def process_batch(input_df: DataFrame, batch_id: int) -> None:
        with held_with_values(input_df, concat(*HOURLY), progress, cap) as (
            batch_df,
            hours,
        ):
            if not hours:
                return
            slots_df = merge_slots(
                calendar_table.before(batch_id).rows,
                build_snapshot_calendar(batch_df, max_gap),
            )
            new_readings_df = deduplicate_snapshots(batch_df).withColumn(
                "batch_id", lit(batch_id)
            )
            write_concurrently(
                [(append_history, new_readings_df), (calendar_table.write, slots_df)],
                batch_id,
            )

        history_df = _history_table(batch_df.sparkSession, progress).read()
        edges_table = _edges(batch_df.sparkSession, progress)
        start_hours = {hour[:-2]: int(hour[-2:]) for hour in reversed(hours)}
        days = set(start_hours)
        in_batch_range = _is_at_or_after_start_hour(start_hours)
        with cached(
            _compare_calendars(
                calendar_table.before(batch_id).rows, calendar_table.read(), max_gap
            )
        ) as slots_df:
            in_segment_range = col("ymd").between(
                *_get_segment_day_range(slots_df, days)
            )
            recompute_flow = partial(
                _measure_days,
                history_df,
                slots=slots_df,
                batch_id=batch_id,
                max_gap=max_gap,
            )
            overwrite_affected_hours(
                recompute_flow(
                    edges_table.read().filter(in_segment_range), days, in_batch_range
                ),
                in_batch_range,
                edges_table,
            )

            edges_df = edges_table.read().filter(in_segment_range)
            flagged_edges_df = _mark_affected(
                attach_warmup(edges_df, slots_df, "crt_dttm", max_gap, "old_warmup"),
                batch_id,
            )
            changed_warmup_df = slots_df.filter(col("old_warmup") != col("warmup_tick"))
            affected_df = flagged_edges_df.filter("affected").select("ymd", "crt_dttm")
            affected_df = affected_df.union(
                changed_warmup_df.select(format_date_key("old_warmup"), "old_warmup")
            )
            if remaining_days := _collect_days(affected_df.filter(~in_batch_range)):
                overwrite_affected_hours(
                    recompute_flow(edges_df, remaining_days, ~in_batch_range),
                    ~in_batch_range,
                )

    parsed_df = parse_snapshots(source.stream(spark, progress, cap)).dropna(
        subset=["crt_dttm"]
    )
    snapshots_df = parsed_df.select(
        *READING_KEY, *VALUE_FIELDS, *ARRIVAL_ORDER
    ).withColumns(time_partition_columns("crt_dttm"))
    return for_each_batch(snapshots_df, process_batch, progress, every=every)


def _history_table(spark: SparkSession, progress: str) -> ParquetTable:
    """Return the table of readings, deduplicated by first arrival per micro-batch and partitioned by tick date."""
    schema = f"{READING_SCHEMA}, msg_ts timestamp, partition_no int, msg_offset bigint, batch_id bigint"
    return ParquetTable(spark, f"{progress}/readings", schema, ["ymd"])


def _edges(spark: SparkSession, progress: str) -> ParquetTable:
    """Return the table of each station's first and last non-null counts per day, split at the last recompute's start hour."""
    schema = "stt_id string, crt_dttm timestamp, tot_prk_cnt int, batch_id bigint, ymd string"
    return ParquetTable(spark, f"{progress}/edges", schema, ["ymd"]).create()


def _measure_days(
    history: DataFrame,
    edges: DataFrame,
    days: set[str],
    hours: Column,
    slots: DataFrame,
    batch_id: int,
    max_gap: int,
) -> DataFrame:
    """Compute flow for the selected ``hours`` of ``days`` in one pass over their history, using ``edges`` for other days.

    For the remaining hours, only ``is_edge`` rows are returned, with null name and coordinates and ``affected`` false.
    """
    in_days = col("ymd").isin(days)
    should_recompute = in_days & hours
    string_cols = {
        name: when(should_recompute, col(name))
        for name in ("stt_nm", "stt_lttd", "stt_lgtd")
    }
    readings_df = (
        history.filter(in_days)
        .withColumns(string_cols)
        .unionByName(edges.filter(~in_days), allowMissingColumns=True)
    )
    series_df = _flag_run_boundaries(
        _deduplicate_by_station(
            attach_warmup(readings_df, slots, "crt_dttm", max_gap, "old_warmup")
        ),
        should_recompute,
    )
    flagged_df = _mark_affected(
        series_df.filter(should_recompute | col("is_edge")), batch_id
    )
    return flagged_df.filter(in_days).withColumn(
        "affected", col("affected") & should_recompute
    )


def _deduplicate_by_station(segmented_df: DataFrame) -> DataFrame:
    """Keep the first arrival per key, partitioned by station and sorted so that later windows need no shuffle.

    Each stored key has at most one row per micro-batch, so there are too few duplicates to drop before the shuffle.
    """
    return first_per_key(
        segmented_df.repartition("stt_id"), [*_SERIES_KEY, "crt_dttm"], ARRIVAL_ORDER
    )


def _flag_run_boundaries(series_df: DataFrame, should_recompute: Column) -> DataFrame:
    """Set ``is_edge`` on both ends of each run of non-null counts. Runs split when the day or ``should_recompute`` changes."""
    window = Window.partitionBy(*_SERIES_KEY).orderBy("crt_dttm")
    run_key = col("_run")
    runs_df = series_df.withColumn(
        "_run", when(col("tot_prk_cnt").isNotNull(), struct("ymd", should_recompute))
    )
    is_interior = run_key.eqNullSafe(lag(run_key).over(window)) & run_key.eqNullSafe(
        lead(run_key).over(window)
    )
    return runs_df.withColumn("is_edge", run_key.isNotNull() & ~is_interior).drop(
        "_run"
    )


def _is_at_or_after_start_hour(start_hours: dict[str, int]) -> Column:
    """Return a predicate matching rows on the given days, at or after each day's start hour."""
    start_hour_by_day = map_from_arrays(
        lit(list(start_hours)), lit(list(start_hours.values()))
    )
    return col("ymd").isin(*start_hours) & (
        hour_of_day("crt_dttm") >= try_element_at(start_hour_by_day, col("ymd"))
    )


def _get_day_boundaries(counts_df: DataFrame, should_recompute: Column) -> DataFrame:
    reading = struct("crt_dttm", col("lst_prk_cnt").alias("tot_prk_cnt"), "batch_id")
    daily_groups = counts_df.groupBy("stt_id", "ymd", should_recompute.alias("opened"))
    return daily_groups.agg(
        inline(array_distinct(array(F.min(reading), F.max(reading))))
    )


def _collect_days(df: DataFrame) -> set[str]:
    return set(df.agg(collect_set("ymd")).first()[0])


def _compare_calendars(old_df: DataFrame, new_df: DataFrame, max_gap: int) -> DataFrame:
    """Assign segments to the new calendar's slots and add each slot's previous warm-up tick as ``old_warmup``."""
    old_warmup_df = assign_segments(old_df, max_gap).select(
        "slot", col("warmup_tick").alias("old_warmup")
    )
    return assign_segments(new_df, max_gap).join(old_warmup_df, "slot", "left")


def _get_segment_day_range(slots: DataFrame, days: set[str]) -> tuple[str, str]:
    """Return the first and last day of the segments that overlap ``days``. Rows outside this range cannot change."""
    first_day = format_date_key("first_tick")
    last_day = format_date_key("last_tick")
    overlaps_days = bool_or(first_day.isin(days) | last_day.isin(days)).alias("touched")
    segments_df = slots.groupBy("segment_no").agg(
        F.min(first_day).alias("first"), F.max(last_day).alias("last"), overlaps_days
    )
    return segments_df.filter("touched").agg(F.min("first"), F.max("last")).first()


def _mark_affected(segmented_df: DataFrame, batch_id: int) -> DataFrame:
    """Compute flow and flag the rows that this micro-batch inserts or updates as ``affected``."""
    provenance = when(col("tot_prk_cnt").isNotNull(), struct("batch_id", "old_warmup"))
    preceding_window = before(Window.partitionBy(*_SERIES_KEY).orderBy("crt_dttm"))
    flow_df = measure_flow(segmented_df, "none").withColumn(
        "origin", last(provenance, ignorenulls=True).over(preceding_window)
    )
    is_new = (col("batch_id") == batch_id) | (col("origin.batch_id") == batch_id)
    was_warmup = (col("crt_dttm") == col("old_warmup")) & (
        col("crt_dttm") != col("warmup_tick")
    )
    return flow_df.withColumn(
        "affected",
        is_new | was_warmup | (col("origin.old_warmup") != col("old_warmup")),
    )


def station_flow_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored snapshot log one day at a time and return the repaired flow table."""
    workspace = Workspace(spark, "flow_repair")
    table_name = workspace.table("flow")
    source = stored_log(data_dir, SNAPSHOT_LOG, period=DAY)
    start_flow_repair(
        spark, source, table_name, workspace.output, workspace.progress
    ).awaitTermination()
    return spark.table(table_name)
