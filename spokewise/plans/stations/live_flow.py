"""Streaming job that incrementally updates the flow table from the live snapshot feed.

Late records and outages are detected across the whole feed, which a per-key stateful operator cannot do.
Each micro-batch therefore runs the batch operators, with one state row per station prepended to its
readings. The result is independent of micro-batch boundaries, even when they split a tick or fall
at different times in different log partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lead,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import timestamp_literal
from spokewise.functions.scalars import latest_non_null
from spokewise.operators.joins import broadcast_if_small, skew_safe_left_join
from spokewise.operators.layout import cached, limit_output_files
from spokewise.operators.ordered import before
from spokewise.operators.records import ARRIVAL_ORDER, arrival
from spokewise.operators.segments import assign_segments
from spokewise.plans.stations.flow import (
    MAX_GAP_SECONDS,
    Baseline,
    flow_table,
    measure_flow,
    reported_flow,
)
from spokewise.plans.stations.snapshots import (
    QUARANTINE_SCHEMA,
    READING_KEY,
    SNAPSHOT_LOG,
    VALUE_FIELDS,
    deduplicate_snapshots,
    parse_snapshots,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import stored_log
from spokewise.sources.tables import literal_table
from spokewise.sources.topics import RecordSource
from spokewise.streaming.arrival import for_each_in_arrival_order
from spokewise.streaming.offsets import (
    merge_progress,
    offset_progress,
    offset_table,
    track_offsets,
)
from spokewise.streaming.runner import (
    LIVE_CAP,
    Output,
    append_to,
    held,
    write_concurrently,
)

# State for each station in the current segment: its latest tick and latest non-null count.
_STOCK_SCHEMA = (
    "stt_id string, warmup_tick timestamp, crt_dttm timestamp, tot_prk_cnt int"
)

_RECORD_ID = ("topic", "partition_no", "msg_offset", "msg_ts")
_PAYLOADS = ("msg_key", "msg_value")


def start_station_flow(
    spark: SparkSession,
    source: RecordSource,
    table_name: str,
    location: str,
    progress: str,
    *,
    baseline: Baseline = "none",
    max_gap: int = MAX_GAP_SECONDS,
    cap: int | None = LIVE_CAP,
    every: str | None = None,
    hive_format: bool = False,
    subscribers: Sequence[Output] = (),
) -> StreamingQuery:
    """Start a streaming query that appends rentals and returns to the flow table as snapshots arrive.

    A record is late if a later tick arrived before it. Late and invalid records are written to
    ``<progress>/quarantine`` with a reason, and consumed offsets to ``<progress>/offsets``.
    ``subscribers`` receive each micro-batch's readings with flow columns, including warm-up ticks.
    """
    append_flow = append_to(
        flow_table(spark, table_name, location, hive_format), progress
    )
    append_quarantine = append_to(
        quarantine_table(spark, progress), progress, "quarantine"
    )
    record_offsets = track_offsets(
        offset_table(spark, f"{progress}/offsets"), merge_progress
    )
    state_table = VersionedTable(spark, f"{progress}/stock", _STOCK_SCHEMA)

    def quarantine_records(
        records_df: DataFrame, rejected_df: DataFrame, batch_id: int
    ) -> None:
        append_quarantine(
            limit_output_files(_with_payloads(rejected_df, records_df)), batch_id
        )

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        prev_state = state_table.before(batch_id)
        parsed_df = parse_snapshots(records_df).drop(*_PAYLOADS)
        with (
            held(parsed_df, progress, cap) as snapshots_df,
            cached(
                _get_on_time_ticks(snapshots_df, prev_state.marks, max_gap)
            ) as ticks_df,
        ):
            flagged_df = skew_safe_left_join(
                snapshots_df, ticks_df, ["crt_dttm"], spread_by=ARRIVAL_ORDER
            ).withColumn("reason", _reject_reason())
            position = _feed_position(ticks_df) or prev_state.marks
            valid_df = flagged_df.filter(col("reason").isNull())
            with (
                held(
                    _measure_flow(valid_df, prev_state.rows, baseline),
                    progress,
                    cap,
                    apart="may_close",
                ) as flow_df,
                held(
                    _summarize_offsets_and_rejects(flagged_df), progress, cap
                ) as summary_df,
            ):
                new_flow_df = flow_df.filter("is_new").drop("may_close")
                rejected_df = summary_df.filter(col("rejected").isNotNull()).select(
                    "topic", "partition_no", "rejected.*"
                )
                writes = [
                    (append_flow, reported_flow(new_flow_df)),
                    (partial(quarantine_records, records_df), rejected_df),
                    (
                        partial(state_table.write, marks=position),
                        _closing_stock(flow_df, position),
                    ),
                    *[(subscriber, new_flow_df) for subscriber in subscribers],
                ]
                write_concurrently(writes, batch_id)
                record_offsets(summary_df.drop("rejected"), batch_id)

    return for_each_in_arrival_order(
        source.stream(spark, progress, cap),
        source,
        cap,
        process_batch,
        progress,
        every=every,
    )


def quarantine_table(spark: SparkSession, progress: str) -> ParquetTable:
    """Return the table of rejected records for the job that uses this progress directory."""
    return ParquetTable(spark, f"{progress}/quarantine", QUARANTINE_SCHEMA)


def _summarize_offsets_and_rejects(flagged_df: DataFrame) -> DataFrame:
    """Summarize a micro-batch's offsets and rejects in one pass: a row per log partition and per ``rejected`` record."""
    rejected_record = when(
        col("reason").isNotNull(),
        struct("msg_offset", "msg_ts", *READING_KEY, "reason"),
    )
    return offset_progress(
        flagged_df.withColumn("rejected", rejected_record), by=["rejected"]
    )


def _with_payloads(rejected_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Join the few rejected records back to the micro-batch for their raw payloads, to avoid caching every payload."""
    return records_df.select(*_RECORD_ID, *_PAYLOADS).join(
        broadcast_if_small(rejected_df), list(_RECORD_ID)
    )


def _is_on_time(arrival_key: Column) -> Column:
    return arrival_key.isNotNull() & (
        col("overtaken_at").isNull() | (arrival_key < col("overtaken_at"))
    )


def _reject_reason() -> Column:
    return (
        when(col("crt_dttm").isNull(), "bad_tick")
        .when(col("segment_no").isNull() | ~_is_on_time(arrival()), "late")
        .when(col("stt_id").isNull(), "no_station")
    )


def _get_on_time_ticks(
    snapshots_df: DataFrame, position: dict, max_gap: int
) -> DataFrame:
    """Return the micro-batch's ticks that have at least one on-time record, each with its segment.

    ``overtaken_at`` is the earliest arrival of any later tick. Late records are detected by comparing
    their arrival with it, so only the distinct ticks need to be sorted.
    """
    last_tick = timestamp_literal(position.get("last_tick"))
    ticks_df = (
        snapshots_df.filter(col("crt_dttm") >= coalesce(last_tick, "crt_dttm"))
        .groupBy("crt_dttm")
        .agg(
            F.min(arrival()).alias("opened"),
            F.min(when(col("stt_id").isNotNull(), arrival())).alias("keyed"),
        )
        .withColumn(
            "overtaken_at",
            F.min("opened").over(before(Window.orderBy(desc("crt_dttm")))),
        )
        .filter(_is_on_time(col("opened")))
    )
    tick = col("crt_dttm")
    slots_df = ticks_df.withColumns(
        {
            "first_tick": tick,
            "last_tick": tick,
            "first_keyed_tick": when(_is_on_time(col("keyed")), tick),
        }
    )
    open_segment_df = literal_table(
        snapshots_df.sparkSession,
        (
            [(last_tick, last_tick, timestamp_literal(position["warmup_tick"]))]
            if position
            else []
        ),
        "first_tick timestamp, last_tick timestamp, first_keyed_tick timestamp",
    )
    segmented_df = assign_segments(
        slots_df.unionByName(open_segment_df, allowMissingColumns=True), max_gap
    )
    return segmented_df.dropna(subset=["crt_dttm"]).select(
        "crt_dttm", "overtaken_at", "segment_no", "warmup_tick"
    )


def _feed_position(ticks_df: DataFrame) -> dict:
    """Return the latest tick and its segment's warm-up tick in epoch microseconds, or ``{}`` if there are no ticks."""
    position = ticks_df.agg(
        unix_micros(F.max("crt_dttm")).alias("last_tick"),
        unix_micros(max_by("warmup_tick", "crt_dttm")).alias("warmup_tick"),
    ).first()
    return {} if position.last_tick is None else position.asDict()


def _measure_flow(
    valid_df: DataFrame, state_df: DataFrame, baseline: Baseline
) -> DataFrame:
    """Compute flow for new readings from the stored state. A state row takes precedence over duplicates of its tick.

    ``may_close`` flags rows whose next count is null or absent, including each station's last row and last non-null count.
    """
    deduped_df = deduplicate_snapshots(
        valid_df.unionByName(state_df, allowMissingColumns=True)
    )
    series_df = deduped_df.select(
        *READING_KEY,
        *VALUE_FIELDS,
        "warmup_tick",
        col("msg_ts").isNotNull().alias("is_new"),
    )
    next_count = lead("tot_prk_cnt").over(
        Window.partitionBy("stt_id", "warmup_tick").orderBy("crt_dttm")
    )
    return measure_flow(series_df, baseline).withColumn(
        "may_close", next_count.isNull()
    )


def _closing_stock(flow_df: DataFrame, position: dict) -> DataFrame:
    return (
        flow_df.filter(
            col("may_close")
            & (col("warmup_tick") == timestamp_literal(position.get("warmup_tick")))
        )
        .groupBy("stt_id", "warmup_tick")
        .agg(
            F.max("crt_dttm").alias("crt_dttm"),
            latest_non_null("tot_prk_cnt", "crt_dttm").alias("tot_prk_cnt"),
        )
    )


def _replay(
    workspace: Workspace, data_dir: str, baseline: Baseline = "none"
) -> DataFrame:
    table_name = workspace.table("flow")
    source = stored_log(data_dir, SNAPSHOT_LOG)
    query = start_station_flow(
        workspace.spark,
        source,
        table_name,
        workspace.output,
        workspace.progress,
        baseline=baseline,
        cap=None,
    )
    query.awaitTermination()
    return workspace.spark.table(table_name)


def station_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored snapshot log as a stream and return the flow table."""
    return _replay(Workspace(spark, "live_flow"), data_dir)


def station_flow_capacity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed flow table, using rack count as the baseline for newly seen stations."""
    return _replay(Workspace(spark, "live_flow"), data_dir, baseline="racks")


def station_flow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late and invalid records excluded from the streamed flow table, with their rejection reasons."""
    workspace = Workspace(spark, "live_flow")
    _replay(workspace, data_dir)
    return (
        quarantine_table(spark, workspace.progress).read().drop("msg_key", "msg_value")
    )
