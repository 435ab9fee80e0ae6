"""Publish and consume a change feed with one message per reading that has a rental or return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators.layout import limit_output_files
from spokewise.operators.records import encode_json, parse_json
from spokewise.operators.relational import any_positive, first_per_key
from spokewise.plans.stations.flow import MAX_GAP_SECONDS, reported_flow
from spokewise.plans.stations.live_flow import start_station_flow
from spokewise.plans.stations.snapshots import READING_KEY, SNAPSHOT_LOG
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable, hash_partition
from spokewise.sources.replay import stored_log
from spokewise.sources.tables import as_struct
from spokewise.sources.topics import FolderTopic, MessageTarget, RecordSource
from spokewise.streaming.runner import (
    LIVE_CAP,
    append_to,
    for_each_batch,
    held_with_values,
    upsert_into,
)

MESSAGE_KEY = ("stt_id", "ymd", "hh")
KEY_SCHEMA = "stt_id string, ymd string, hh string"
VALUE_SCHEMA = "rent_cnt int, return_cnt int, lst_prk_cnt int, stt_lttd string, stt_lgtd string, crt_dttm timestamp"
HOURLY_TOTALS_SCHEMA = f"{KEY_SCHEMA}, change_cnt bigint, rent_cnt bigint, return_cnt bigint, lst_prk_cnt int"


def change_messages(flow: DataFrame) -> DataFrame:
    """Encode each flow row that has a rental or return as a message keyed by station, date and hour."""
    changes = flow.filter(any_positive(["rent_cnt", "return_cnt"]))
    return encode_json(changes, MESSAGE_KEY, as_struct(VALUE_SCHEMA).names)


def start_change_feed(
    spark: SparkSession,
    source: RecordSource,
    table: str,
    location: str,
    topic: MessageTarget,
    checkpoint: str,
    *,
    include_warmup: bool = False,
    max_gap: int = MAX_GAP_SECONDS,
    cap: int | None = LIVE_CAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the flow table and publish its changes from the same stream with at-least-once delivery.

    A new station uses its rack count as the baseline. ``include_warmup`` also publishes warm-up
    ticks, whose counts are only estimates based on that baseline.
    """

    def publish(flow: DataFrame, batch_id: int) -> None:
        topic.publish(
            limit_output_files(
                change_messages(flow if include_warmup else reported_flow(flow))
            )
        )

    return start_station_flow(
        spark,
        source,
        table,
        location,
        checkpoint,
        baseline="racks",
        max_gap=max_gap,
        cap=cap,
        every=interval,
        subscribers=[publish],
    )


def distinct_changes(messages: DataFrame) -> DataFrame:
    """Parse change messages and deduplicate them by station and tick."""
    parsed = parse_json(
        parse_json(messages, "msg_key", KEY_SCHEMA, "key"),
        "msg_value",
        VALUE_SCHEMA,
        "value",
    )
    changes = parsed.select("key.*", "value.*").dropna(
        subset=[*MESSAGE_KEY, "crt_dttm"]
    )
    return first_per_key(changes, READING_KEY, changes.columns)


def hourly_change_totals(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate deduplicated changes by message key into totals, the latest bike count and ``extra_aggs``."""
    return changes.groupBy(*MESSAGE_KEY).agg(
        count("*").alias("change_cnt"),
        F.sum("rent_cnt").alias("rent_cnt"),
        F.sum("return_cnt").alias("return_cnt"),
        max_by("lst_prk_cnt", "crt_dttm").alias("lst_prk_cnt"),
        *extra_aggs,
    )


def change_totals_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the hourly totals table written by :func:`start_change_consumer`."""
    return VersionedTable(spark, location, HOURLY_TOTALS_SCHEMA)


def start_change_consumer(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    checkpoint: str,
    *,
    cap: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert hourly totals per station from the change feed.

    Messages can be redelivered arbitrarily late, so the deduplication state retains every change. The
    state table is partitioned by day, and each micro-batch reads only the days it has changes for.
    Totals are rewritten only for days with a new change, so a redelivery rewrites nothing.
    """
    state = ParquetTable(
        spark,
        f"{checkpoint}/changes",
        f"{KEY_SCHEMA}, {VALUE_SCHEMA}, batch_id bigint",
        ["ymd"],
    )
    append_state = append_to(state, checkpoint)
    upsert = upsert_into(
        change_totals_table(spark, location), MESSAGE_KEY, hash_partition("ymd", 4096)
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with held_with_values(
            distinct_changes(messages), col("ymd"), checkpoint, cap
        ) as (batch_changes, days):
            partition_filter = col("ymd").isin(days)
            new_changes = batch_changes.join(
                state.read().filter(partition_filter), list(READING_KEY), "anti"
            )
            append_state(new_changes.withColumn("batch_id", lit(batch_id)), batch_id)

        # Changes with a null batch_id may come from a failed attempt at this micro-batch.
        is_new = col("batch_id").isNull() | (col("batch_id") == batch_id)
        stored_changes = state.read().filter(partition_filter)
        to_aggregate = (
            stored_changes.limit(0)
            if stored_changes.filter(is_new).isEmpty()
            else stored_changes
        )
        totals = hourly_change_totals(to_aggregate, bool_or(is_new).alias("changed"))
        upsert(totals.filter("changed").drop("changed"), batch_id)

    return for_each_batch(
        source.stream(spark, checkpoint, cap), process_batch, checkpoint, every=interval
    )


def _replay(spark: SparkSession, data_dir: str, include_warmup: bool) -> DataFrame:
    workspace = Workspace(spark, "change_feed")
    log = stored_log(data_dir, SNAPSHOT_LOG)
    topic = FolderTopic(workspace.path("topic"))
    start_change_feed(
        spark,
        log,
        workspace.table("flow"),
        workspace.output,
        topic,
        workspace.progress,
        include_warmup=include_warmup,
        cap=None,
    ).awaitTermination()
    return topic.messages(spark).distinct()


def station_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshot log and return the distinct change messages published."""
    return _replay(spark, data_dir, include_warmup=False)


def station_change_feed_with_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change messages including warm-up ticks, which give consumers the bike count after an outage."""
    return _replay(spark, data_dir, include_warmup=True)
