"""Deduplicate the snapshot stream to one record per station and tick.

``dropDuplicates`` would keep an arbitrary record within a micro-batch, and a single future-dated tick
would advance its watermark past valid records. This job instead keeps the first record to arrive and
expires state by log timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import HOUR, timestamp_literal, add_seconds
from spokewise.functions.payloads import decode_utf8
from spokewise.operators.layout import cached
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.plans.stations.snapshots import (
    READING_KEY,
    SNAPSHOT_LOG,
    deduplicate_snapshots,
    parse_snapshots,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import stored_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.arrival import for_each_in_arrival_order
from spokewise.streaming.runner import append_to

FORWARDED_SCHEMA = "stt_id string, crt_dttm timestamp, partition_no int, msg_offset bigint, value string"


def dedup_state_table(spark: SparkSession, checkpoint: str) -> VersionedTable:
    """Return the state table of unexpired (station, tick) keys for the job that uses ``checkpoint``."""
    return VersionedTable(
        spark, f"{checkpoint}/seen", "stt_id string, crt_dttm timestamp"
    )


def start_snapshot_dedup(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    checkpoint: str,
    *,
    max_delay: int = HOUR,
    cap: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first record per station and tick that arrives within ``max_delay`` seconds of its tick."""
    append = append_to(ParquetTable(spark, location, FORWARDED_SCHEMA), checkpoint)
    state = dedup_state_table(spark, checkpoint)
    deadline = add_seconds("crt_dttm", max_delay)

    def deduplicate(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            log_time = timestamp_literal(
                batch.agg(unix_micros(F.max("msg_ts"))).first()[0]
            )
            on_time = batch.filter(col("msg_ts") <= deadline)
            candidates = on_time.unionByName(
                state.before(batch_id).rows, allowMissingColumns=True
            )
            with cached(deduplicate_snapshots(candidates)) as deduplicated:
                append(deduplicated.dropna(subset=["msg_ts"]), batch_id)
                state.write(
                    deduplicated.filter(log_time.isNull() | (log_time <= deadline)),
                    batch_id,
                )

    snapshots = parse_snapshots(source.stream(spark, checkpoint, cap), fields=())
    snapshots = snapshots.select(
        *READING_KEY, *ARRIVAL_ORDER, decode_utf8("msg_value").alias("value")
    )
    return for_each_in_arrival_order(
        snapshots, source, cap, deduplicate, checkpoint, every=interval
    )


def snapshot_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshot log and return the deduplicated records."""
    workspace = Workspace(spark, "snapshot_dedup")
    start_snapshot_dedup(
        spark, stored_log(data_dir, SNAPSHOT_LOG), workspace.output, workspace.progress
    ).awaitTermination()
    return ParquetTable(spark, workspace.output, FORWARDED_SCHEMA).read()
