"""Running counts per name, emitted in complete or update output mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import HOUR, period_start
from spokewise.operators.layout import cached
from spokewise.plans.names.events import NAME_LOG, name_occurrences
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable, hash_partition
from spokewise.sources.replay import stored_log, unordered_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.runner import (
    LIVE_CAP,
    Output,
    append_to,
    for_each_batch,
    replace_in,
    upsert_into,
)

COUNT_SCHEMA = "name string, count bigint"
UPDATE_SCHEMA = f"batch_hour timestamp, {COUNT_SCHEMA}"


def start_running_counts(
    spark: SparkSession,
    source: RecordSource,
    location: str | Output,
    progress: str,
    *,
    cap: int | None = LIVE_CAP,
    every: str | None = None,
) -> StreamingQuery:
    """Write the complete counts per name to a table path or output callback after each micro-batch."""
    counts = (
        name_occurrences(source.stream(spark, progress, cap)).groupBy("name").count()
    )
    output = (
        location
        if callable(location)
        else replace_in(VersionedTable(spark, location, COUNT_SCHEMA))
    )
    return for_each_batch(counts, output, progress, mode="complete", every=every)


def start_count_updates(
    spark: SparkSession,
    source: RecordSource,
    changelog_location: str,
    serving_location: str,
    progress: str,
    *,
    num_partitions: int = 8,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's updated counts to a changelog and upsert them into a serving table keyed by name.

    Each update includes the hour in which its name last arrived. The serving table is hash-partitioned by name,
    and a micro-batch rewrites only the affected partitions. Choose ``num_partitions`` before the first run,
    scaling it with the expected number of distinct names.
    """
    append = append_to(ParquetTable(spark, changelog_location, UPDATE_SCHEMA), progress)
    upsert = upsert_into(
        VersionedTable(spark, serving_location, COUNT_SCHEMA),
        ["name"],
        hash_partition("name", num_partitions),
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            append(updates, batch_id)
            upsert(updates.drop("batch_hour"), batch_id)

    per_name = name_occurrences(source.stream(spark, progress, cap)).groupBy("name")
    counts = per_name.agg(
        count("*").alias("count"),
        period_start(F.max("msg_ts"), HOUR).alias("batch_hour"),
    )
    return for_each_batch(counts, write_batch, progress, mode="update", every=every)


def name_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the name log and return the final count per name."""
    workspace = Workspace(spark, "name_counts")
    source = unordered_log(data_dir, NAME_LOG)
    start_running_counts(
        spark, source, workspace.output, workspace.progress, cap=None
    ).awaitTermination()
    return VersionedTable(spark, workspace.output, COUNT_SCHEMA).read()


def name_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the name log in hourly micro-batches and return the changelog of counts."""
    workspace = Workspace(spark, "name_updates")
    source = stored_log(data_dir, NAME_LOG, period=HOUR)
    start_count_updates(
        spark, source, workspace.output, workspace.path("serving"), workspace.progress
    ).awaitTermination()
    return ParquetTable(spark, workspace.output, UPDATE_SCHEMA).read()
