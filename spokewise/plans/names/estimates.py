"""Approximate distinct counts and frequent names, using sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import HOUR, period_start
from spokewise.functions.scalars import sum_or_zero
from spokewise.operators.layout import cached
from spokewise.operators.sketches import merge_frequent_items, summarise_partitions
from spokewise.plans.names.events import (
    NAME_LOG,
    TIMED_NAME_LOG,
    name_occurrences,
    timed_names,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import unordered_log
from spokewise.sources.topics import RecordSource, read_log
from spokewise.streaming.runner import for_each_batch

SKETCH_SCHEMA = "hour_start timestamp, event_cnt bigint, sketch binary"
COUNTER_SCHEMA = "name string, approx_cnt bigint"


def store_hourly_sketches(
    records: DataFrame, location: str, log2_buckets: int = 14
) -> DataFrame:
    """Write one HyperLogLog sketch of names per event-time hour and return the stored sketches.

    With 2^14 buckets a sketch takes at most 16 KB and has a standard error of 0.8 percent.
    """
    events = timed_names(records).dropna(subset=["name"])
    # Hash names first because the sketch would ignore the empty string, which is a valid name.
    sketch = hll_sketch_agg(xxhash64("name"), log2_buckets)
    hourly = events.groupBy(period_start("evn_ts", HOUR).alias("hour_start"))
    table = ParquetTable(records.sparkSession, location, SKETCH_SCHEMA)
    table.replace(hourly.agg(count("*").alias("event_cnt"), sketch.alias("sketch")))
    return table.read()


def distinct_name_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct names from the sketches alone: one row per hour, plus a total with a null ``hour_start``."""
    overall = sketches.agg(
        sum_or_zero("event_cnt").alias("event_cnt"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = sketches.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        "hour_start", "event_cnt", hll_sketch_estimate("sketch").alias("name_cnt")
    )


def start_frequent_names(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    progress: str,
    *,
    error: float = 0.001,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``1 / error`` counters that estimate each name's count to within ``error`` times the total count."""
    summary_table = VersionedTable(spark, location, COUNTER_SCHEMA)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        previous = summary_table.before(batch_id)
        num_counters = math.ceil(1 / error)
        with cached(
            summarise_partitions(batch, "name", "approx_cnt", num_counters)
        ) as counts:
            partition_totals = counts.filter(col("name").isNull())
            total = (
                previous.marks.get("total", 0)
                + partition_totals.agg(sum_or_zero("approx_cnt")).first()[0]
            )
            merged = merge_frequent_items(
                previous.rows, counts.dropna(), "name", "approx_cnt", num_counters
            )
            summary_table.write(merged, batch_id, {"total": total, "error": error})

    names = (
        name_occurrences(source.stream(spark, progress, cap)).select("name").dropna()
    )
    return for_each_batch(names, merge_batch, progress, every=every)


def frequent_names(
    spark: SparkSession, location: str, min_support: float = 0.005
) -> DataFrame:
    """Return the names in the stored counters whose share of all occurrences may be at least ``min_support``."""
    summary = VersionedTable(spark, location, COUNTER_SCHEMA).latest()
    total = summary.marks.get("total", 0)
    error = summary.marks.get("error", 0)
    frequent = summary.rows.filter(col("approx_cnt") >= (min_support - error) * total)
    return frequent.withColumn("total_cnt", lit(total).cast("bigint"))


def distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names per hour and overall."""
    records = read_log(spark, data_dir, TIMED_NAME_LOG)
    return distinct_name_estimates(
        store_hourly_sketches(records, Workspace(spark, "name_sketches").output)
    )


def frequent_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the name log and return the names that may account for at least 0.5% of all occurrences."""
    workspace = Workspace(spark, "frequent_names")
    source = unordered_log(data_dir, NAME_LOG)
    start_frequent_names(
        spark, source, workspace.output, workspace.progress
    ).awaitTermination()
    return frequent_names(spark, workspace.output)
