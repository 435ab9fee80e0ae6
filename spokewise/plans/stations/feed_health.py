"""Health metrics for the snapshot feed: ticks, outages, ingestion latency and station reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lead,
    lit,
    min_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import DAY, HOUR, period_start, utc_date
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.layout import cached, cut_lineage
from spokewise.operators.ordered import with_running_aggregates
from spokewise.operators.segments import aggregate_slots, assign_segments
from spokewise.plans.stations.flow import MAX_GAP_SECONDS
from spokewise.plans.stations.snapshots import (
    READING_KEY,
    SNAPSHOT_LOG,
    parse_snapshots,
    read_snapshot_log,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sources.replay import stored_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.runner import append_to, for_each_batch

PROFILE_SCHEMA = (
    "batch_id bigint, batch_day date, partition_no int, record_cnt bigint, "
    "batch_record_cnt bigint, batch_partition_cnt bigint, batch_tick_cnt bigint"
)

_DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _parse_valid_ticks(records: DataFrame) -> DataFrame:
    return parse_snapshots(records, fields=()).dropna(subset=["crt_dttm"])


def tick_summary(records: DataFrame) -> DataFrame:
    """Return the record count, distinct station count, and first and last arrival times per tick."""
    return (
        _parse_valid_ticks(records)
        .groupBy("crt_dttm")
        .agg(
            count("*").alias("record_cnt"),
            count_distinct("stt_id").alias("station_cnt"),
            F.min("msg_ts").alias("first_arrival"),
            F.max("msg_ts").alias("last_arrival"),
        )
    )


def segment_summary(records: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return the time range, tick count, preceding outage duration and warm-up tick per contiguous feed segment."""
    ticks = (
        _parse_valid_ticks(records)
        .groupBy("crt_dttm")
        .agg((count("stt_id") > 0).alias("keyed"))
    )
    slots = aggregate_slots(
        ticks, "crt_dttm", col("keyed"), max_gap, count("*").alias("tick_cnt")
    )
    return (
        assign_segments(slots, max_gap)
        .groupBy("segment_no")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.sum("tick_cnt").alias("tick_cnt"),
            min_by("gap_seconds", "first_tick").alias("gap_seconds"),
            F.min("warmup_tick").alias("warmup_tick"),
        )
    )


def delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return tick-to-log latency quantiles per arrival hour, with a rank error of at most ``1 / accuracy``."""
    delay_us = unix_micros("msg_ts") - unix_micros("crt_dttm")
    delays = _parse_valid_ticks(records).select(
        period_start("msg_ts", HOUR).alias("hour_start"),
        unix_millis(timestamp_micros(delay_us)).alias("delay"),
    )
    quantiles = percentile_approx("delay", list(_DELAY_QUANTILES.values()), accuracy)
    return delays.groupBy("hour_start").agg(
        count("*").alias("record_cnt"),
        *[quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)],
        F.max("delay").alias("max_ms"),
    )


def find_reporting_gaps(records: DataFrame, min_missed: int = 3) -> DataFrame:
    """Find runs of at least ``min_missed`` consecutive ticks at which a known station did not report.

    Ticks are numbered sequentially, so gaps are detected between a station's consecutive readings without
    enumerating the missed ticks. A feed-wide outage has no ticks and does not count as a gap for any station.
    """
    reports = cut_lineage(
        _parse_valid_ticks(records).select(*READING_KEY).dropna().distinct()
    )
    distinct_ticks = reports.select("crt_dttm").distinct()
    ticks = cut_lineage(
        with_running_aggregates(
            distinct_ticks,
            [],
            ["crt_dttm"],
            utc_date("crt_dttm"),
            {"tick_no": (F.sum, lit(1))},
        )
    )
    last_no = ticks.count()
    tick_lookup = broadcast_if_small(ticks)

    next_no = lead("tick_no", default=last_no + 1).over(
        Window.partitionBy("stt_id").orderBy("tick_no")
    )
    gaps = (
        reports.join(tick_lookup, "crt_dttm")
        .select(
            "stt_id",
            (col("tick_no") + 1).alias("first_no"),
            (next_no - 1).alias("last_no"),
        )
        .withColumn("missed_cnt", col("last_no") - col("first_no") + 1)
        .filter(col("missed_cnt") >= min_missed)
    )
    return (
        gaps.join(tick_lookup.toDF("first_missed", "first_no"), "first_no")
        .join(tick_lookup.toDF("last_missed", "last_no"), "last_no")
        .select(
            "stt_id",
            "first_missed",
            "last_missed",
            "missed_cnt",
            (col("last_no") == last_no).alias("ongoing"),
        )
    )


def batch_profile(tick_counts: DataFrame) -> DataFrame:
    """Aggregate per-tick counts into record counts per log partition, with micro-batch totals on each row."""
    totals = tick_counts.agg(
        utc_date(F.min("msg_ts")).alias("batch_day"),
        F.sum("record_cnt").alias("batch_record_cnt"),
        count_distinct("partition_no").alias("batch_partition_cnt"),
        count_distinct("crt_dttm").alias("batch_tick_cnt"),
    )
    per_partition = tick_counts.groupBy("partition_no").agg(
        F.sum("record_cnt").alias("record_cnt")
    )
    return (
        per_partition.withColumn("whole", totals.select(struct("*")).scalar())
        .select("*", "whole.*")
        .drop("whole")
    )


def start_ingest_profile(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    checkpoint: str,
    *,
    cap: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the record, tick and log partition counts of each snapshot micro-batch."""
    append = append_to(ParquetTable(spark, location, PROFILE_SCHEMA), checkpoint)

    def profile_batch(batch: DataFrame, batch_id: int) -> None:
        per_tick = parse_snapshots(batch, fields=()).groupBy("partition_no", "crt_dttm")
        with cached(
            per_tick.agg(
                count("*").alias("record_cnt"), F.min("msg_ts").alias("msg_ts")
            )
        ) as tick_counts:
            append(
                batch_profile(tick_counts).withColumn("batch_id", lit(batch_id)),
                batch_id,
            )

    records = source.stream(spark, checkpoint, cap).select(
        "msg_key", "partition_no", "msg_ts"
    )
    return for_each_batch(records, profile_batch, checkpoint, every=interval)


def feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ticks of the snapshot feed with their counts and arrival times."""
    return tick_summary(read_snapshot_log(spark, data_dir))


def feed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous segments of the snapshot feed and the outages between them."""
    return segment_summary(read_snapshot_log(spark, data_dir))


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion latency quantiles for the stored snapshot log."""
    return delay_quantiles(read_snapshot_log(spark, data_dir))


def station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in which a station stopped reporting while others continued."""
    return find_reporting_gaps(read_snapshot_log(spark, data_dir))


def station_ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshot log one day per micro-batch and return its ingestion profile."""
    workspace = Workspace(spark, "ingest_profile")
    log = stored_log(data_dir, SNAPSHOT_LOG, period=DAY)
    start_ingest_profile(
        spark, log, workspace.output, workspace.progress
    ).awaitTermination()
    return ParquetTable(spark, workspace.output, PROFILE_SCHEMA).read().drop("batch_id")
