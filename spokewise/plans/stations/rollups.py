"""Hourly and daily rollups of the flow table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from spokewise.functions.clock import utc_date
from spokewise.functions.scalars import latest_non_null
from spokewise.operators.layout import cut_lineage
from spokewise.operators.relational import top_per_key
from spokewise.plans.stations.flow import FLOW_SCHEMA, flow_rows
from spokewise.plans.stations.snapshots import HOURLY, read_snapshot_log
from spokewise.plans.stations.totals import (
    DELTA_LOG,
    MOVES,
    STATION_DAY,
    station_totals,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.compaction import compact
from spokewise.sinks.parquet import ParquetTable
from spokewise.sources.topics import read_log

HOURLY_FLOW_SCHEMA = "stt_id string, ymd string, hh string, reading_cnt bigint, rent_cnt bigint, return_cnt bigint, lst_prk_cnt int"


def hourly_flow(flow: DataFrame) -> DataFrame:
    """Aggregate readings, rentals, returns and the last known bike count per station and hour."""
    return flow.groupBy("stt_id", *HOURLY).agg(
        count("*").alias("reading_cnt"),
        *[F.sum(name).alias(name) for name in MOVES],
        latest_non_null("lst_prk_cnt", "crt_dttm").alias("lst_prk_cnt"),
    )


def roll_up_days(
    spark: SparkSession,
    flow_location: str,
    location: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the hourly summary for the given ``yyyyMMdd`` days (all by default) and return the full summary.

    Only the matching partitions are read from the flow table and overwritten in the summary.
    """
    flow = ParquetTable(spark, flow_location, FLOW_SCHEMA, HOURLY).read()
    summary = ParquetTable(spark, location, HOURLY_FLOW_SCHEMA, ["ymd"])
    summary.replace_partitions(
        hourly_flow(flow if days is None else flow.filter(col("ymd").isin(list(days))))
    )
    return summary.read()


def busiest_per_day(flow: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top ``limit`` stations by rentals plus returns, with their share of the daily total."""
    sums = flow.groupBy("ymd", "stt_id").agg(
        *[F.sum(name).alias(name) for name in MOVES]
    )
    active = cut_lineage(
        sums.withColumn("moves", col("rent_cnt") + col("return_cnt")).filter(
            col("moves") > 0
        )
    )
    day_totals = active.groupBy("ymd").agg(F.sum("moves").alias("day_moves"))
    top = top_per_key(active, ["ymd"], [desc("moves"), "stt_id"], limit).join(
        day_totals, "ymd"
    )
    return top.select(
        "ymd",
        "rank_no",
        "stt_id",
        *MOVES,
        (col("moves") / col("day_moves")).alias("move_share"),
    )


def reconcile(flow: DataFrame, reported_totals: DataFrame) -> DataFrame:
    """Join inferred and reported rentals and returns per station and day, adding their net difference and a status."""
    inferred = flow.groupBy(
        "stt_id", utc_date("crt_dttm").cast("string").alias("base_dt")
    ).agg(*[F.sum(name).alias(f"flow_{name}") for name in MOVES])
    valid_totals = reported_totals.dropna(subset=STATION_DAY)
    reported = valid_totals.withColumnsRenamed(
        {name: f"reported_{name}" for name in MOVES}
    )
    flow_net, reported_net = (
        col(f"{side}_rent_cnt") - col(f"{side}_return_cnt")
        for side in ("flow", "reported")
    )
    status = (
        when(reported_net.isNull(), "flow_only")
        .when(flow_net.isNull(), "reported_only")
        .when(reported_net == flow_net, "balanced")
        .otherwise("unbalanced")
    )
    joined = inferred.join(reported, list(STATION_DAY), "full")
    return joined.withColumns({"net_gap": reported_net - flow_net, "status": status})


def compact_flow_table(
    spark: SparkSession, location: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact the flow table and return summary statistics and the file count for each hourly partition."""
    table = ParquetTable(spark, location, FLOW_SCHEMA, HOURLY)
    compact(table, rows_per_file)
    flow = table.read_with_files()
    stats = flow.groupBy(*HOURLY).agg(
        count("*").alias("row_cnt"),
        count_distinct("stt_id").alias("station_cnt"),
        *[F.sum(name).alias(name) for name in MOVES],
    )
    return stats.join(
        flow.groupBy(*HOURLY).agg(count_distinct("_file").alias("file_cnt")),
        list(HOURLY),
    )


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a flow table from the stored snapshot log and return its hourly summary."""
    workspace = Workspace(spark, "hourly_flow")
    ParquetTable(spark, workspace.path("flow"), FLOW_SCHEMA, HOURLY).replace(
        flow_rows(read_snapshot_log(spark, data_dir))
    )
    return roll_up_days(spark, workspace.path("flow"), workspace.output)


def station_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest stations for each day."""
    return busiest_per_day(flow_rows(read_snapshot_log(spark, data_dir)))


def flow_delta_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rentals and returns inferred from snapshots with those reported by the stations."""
    return reconcile(
        flow_rows(read_snapshot_log(spark, data_dir)),
        station_totals(read_log(spark, data_dir, DELTA_LOG)),
    )
