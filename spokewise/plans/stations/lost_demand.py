"""Estimates of the rentals lost while stations were empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from spokewise.functions.clock import HOUR, seconds_between, time_partition_columns
from spokewise.operators.ordered import with_previous_value
from spokewise.plans.stations.flow import MAX_GAP_SECONDS
from spokewise.plans.stations.snapshots import HOURLY, readings, read_snapshot_log


def lost_rents(readings_df: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Estimate lost rentals for each station and hour with a stockout, as time empty times the typical ``hourly_rate``.

    Consecutive counts at most ``max_gap`` seconds apart form an interval, which is assigned to the later count's hour
    and treated as empty if the earlier count is 0 or less. The rate comes from the station's non-empty intervals at
    that hour across all days, and is null if there are none. All steps share one shuffle by station.
    """
    counts_df = readings_df.dropna(subset=["tot_prk_cnt"]).withColumn(
        "bikes", greatest("tot_prk_cnt", lit(0))
    )
    interval_seconds = seconds_between("prev_time", "crt_dttm")
    is_empty = col("prev_value") == 0
    intervals_df = with_previous_value(
        counts_df, ["stt_id"], "crt_dttm", "bikes"
    ).filter(interval_seconds <= max_gap)
    hourly_groups = intervals_df.withColumns(
        time_partition_columns("crt_dttm")
    ).groupBy("stt_id", *HOURLY)
    hourly_df = hourly_groups.agg(
        F.sum(when(is_empty, interval_seconds)).alias("empty_seconds"),
        F.sum(when(~is_empty, interval_seconds)).alias("stocked_seconds"),
        F.sum(greatest(col("prev_value") - col("bikes"), lit(0))).alias("rents"),
    )
    station_hour_window = Window.partitionBy("stt_id", "hh")
    hourly_rate = (
        F.sum("rents").over(station_hour_window)
        / F.sum("stocked_seconds").over(station_hour_window)
        * HOUR
    )
    stockouts_df = hourly_df.withColumn("hourly_rate", hourly_rate).dropna(
        subset=["empty_seconds"]
    )
    lost_demand = col("hourly_rate") * col("empty_seconds") / HOUR
    return stockouts_df.select(
        "stt_id",
        *HOURLY,
        "empty_seconds",
        "hourly_rate",
        lost_demand.alias("lost_rents"),
    )


def station_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals each station lost during the hours when it had no bikes."""
    return lost_rents(readings(read_snapshot_log(spark, data_dir), ["tot_prk_cnt"]))
