"""Station occupancy over time: network totals, empty, full and frozen periods, and daily availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)

from spokewise.functions.clock import DAY, HOUR, seconds_between, utc_date
from spokewise.functions.scalars import sum_or_zero
from spokewise.operators.ordered import (
    with_run_numbers,
    with_previous_value,
    with_running_aggregates,
)
from spokewise.plans.stations.flow import MAX_GAP_SECONDS, segmented_readings
from spokewise.plans.stations.snapshots import readings, read_snapshot_log


def _fleet_contributions(bike_count: Column) -> dict[str, Column]:
    """Return a station's contribution to each fleet metric. A null count contributes 0."""
    metrics = {
        "station_cnt": bike_count.isNotNull(),
        "parked_cnt": bike_count,
        "empty_cnt": bike_count <= 0,
    }
    return {
        name: coalesce(expr.cast("bigint"), lit(0)) for name, expr in metrics.items()
    }


def fleet_by_tick(records_df: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Count the stations with a known bike count, the parked bikes and the empty stations at each tick.

    A station's last count is carried forward until the segment ends. To avoid forward-filling every
    station at every tick, the totals are computed as a running sum of per-reading deltas.
    """
    bike_count = when(col("stt_id").isNotNull(), col("tot_prk_cnt"))
    series_df = segmented_readings(records_df, ["tot_prk_cnt"], max_gap).withColumn(
        "count", bike_count
    )
    current = _fleet_contributions(coalesce("count", "prev_value"))
    previous = _fleet_contributions(col("prev_value"))
    deltas_df = (
        with_previous_value(series_df, ["stt_id", "warmup_tick"], "crt_dttm", "count")
        .groupBy("warmup_tick", "crt_dttm")
        .agg(*[F.sum(current[name] - previous[name]).alias(name) for name in current])
    )
    aggregates = {name: (F.sum, col(name)) for name in current}
    return with_running_aggregates(
        deltas_df, ["warmup_tick"], ["crt_dttm"], utc_date("crt_dttm"), aggregates
    ).drop("warmup_tick")


def _find_constant_runs(series_df: DataFrame, column: str, max_gap: int) -> DataFrame:
    """Return each station's maximal runs of readings with the same ``column`` value and gaps of at most ``max_gap``."""
    window = Window.partitionBy("stt_id").orderBy("crt_dttm")
    is_unchanged = col(column) == lag(column).over(window)
    within_max_gap = (
        seconds_between(lag("crt_dttm").over(window), "crt_dttm") <= max_gap
    )
    return (
        with_run_numbers(series_df, window, is_unchanged & within_max_gap)
        .dropna(subset=[column])
        .groupBy("stt_id", "run_no", column)
        .agg(
            F.min("crt_dttm").alias("first_dttm"),
            F.max("crt_dttm").alias("last_dttm"),
            count("*").alias("reading_cnt"),
        )
        .select("stt_id", "first_dttm", "last_dttm", column, "reading_cnt")
    )


def find_empty_full_periods(
    counts_df: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the periods during which a station stayed ``empty`` or ``full``."""
    bike_count = col("tot_prk_cnt")
    rack_count = col("tot_rack_cnt")
    status = when(bike_count <= 0, "empty").when(
        (rack_count > 0) & (rack_count <= bike_count), "full"
    )
    return _find_constant_runs(
        counts_df.dropna(subset=["tot_prk_cnt"]).withColumn("status", status),
        "status",
        max_gap,
    )


def frozen_counts(
    counts_df: DataFrame, min_seconds: int = 8 * HOUR, max_gap: int = HOUR
) -> DataFrame:
    """Return the periods of at least ``min_seconds`` during which a station reported the same positive count."""
    runs_df = _find_constant_runs(
        counts_df.dropna(subset=["tot_prk_cnt"]), "tot_prk_cnt", max_gap
    )
    return runs_df.filter(
        (col("tot_prk_cnt") > 0)
        & (seconds_between("first_dttm", "last_dttm") >= min_seconds)
    )


def daily_availability(
    counts_df: DataFrame, max_age: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute seconds covered, seconds empty and the time-weighted mean bike count per station and UTC day.

    A count is valid until the station's next count, for at most ``max_age`` seconds.
    """
    start = unix_seconds("crt_dttm")
    end = least(
        lead(start).over(Window.partitionBy("stt_id").orderBy("crt_dttm")),
        start + max_age,
    )
    non_null_df = counts_df.dropna(subset=["tot_prk_cnt"])
    intervals_df = non_null_df.select(
        "stt_id", "tot_prk_cnt", start.alias("start"), end.alias("end")
    )
    days = sequence(floor(col("start") / DAY), floor((col("end") - 1) / DAY))
    overlap_seconds = least("end", (col("day") + 1) * DAY) - greatest(
        "start", col("day") * DAY
    )
    return (
        intervals_df.withColumn("day", explode(days))
        .groupBy(
            "stt_id", date_from_unix_date(col("day").cast("int")).alias("base_day")
        )
        .agg(
            F.sum(overlap_seconds).alias("covered_seconds"),
            sum_or_zero(when(col("tot_prk_cnt") <= 0, overlap_seconds)).alias(
                "empty_seconds"
            ),
            (
                F.sum(overlap_seconds * col("tot_prk_cnt")) / F.sum(overlap_seconds)
            ).alias("mean_parked"),
        )
    )


def fleet_parked_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bikes parked across the network at each tick."""
    return fleet_by_tick(read_snapshot_log(spark, data_dir))


def station_empty_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period during which a station had no bikes or no free racks."""
    return find_empty_full_periods(
        readings(read_snapshot_log(spark, data_dir), ["tot_rack_cnt", "tot_prk_cnt"])
    )


def station_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted mean bike count and time spent empty per station and day."""
    return daily_availability(
        readings(read_snapshot_log(spark, data_dir), ["tot_prk_cnt"])
    )


def station_frozen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose count was unchanged for at least eight hours, which suggests a stuck counter."""
    return frozen_counts(readings(read_snapshot_log(spark, data_dir), ["tot_prk_cnt"]))
