"""Distinguish van rebalancing and count glitches from rider activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, signum, when

from spokewise.functions.clock import seconds_between
from spokewise.operators.segments import drop_warmup
from spokewise.plans.stations.flow import (
    MAX_GAP_SECONDS,
    measure_flow,
    segmented_readings,
)
from spokewise.plans.stations.snapshots import READING_KEY, read_snapshot_log


def classify_moves(
    records: DataFrame, min_bikes: int = 5, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Label each flow row of a snapshot log with a ``kind`` and split its movement into rider and jump counts.

    A *jump* is a change of at least ``min_bikes`` within ``max_gap`` seconds. It is a ``glitch`` if the station's
    previous or next count jumps in the opposite direction, and otherwise a van ``pickup`` or ``delivery``.
    All other rows are labelled ``rider``.
    """
    flow = measure_flow(
        segmented_readings(records, ["tot_prk_cnt"], max_gap).dropna(subset=["stt_id"]),
        "none",
    )
    net_change = col("return_cnt") - col("rent_cnt")
    jump = col("jump_cnt")
    is_jump = (F.abs(net_change) >= min_bikes) & (
        seconds_between("prev_time", "crt_dttm") <= max_gap
    )
    jumps = flow.withColumn("jump_cnt", when(is_jump, net_change).otherwise(0))

    segment_window = Window.partitionBy("stt_id", "warmup_tick").orderBy("crt_dttm")
    direction = when(col("lst_prk_cnt").isNotNull(), signum(jump))
    adjacent_directions = [
        expr(f"{func}(direction) IGNORE NULLS").over(segment_window)
        for func in ("lag", "lead")
    ]
    kind = (
        when(jump == 0, "rider")
        .when((-col("direction")).isin(*adjacent_directions), "glitch")
        .when(jump < 0, "pickup")
        .otherwise("delivery")
    )
    rider_cols = [
        when(jump == 0, col(c)).otherwise(0).alias(f"rider_{c}")
        for c in ("rent_cnt", "return_cnt")
    ]
    classified = jumps.withColumn("direction", direction).withColumn("kind", kind)
    return drop_warmup(classified, "crt_dttm").select(
        *READING_KEY, "kind", *rider_cols, "jump_cnt"
    )


def station_bulk_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the stored snapshot log's flow as rider activity, van deliveries, van pickups or glitches."""
    return classify_moves(read_snapshot_log(spark, data_dir))
