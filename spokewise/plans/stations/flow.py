"""Rental and return counts, derived from the change in each station's bike count between readings.

The counts are net values: a rental and a return between two ticks cancel out. Counts from before a
feed-wide outage are stale, so each feed segment is processed independently and its first tick only
initializes the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from spokewise.functions.clock import time_partition_columns
from spokewise.functions.scalars import split_signed
from spokewise.operators.layout import cut_lineage
from spokewise.operators.ordered import with_previous_value
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.operators.relational import first_per_key
from spokewise.operators.segments import (
    attach_warmup,
    drop_warmup,
    aggregate_slots,
    assign_segments,
)
from spokewise.plans.stations.snapshots import (
    HOURLY,
    READING_KEY,
    VALUE_FIELDS,
    parse_snapshots,
    read_snapshot_log,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import CatalogTable
from spokewise.sources.tables import as_struct

MAX_GAP_SECONDS = 600

FLOW_SCHEMA = (
    "stt_id string, stt_nm string, rent_cnt int, return_cnt int, lst_prk_cnt int, "
    "stt_lttd string, stt_lgtd string, crt_dttm timestamp, ymd string, hh string"
)

# Baseline for a station's first count in a segment: none, or the station's rack count.
Baseline = Literal["none", "racks"]


def measure_flow(segmented_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Add the flow columns and ``prev_time`` to readings that already have their segment's ``warmup_tick``."""
    baseline_count = {"none": lit(None), "racks": col("tot_rack_cnt")}[baseline]
    rentals, returns = split_signed(
        coalesce("prev_value", baseline_count).cast("bigint") - col("tot_prk_cnt")
    )
    lagged_df = with_previous_value(
        segmented_df, ["stt_id", "warmup_tick"], "crt_dttm", "tot_prk_cnt"
    )
    count_cols = {
        "rent_cnt": rentals,
        "return_cnt": returns,
        "lst_prk_cnt": col("tot_prk_cnt"),
    }
    return lagged_df.withColumns(
        {**count_cols, **time_partition_columns("crt_dttm")}
    ).drop("prev_value")


def reported_flow(flow_df: DataFrame) -> DataFrame:
    """Drop warm-up readings and select the flow table's columns."""
    return drop_warmup(flow_df, "crt_dttm").select(*as_struct(FLOW_SCHEMA).names)


def build_snapshot_calendar(snapshots_df: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate snapshots into calendar slots. Records without a station ID still count as feed activity."""
    return aggregate_slots(snapshots_df, "crt_dttm", col("stt_id").isNotNull(), max_gap)


def segmented_readings(
    records_df: DataFrame, fields: Sequence[str], max_gap: int
) -> DataFrame:
    """Return a log's readings with their segment's ``warmup_tick``, keeping one row per tick for null station IDs.

    The readings are scanned twice, the first time to find the segments. They are materialized because
    rereading typed columns is much cheaper than parsing the JSON again.
    """
    snapshots_df = parse_snapshots(records_df, fields).dropna(subset=["crt_dttm"])
    deduped_df = cut_lineage(
        first_per_key(snapshots_df, READING_KEY, ARRIVAL_ORDER).select(
            *READING_KEY, *fields
        )
    )
    slots_df = cut_lineage(
        assign_segments(build_snapshot_calendar(deduped_df, max_gap), max_gap)
    )
    return attach_warmup(deduped_df, slots_df, "crt_dttm", max_gap)


def flow_rows(
    records_df: DataFrame, baseline: Baseline = "none", max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute the flow for an entire snapshot log, including late records."""
    segmented_df = segmented_readings(records_df, VALUE_FIELDS, max_gap).dropna(
        subset=["stt_id"]
    )
    return reported_flow(measure_flow(segmented_df, baseline))


def flow_table(
    spark: SparkSession, name: str, location: str, hive_format: bool = False
) -> CatalogTable:
    """Return the flow table, partitioned by day and hour."""
    return CatalogTable(
        spark, name, location, FLOW_SCHEMA, HOURLY, hive_format=hive_format
    )


def rebuild_flow_table(
    records_df: DataFrame,
    table_name: str,
    location: str,
    baseline: Baseline = "none",
    max_gap: int = MAX_GAP_SECONDS,
    hive_format: bool = False,
) -> DataFrame:
    """Overwrite the flow table with the flow computed from a snapshot log, then read it back by name."""
    target_table = flow_table(
        records_df.sparkSession, table_name, location, hive_format
    ).create()
    target_table.replace(flow_rows(records_df, baseline, max_gap))
    return target_table.read()


def station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of rentals and returns from the stored snapshot log."""
    workspace = Workspace(spark, "flow")
    return rebuild_flow_table(
        read_snapshot_log(spark, data_dir), workspace.table("flow"), workspace.output
    )


def station_flow_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rentals and returns from the stored log, using rack count as the baseline for newly seen stations."""
    return flow_rows(read_snapshot_log(spark, data_dir), baseline="racks")
