"""Running totals of the rental and return deltas reported by stations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import utc_date
from spokewise.functions.scalars import cast_int
from spokewise.operators.merge import merge_additive
from spokewise.operators.records import extract_json_paths
from spokewise.operators.relational import union_all
from spokewise.plans.stations.directory import get_latest_positions
from spokewise.plans.stations.snapshots import readings, read_snapshot_log
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable, hash_partition
from spokewise.sources.replay import unordered_log
from spokewise.sources.topics import RecordSource, read_log
from spokewise.streaming.aggregates import running_totals
from spokewise.streaming.runner import for_each_batch, upsert_into

DELTA_LOG = "station_deltas"
STATION_DAY = ("stt_id", "base_dt")
MOVES = ("rent_cnt", "return_cnt")

TOTALS_SCHEMA = "stt_id string, base_dt string, rent_cnt bigint, return_cnt bigint"
LOADED_TOTALS_SCHEMA = f"load_day date, {TOTALS_SCHEMA}"
CELL_DIRECTORY_SCHEMA = "stt_id string, lat_cell int, lon_cell int"
AREA_TOTALS_SCHEMA = "lat_cell int, lon_cell int, base_dt string, record_cnt bigint, rent_cnt bigint, return_cnt bigint"


def parse_deltas(records: DataFrame) -> DataFrame:
    """Parse the station, business date, rentals and returns from each delta. Malformed values become null."""
    paths = {name: f"msg_value.{name.upper()}" for name in (*STATION_DAY, *MOVES)}
    return extract_json_paths(records, paths, dict.fromkeys(MOVES, cast_int))


def _attributable(deltas: DataFrame) -> DataFrame:
    """Drop deltas whose station and business date are both null."""
    return deltas.dropna(how="all", subset=STATION_DAY)


def station_totals(records: DataFrame) -> DataFrame:
    """Sum rentals and returns per station and business date, for batch or streaming input."""
    return running_totals(_attributable(parse_deltas(records)), STATION_DAY, MOVES)


def start_station_totals(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    checkpoint_dir: str,
    *,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the running totals after each micro-batch, rewriting only the affected days."""
    sink = upsert_into(
        VersionedTable(spark, location, TOTALS_SCHEMA),
        STATION_DAY,
        hash_partition("base_dt", 4096),
    )
    totals = station_totals(source.stream(spark, checkpoint_dir, cap))
    return for_each_batch(totals, sink, checkpoint_dir, mode="update", every=every)


def apply_load(totals: VersionedTable, deltas: DataFrame, day: date) -> None:
    """Merge one day's deltas into the totals as a new version. Reapplying a day is a no-op."""
    applied_versions = totals.versions()
    version = day.toordinal()
    if version in applied_versions:
        return
    if applied_versions and version < applied_versions[-1]:
        raise ValueError(
            f"the load of {day} is older than that of {date.fromordinal(applied_versions[-1])}, which is applied"
        )
    merged = merge_additive(totals.read(), _attributable(deltas), STATION_DAY, MOVES)
    totals.write(merged.withColumn("load_day", lit(day)), version)


def merge_daily_loads(records: DataFrame, location: str) -> DataFrame:
    """Merge deltas one UTC arrival date at a time and return the union of all daily versions."""
    spark = records.sparkSession
    staging_table = ParquetTable(
        spark,
        Workspace(spark, "daily_loads").output,
        LOADED_TOTALS_SCHEMA,
        ["load_day"],
    )
    deltas = parse_deltas(records).withColumn("load_day", utc_date("msg_ts"))
    staging_table.append(running_totals(deltas, ["load_day", *STATION_DAY], MOVES))
    staged = staging_table.read()

    totals = VersionedTable(spark, location, LOADED_TOTALS_SCHEMA, keep=None)
    for partition_dir in staging_table.folder.children():
        day = date.fromisoformat(partition_dir.removeprefix("load_day="))
        apply_load(totals, staged.filter(col("load_day") == day), day)
    return union_all(
        totals.version(version).rows for version in totals.versions() or [None]
    )


def build_cell_directory(
    records: DataFrame, location: str, cells_per_degree: int = 100
) -> DataFrame:
    """Write and return a lookup table mapping each station to the grid cell of its latest snapshot position."""
    positions = get_latest_positions(readings(records, ["stt_lttd", "stt_lgtd"]))
    table = ParquetTable(records.sparkSession, location, CELL_DIRECTORY_SCHEMA)
    cell_columns = {
        f"{axis}_cell": floor(col(axis) * cells_per_degree) for axis in ("lat", "lon")
    }
    table.replace(positions.withColumns(cell_columns))
    return table.read()


def start_area_totals(
    spark: SparkSession,
    source: RecordSource,
    lookup_location: str,
    location: str,
    checkpoint_dir: str,
    *,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains daily totals per grid cell, using the station lookup at ``lookup_location``.

    Each micro-batch is pre-aggregated by station and day, so a busy station does not skew the join.
    """
    cell_lookup = ParquetTable(spark, lookup_location, CELL_DIRECTORY_SCHEMA)
    totals = VersionedTable(spark, location, AREA_TOTALS_SCHEMA)
    measures = ("record_cnt", *MOVES)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = running_totals(batch, STATION_DAY, measures).join(
            cell_lookup.read(), "stt_id", "left"
        )
        merged = merge_additive(
            totals.before(batch_id).rows,
            enriched,
            ["lat_cell", "lon_cell", "base_dt"],
            measures,
        )
        totals.write(merged, batch_id)

    deltas = parse_deltas(source.stream(spark, checkpoint_dir, cap)).dropna(
        subset=["base_dt"]
    )
    return for_each_batch(
        deltas.select(*STATION_DAY, *MOVES, lit(1).alias("record_cnt")),
        merge_batch,
        checkpoint_dir,
        every=every,
    )


def station_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored deltas and return the rental and return totals per station and business date."""
    workspace = Workspace(spark, "station_totals")
    source = unordered_log(data_dir, DELTA_LOG)
    start_station_totals(
        spark, source, workspace.output, workspace.progress
    ).awaitTermination()
    return VersionedTable(spark, workspace.output, TOTALS_SCHEMA).read()


def station_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of the totals table produced by each daily load."""
    return merge_daily_loads(
        read_log(spark, data_dir, DELTA_LOG), Workspace(spark, "totals_merge").output
    )


def area_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored deltas and return the daily totals per grid cell."""
    workspace = Workspace(spark, "area_totals")
    lookup_location = workspace.path("directory")
    build_cell_directory(read_snapshot_log(spark, data_dir), lookup_location)
    source = unordered_log(data_dir, DELTA_LOG)
    start_area_totals(
        spark, source, lookup_location, workspace.output, workspace.progress
    ).awaitTermination()
    return VersionedTable(spark, workspace.output, AREA_TOTALS_SCHEMA).read()
