"""Station directory: each station's latest values and the history of its name, capacity and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exists,
    lag,
    lead,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.geo import parse_position
from spokewise.functions.scalars import latest_non_null
from spokewise.operators.records import evaluate_once
from spokewise.operators.relational import first_per_key
from spokewise.plans.stations.snapshots import (
    READING_KEY,
    SNAPSHOT_LOG,
    VALUE_FIELDS,
    deduplicate_snapshots,
    parse_snapshots,
    readings,
    read_snapshot_log,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import stored_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.arrival import for_each_in_arrival_order

ATTRIBUTES = ("stt_nm", "tot_rack_cnt", "stt_lttd", "stt_lgtd")

LATEST_STATE_SCHEMA = (
    "stt_id string, last_dttm timestamp, stt_nm string, tot_rack_cnt int, lst_prk_cnt int, "
    "stt_lttd string, stt_lgtd string"
)


def get_latest_positions(station_readings: DataFrame) -> DataFrame:
    """Return each station's latest reading with a valid position, adding ``lat`` and ``lon`` as exact decimals.

    Stations rarely move, so only the latest reading per station and distinct pair of coordinate strings is parsed.
    """
    per_position = first_per_key(
        station_readings, ["stt_id", "stt_lttd", "stt_lgtd"], [desc("crt_dttm")]
    )
    parsed = evaluate_once(
        per_position, {"position": parse_position(col("stt_lttd"), col("stt_lgtd"))}
    )
    latest = first_per_key(
        parsed.dropna(subset=["position"]), ["stt_id"], [desc("crt_dttm")]
    )
    return latest.select(*station_readings.columns, "position.*")


def attribute_versions(station_readings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station attributes, ignoring readings with any null attribute."""
    window = Window.partitionBy("stt_id").orderBy("crt_dttm")
    attributes = struct(*ATTRIBUTES)
    complete = station_readings.dropna(subset=ATTRIBUTES)
    changes = complete.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("changed")
    return changes.select(
        "stt_id",
        row_number().over(window).cast("bigint").alias("version_no"),
        col("crt_dttm").alias("valid_from"),
        lead("crt_dttm").over(window).alias("valid_to"),
        *ATTRIBUTES,
    )


def rebuild_attribute_history(records: DataFrame, location: str) -> DataFrame:
    """Overwrite the station directory table with a snapshot log's attribute history and return its contents."""
    versions = attribute_versions(readings(records, ATTRIBUTES))
    table = VersionedTable(records.sparkSession, location, versions.schema)
    table.write(versions)
    return table.read()


def latest_values(station_readings: DataFrame) -> DataFrame:
    """Return each station's latest tick and the latest non-null value of each field."""
    values = [latest_non_null(name, "crt_dttm").alias(name) for name in VALUE_FIELDS]
    latest = station_readings.groupBy("stt_id").agg(
        F.max("crt_dttm").alias("last_dttm"), *values
    )
    return latest.withColumnRenamed("tot_prk_cnt", "lst_prk_cnt")


def _drop_superseded_readings(station_readings: DataFrame) -> DataFrame:
    """Keep readings for which at least one field has no newer non-null value, usually just a station's latest.

    These rows provide the latest values and prevent a redelivered tick from filling in nulls in the original record.
    """
    window = Window.partitionBy("stt_id")
    latest_ticks = [
        F.max(when(col(name).isNotNull(), col("crt_dttm"))).over(window)
        for name in VALUE_FIELDS
    ]
    with_ticks = station_readings.withColumn("known_at", array(*latest_ticks))
    return with_ticks.filter(
        exists("known_at", lambda ts: ts.isNull() | (ts <= col("crt_dttm")))
    ).drop("known_at")


def start_latest_state(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    checkpoint: str,
    *,
    cap: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert snapshots into a table of each station's latest values. Late data never overwrites newer values."""
    snapshots = parse_snapshots(source.stream(spark, checkpoint, cap)).drop(
        "msg_key", "msg_value"
    )
    table = VersionedTable(spark, location, LATEST_STATE_SCHEMA)
    state = VersionedTable(
        spark,
        f"{checkpoint}/readings",
        snapshots.select(*READING_KEY, *VALUE_FIELDS).schema,
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        combined = batch.unionByName(
            state.before(batch_id).rows, allowMissingColumns=True
        )
        state.write(
            _drop_superseded_readings(deduplicate_snapshots(combined)), batch_id
        )
        table.write(latest_values(state.version(batch_id).rows), batch_id)

    return for_each_in_arrival_order(
        snapshots, source, cap, upsert, checkpoint, every=interval
    )


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station directory with a validity period for each version."""
    return rebuild_attribute_history(
        read_snapshot_log(spark, data_dir), Workspace(spark, "attribute_history").output
    )


def station_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshot log and return each station's latest known values."""
    workspace = Workspace(spark, "latest_state")
    start_latest_state(
        spark, stored_log(data_dir, SNAPSHOT_LOG), workspace.output, workspace.progress
    ).awaitTermination()
    return VersionedTable(spark, workspace.output, LATEST_STATE_SCHEMA).read()
