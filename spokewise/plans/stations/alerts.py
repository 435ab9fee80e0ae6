"""Raise alerts for stations that stay empty and clear them when bikes are available again.

State is one row per station, and runs are detected with window functions over deduplicated readings.
A per-key state function would instead process every raw record of a busy station in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators.layout import cached
from spokewise.operators.ordered import with_run_numbers, cumulative_frame
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.plans.stations.snapshots import (
    READING_KEY,
    SNAPSHOT_LOG,
    filter_in_order,
    parse_snapshots,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import stored_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.arrival import for_each_in_arrival_order
from spokewise.streaming.runner import append_to

ALERT_SCHEMA = "stt_id string, crt_dttm timestamp, alert string, empty_since timestamp"

# `empties` counts the consecutive empty readings ending at crt_dttm; 0 means that reading had bikes.
_RUN_SCHEMA = "stt_id string, crt_dttm timestamp, empties bigint, empty_since timestamp"


def start_empty_alerts(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    checkpoint: str,
    *,
    threshold: int = 3,
    cap: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an ``empty`` alert at ``threshold`` consecutive empty readings, and ``recovered`` when the run ends.

    Records that have no count or are not newer than the station's latest reading are ignored.
    """
    append_alerts = append_to(ParquetTable(spark, location, ALERT_SCHEMA), checkpoint)
    state = VersionedTable(spark, f"{checkpoint}/runs", _RUN_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        steps = filter_in_order(
            batch.unionByName(state.before(batch_id).rows, allowMissingColumns=True)
        )
        with cached(_get_alerts_and_last_steps(steps, threshold)) as updates:
            append_alerts(updates.dropna(subset=["alert"]), batch_id)
            state.write(updates.filter("is_last"), batch_id)

    snapshots = parse_snapshots(
        source.stream(spark, checkpoint, cap), ["tot_prk_cnt"]
    ).dropna(subset=["tot_prk_cnt"])
    empty_count = (col("tot_prk_cnt") <= 0).cast("bigint").alias("empties")
    steps = snapshots.select(
        *READING_KEY, *ARRIVAL_ORDER, empty_count, col("crt_dttm").alias("empty_since")
    )
    return for_each_in_arrival_order(
        steps, source, cap, process_batch, checkpoint, every=interval
    )


def _get_alerts_and_last_steps(steps: DataFrame, threshold: int) -> DataFrame:
    """Return the steps that trigger an alert, plus each station's last. A run includes the reading that ends it."""
    station_window = Window.partitionBy("stt_id").orderBy("crt_dttm")
    flagged = steps.withColumn(
        "is_last", lead("crt_dttm").over(station_window).isNull()
    )
    run_window = cumulative_frame(
        Window.partitionBy("stt_id", "run_no").orderBy("crt_dttm")
    )
    run_length = F.sum("empties").over(run_window)
    is_empty = col("empties") > 0
    is_new = col("msg_ts").isNotNull()
    should_raise = is_new & is_empty & (run_length == threshold)
    should_clear = ~is_empty & (run_length >= threshold)
    alert = when(should_raise, "empty").when(should_clear, "recovered")
    labelled = with_run_numbers(
        flagged, station_window, lag("empties").over(station_window) > 0
    ).select(
        *READING_KEY,
        "is_last",
        alert.alias("alert"),
        when(is_empty, run_length).otherwise(0).alias("empties"),
        F.min("empty_since").over(run_window).alias("empty_since"),
    )
    return labelled.filter(col("is_last") | col("alert").isNotNull())


def station_empty_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshot log and return the emitted alerts."""
    workspace = Workspace(spark, "empty_alerts")
    start_empty_alerts(
        spark, stored_log(data_dir, SNAPSHOT_LOG), workspace.output, workspace.progress
    ).awaitTermination()
    return ParquetTable(spark, workspace.output, ALERT_SCHEMA).read()
