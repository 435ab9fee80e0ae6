"""Surge alerts for names whose five-minute count is far above their average for the previous hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import HOUR, MINUTE, timestamp_literal, add_seconds
from spokewise.operators.layout import cached
from spokewise.plans.names.events import TIMED_PERSON_LOG
from spokewise.plans.names.windows import (
    WINDOW_ORDER,
    WINDOW_SCHEMA,
    start_closed_windows,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import stored_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.runner import Output, append_to, ordered_by

SURGE_SCHEMA = f"{WINDOW_SCHEMA}, prior_cnt bigint"
_WINDOWS_PER_HOUR = HOUR // (5 * MINUTE)


def recent_counts(spark: SparkSession, progress: str) -> VersionedTable:
    """Return the state table under ``progress`` that retains the last hour of finalized window counts."""
    return VersionedTable(spark, f"{progress}/recent", WINDOW_SCHEMA)


def start_surge_alerts(
    spark: SparkSession,
    source: RecordSource,
    location: str | Output,
    progress: str,
    *,
    min_count: int = 5,
    factor: float = 3.0,
    drain: bool = False,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Emit, in window order, finalized counts of at least ``min_count`` and ``factor`` times the prior hour's mean.

    ``location`` is a table path or an output callback; a callback may receive duplicate alerts on retry. See
    :func:`~spokewise.plans.names.windows.start_closed_windows` for window finalization and ``drain``. Missing
    windows count as 0, so a new name can trigger an alert. Null names are ignored.
    """
    output = (
        location
        if callable(location)
        else append_to(ParquetTable(spark, location, SURGE_SCHEMA), progress)
    )
    emit_alerts = ordered_by(WINDOW_ORDER, output)
    state = recent_counts(spark, progress)
    prior_hour = (
        Window.partitionBy("name")
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(-HOUR, -1)
    )
    is_surge = (col("count") >= min_count) & (
        col("count") * _WINDOWS_PER_HOUR >= factor * col("prior_cnt")
    )

    def detect_surges(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.dropna(subset=["name"]).withColumn("is_new", lit(True))
        ) as finalized:
            if (
                max_window_end := finalized.agg(
                    unix_micros(F.max("window_end"))
                ).first()[0]
            ) is None:
                return
            counts = finalized.unionByName(
                state.before(batch_id).rows, allowMissingColumns=True
            )
            with_baseline = counts.withColumn(
                "prior_cnt", coalesce(F.sum("count").over(prior_hour), lit(0))
            )
            emit_alerts(
                with_baseline.filter(col("is_new") & is_surge).drop("is_new"), batch_id
            )
            state.write(
                counts.filter(
                    add_seconds("window_start", HOUR)
                    >= timestamp_literal(max_window_end)
                ),
                batch_id,
            )

    return start_closed_windows(
        spark, source, detect_surges, progress, drain=drain, cap=cap, every=every
    )


def name_surge_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timed person log in hourly micro-batches and return the surge alerts."""
    workspace = Workspace(spark, "surge_alerts")
    source = stored_log(data_dir, TIMED_PERSON_LOG, period=HOUR)
    alerts = ParquetTable(spark, workspace.output, SURGE_SCHEMA)
    start_surge_alerts(
        spark,
        source,
        append_to(alerts, workspace.progress),
        workspace.progress,
        drain=True,
    ).awaitTermination()
    return alerts.read()
