"""Helpers for starting streaming queries and writing their micro-batches with ``foreachBatch``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from itertools import zip_longest
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokewise.filesystem import Folder
from spokewise.operators.layout import cached, staged
from spokewise.session import settings, single_machine_settings
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.backlog import Backlog
from spokewise.streaming.aggregates import no_data_batch_settings

Output = Callable[[DataFrame, int], None]
OutputMode = Literal["append", "update", "complete"]

# Maximum records per micro-batch, to keep latency low on a live topic.
LIVE_CAP = 10_000

logger = logging.getLogger(__name__)


def for_each_batch(
    stream_df: DataFrame,
    output: Output,
    progress: str,
    *,
    mode: OutputMode = "append",
    every: str | None = None,
    options: Mapping[str, str] | None = None,
    source_folders: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming query that calls ``output(rows, batch_id)`` for each micro-batch.

    The query resumes from the checkpoint under ``progress``, so each job needs its own directory.
    ``every`` is the trigger interval, such as ``"30 seconds"``; if omitted, the query processes all
    available data and stops. ``options`` are Spark SQL settings that apply only to this query.

    Any source backlog in ``progress`` or ``source_folders`` is drained before the call returns,
    except for its last micro-batch, which is left to the returned query.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(output)
        .option("checkpointLocation", f"{progress}/stream")
    )
    with settings(spark, {**single_machine_settings(spark), **(options or {})}):
        with settings(spark, no_data_batch_settings(False)):
            _drain_backlogs(
                [Backlog(spark, folder) for folder in (progress, *source_folders)],
                writer,
            )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def _drain_backlogs(backlogs: Sequence[Backlog], writer: DataStreamWriter) -> None:
    """Release pending batches in rounds of one per backlog, each after the previous round has been processed."""
    rounds = list(zip_longest(*[backlog.waiting() for backlog in backlogs]))

    def release_batches(batches: Sequence[str | None]) -> None:
        for backlog, batch in zip(backlogs, batches):
            if batch is not None:
                backlog.release(batch)

    if (
        len(rounds) > 1
        or rounds
        and any(backlog.released.children() for backlog in backlogs)
    ):
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            query.processAllAvailable()
            for batches in rounds[:-1]:
                release_batches(batches)
                query.processAllAvailable()
                # The first call can return early because of a file listing that started before the release.
                query.processAllAvailable()
        finally:
            query.stop()
    if rounds:
        release_batches(rounds[-1])


def held(
    rows: DataFrame, progress: str, cap: int | None, apart: str | None = None
) -> AbstractContextManager[DataFrame]:
    """Persist a micro-batch for reuse across actions: cache it if ``cap`` bounds its size, else stage it to files.

    ``apart`` names a boolean column that flags a small subset of rows that an action reads separately.
    """
    return staged(rows, progress, apart) if cap is None else cached(rows)


@contextmanager
def held_with_values(
    rows: DataFrame,
    value: Column,
    progress: str,
    cap: int | None,
    apart: str | None = None,
) -> Iterator[tuple[DataFrame, list]]:
    """Persist a micro-batch like :func:`held`, and also yield the sorted distinct non-null values of ``value``.

    Values are collected to the driver, so keep cardinality low (e.g. days or hours). Staged files are not rescanned.
    """
    distinct_values = collect_set(value).alias("values")
    observation = Observation()
    with held(
        rows.observe(observation, distinct_values) if cap is None else rows,
        progress,
        cap,
        apart,
    ) as persisted_df:
        metrics = (
            observation.get
            if cap is None
            else persisted_df.agg(distinct_values).first().asDict()
        )
        yield persisted_df, sorted(metrics.get("values", []))


def log_count(batch_id: int, rows: int) -> None:
    logger.info("micro-batch %d: %d rows", batch_id, rows)


def append_to(
    table: ParquetTable,
    progress: str,
    label: str = "rows",
    report: Callable[[int, int], None] | None = None,
) -> Output:
    """Create the table if it does not exist and return an output that appends each micro-batch exactly once.

    Each such output in a job needs a unique ``label``. The ``report(batch_id, rows)`` callback receives
    the row count of each micro-batch, observed during the write.
    """
    table.create()
    commit_marker_dir = Folder(table.spark, f"{progress}/receipts/{label}")
    written_markers: list[str] = []

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        marker_name = f"{batch_id}.json"
        observation = Observation()
        if report:
            rows = rows.observe(observation, count("*").alias("rows"))
        if table.append_once(rows, commit_marker_dir, marker_name):
            written_markers.append(marker_name)
        else:
            _run_noop_write(rows)
        if report:
            report(batch_id, observation.get.get("rows", 0))
        # Spark only retries the latest micro-batch, so this run's older commit markers can be deleted.
        if len(written_markers) > 2:
            commit_marker_dir.remove(written_markers.pop(0))

    return write_batch


def replace_in(table: VersionedTable) -> Output:
    """Return an output that writes each micro-batch, which must be a complete result, as the next table version."""

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        if not table.write(rows, batch_id):
            _run_noop_write(rows)

    return write_batch


def upsert_into(
    table: VersionedTable, keys: Sequence[str], partition_expr: Column
) -> Output:
    """Return an output that upserts each micro-batch of changed rows into the table, matching on ``keys``.

    Only partitions that contain changed rows are rewritten; see :meth:`VersionedTable.upsert`.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            table.upsert(rows, keys, partition_expr, batch_id)

    return write_batch


def ordered_by(columns: Sequence[str], output: Output) -> Output:
    """Wrap ``output`` to sort each micro-batch first. The batch is cached because a sort scans its input twice."""

    def write_sorted_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            output(rows.orderBy(*columns), batch_id)

    return write_sorted_batch


def write_concurrently(
    writes: Sequence[tuple[Output, DataFrame]], batch_id: int
) -> None:
    """Write DataFrames to their outputs concurrently, since one small write leaves most cores idle.

    Waits for all writes to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(output), df, batch_id
            )
            for output, df in writes
        ]
    for future in futures:
        future.result()


def _run_noop_write(rows: DataFrame) -> None:
    """Run a retried micro-batch against the noop sink, because Spark only commits state for batches it executes."""
    rows.write.format("noop").mode("append").save()
