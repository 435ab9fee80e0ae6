"""Replay a stored log as a stream, for backfills and scheduled catch-up runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit

from spokewise.functions.clock import HOUR, MINUTE, period_index
from spokewise.operators.layout import ensure_parallelism
from spokewise.operators.ordered import with_running_aggregates
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.session import PARQUET_TIMESTAMP_SETTINGS
from spokewise.sources.backlog import Backlog
from spokewise.sources.files import watch_files
from spokewise.sources.tables import dataset_path
from spokewise.sources.topics import RECORD_SCHEMA, FolderTopic, StartingOffsets
from spokewise.streaming.runner import for_each_batch

# Default record limit per micro-batch. Each micro-batch has a fixed overhead, so backfills benefit from large ones.
BACKFILL_CAP = 100_000_000

# Micro-batches are read with one task per file and parsing is expensive, so avoid coalescing even small ones.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Use concurrent output writers to avoid sorting by ``cut``. A task that exceeds the writer limit falls back to
# sorting its remaining records, and the small input splits bound the size of that sort.
_STREAMED_COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": "16m",
}


@dataclass(frozen=True)
class StoredLog:
    """A source that replays Parquet records in arrival order, regardless of file order and size.

    On each job start, new files are copied into the job's :class:`Backlog` and split into micro-batches: every
    ``period`` seconds of ``msg_ts`` if set, otherwise by the job's cap or, with no cap, at the last hour boundary
    within :data:`BACKFILL_CAP`. Existing batch assignments are unaffected by later changes to the cap.

    With ``start="latest"``, files present at the first start are skipped without being read.
    """

    path: str
    start: StartingOffsets = "earliest"
    period: int | None = None

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, cap: int | None
    ) -> DataFrame:
        if cap is not None and cap < 1:
            raise ValueError(f"the cap must be at least 1, not {cap}")
        backlog = Backlog(spark, checkpoint_dir)
        ingest_checkpoint = f"{checkpoint_dir}/intake"

        def ingest_batch(batch_df: DataFrame, ingest_id: int) -> None:
            backlog.add(self._with_cuts(batch_df, cap), ingest_id)

        source_df = FolderTopic(self.path, self.start, batch_bytes=None).stream(
            spark, ingest_checkpoint, cap=None
        )
        options = (
            _NO_COALESCE_SETTINGS | _STREAMED_COPY_SETTINGS | PARQUET_TIMESTAMP_SETTINGS
        )
        for_each_batch(
            source_df, ingest_batch, ingest_checkpoint, options=options
        ).awaitTermination()
        backlog.released.make()
        return watch_files(spark).schema(RECORD_SCHEMA).parquet(backlog.released.root)

    def _with_cuts(self, df: DataFrame, cap: int | None) -> DataFrame:
        if self.period:
            return df.withColumn("cut", period_index("msg_ts", self.period))
        hour = period_index("msg_ts", HOUR)
        limit = cap or BACKFILL_CAP
        hourly_counts = dict(df.groupBy(hour).count().collect())
        if sum(hourly_counts.values()) <= limit:
            return ensure_parallelism(df, ["partition_no", "msg_offset"]).withColumn(
                "cut", lit(0)
            )
        if (
            cap is None
            and None not in hourly_counts
            and max(hourly_counts.values()) <= limit
        ):
            return df.withColumn(
                "cut",
                sum(
                    (hour >= boundary).cast("int")
                    for boundary in _find_batch_boundary_hours(hourly_counts, limit)
                ),
            )
        numbered_df = with_running_aggregates(
            df,
            [],
            ARRIVAL_ORDER,
            period_index("msg_ts", MINUTE),
            {"cut": (F.sum, lit(1))},
        )
        return numbered_df.withColumn("cut", ceil(col("cut") / limit))


def _find_batch_boundary_hours(
    hourly_counts: dict[int, int], limit: int
) -> Iterator[int]:
    """Yield each hour that must start a new micro-batch to stay within ``limit``. Splitting there avoids a shuffle."""
    batch_size = 0
    for hour, count in sorted(hourly_counts.items()):
        batch_size += count
        if batch_size > limit:
            batch_size = count
            yield hour


def stored_log(data_dir: str, name: str, period: int | None = None) -> StoredLog:
    """Return a source that replays the log ``name`` from ``data_dir`` in arrival order."""
    return StoredLog(dataset_path(data_dir, name), period=period)


def unordered_log(data_dir: str, name: str) -> FolderTopic:
    """Return a source for order-independent jobs that reads the log in place, with a byte limit per micro-batch."""
    return FolderTopic(dataset_path(data_dir, name))
