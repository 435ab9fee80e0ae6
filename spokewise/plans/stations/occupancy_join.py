"""Streaming as-of join that enriches each delta with the station's bike count known at its arrival time.

The two topics and their partitions advance independently. A delta is buffered until every partition of
the snapshot topic has passed its arrival time, since a better match could arrive until then. A snapshot
stays in state until both topics have passed its expiry time. Spark's stream-stream join is unsuitable:
it would join every delta of a busy station to each of that station's snapshots in a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise.filesystem import Folder
from spokewise.functions.clock import timestamp_literal, add_seconds
from spokewise.operators.joins import index_intervals, lookup_as_of
from spokewise.operators.layout import cached
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.plans.stations.snapshots import (
    READING_KEY,
    SNAPSHOT_LOG,
    filter_in_order,
    parse_snapshots,
)
from spokewise.plans.stations.totals import DELTA_LOG, MOVES, parse_deltas
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import stored_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.arrival import advance_watermark, collect_partition_bounds
from spokewise.streaming.runner import for_each_batch

JOINED_SCHEMA = (
    "partition_no int, msg_offset bigint, stt_id string, rent_cnt int, return_cnt int, "
    "crt_dttm timestamp, tot_prk_cnt int"
)

_BUCKET_SECONDS = 600


class OccupancyJoin:
    """Streaming job that appends joined deltas to ``location``. A count is valid for ``max_age`` seconds after its tick."""

    def __init__(
        self, spark: SparkSession, location: str, progress: str, max_age: int = 600
    ):
        self.spark = spark
        self.progress = progress
        self.max_age = max_age
        self.joined = ParquetTable(spark, location, JOINED_SCHEMA).create()
        self.held = VersionedTable(
            spark,
            f"{progress}/held",
            f"is_delta boolean, msg_ts timestamp, {JOINED_SCHEMA}",
        )
        self._receipts = Folder(spark, f"{progress}/receipts")
        self._issued: list[str] = []

    def start(
        self,
        delta_source: RecordSource,
        snapshot_source: RecordSource,
        cap: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query that consumes both topics."""
        deltas_df = parse_deltas(
            delta_source.stream(self.spark, f"{self.progress}/deltas", cap)
        )
        counts_df = parse_snapshots(
            snapshot_source.stream(self.spark, f"{self.progress}/snapshots", cap),
            ["tot_prk_cnt"],
        )
        combined_df = deltas_df.select(
            lit(True).alias("is_delta"), *ARRIVAL_ORDER, "stt_id", *MOVES
        ).unionByName(
            counts_df.select(
                lit(False).alias("is_delta"),
                *ARRIVAL_ORDER,
                *READING_KEY,
                "tot_prk_cnt",
            ),
            allowMissingColumns=True,
        )
        sources = {"deltas": delta_source, "snapshots": snapshot_source}
        process_batch = partial(self._advance, sources, cap)
        source_dirs = [f"{self.progress}/{side}" for side in sources]
        return for_each_batch(
            combined_df,
            process_batch,
            self.progress,
            every=every,
            source_folders=source_dirs,
        )

    def flush(self) -> None:
        """Join and append all buffered deltas. Call this on a stopped job after the snapshot topic has ended."""
        batch_id = max(self.held.versions(), default=-1)
        if self._receipts.exists(_batch_receipt(batch_id + 1)):
            raise RuntimeError(
                "the job stopped inside a micro-batch; start it again before flushing"
            )
        state = self.held.latest()
        pending_df = state.rows.filter("is_delta")
        counts_df = state.rows.filter(~col("is_delta"))
        last_arrival = timestamp_literal(state.marks.get("deltas", {}).get("greatest"))
        self._append(
            pending_df,
            counts_df,
            _joint_watermark(state.marks),
            last_arrival,
            _flush_receipt(batch_id),
        )

    def _advance(
        self,
        sources: dict[str, RecordSource],
        cap: int | None,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        prev_state = self.held.before(batch_id)
        is_delta = col("is_delta")
        buffered_df = prev_state.rows
        if self._receipts.exists(_flush_receipt(batch_id - 1)):
            # The buffered deltas were already flushed. Complete that write in case it was interrupted.
            self.joined.append_once(
                buffered_df, self._receipts, _flush_receipt(batch_id - 1)
            )
            buffered_df = buffered_df.filter(~is_delta)

        with cached(batch_df):
            partition_bounds = collect_partition_bounds(batch_df, "is_delta")
            watermarks = {}
            for side, source in sources.items():
                source_bounds = [
                    bounds
                    for bounds in partition_bounds
                    if bounds.is_delta == (side == "deltas")
                ]
                watermarks[side] = advance_watermark(
                    prev_state.marks.get(side, {}), source_bounds, source, cap
                )
            combined_df = batch_df.unionByName(
                buffered_df, allowMissingColumns=True
            ).dropna(subset=["stt_id"])
            before_snapshot_watermark = col("msg_ts") < timestamp_literal(
                watermarks["snapshots"].get("horizon")
            )
            is_ready = coalesce(
                before_snapshot_watermark
                & (col("msg_ts") <= _joint_watermark(watermarks)),
                lit(False),
            )
            is_expired = coalesce(
                add_seconds("crt_dttm", self.max_age) < _joint_watermark(watermarks),
                lit(False),
            )
            with cached(
                filter_in_order(combined_df.dropna(subset=["tot_prk_cnt"]))
            ) as counts_df:
                ready_df = combined_df.filter(is_delta & is_ready)
                self._append(
                    ready_df,
                    counts_df,
                    _joint_watermark(prev_state.marks),
                    _joint_watermark(watermarks),
                    _batch_receipt(batch_id),
                )
                pending_df = combined_df.filter(is_delta & ~is_ready)
                self.held.write(
                    pending_df.unionByName(counts_df.filter(~is_expired)),
                    batch_id,
                    watermarks,
                )

    def _append(
        self,
        deltas_df: DataFrame,
        counts_df: DataFrame,
        start_ts: Column,
        end_ts: Column,
        commit_marker: str,
    ) -> None:
        """Join and append deltas, which must have arrived between ``start_ts`` and ``end_ts``. Null means unbounded."""
        next_arrival = lead("msg_ts").over(
            Window.partitionBy("stt_id").orderBy("crt_dttm")
        )
        superseded_after = timestamp_micros(unix_micros(next_arrival) - 1)
        intervals_df = counts_df.filter(end_ts.isNotNull()).select(
            *READING_KEY,
            "tot_prk_cnt",
            greatest("msg_ts", start_ts).alias("valid_from"),
            least(
                superseded_after, add_seconds("crt_dttm", self.max_age), end_ts
            ).alias("valid_to"),
        )
        with cached(
            index_intervals(intervals_df, "stt_id", _BUCKET_SECONDS)
        ) as index_df:
            events_df = deltas_df.select(*ARRIVAL_ORDER, "stt_id", *MOVES)
            joined_df = lookup_as_of(
                events_df, index_df, "stt_id", "msg_ts", _BUCKET_SECONDS
            )
            if self.joined.append_once(
                joined_df.select("*", "as_of.*"), self._receipts, commit_marker
            ):
                self._issued.append(commit_marker)
        # A retry only checks the last micro-batch and the flush before it, so this run's older commit markers can be deleted.
        if len(self._issued) > 3:
            self._receipts.remove(self._issued.pop(0))


def _batch_receipt(batch_id: int) -> str:
    return f"{batch_id}.json"


def _flush_receipt(batch_id: int) -> str:
    return f"flush-after-{batch_id}.json"


def _joint_watermark(watermarks: dict) -> Column:
    """Return the minimum watermark of the two topics. All deltas before it have been appended."""
    timestamps = [
        watermarks.get(side, {}).get("horizon") for side in ("deltas", "snapshots")
    ]
    return timestamp_literal(None if None in timestamps else min(timestamps))


def start_occupancy_join(
    spark: SparkSession,
    delta_source: RecordSource,
    snapshot_source: RecordSource,
    location: str,
    progress: str,
    *,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each delta exactly once, with its station's latest count from the preceding ten minutes, if any."""
    return OccupancyJoin(spark, location, progress).start(
        delta_source, snapshot_source, cap, every
    )


def finish_occupancy_join(
    spark: SparkSession, location: str, progress: str
) -> DataFrame:
    """Flush the buffered deltas and return all joined deltas. Call this after both topics have ended."""
    job = OccupancyJoin(spark, location, progress)
    job.flush()
    return job.joined.read()


def delta_occupancy_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both stored logs to completion and return the joined deltas."""
    workspace = Workspace(spark, "occupancy_join")
    delta_source = stored_log(data_dir, DELTA_LOG)
    snapshot_source = stored_log(data_dir, SNAPSHOT_LOG)
    start_occupancy_join(
        spark, delta_source, snapshot_source, workspace.output, workspace.progress
    ).awaitTermination()
    return finish_occupancy_join(spark, workspace.output, workspace.progress)
