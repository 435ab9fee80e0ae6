"""Process micro-batches in arrival order when source partitions advance at different rates.

A rate-limited Kafka source limits each partition separately, so a micro-batch can contain records that arrived
after some in the next batch. Within a partition, ``msg_ts`` is non-decreasing. Each partition therefore has a
high-water mark (``mark``), its maximum ``msg_ts`` so far. The minimum across partitions is the watermark
(``horizon``), and all records before it have been read.

A partition with no new records holds back the watermark until the others are ``patience`` seconds of log time
ahead of it. It is then considered idle, and the watermark lags the active partitions by that timeout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spokewise.filesystem import Folder
from spokewise.functions.clock import HOUR, timestamp_literal
from spokewise.operators.layout import cached
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import StoredLog
from spokewise.sources.topics import KafkaTopic, RecordSource
from spokewise.streaming.runner import Output, for_each_batch

IDLE_TIMEOUT_SECONDS = HOUR


def collect_partition_bounds(batch_df: DataFrame, *keys: str) -> list[Row]:
    """Collect each log partition's max timestamp (``mark``, in microseconds) and ``first`` and ``last`` offsets."""
    max_ts = unix_micros(F.max("msg_ts")).alias("mark")
    offsets = F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
    return batch_df.groupBy(*keys, "partition_no").agg(max_ts, *offsets).collect()


def advance_watermark(
    state: dict,
    bounds: Sequence[Row],
    source: RecordSource,
    cap: int | None,
    patience: int = IDLE_TIMEOUT_SECONDS,
) -> dict:
    """Return the watermark state (initially ``{}``) updated with a micro-batch's :func:`collect_partition_bounds`.

    The state holds the watermark (``horizon``), the maximum timestamp (``greatest``), and whether all partitions
    are caught up (``level``), meaning none has unread records before that maximum. This is true for a stored log,
    and for a Kafka source whose micro-batch used less than half of its cap.
    """
    if not bounds:
        return state
    previous = state.get("partitions", {})
    updated = {str(row.partition_no): [row.mark, row.last] for row in bounds}
    num_offsets = sum(
        row.last - previous.get(str(row.partition_no), [None, row.first - 1])[1]
        for row in bounds
    )
    caught_up = (
        isinstance(source, StoredLog)
        or isinstance(source, KafkaTopic)
        and (cap is None or 2 * num_offsets < cap)
    )

    max_ts = max(ts for ts, _ in (previous | updated).values())
    min_active_ts = min(row.mark for row in bounds)
    inactive_ts = [
        max(ts, min_active_ts - patience * 1_000_000)
        for name, (ts, _) in previous.items()
        if name not in updated
    ]
    watermark = max_ts if caught_up else min([min_active_ts, *inactive_ts])
    watermark = max(watermark, state.get("horizon", watermark))
    return {
        "partitions": previous | updated,
        "horizon": watermark,
        "greatest": max_ts,
        "level": caught_up,
    }


def for_each_in_arrival_order(
    stream: DataFrame,
    source: RecordSource,
    cap: int | None,
    output: Output,
    checkpoint_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``for_each_batch``, but preserve arrival order across successive calls to ``output``.

    ``stream`` must be read from ``source`` with ``cap`` and retain the arrival-order columns. Records at or past
    the watermark are buffered in ``checkpoint_dir``. Without a trigger interval, this blocks until the source is
    exhausted and the buffer is flushed. ``output`` receives increasing step numbers instead of batch IDs.
    """
    if isinstance(source, StoredLog):
        return for_each_batch(stream, output, checkpoint_dir, every=every)
    buffer_table = VersionedTable(
        stream.sparkSession, f"{checkpoint_dir}/held_back", stream.schema
    )
    flush_markers = Folder(stream.sparkSession, f"{checkpoint_dir}/flushes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        previous = buffer_table.before(step)
        with cached(batch_df):
            state = advance_watermark(
                previous.marks, collect_partition_bounds(batch_df), source, cap
            )
            pending_df = batch_df.unionByName(previous.rows)
            is_ready = lit(state.get("level", True)) | (
                col("msg_ts") < timestamp_literal(state.get("horizon"))
            )
            output(pending_df.filter(is_ready), step)
            buffer_table.write(pending_df.filter(~is_ready), step, state)

    def flush_buffer(resume_only: bool) -> None:
        """Emit all buffered records as the odd-numbered step after the last micro-batch."""
        step = max(buffer_table.versions(), default=-1) + 1
        flush_started = flush_markers.exists(f"{step}.json")
        if step % 2 == 0 or resume_only and not flush_started:
            return
        if not flush_started:
            flush_markers.write_json(f"{step}.json", {})
        previous = buffer_table.before(step)
        output(previous.rows, step)
        buffer_table.write(previous.rows.limit(0), step, previous.marks)

    flush_buffer(resume_only=True)
    query = for_each_batch(stream, process_batch, checkpoint_dir, every=every)
    if every is None:
        query.awaitTermination()
        flush_buffer(resume_only=False)
    return query
