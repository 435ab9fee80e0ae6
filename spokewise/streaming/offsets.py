"""Consumer offset tracking, stored in a table that monitoring can query."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from spokewise.functions.clock import seconds_between
from spokewise.operators.joins import skew_safe_left_join
from spokewise.sinks.versions import VersionedTable
from spokewise.streaming.runner import Output

OFFSET_SCHEMA = "topic string, partition_no int, first_offset bigint, next_offset bigint, record_cnt bigint, last_msg_ts timestamp"


def offset_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the offset table, which has one row per topic and partition."""
    return VersionedTable(spark, location, OFFSET_SCHEMA)


def offset_progress(
    records: DataFrame, known: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the offset range of ``records`` per topic and partition, merged with the prior progress in ``known``.

    ``by`` adds grouping columns, which :func:`merge_progress` can roll up later.
    """
    offsets_df = records.select(
        "topic",
        "partition_no",
        *by,
        col("msg_offset").alias("first_offset"),
        (col("msg_offset") + 1).alias("next_offset"),
        lit(1).alias("record_cnt"),
        col("msg_ts").alias("last_msg_ts"),
    )
    return merge_progress(offsets_df, known, by)


def merge_progress(
    steps: DataFrame, known: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the progress rows in ``steps`` and ``known`` by topic, partition and the ``by`` columns."""
    if known is not None:
        steps = steps.unionByName(known)
    return steps.groupBy("topic", "partition_no", *by).agg(
        F.min("first_offset").alias("first_offset"),
        F.max("next_offset").alias("next_offset"),
        F.sum("record_cnt").alias("record_cnt"),
        F.max("last_msg_ts").alias("last_msg_ts"),
    )


def track_offsets(
    table: VersionedTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame] = offset_progress,
) -> Output:
    """Return an output that merges each micro-batch into the offset table. Retries are idempotent.

    If the input is already aggregated into progress rows, pass :func:`merge_progress` as ``merge_fn``.
    """

    def write_batch(records: DataFrame, batch_id: int) -> None:
        table.write(merge_fn(records, table.before(batch_id).rows), batch_id)

    return write_batch


def consumer_lag(records: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Compute consumer lag per topic and partition, as the number of unread records and the time they span.

    Records are counted because subtracting offsets would include records that are no longer in the log.
    """
    join_keys = ["topic", "partition_no"]
    joined_df = skew_safe_left_join(
        records,
        progress_df.select(*join_keys, "next_offset"),
        join_keys,
        spread_by=["msg_offset"],
    )
    is_unread = col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
    earliest_unread_ts = F.min(when(is_unread, col("msg_ts")))
    return joined_df.groupBy(*join_keys, "next_offset").agg(
        count_if(is_unread).alias("lag_cnt"),
        coalesce(seconds_between(earliest_unread_ts, F.max("msg_ts")), lit(0)).alias(
            "lag_seconds"
        ),
    )
