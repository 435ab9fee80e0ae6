"""Monitor consumer lag, data loss, partition skew and schema drift across any number of logs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    map_keys,
    octet_length,
    struct,
    substr,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType, StringType

from spokewise.functions.payloads import (
    open_envelope,
    parse_enveloped,
    tag_strings,
    infer_json_type,
    decode_utf8,
)
from spokewise.operators.layout import cut_lineage, small_tasks
from spokewise.operators.ordered import with_running_aggregates
from spokewise.operators.records import evaluate_once
from spokewise.operators.relational import union_all
from spokewise.plans.names.events import NAME_LOG, TIMED_NAME_LOG, TIMED_PERSON_LOG
from spokewise.plans.people.profiles import PERSON_LOG
from spokewise.plans.stations.snapshots import SNAPSHOT_LOG
from spokewise.plans.stations.totals import DELTA_LOG
from spokewise.plans.workspace import Workspace
from spokewise.sources.tables import dataset_path
from spokewise.sources.topics import (
    RECORD_SCHEMA,
    FolderTopic,
    RecordSource,
    read_log,
    scan_log,
)
from spokewise.streaming.offsets import consumer_lag, offset_table, track_offsets
from spokewise.streaming.runner import for_each_batch

ALL_LOGS = (
    SNAPSHOT_LOG,
    DELTA_LOG,
    PERSON_LOG,
    NAME_LOG,
    TIMED_NAME_LOG,
    TIMED_PERSON_LOG,
)

_OFFSETS_PER_BLOCK = 1 << 16


class DataLossError(Exception):
    """Raised when a log has offset gaps and ``fail_on_loss`` is set."""


def offset_gaps(records: DataFrame, fail_on_loss: bool = False) -> DataFrame:
    """Return the offset ranges missing between consecutive records of each ``log_name`` and partition.

    Each partition is processed in fixed-size offset blocks, so this scales to partitions of any size.
    """
    offset = col("msg_offset")
    prev_record_agg = {"below": (F.max, struct("msg_offset", "msg_ts"))}
    offsets = records.select("log_name", "partition_no", "msg_offset", "msg_ts")
    block = floor(offset / _OFFSETS_PER_BLOCK)
    with_previous = with_running_aggregates(
        offsets,
        ["log_name", "partition_no"],
        ["msg_offset"],
        block,
        prev_record_agg,
        inclusive=False,
    )
    gaps = with_previous.select(
        "log_name",
        "partition_no",
        (col("below.msg_offset") + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - col("below.msg_offset") - 1).alias("missing_cnt"),
        col("below.msg_ts").alias("before_ts"),
        col("msg_ts").alias("after_ts"),
    ).filter(col("missing_cnt") > 0)
    if fail_on_loss:
        gaps = cut_lineage(gaps)
        if missing_count := gaps.agg(F.sum("missing_cnt")).first()[0]:
            raise DataLossError(
                f"{missing_count} records are missing, for example {gaps.first().asDict()}"
            )
    return gaps


def field_profile(records: DataFrame) -> DataFrame:
    """Return record counts and first and last seen times per ``log_name``, top-level field and JSON type.

    Values that are not JSON objects are counted under a null field name as ``absent`` or ``unreadable``.
    """
    envelope = parse_enveloped(
        tag_strings(decode_utf8("msg_value")), MapType(StringType(), StringType())
    )
    parsed = evaluate_once(records, {"fields": envelope}).withColumn(
        "fields", open_envelope(col("fields"))
    )
    field_names = coalesce(
        array_distinct(map_keys("fields")), array(lit(None).cast("string"))
    )
    json_type = (
        when(col("msg_value").isNull(), "absent")
        .when(col("fields").isNull(), "unreadable")
        .otherwise(infer_json_type(try_element_at("fields", "tagged_name")))
    )
    return (
        parsed.withColumn("tagged_name", explode(field_names))
        .groupBy(
            "log_name",
            substr("tagged_name", lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )
        .agg(
            count("*").alias("record_cnt"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Return the record count, bytes, load relative to the log's mean and top key per ``log_name`` and partition.

    A consumer runs one task per partition, so the highest ``load_factor`` shows how much skew slows a
    micro-batch compared with an even distribution. Key cardinality can approach the record count, so
    the aggregation runs eagerly, with parallelism scaled to the input size.
    """
    payload_size = sum(
        coalesce(octet_length(column), lit(0)) for column in ("msg_key", "msg_value")
    )
    key_stats = records.groupBy("log_name", "partition_no", "msg_key").agg(
        count("*").alias("records"), F.sum(payload_size).alias("bytes")
    )
    top_key = F.min(
        when(
            col("msg_key").isNotNull(),
            struct((-col("records")).alias("rank"), "msg_key"),
        )
    )
    mean_load = avg(F.sum("records")).over(Window.partitionBy("log_name"))
    partition_stats = key_stats.groupBy("log_name", "partition_no").agg(
        F.sum("records").alias("record_cnt"),
        F.sum("bytes").alias("payload_bytes"),
        (F.sum("records") / mean_load).alias("load_factor"),
        decode_utf8(top_key["msg_key"]).alias("top_key"),
        (-top_key["rank"]).alias("top_key_cnt"),
    )
    with small_tasks(records):
        return cut_lineage(partition_stats)


def find_lost_records(
    spark: SparkSession, log_paths: Mapping[str, str], fail_on_loss: bool = False
) -> DataFrame:
    """Return the offset gaps in stored logs, given their paths by name. With ``fail_on_loss``, raise on any gap."""
    reader = spark.read.schema(RECORD_SCHEMA)
    logs = (
        reader.parquet(path).withColumn("log_name", lit(name))
        for name, path in log_paths.items()
    )
    return offset_gaps(union_all(logs), fail_on_loss)


def start_offset_progress(
    spark: SparkSession,
    sources: Sequence[RecordSource],
    location: str,
    checkpoint_dir: str,
    *,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a table of the next offset to read for each source topic and partition."""
    source_dirs = [f"{checkpoint_dir}/source-{i}" for i in range(len(sources))]
    streams = (
        source.stream(spark, source_dir, cap)
        for source, source_dir in zip(sources, source_dirs)
    )
    offsets = union_all(streams).select("topic", "partition_no", "msg_offset", "msg_ts")
    sink = track_offsets(offset_table(spark, location))
    return for_each_batch(
        offsets, sink, checkpoint_dir, every=every, source_folders=source_dirs
    )


def measure_lag(spark: SparkSession, log_path: str, offsets_path: str) -> DataFrame:
    """Return a job's consumer lag by comparing its offsets table with the end of a stored log."""
    return consumer_lag(
        spark.read.schema(RECORD_SCHEMA).parquet(log_path),
        offset_table(spark, offsets_path).read(),
    )


def _read_all_logs(
    spark: SparkSession,
    data_dir: str,
    read_fn: Callable[[SparkSession, str, str], DataFrame],
) -> DataFrame:
    return union_all(
        read_fn(spark, data_dir, name).withColumn("log_name", lit(name))
        for name in ALL_LOGS
    )


def topic_offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored logs and return the offsets table. Order does not matter, so the logs are read in place."""
    workspace = Workspace(spark, "offset_progress")
    sources = [FolderTopic(dataset_path(data_dir, name)) for name in ALL_LOGS]
    start_offset_progress(
        spark, sources, workspace.output, workspace.progress
    ).awaitTermination()
    return offset_table(spark, workspace.output).read()


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each stored log."""
    return find_lost_records(
        spark, {name: dataset_path(data_dir, name) for name in ALL_LOGS}
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and JSON types observed in each stored log."""
    return field_profile(_read_all_logs(spark, data_dir, read_log))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the most frequent key per partition for each stored log."""
    return partition_load(_read_all_logs(spark, data_dir, scan_log))
