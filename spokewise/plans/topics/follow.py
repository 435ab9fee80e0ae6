"""Streaming ingestion from a topic or a directory of text files into a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators.records import decode_records
from spokewise.plans.people.profiles import PERSON_LOG
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sources.files import read_lines
from spokewise.sources.replay import unordered_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.runner import append_to, for_each_batch, log_count

DECODED_SCHEMA = "topic string, partition_no int, msg_offset bigint, msg_ts timestamp, key string, value string"


def decoded_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the output table of :func:`start_topic_decode`."""
    return ParquetTable(spark, location, DECODED_SCHEMA)


def start_topic_decode(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    checkpoint_dir: str,
    *,
    cap: int | None = 500,
    every: str | None = None,
    report: Callable[[int, int], None] = log_count,
) -> StreamingQuery:
    """Append each record exactly once with its key and value decoded to text, and report each micro-batch's size.

    The source determines whether the first run starts from the earliest or the latest offset.
    Restarts resume from the checkpoint, so records that arrived in between are not missed.
    """
    sink = append_to(decoded_table(spark, location), checkpoint_dir, report=report)
    return for_each_batch(
        decode_records(source.stream(spark, checkpoint_dir, cap)),
        sink,
        checkpoint_dir,
        every=every,
    )


def line_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the output table of :func:`start_line_copy`."""
    return ParquetTable(spark, location, "value string")


def start_line_copy(
    spark: SparkSession,
    input_dir: str,
    location: str,
    checkpoint_dir: str,
    *,
    max_files: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each line of the text files that land in ``input_dir`` exactly once."""
    sink = append_to(line_table(spark, location), checkpoint_dir)
    return for_each_batch(
        read_lines(spark, input_dir, max_files), sink, checkpoint_dir, every=every
    )


def topic_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored person messages from the earliest offset and return them decoded to text."""
    workspace = Workspace(spark, "topic_decode")
    source = unordered_log(data_dir, PERSON_LOG)
    start_topic_decode(
        spark, source, workspace.output, workspace.progress, cap=None
    ).awaitTermination()
    return decoded_table(spark, workspace.output).read()
