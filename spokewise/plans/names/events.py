"""Parsers for the three name message schemas, each exploded into one row per array element."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import time_partition_columns
from spokewise.functions.scalars import parse_event_time
from spokewise.operators.records import ARRIVAL_ORDER, evaluate_once, parse_json
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sources.replay import unordered_log
from spokewise.sources.topics import RecordSource
from spokewise.streaming.runner import append_to, for_each_batch

NAME_LOG = "name_messages"
TIMED_NAME_LOG = "timed_name_messages"
TIMED_PERSON_LOG = "timed_person_messages"

NAMES_PAYLOAD = "NAME array<string>"
TIMED_NAMES_PAYLOAD = "NAME array<string>, EVN_TS string"
TIMED_PERSONS_PAYLOAD = "PERSON array<struct<NAME: string, EVN_TS: string>>"

EVENT_SCHEMA = "partition_no int, msg_offset bigint, element_no int, name string, evn_ts timestamp, ymd string, hh string"


def name_occurrences(records: DataFrame) -> DataFrame:
    """Explode plain name lists into one row per ``name``, with the record's ``msg_ts``."""
    return parse_json(records, "msg_value", NAMES_PAYLOAD).select(
        "msg_ts", explode("payload.NAME").alias("name")
    )


def timed_names(records: DataFrame) -> DataFrame:
    """Explode name lists into one row per ``name`` with the message's ``evn_ts``, dropping invalid event times."""
    parsed = parse_json(records, "msg_value", TIMED_NAMES_PAYLOAD)
    valid = evaluate_once(
        parsed, {"evn_ts": parse_event_time(col("payload.EVN_TS"))}
    ).dropna(subset=["evn_ts"])
    return valid.select("evn_ts", explode("payload.NAME").alias("name"))


def person_events(records: DataFrame) -> DataFrame:
    """Return one ``name`` row per person element with a valid ``evn_ts``, with its log position and array index."""
    parsed = parse_json(records, "msg_value", TIMED_PERSONS_PAYLOAD)
    exploded = parsed.select(
        *ARRIVAL_ORDER, posexplode("payload.PERSON").alias("element_no", "person")
    )
    events = evaluate_once(
        exploded,
        {"name": col("person.NAME"), "evn_ts": parse_event_time(col("person.EVN_TS"))},
    )
    return events.dropna(subset=["evn_ts"]).drop("person")


def event_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the table that :func:`start_event_archive` writes to."""
    return ParquetTable(spark, location, EVENT_SCHEMA, ["ymd", "hh"])


def start_event_archive(
    spark: SparkSession,
    source: RecordSource,
    location: str,
    progress: str,
    *,
    cap: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append person events to a table partitioned by event date and hour. Late events are never dropped."""
    events = person_events(source.stream(spark, progress, cap)).withColumns(
        time_partition_columns("evn_ts")
    )
    return for_each_batch(
        events, append_to(event_table(spark, location), progress), progress, every=every
    )


def person_events_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timed person log and return the flattened event table."""
    workspace = Workspace(spark, "event_archive")
    source = unordered_log(data_dir, TIMED_PERSON_LOG)
    start_event_archive(
        spark, source, workspace.output, workspace.progress
    ).awaitTermination()
    return event_table(spark, workspace.output).read()
