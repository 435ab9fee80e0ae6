"""Flatten nested person messages into rows of name, country, city and age."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.payloads import decode_utf8
from spokewise.functions.scalars import cast_int, sum_or_zero
from spokewise.operators.records import flatten_struct, extract_json_paths, parse_json
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import CatalogTable, ParquetTable
from spokewise.sources.replay import unordered_log
from spokewise.sources.tables import ViewScope, sql_over_views
from spokewise.sources.topics import RecordSource, read_log
from spokewise.streaming.runner import Output, append_to, for_each_batch, log_count

PERSON_LOG = "person_messages"
PERSON_PATHS = {
    "name": "msg_value.name",
    "country": "msg_value.address.country",
    "city": "msg_value.address.city",
    "age": "msg_value.age",
}
PAYLOAD_SCHEMA = "name string, address struct<country: string, city: string>, age int"
PERSON_SCHEMA = "name string, country string, city string, age int"


def parse_persons(records: DataFrame) -> DataFrame:
    """Add person columns extracted by JSON path. Age may be a number or a string of digits."""
    return extract_json_paths(records, PERSON_PATHS, {"age": cast_int})


def typed_persons(records: DataFrame) -> DataFrame:
    """Parse person fields with the declared schema. A quoted age is treated as invalid."""
    return flatten_struct(
        parse_json(records, "msg_value", PAYLOAD_SCHEMA).select("payload"), "payload"
    )


def demographics(persons: DataFrame, max_age: int = 120) -> DataFrame:
    """Return the person count, mean age and exact median age per country and city.

    Age statistics only include ages from 0 to ``max_age``. Rows are pre-aggregated by age, so the
    median is computed from a small histogram regardless of city size.
    """
    age = when(col("age").between(0, max_age), col("age")).alias("age")
    valid_age_count = when(col("age").isNotNull(), col("count"))
    histogram = persons.groupBy("country", "city", age).count()
    return histogram.groupBy("country", "city").agg(
        F.sum("count").alias("person_cnt"),
        sum_or_zero(valid_age_count).alias("aged_cnt"),
        (F.sum(col("age") * col("count")) / F.sum(valid_age_count)).alias("mean_age"),
        percentile("age", 0.5, col("count")).alias("median_age"),
    )


def start_person_ingest(
    spark: SparkSession,
    source: RecordSource,
    table: str,
    location: str,
    checkpoint: str,
    *,
    hive_format: bool = False,
    cap: int | None = None,
    interval: str | None = None,
    report: Callable[[int, int], None] = log_count,
) -> StreamingQuery:
    """Append one row per person message to a catalog table and report the rows written per micro-batch."""
    target = CatalogTable(
        spark, table, location, PERSON_SCHEMA, hive_format=hive_format
    )
    persons = parse_persons(source.stream(spark, checkpoint, cap)).select(*PERSON_PATHS)
    return for_each_batch(
        persons,
        append_to(target, checkpoint, report=report),
        checkpoint,
        every=interval,
    )


def start_typed_persons(
    spark: SparkSession,
    source: RecordSource,
    output: Output,
    checkpoint: str,
    *,
    cap: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of strictly typed, flattened person rows to ``output``."""
    return for_each_batch(
        typed_persons(source.stream(spark, checkpoint, cap)),
        output,
        checkpoint,
        every=interval,
    )


def start_person_sql(
    spark: SparkSession,
    source: RecordSource,
    sql: str,
    output: Output,
    checkpoint: str,
    *,
    view: str = "persons",
    scope: ViewScope = "session",
    cap: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``sql`` on each micro-batch and pass the result to ``output``.

    ``view`` exposes the raw ``value`` and the parsed person fields. Query a global view as ``global_temp.<view>``.
    """

    def run_query(batch: DataFrame, batch_id: int) -> None:
        output(sql_over_views(sql, scope, **{view: batch}), batch_id)

    persons = parse_persons(source.stream(spark, checkpoint, cap))
    view_rows = persons.select(decode_utf8("msg_value").alias("value"), *PERSON_PATHS)
    return for_each_batch(view_rows, run_query, checkpoint, every=interval)


def person_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored person messages into the person table and return its contents."""
    workspace = Workspace(spark, "person_ingest")
    table = workspace.table("persons")
    log = unordered_log(data_dir, PERSON_LOG)
    start_person_ingest(
        spark, log, table, workspace.output, workspace.progress
    ).awaitTermination()
    return spark.table(table)


def person_typed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored person messages and return the strictly typed rows."""
    workspace = Workspace(spark, "typed_persons")
    table = ParquetTable(spark, workspace.output, PERSON_SCHEMA)
    output = append_to(table, workspace.progress)
    log = unordered_log(data_dir, PERSON_LOG)
    start_typed_persons(spark, log, output, workspace.progress).awaitTermination()
    return table.read()


def person_batch_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored person message with its parsed fields, using a SQL query per micro-batch."""
    workspace = Workspace(spark, "person_sql")
    table = ParquetTable(spark, workspace.output, f"value string, {PERSON_SCHEMA}")
    sql = "SELECT value, name, country, city, age FROM persons"
    output = append_to(table, workspace.progress)
    log = unordered_log(data_dir, PERSON_LOG)
    start_person_sql(spark, log, sql, output, workspace.progress).awaitTermination()
    return table.read()


def person_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics by country and city for the stored person messages."""
    return demographics(parse_persons(read_log(spark, data_dir, PERSON_LOG)))
