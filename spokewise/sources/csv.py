"""Readers for CSV exports with a header and quoted, multi-line fields.

Fields map to columns by position. Quotes are escaped by doubling, and backslashes are literal. Empty
and missing fields become null, and extra fields are ignored. A field that cannot be cast to its
column's type becomes null without affecting the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_csv,
    inline,
    lit,
    nullif,
    replace,
    struct,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spokewise.functions.payloads import FRACTION_MARKER
from spokewise.functions.scalars import cast_int, parse_timestamp
from spokewise.operators.records import evaluate_once
from spokewise.sources.files import watch_files
from spokewise.sources.tables import as_struct

EXPORT_ORDER = ("file_name", "record_no")

_RECORD_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_FILE_DIALECT = {
    **_RECORD_DIALECT,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
}


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, **options: str
) -> DataFrame:
    """Read all CSV files under ``path``. ``options`` override the default dialect.

    Multi-line CSV files are not splittable, so large exports should be spread across many files.
    """
    target_schema = as_struct(schema)
    reader = spark.read.schema(_to_string_schema(target_schema)).option(
        "recursiveFileLookup", "true"
    )
    raw_df = reader.options(**_FILE_DIALECT).options(**options).csv(path)
    return raw_df.select(
        *[_cast_field(col(field.name), field) for field in target_schema]
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the CSV files under ``path``, processing each file once as it arrives."""
    target_schema = as_struct(schema)
    reader = (
        watch_files(spark, max_files)
        .schema(_to_string_schema(target_schema))
        .options(**_FILE_DIALECT)
    )
    return reader.csv(path).select(
        *[_cast_field(col(field.name), field) for field in target_schema]
    )


def parse_export(archive_df: DataFrame, schema: str | StructType) -> DataFrame:
    """Parse an export archived as one row per record (``file_name``, ``record_no``, ``csv_text``) into typed columns.

    Headers are dropped. Unlike a file scan, this preserves each record's position in the export.
    """
    target_schema = as_struct(schema)
    typed_cols = [
        _cast_field(col("fields")[field.name], field) for field in target_schema
    ]
    return _split_records(archive_df, target_schema).select(*EXPORT_ORDER, *typed_cols)


def audit_export(archive_df: DataFrame, schema: str | StructType) -> DataFrame:
    """Count empty values and cast failures per file and column of an archived export."""
    target_schema = as_struct(schema)
    metrics = []
    for field in target_schema:
        raw = nullif(col("fields")[field.name], lit(""))
        checks = {
            "empty_cnt": raw.isNull(),
            "unreadable_cnt": raw.isNotNull() & _cast_field(raw, field).isNull(),
        }
        counts = [count_if(condition).alias(name) for name, condition in checks.items()]
        metrics.append(
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("record_cnt"),
                *counts,
            )
        )
    metrics_df = (
        _split_records(archive_df, target_schema)
        .groupBy("file_name")
        .agg(array(*metrics).alias("findings"))
    )
    return metrics_df.select("file_name", inline("findings"))


def _split_records(archive_df: DataFrame, schema: StructType) -> DataFrame:
    # from_csv treats the noncharacter U+FFFF as a record terminator, which would leak the rest into the next record.
    escaped_text = replace("csv_text", lit("\uffff"), lit(FRACTION_MARKER))
    fields = from_csv(escaped_text, _to_string_schema(schema).toDDL(), _RECORD_DIALECT)
    restored = [
        replace(col("fields")[name], lit(FRACTION_MARKER), lit("\uffff")).alias(name)
        for name in schema.names
    ]
    parsed_df = evaluate_once(
        archive_df.filter(col("record_no") > 0), {"fields": fields}
    )
    return parsed_df.withColumn("fields", struct(*restored))


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(field.name, StringType()) for field in schema])


def _cast_field(raw: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        value = cast_int(raw, field.dataType.simpleString(), padded=False)
    elif isinstance(field.dataType, TimestampType):
        value = parse_timestamp(raw)
    else:
        value = when(raw != "", raw.try_cast(field.dataType))
    return value.alias(field.name)
