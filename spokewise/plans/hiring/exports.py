"""Load, count and merge the CSV exports of companies and postings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.scalars import latest_non_null
from spokewise.operators.layout import cut_lineage, spread_by, ensure_parallelism
from spokewise.operators.merge import upsert_non_null
from spokewise.operators.relational import drilldown_counts, equals_all, first_per_key
from spokewise.plans.hiring.datasets import (
    COMPANIES,
    COMPANY_EXPORT,
    COMPANY_SCHEMA,
    POSTINGS,
    POSTING_EXPORT,
    POSTING_SCHEMA,
)
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import CatalogTable, ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.csv import (
    EXPORT_ORDER,
    audit_export,
    parse_export,
    read_csv,
    stream_csv,
)
from spokewise.sources.tables import read_dataset
from spokewise.streaming.runner import append_to, for_each_batch

US_NEW_YORK_FILTERS = {"us_cnt": {"country": "US"}, "ny_cnt": {"state": "NY"}}
COMPARED_COMPANY_COLUMNS = ("name", "state", "country", "city")

logger = logging.getLogger(__name__)


def convert_companies(
    spark: SparkSession, export_path: str, location: str
) -> DataFrame:
    """Overwrite a Parquet dataset with the typed records from the company CSV files, and read it back."""
    dataset = ParquetTable(spark, location, COMPANY_SCHEMA)
    dataset.replace(read_csv(spark, export_path, COMPANY_SCHEMA))
    return dataset.read()


def count_companies(
    spark: SparkSession,
    export_path: str,
    filters: Mapping[str, Mapping[str, object]] = US_NEW_YORK_FILTERS,
) -> DataFrame:
    """Count all company CSV records, then those remaining as each named equality filter is applied cumulatively."""
    conditions = {name: equals_all(**values) for name, values in filters.items()}
    return drilldown_counts(
        read_csv(spark, export_path, COMPANY_SCHEMA), "company_cnt", conditions
    )


def log_partitions(before: int, after: int) -> None:
    logger.info("partitions: %d as read, %d after spreading", before, after)


def count_full_time(
    spark: SparkSession,
    export_path: str,
    partitions: int = 6,
    report: Callable[[int, int], None] = log_partitions,
) -> DataFrame:
    """Count total and full-time posting CSV records after repartitioning by job id.

    Only the id and one flag are shuffled. ``report`` is called with the partition counts before and after.
    """
    is_full_time = equals_all(formatted_work_type="Full-time").alias("full_time")
    postings = read_csv(spark, export_path, POSTING_SCHEMA).select(
        "job_id", is_full_time
    )
    with spread_by(postings, partitions, ["job_id"], report) as repartitioned:
        return cut_lineage(
            drilldown_counts(
                repartitioned, "posting_cnt", {"full_time_cnt": col("full_time")}
            )
        )


def start_postings_load(
    spark: SparkSession,
    input_dir: str,
    table: str,
    location: str,
    checkpoint_dir: str,
    *,
    max_files: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each postings CSV file arriving in ``input_dir`` to a catalog table exactly once."""
    sink = append_to(
        CatalogTable(spark, table, location, POSTING_SCHEMA), checkpoint_dir
    )
    return for_each_batch(
        stream_csv(spark, input_dir, POSTING_SCHEMA, max_files),
        sink,
        checkpoint_dir,
        every=trigger_interval,
    )


def merge_postings(existing: DataFrame, export: DataFrame) -> DataFrame:
    """Return one row per job, taking each column's last non-null exported value, or else the latest existing row's.

    Existing rows with the same listing time are resolved by taking the greatest row, so the result is deterministic.
    """
    non_key_cols = [name for name in existing.columns if name != "job_id"]
    latest_first = [desc(name) for name in ("listed_time", *non_key_cols)]
    current = first_per_key(
        existing.dropna(subset=["job_id"]), ["job_id"], latest_first
    )
    export_by_job = export.dropna(subset=["job_id"]).groupBy("job_id")
    updates = export_by_job.agg(
        *[
            latest_non_null(name, struct(*EXPORT_ORDER)).alias(name)
            for name in non_key_cols
        ]
    )
    return upsert_non_null(current, updates, ["job_id"])


def upsert_postings(
    archive: DataFrame, location: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert an archived export into the postings table as a new version, and read it back.

    A table with no versions yet is seeded from the ``initial`` postings.
    """
    table = VersionedTable(archive.sparkSession, location, POSTING_SCHEMA)
    existing = table.read() if initial is None or table.versions() else initial
    table.write(merge_postings(existing, parse_export(archive, POSTING_SCHEMA)))
    return table.read()


def classify_company_changes(existing: DataFrame, export: DataFrame) -> DataFrame:
    """Classify each company's latest exported record as ``new``, ``changed`` or ``same`` relative to ``existing``."""
    details = struct(*COMPARED_COMPANY_COLUMNS).alias("details")
    latest_first = [desc(name) for name in EXPORT_ORDER]
    valid_records = export.dropna(subset=["company_id"])
    latest = first_per_key(valid_records, ["company_id"], latest_first).select(
        "company_id", details
    )
    existing_ids = existing.select("company_id", lit(True).alias("is_known")).distinct()
    existing_versions = existing.select(
        "company_id", details, lit(True).alias("is_same")
    ).distinct()
    status = (
        when(col("is_same"), "same").when(col("is_known"), "changed").otherwise("new")
    )
    compared = latest.join(existing_ids, "company_id", "left").join(
        existing_versions, ["company_id", "details"], "left"
    )
    return compared.select("company_id", status.alias("status"), "details.*")


def _read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_parallelism(read_dataset(spark, data_dir, name), EXPORT_ORDER)


def postings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings with the archived export upserted."""
    location = Workspace(spark, "postings_upsert").output
    archive = _read_archive(spark, data_dir, POSTING_EXPORT)
    return upsert_postings(
        archive, location, initial=read_dataset(spark, data_dir, POSTINGS)
    )


def company_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes the archived company export would make to the stored companies."""
    export = parse_export(
        _read_archive(spark, data_dir, COMPANY_EXPORT), COMPANY_SCHEMA
    )
    return classify_company_changes(read_dataset(spark, data_dir, COMPANIES), export)


def posting_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that loading the archived postings export would silently convert to null."""
    return audit_export(_read_archive(spark, data_dir, POSTING_EXPORT), POSTING_SCHEMA)
