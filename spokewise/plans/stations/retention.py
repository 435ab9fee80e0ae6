"""Retention for the flow table: keep the most recent days and archive older ones as daily totals."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spokewise.plans.stations.flow import flow_table
from spokewise.sinks.parquet import CatalogTable

ARCHIVE_SCHEMA = (
    "stt_id string, ymd string, reading_cnt bigint, rent_cnt bigint, return_cnt bigint"
)

logger = logging.getLogger(__name__)


def daily_totals(flow: DataFrame) -> DataFrame:
    """Aggregate reading, rental and return counts per station and day."""
    sums = [F.sum(name).alias(name) for name in ("rent_cnt", "return_cnt")]
    return flow.groupBy("stt_id", "ymd").agg(count("*").alias("reading_cnt"), *sums)


def retain_flow_days(
    spark: SparkSession,
    table: str,
    location: str,
    archive_table: str,
    archive_location: str,
    days: int = 2,
    hive_format: bool = False,
) -> DataFrame:
    """Keep the last ``days`` calendar days in the flow table, archive the rest, and return daily totals for both tiers.

    Partitions written directly by path are registered first. An expired day is aggregated into the archive before
    its partitions are dropped, so an interrupted run is safe to retry. Archived days are never updated.

    A dropped partition's directory is logged but not deleted, because this job did not write it. Leave
    cleanup to a storage lifecycle rule or an operator; later runs do not read it.
    """
    if days < 1:
        raise ValueError("keep at least one day")
    flow = flow_table(spark, table, location, hive_format).create()
    archive = CatalogTable(
        spark, archive_table, archive_location, ARCHIVE_SCHEMA, ["ymd"]
    ).create()
    archived_days = set(archive.partition_values())
    day_dirs = [
        name
        for name in flow.folder.children()
        if name.removeprefix("ymd=") not in archived_days
    ]
    flow.register(
        f"{day}/{hour}" for day in day_dirs for hour in flow.folder.children(day)
    )

    partition_dates = {day: date.fromisoformat(day) for day in flow.partition_values()}
    latest = max(partition_dates.values(), default=None)
    expired_days = {
        day
        for day, dt in partition_dates.items()
        if day in archived_days or (latest - dt).days >= days
    }
    archive.replace_partitions(
        daily_totals(flow.read().filter(col("ymd").isin(expired_days - archived_days)))
    )
    for day in sorted(expired_days):
        flow.unregister(day)
        logger.info(
            "%s is archived and no longer part of %s",
            flow.folder.path(f"ymd={day}"),
            table,
        )

    live = daily_totals(flow.read()).withColumn("tier", lit("live"))
    combined = live.unionByName(archive.read().withColumn("tier", lit("archive")))
    return combined.select(
        "stt_id", "ymd", "tier", "reading_cnt", "rent_cnt", "return_cnt"
    )
