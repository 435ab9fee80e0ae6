"""Read-optimised hiring tables: a denormalised job directory and bucketed tables that join without a shuffle."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
)

from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage, count_input_splits
from spokewise.operators.relational import first_per_key, union_all
from spokewise.plans.hiring.datasets import COMPANIES, JOB_SKILLS, POSTINGS, company_key
from spokewise.plans.hiring.skills import skill_sets
from spokewise.plans.workspace import Workspace
from spokewise.session import settings
from spokewise.sinks.parquet import BucketedTable, ParquetTable
from spokewise.sources.tables import read_datasets

# Force bucketed scans. Spark otherwise reads by file splits whenever a query does not need the buckets.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}

logger = logging.getLogger(__name__)


def build_current_jobs(
    postings: DataFrame, companies: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Return the latest posting per job, with its employer (if known) and sorted ``skills`` (possibly empty).

    Ties on listing time and duplicate company rows are resolved by taking the greatest row, compared column by column.
    """
    latest_first = [desc(name) for name in ("listed_time", *postings.columns)]
    latest_postings = first_per_key(
        postings.dropna(subset=["job_id"]), ["job_id"], latest_first
    )
    latest_postings = latest_postings.select(
        "job_id",
        "title",
        "location",
        "work_type",
        "listed_time",
        "company_id",
        company_key(),
    )
    employers = first_per_key(
        companies, ["company_id"], [desc(name) for name in companies.columns]
    )
    employer_cols = (
        col("name").alias("employer_name"),
        "company_size",
        "country",
        "state",
    )
    with_employer = skew_safe_left_join(
        latest_postings,
        cut_lineage(employers.select(company_key(), *employer_cols)),
        ["company_key"],
        ["job_id"],
    )
    with_skills = with_employer.drop("company_key").join(
        skill_sets(job_skills), "job_id", "left"
    )
    return with_skills.withColumn("skills", coalesce("skills", array()))


def rebuild_job_directory(
    postings: DataFrame, companies: DataFrame, job_skills: DataFrame, location: str
) -> DataFrame:
    """Overwrite the job directory table with one current row per job, and read it back."""
    jobs = build_current_jobs(postings, companies, job_skills)
    table = ParquetTable(postings.sparkSession, location, jobs.schema)
    table.replace(jobs)
    return table.read()


def log_spread(table: str, before: int, after: int) -> None:
    logger.info("partitions of %s: %d as read, %d as stored", table, before, after)


def colocate_job_tables(
    postings: DataFrame,
    job_skills: DataFrame,
    database: str,
    location: str,
    num_buckets: int = 6,
    report: Callable[[str, int, int], None] = log_spread,
) -> DataFrame:
    """Write both tables bucketed by ``job_id``, and return row counts per table, job and bucket.

    When read by name from ``database``, the tables join on ``job_id`` without a shuffle. ``report`` is called with
    each table's name and its partition counts before and after bucketing.
    """
    spark, bucket_counts = postings.sparkSession, []
    with settings(spark, _BUCKETED_SCAN_CONF):
        for name, df in (POSTINGS, postings), (JOB_SKILLS, job_skills):
            table = BucketedTable(
                spark,
                f"{database}.{name}",
                f"{location}/{name}",
                df.schema,
                "job_id",
                num_buckets,
            )
            table.create().replace(df)
            report(name, count_input_splits(df), count_input_splits(table.read()))
            group_cols = (
                lit(name).alias("table_name"),
                "job_id",
                spark_partition_id().alias("part_no"),
            )
            assignments = table.read().select(*group_cols)
            bucket_counts.append(
                assignments.groupBy(*assignments.columns).agg(
                    count("*").alias("row_cnt")
                )
            )
        return cut_lineage(union_all(bucket_counts))


def job_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per stored job, with its employer and skills."""
    tables = read_datasets(spark, data_dir, POSTINGS, COMPANIES, JOB_SKILLS)
    return rebuild_job_directory(*tables, Workspace(spark, "job_directory").output)


def job_tables_colocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-locate postings and skills in six buckets, and return each job's bucket and row count per table."""
    workspace = Workspace(spark, "colocated_jobs")
    tables = read_datasets(spark, data_dir, POSTINGS, JOB_SKILLS)
    return colocate_job_tables(*tables, workspace.own_database(), workspace.output)
