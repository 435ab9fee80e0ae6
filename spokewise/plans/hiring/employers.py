"""Top employers by job count, and key integrity checks across postings, skills and companies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from spokewise.functions.scalars import sum_or_zero
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.layout import cut_lineage
from spokewise.operators.relational import top_rows, union_all
from spokewise.plans.hiring.datasets import (
    COMPANIES,
    JOB_SKILLS,
    POSTINGS,
    company_key,
    is_full_time,
)
from spokewise.sources.tables import read_dataset, read_datasets

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_top_employers(
    postings: DataFrame, companies: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the ``limit`` companies with the most distinct jobs, looking up names only for those companies."""
    valid_postings = postings.dropna(subset=["company_id", "job_id"])
    jobs = valid_postings.groupBy("company_id", "job_id").agg(
        bool_or(is_full_time()).alias("full_time")
    )
    job_counts = jobs.groupBy("company_id").agg(
        count("*").alias("job_cnt"), count_if("full_time").alias("full_time_cnt")
    )
    top_employers = cut_lineage(
        top_rows(job_counts, [desc("job_cnt"), "company_id"], limit).select(
            "*", company_key()
        )
    )
    top_keys = broadcast_if_small(top_employers.select("company_key"))
    names = companies.select(company_key(), "name").join(top_keys, "company_key")
    deduplicated_names = names.groupBy("company_key").agg(F.min("name").alias("name"))
    with_names = top_employers.join(deduplicated_names, "company_key", "left")
    return with_names.select(
        "rank_no", "company_id", "name", "job_cnt", "full_time_cnt"
    )


def audit_table(
    table_name: str, df: DataFrame, key_cols: Sequence[str], dangling_count: Column
) -> DataFrame:
    """Return one row counting a table's rows, null keys, duplicate keys and duplicate rows, plus ``dangling_count``.

    Non-key columns are compared by their SHA-256 digest to avoid shuffling long strings.
    """
    non_key_cols = [column for column in df.columns if column not in key_cols]
    digest = (
        [unhex(sha2(to_json(struct(*non_key_cols), _LOSSLESS_JSON_OPTIONS), 256))]
        if non_key_cols
        else []
    )
    row_counts = df.groupBy(*key_cols, *digest).agg(count("*").alias("copies"))
    key_counts = row_counts.groupBy(*key_cols).agg(
        F.sum("copies").alias("copies"), count("*").alias("variants")
    )
    is_null_key = array_contains(array(*[isnull(column) for column in key_cols]), True)
    metrics = key_counts.agg(
        sum_or_zero("copies").alias("row_cnt"),
        sum_or_zero(when(is_null_key, col("copies"))).alias("null_key_cnt"),
        sum_or_zero(when(~is_null_key, col("copies") - 1)).alias("repeated_key_cnt"),
        sum_or_zero(col("copies") - col("variants")).alias("repeated_row_cnt"),
    )
    return metrics.select(
        lit(table_name).alias("table_name"), "*", dangling_count.alias("dangling_cnt")
    )


def count_dangling_references(
    foreign_keys: DataFrame, parent_keys: DataFrame
) -> Column:
    """Count the non-null ``foreign_keys`` rows with no match in ``parent_keys``. Both must have the same single column."""
    key_counts = foreign_keys.dropna().groupBy(*foreign_keys.columns).count()
    return (
        key_counts.join(parent_keys.distinct(), foreign_keys.columns, "anti")
        .agg(sum_or_zero("count"))
        .scalar()
    )


def audit_ids(
    postings: DataFrame, job_skills: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count null, duplicate and dangling ids, returning one row per dataset."""
    unknown_company_count = count_dangling_references(
        postings.select(company_key()), companies.select(company_key())
    )
    unknown_job_count = count_dangling_references(
        job_skills.select("job_id"), postings.select("job_id")
    )
    return union_all(
        [
            audit_table("postings", postings, ["job_id"], unknown_company_count),
            audit_table(
                "job_skills", job_skills, ["job_id", "skill_abr"], unknown_job_count
            ),
            audit_table("companies", companies, ["company_id"], lit(0)),
        ]
    )


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 companies with the most advertised jobs."""
    return get_top_employers(
        read_dataset(spark, data_dir, POSTINGS),
        read_dataset(spark, data_dir, COMPANIES),
    )


def job_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key integrity issues that would distort joins between postings, skills and companies."""
    return audit_ids(*read_datasets(spark, data_dir, POSTINGS, JOB_SKILLS, COMPANIES))
