"""Skill demand analytics: overall ranking, demand by location, weekly trends and co-occurrence."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    trunc,
    unix_date,
)

from spokewise.functions.clock import utc_date
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage
from spokewise.operators.relational import top_per_key
from spokewise.plans.hiring.datasets import (
    COMPANIES,
    FULL_TIME_CODES,
    JOB_SKILLS,
    POSTINGS,
    company_key,
    distinct_skills,
    is_full_time,
)
from spokewise.sources.tables import (
    dataset_path,
    read_dataset,
    read_datasets,
    sql_over_views,
)

SKILL_RANKING_SQL = f"""
WITH jobs AS (
    SELECT job_id, count(*) AS copies FROM postings WHERE upper(work_type) IN {FULL_TIME_CODES} GROUP BY job_id
), tags AS (
    SELECT job_id, skill_abr, count(*) AS copies FROM job_skills GROUP BY job_id, skill_abr
)
SELECT skill_abr, sum(jobs.copies * tags.copies) AS cnt_job_id
FROM jobs JOIN tags USING (job_id)
GROUP BY skill_abr
ORDER BY cnt_job_id DESC
"""


def skill_ranking(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Rank skills by their row count in the join of full-time postings and job skills, descending.

    Each side is pre-aggregated and the counts are multiplied, so duplicate jobs do not cause join fan-out.
    """
    posting_counts = (
        postings.filter(is_full_time())
        .groupBy("job_id")
        .agg(count("*").alias("postings"))
    )
    skill_counts = job_skills.groupBy("job_id", "skill_abr").agg(
        count("*").alias("tags")
    )
    match_count = F.sum(col("postings") * col("tags")).alias("cnt_job_id")
    demand = (
        posting_counts.join(skill_counts, "job_id")
        .groupBy("skill_abr")
        .agg(match_count)
    )
    return demand.orderBy(desc("cnt_job_id"))


def rank_skills(
    spark: SparkSession, postings_path: str, job_skills_path: str
) -> DataFrame:
    """Read postings and job skills from Parquet and rank the skills by full-time demand."""
    return skill_ranking(
        spark.read.parquet(postings_path), spark.read.parquet(job_skills_path)
    )


def query_datasets(
    spark: SparkSession, sql: str, view_paths: Mapping[str, str]
) -> DataFrame:
    """Run a SQL query over Parquet datasets, given a mapping of view names to paths."""
    return sql_over_views(
        sql, **{name: spark.read.parquet(path) for name, path in view_paths.items()}
    )


def skills_by_state(
    postings: DataFrame, job_skills: DataFrame, companies: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` skills by distinct job count for each employer country and state.

    All three inputs are deduplicated before joining, and a skew-safe join handles large employers.
    """
    jobs = postings.select("job_id", company_key()).dropna().distinct()
    locations = (
        companies.select(company_key(), "country", "state")
        .dropna(subset=["company_key", "country"])
        .distinct()
    )
    joined = skew_safe_left_join(
        jobs, cut_lineage(locations), ["company_key"], spread_by=["job_id"]
    )
    job_locations = (
        joined.dropna(subset=["country"])
        .select("job_id", "country", "state")
        .distinct()
    )
    jobs_with_skills = job_locations.join(distinct_skills(job_skills), "job_id")
    demand = jobs_with_skills.groupBy("country", "state", "skill_abr").agg(
        count("*").alias("job_cnt")
    )
    top_skills = top_per_key(
        demand, ["country", "state"], [desc("job_cnt"), "skill_abr"], limit
    )
    return top_skills.select("country", "state", "rank_no", "skill_abr", "job_cnt")


def weekly_trend(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return the job count, share of the week's jobs and previous week's count per skill and week of first listing."""
    week_start = trunc(utc_date(F.min("listed_time")), "week").alias("week_start")
    valid_postings = postings.filter(
        col("job_id").isNotNull() & col("listed_time").isNotNull()
    )
    jobs = valid_postings.groupBy("job_id").agg(week_start)
    weekly_totals = jobs.groupBy("week_start").agg(count("*").alias("week_jobs"))
    jobs_with_skills = jobs.join(distinct_skills(job_skills), "job_id")
    demand = jobs_with_skills.groupBy("week_start", "skill_abr").agg(
        count("*").alias("job_cnt")
    )
    prev_week_window = (
        Window.partitionBy("skill_abr")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return demand.join(weekly_totals, "week_start").select(
        "week_start",
        "skill_abr",
        "job_cnt",
        (col("job_cnt") / col("week_jobs")).alias("job_share"),
        coalesce(F.sum("job_cnt").over(prev_week_window), lit(0)).alias("prev_job_cnt"),
    )


def skill_sets(job_skills: DataFrame) -> DataFrame:
    """Collect each job's ``skills`` as a sorted set. Map-side deduplication bounds its size by the skill vocabulary."""
    valid_skills = job_skills.select("job_id", "skill_abr").dropna()
    return valid_skills.groupBy("job_id").agg(
        sort_array(collect_set("skill_abr")).alias("skills")
    )


def pair_affinity(job_skills: DataFrame) -> DataFrame:
    """Compute the job count, lift and Jaccard similarity for each pair of co-occurring skills.

    To avoid generating pairs per job, identical skill sets are aggregated into one weighted row.
    Identical suffixes are aggregated the same way, then exploded and paired with the preceding skill.
    """
    set_counts = cut_lineage(
        skill_sets(job_skills).groupBy("skills").agg(count("*").alias("jobs"))
    )
    suffix = F.slice("skills", col("place") + 2, size("skills")).alias("tail")
    exploded = set_counts.select("*", posexplode("skills").alias("place", "skill_a"))
    suffix_counts = exploded.groupBy("skill_a", suffix).agg(F.sum("jobs").alias("jobs"))
    pairs = suffix_counts.select("skill_a", explode("tail").alias("skill_b"), "jobs")
    pair_counts = pairs.groupBy("skill_a", "skill_b").agg(
        F.sum("jobs").alias("job_cnt")
    )

    skill_counts = exploded.groupBy("skill_a").agg(F.sum("jobs").cast("double"))
    joint_count = col("job_cnt").cast("double")
    total_jobs = set_counts.agg(F.sum("jobs")).scalar()
    return (
        pair_counts.join(skill_counts.toDF("skill_a", "a_jobs"), "skill_a")
        .join(skill_counts.toDF("skill_b", "b_jobs"), "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "job_cnt",
            (joint_count * total_jobs / (col("a_jobs") * col("b_jobs"))).alias("lift"),
            (joint_count / (col("a_jobs") + col("b_jobs") - joint_count)).alias(
                "jaccard"
            ),
        )
    )


def frequent_skill_itemsets(
    job_skills: DataFrame, min_jobs: int = 5, support_divisor: int = 200
) -> DataFrame:
    """Return the skill itemsets found in at least ``min_jobs`` jobs and ``1 / support_divisor`` of jobs with skills."""
    baskets = cut_lineage(skill_sets(job_skills).select("skills"))
    total = baskets.count()
    min_freq = max(min_jobs, math.ceil(total / support_divisor))
    # FP-growth rounds fractional support up to a count. Subtract 0.5 so floating-point error cannot raise it by one.
    itemsets = (
        FPGrowth(
            itemsCol="skills", minSupport=min(1.0, (min_freq - 0.5) / max(total, 1))
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(col("freq") >= min_freq).select(
        sort_array("items").alias("skills"),
        size("items").alias("skill_cnt"),
        col("freq").alias("job_cnt"),
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by the number of full-time postings that require them."""
    return rank_skills(
        spark, dataset_path(data_dir, POSTINGS), dataset_path(data_dir, JOB_SKILLS)
    )


def skill_demand_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skill ranking with Spark SQL over views of the postings and job skills datasets."""
    view_paths = {name: dataset_path(data_dir, name) for name in (POSTINGS, JOB_SKILLS)}
    return query_datasets(spark, SKILL_RANKING_SQL, view_paths)


def top_skills_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most in-demand skills for each employer country and state."""
    return skills_by_state(
        *read_datasets(spark, data_dir, POSTINGS, JOB_SKILLS, COMPANIES)
    )


def skill_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly demand for each skill."""
    return weekly_trend(*read_datasets(spark, data_dir, POSTINGS, JOB_SKILLS))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift and Jaccard similarity."""
    return pair_affinity(read_dataset(spark, data_dir, JOB_SKILLS))


def skill_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets, of any size, in the job skills dataset."""
    return frequent_skill_itemsets(read_dataset(spark, data_dir, JOB_SKILLS))
