"""Kaplan-Meier estimates of how long jobs stay open, treating jobs that have not closed as right-censored."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    product,
    unix_micros,
    when,
)

from spokewise.functions.clock import DAY
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage
from spokewise.operators.ordered import cumulative_frame
from spokewise.plans.hiring.datasets import POSTINGS
from spokewise.sources.tables import read_dataset

OBSERVED_UNTIL = datetime(2025, 3, 8, tzinfo=UTC)


def compute_job_ages(postings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``level``, age in whole days and ``closed`` status as of ``cutoff`` for each job listed before it.

    A job starts at its earliest listing time and ends at the earliest closing time at or after that.
    """
    listed = postings.filter(col("job_id").isNotNull() & (col("listed_time") < cutoff))
    job_aggs = F.min("listed_time").alias("start"), F.min(
        "formatted_experience_level"
    ).alias("level")
    jobs = cut_lineage(listed.groupBy("job_id").agg(*job_aggs))
    close_times = skew_safe_left_join(
        listed.select("job_id", "closed_time").distinct(),
        jobs,
        ["job_id"],
        spread_by=["closed_time"],
    )
    is_valid_close = (col("closed_time") >= col("start")) & (
        col("closed_time") < cutoff
    )
    intervals = close_times.groupBy(*jobs.columns).agg(
        F.min(when(is_valid_close, col("closed_time"))).alias("end")
    )
    age_micros = unix_micros(coalesce("end", lit(cutoff))) - unix_micros("start")
    age_days = call_function("div", age_micros, lit(DAY * 1_000_000)).cast("int")
    return intervals.select(
        "level", age_days.alias("age_days"), col("end").isNotNull().alias("closed")
    )


def compute_survival_curve(ages: DataFrame) -> DataFrame:
    """Return the at-risk, closed and censored job counts and the survival probability per level and age."""
    is_closed = col("closed")
    event_counts = ages.groupBy("level", "age_days").agg(
        count_if(is_closed).alias("closed_cnt"),
        count_if(~is_closed).alias("unclosed_cnt"),
    )
    age_window = Window.partitionBy("level").orderBy("age_days")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = F.sum(col("closed_cnt") + col("unclosed_cnt")).over(at_risk_window)
    risk_table = event_counts.select(
        "level", "age_days", at_risk.alias("at_risk_cnt"), "closed_cnt", "unclosed_cnt"
    )
    conditional_survival = 1 - col("closed_cnt") / col("at_risk_cnt")
    return risk_table.withColumn(
        "open_share", product(conditional_survival).over(cumulative_frame(age_window))
    )


def posting_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of stored jobs still open by experience level and age in days."""
    return compute_survival_curve(
        compute_job_ages(read_dataset(spark, data_dir, POSTINGS), OBSERVED_UNTIL)
    )
