"""Annualised salaries from job postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    percentile_approx,
    upper,
    when,
)

from spokewise.plans.hiring.datasets import JOB_SKILLS, POSTINGS, distinct_skills
from spokewise.sources.tables import literal_table, read_dataset, read_datasets

# Pay periods in a working year of 52 weeks of 40 hours.
PERIODS_PER_YEAR = (("HOURLY", 2080), ("WEEKLY", 52), ("MONTHLY", 12), ("YEARLY", 1))
PERIOD_SCHEMA = "period string, per_year int"

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def with_annual_salary(
    postings: DataFrame, periods: Sequence[tuple[str, int]] = PERIODS_PER_YEAR
) -> DataFrame:
    """Add ``annual_salary``: the median salary (or the range midpoint if null) times the pay periods per year.

    The result is null unless the amount is positive and the pay period is in ``periods``. Currencies are not converted.
    """
    period_lookup = broadcast(
        literal_table(postings.sparkSession, periods, PERIOD_SCHEMA)
    )
    midpoint = (col("min_salary").cast("double") + col("max_salary")) / 2
    amount = coalesce(col("med_salary").cast("double"), midpoint)
    joined = postings.join(period_lookup, upper("pay_period") == col("period"), "left")
    return joined.select(
        *postings.columns,
        when(amount > 0, amount * col("per_year")).alias("annual_salary"),
    )


def salary_quartiles(
    postings: DataFrame, job_skills: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute annual salary quartiles per skill and currency, with a relative rank error of at most ``1 / accuracy``."""
    valid_postings = with_annual_salary(postings).dropna(
        subset=["job_id", "currency", "annual_salary"]
    )
    job_salaries = valid_postings.groupBy("job_id", "currency").agg(
        F.max("annual_salary").alias("salary")
    )
    quartiles = percentile_approx("salary", list(_QUARTILES.values()), accuracy)
    return (
        job_salaries.join(distinct_skills(job_skills), "job_id")
        .groupBy("skill_abr", "currency")
        .agg(
            count("*").alias("job_cnt"),
            *[quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)],
        )
    )


def posting_annual_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual salary of every stored posting."""
    annualised = with_annual_salary(read_dataset(spark, data_dir, POSTINGS))
    return annualised.select("job_id", "pay_period", "currency", "annual_salary")


def skill_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual salary quartiles for each skill and currency."""
    return salary_quartiles(*read_datasets(spark, data_dir, POSTINGS, JOB_SKILLS))
