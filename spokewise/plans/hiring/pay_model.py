"""Annual salary estimates for every job, from a model trained on jobs with an advertised salary.

The model is a ridge regression of log salary on title words, experience level, work type and
region. Salary columns are never used as features.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exp,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    substring_index,
    trim,
    upper,
    when,
)

from spokewise.functions.text import distinct_words
from spokewise.operators.layout import cut_lineage
from spokewise.plans.hiring.datasets import POSTINGS, is_held_out
from spokewise.plans.hiring.salaries import with_annual_salary
from spokewise.sources.tables import read_dataset

_NUM_HASH_FEATURES = 1 << 16

# A wrong pay period puts a salary off by orders of magnitude, so clip labels this many IQRs beyond the quartiles.
_IQR_MULTIPLIER = 1.5

# The ridge penalty, as a number of zero-effect pseudo-observations. Its influence shrinks as the training set grows.
_PRIOR_JOBS = 10.0


def build_job_features(postings: DataFrame, currency: str) -> DataFrame:
    """Return one row per job with its maximum ``annual_salary`` in ``currency``, if any, and its hashed ``features``."""
    categorical_features = {
        "level": F.min("formatted_experience_level"),
        "work": F.min(upper("work_type")),
        "region": F.min(trim(substring_index("location", ",", -1))),
    }
    categorical_terms = [
        concat_ws("=", lit(name), value) for name, value in categorical_features.items()
    ]
    jobs = (
        with_annual_salary(postings.dropna(subset=["job_id"]))
        .withColumn("word", explode_outer(distinct_words("title")))
        .groupBy("job_id")
        .agg(
            F.max(when(col("currency") == currency, col("annual_salary"))).alias(
                "annual_salary"
            ),
            concat(collect_set("word"), array(*categorical_terms)).alias("terms"),
        )
    )
    return (
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        )
        .transform(jobs)
        .drop("terms")
    )


def estimate_pay(
    postings: DataFrame, currency: str = "USD", default: float = 50_000.0
) -> DataFrame:
    """Return each job's advertised and estimated salary. The estimate is ``default`` if there is no training data."""
    jobs = cut_lineage(build_job_features(postings, currency)).withColumn(
        "held_out", is_held_out()
    )
    train_df = (
        jobs.filter(~col("held_out"))
        .select("features", log("annual_salary").alias("label"))
        .dropna()
    )
    train_count, quartiles = train_df.agg(
        count("*"), percentile_approx("label", [0.25, 0.75])
    ).first()
    estimate = lit(default)
    if train_count:
        clip_margin = _IQR_MULTIPLIER * (quartiles[1] - quartiles[0])
        clipped_label = least(
            greatest("label", lit(quartiles[0] - clip_margin)),
            lit(quartiles[1] + clip_margin),
        )
        ridge = LinearRegression(
            solver="l-bfgs", regParam=_PRIOR_JOBS / train_count, maxIter=40, tol=1e-4
        )
        jobs = ridge.fit(train_df.withColumn("label", clipped_label)).transform(jobs)
        estimate = exp("prediction")
    return jobs.select(
        "job_id", "held_out", "annual_salary", estimate.alias("estimated_salary")
    )


def salary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual salary of every stored job in US dollars."""
    return estimate_pay(read_dataset(spark, data_dir, POSTINGS))
