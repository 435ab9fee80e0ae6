"""Predict the probability that a station with bikes becomes empty within 30 minutes.

The model is a logistic regression on the current bike count, the station's activity in the past hour,
and its typical depletion at that time of day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    log,
    unix_seconds,
)

from spokewise.functions.clock import DAY, HOUR, hour_of_day, period_index, add_seconds
from spokewise.operators.layout import cut_lineage
from spokewise.plans.stations.snapshots import READING_KEY, readings, read_snapshot_log

HORIZON_SECONDS = 1_800

# Clipping limits: larger drops are mostly van pickups or glitches, and larger stocks have similarly low risk.
_SIGNIFICANT_STOCK_DROP = 3
_AMPLE_STOCK = 11

# Smoothing pseudo-count: the sample size at which a station's depletion and the network prior have equal weight.
_PRIOR_EXAMPLES = 10.0


def risk_examples(counts: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Build labels and past-hour features for readings that have bikes and a later count within ``horizon``."""
    stock = col("tot_prk_cnt").cast("bigint")
    station_window = Window.partitionBy("stt_id").orderBy("second")
    min_future_stock = F.min(stock).over(station_window.rangeBetween(1, horizon))
    valid_counts = counts.dropna(subset=["tot_prk_cnt"]).withColumn(
        "second", unix_seconds("crt_dttm")
    )
    with_deltas = valid_counts.withColumn(
        "step", stock - lag(stock).over(station_window)
    )

    flags = {
        "moving": col("step") != 0,
        "falling": col("step") < 0,
        "was_empty": stock <= 0,
    }
    past_hour = station_window.rangeBetween(-HOUR, 0)
    examples = with_deltas.select(
        *READING_KEY,
        "tot_prk_cnt",
        "second",
        period_index("crt_dttm", DAY).alias("day"),
        hour_of_day(add_seconds("crt_dttm", horizon // 2)).alias("hour"),
        (min_future_stock <= 0).alias("went_empty"),
        greatest(
            lit(0), least(stock - min_future_stock, lit(_SIGNIFICANT_STOCK_DROP))
        ).alias("fall"),
        *[
            coalesce(avg(flag.cast("int")).over(past_hour), lit(0.0)).alias(name)
            for name, flag in flags.items()
        ],
    )
    return examples.filter((stock > 0) & col("went_empty").isNotNull())


def _with_drain(examples: DataFrame) -> DataFrame:
    """Add ``drain``, the smoothed mean stock drop, using other days' training examples to avoid target leakage."""
    is_train = col("trains").cast("int")
    keys = ["stt_id", "hour"]
    per_day = examples.groupBy(*keys, "day")
    daily = cut_lineage(
        per_day.agg(
            F.sum(is_train * col("fall")).alias("falls"), F.sum(is_train).alias("seen")
        )
    )
    network_prior = daily.groupBy("hour").agg(
        (F.sum("falls") / (F.sum("seen") + 1)).alias("usual")
    )
    total_drop, sample_size = (
        F.sum(name).over(Window.partitionBy(*keys)) - col(name)
        for name in ("falls", "seen")
    )
    mean_drop = (total_drop + _PRIOR_EXAMPLES * col("usual")) / (
        sample_size + _PRIOR_EXAMPLES
    )
    # Safe to broadcast: the network prior has one row per hour of the day, so at most 24.
    mean_drops = daily.join(broadcast(network_prior), "hour").select(
        *keys, "day", mean_drop.alias("drain")
    )
    return examples.join(mean_drops, [*keys, "day"]).drop("second", "hour", "fall")


def _build_features() -> Column:
    """Build the feature vector. It is computed on read because vectors are slow to store and load."""
    stock = least("tot_prk_cnt", lit(_AMPLE_STOCK))
    low_stock_flags = [(stock == bikes).cast("double") for bikes in (1, 2, 3)]
    features = array(
        *low_stock_flags,
        log(stock),
        log(col("drain") + 0.01),
        "moving",
        "falling",
        "was_empty",
    )
    return array_to_vector(features)


def score_last_day(counts: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Predict ``risk`` for the last day's examples, training on those whose labels were known before that day."""
    examples = cut_lineage(risk_examples(counts, horizon))
    last_day = lit(examples.agg(F.max("day")).first()[0]).cast("bigint")
    dataset = cut_lineage(
        _with_drain(
            examples.withColumn("trains", col("second") < last_day * DAY - horizon)
        )
    )
    dataset = dataset.withColumn("features", _build_features())
    training = dataset.filter("trains").select(
        "features", col("went_empty").cast("double").alias("label")
    )
    scored = dataset.filter(col("day") == last_day)

    positive_rate = training.agg(avg("label")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        model = LogisticRegression(regParam=1e-4, maxIter=40, tol=1e-4).fit(training)
        scored = model.transform(scored)
        risk = vector_to_array("probability")[1]
    else:
        risk = lit(positive_rate)
    return scored.select(*READING_KEY, "tot_prk_cnt", "went_empty", risk.alias("risk"))


def station_empty_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a station becoming empty for readings on the last day of the stored log."""
    return score_last_day(readings(read_snapshot_log(spark, data_dir), ["tot_prk_cnt"]))
