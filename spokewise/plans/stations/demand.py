"""Forecast hourly rental demand per station and cluster stations by daily usage profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from spokewise.functions.scalars import sum_or_zero
from spokewise.operators.layout import cut_lineage
from spokewise.plans.stations.flow import flow_rows
from spokewise.plans.stations.rollups import hourly_flow
from spokewise.plans.stations.snapshots import read_snapshot_log

HOURS = range(24)

# Smoothing pseudo-counts: the sample sizes at which station data and the network prior have equal weight.
_PRIOR_RENTS = 5.0
_PRIOR_DAYS = 1.5

_CLUSTERING_ATTEMPTS = 10


def forecast_rents(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted_cnt`` for each ``stt_id`` and ``hh`` in ``targets``, estimated from hourly ``history``.

    The prior is the network-wide hourly mean multiplied by a per-station scale factor. It is blended with
    the station's observed rentals for that hour, whose weight grows with the number of days observed.
    """
    observed = history.groupBy("stt_id", "hh").agg(
        F.sum("rent_cnt").alias("rents"), count("*").alias("days")
    )
    # Safe to broadcast: one row per hour of the day, so at most 24.
    baseline = broadcast(history.groupBy("hh").agg(avg("rent_cnt").alias("usual")))
    scale = (F.sum("rents") + _PRIOR_RENTS) / (
        F.sum(col("usual") * col("days")) + _PRIOR_RENTS
    )
    scales = observed.join(baseline, "hh").groupBy("stt_id").agg(scale.alias("scale"))

    joined = (
        targets.join(baseline, "hh", "left")
        .join(scales, "stt_id", "left")
        .join(observed, ["stt_id", "hh"], "left")
    )
    prediction = (col("rents") + _PRIOR_DAYS * col("usual") * col("scale")) / (
        col("days") + _PRIOR_DAYS
    )
    filled = joined.fillna({"usual": 0, "scale": 1, "rents": 0, "days": 0})
    return filled.select(*targets.columns, prediction.alias("predicted_cnt"))


def forecast_last_day(hourly: DataFrame) -> DataFrame:
    """Return the last day's actual hourly rentals with forecasts based on the preceding days."""
    rentals = cut_lineage(hourly.select("stt_id", "ymd", "hh", "rent_cnt"))
    is_last_day = col("ymd") == lit(rentals.agg(F.max("ymd")).first()[0])
    return forecast_rents(rentals.filter(~is_last_day), rentals.filter(is_last_day))


def usage_profiles(flow: DataFrame, min_rentals: int = 20) -> DataFrame:
    """Build a ``profile`` of rental shares by hour of day for each station with at least ``min_rentals``."""
    per_hour = flow.groupBy("stt_id", col("hh").cast("int").alias("hour")).agg(
        F.sum("rent_cnt").alias("rents")
    )
    hourly_rentals = [
        sum_or_zero(when(col("hour") == hour, col("rents"))) for hour in HOURS
    ]
    shares = [try_divide(rentals, F.sum("rents")) for rentals in hourly_rentals]
    profiles = per_hour.groupBy("stt_id").agg(
        F.sum("rents").alias("rent_cnt"), array(*shares).alias("profile")
    )
    return profiles.filter(col("rent_cnt") >= min_rentals)


def cluster_profiles(
    profiles: DataFrame, max_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each station to a k-means cluster and compute its distance from the cluster centroid."""
    stations = cut_lineage(profiles).withColumn("features", array_to_vector("profile"))
    k = stations.select("profile").distinct().limit(max_clusters).count()
    if k > 1:
        assigned = _fit_clusters(stations, k, seed).transform(stations)
    else:
        assigned = stations.withColumn("cluster_no", lit(0))
    mean_profile = array(*[avg(col("profile")[hour]) for hour in HOURS])
    centroids = assigned.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    # Safe to broadcast: one row per cluster.
    joined = assigned.join(broadcast(centroids), "cluster_no")
    return joined.select(
        "stt_id",
        "rent_cnt",
        "cluster_no",
        _euclidean_distance("profile", "centre").alias("centre_distance"),
    )


def _fit_clusters(stations: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=k,
            tol=1e-9,
            maxIter=300,
            predictionCol="cluster_no",
        )
        model = kmeans.fit(stations)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"found no {k} non-empty clusters in {_CLUSTERING_ATTEMPTS} attempts"
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly rentals per station for the last day of the stored log, using the preceding days."""
    return forecast_last_day(hourly_flow(flow_rows(read_snapshot_log(spark, data_dir))))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into up to four clusters by hourly rental profile."""
    return cluster_profiles(
        usage_profiles(flow_rows(read_snapshot_log(spark, data_dir)))
    )
