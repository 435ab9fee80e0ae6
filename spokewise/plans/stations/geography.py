"""Geospatial station queries: nearest neighbours, service areas and rebalancing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, posexplode, shiftright

from spokewise.functions.geo import to_cartesian
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage
from spokewise.operators.matching import pair_nearest_first
from spokewise.operators.spatial import nearest, cluster_by_proximity
from spokewise.plans.stations.directory import get_latest_positions
from spokewise.plans.stations.snapshots import readings, read_snapshot_log

POSITION_FIELDS = ("stt_lttd", "stt_lgtd")


def _get_station_points(readings_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``id`` and ``point`` for each station with coordinates, materialized because searches scan it repeatedly."""
    point = to_cartesian(col("lat"), col("lon")).alias("point")
    return cut_lineage(
        get_latest_positions(readings_df).select(
            col("stt_id").alias("id"), point, *extra_cols
        )
    )


def nearest_stations(
    readings_df: DataFrame, count: int = 3, radius_m: float = 1_000
) -> DataFrame:
    """Return each station's ``count`` nearest neighbours within ``radius_m`` metres, excluding itself."""
    stations_df = _get_station_points(readings_df)
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != col("id")), 1, count
    )
    ranked_df = nearest(stations_df, stations_df, count + 1, radius_m).select(
        "id", posexplode(neighbours).alias("place", "near")
    )
    return ranked_df.select(
        col("id").alias("stt_id"),
        (col("place") + 1).alias("rank_no"),
        col("near.id").alias("near_stt_id"),
        col("near.metres").alias("distance_m"),
    )


def service_areas(readings_df: DataFrame, radius_m: float = 500) -> DataFrame:
    """Assign service areas: connected components of stations linked within ``radius_m``, labelled by smallest ID."""
    clustered_df = cluster_by_proximity(_get_station_points(readings_df), radius_m)
    areas_df = cut_lineage(
        clustered_df.groupBy("group").agg(
            F.min("id").alias("area_id"), F.count("*").alias("station_cnt")
        )
    )
    labelled_df = skew_safe_left_join(
        clustered_df, areas_df, ["group"], spread_by=["id"]
    )
    return labelled_df.select(col("id").alias("stt_id"), "area_id", "station_cnt")


def rebalancing_moves(
    readings_df: DataFrame, min_bikes: int = 3, radius_m: float = 1_000
) -> DataFrame:
    """Match stations at least ``min_bikes`` above half capacity to those at least that far below, nearest pairs first."""
    bike_count = col("tot_prk_cnt")
    rack_count = col("tot_rack_cnt")
    valid_df = readings_df.filter((rack_count > 0) & (bike_count >= 0)).withColumn(
        "surplus", bike_count - shiftright(rack_count, 1)
    )
    imbalanced_df = _get_station_points(valid_df, "surplus").filter(
        F.abs("surplus") >= min_bikes
    )
    pairs_df = pair_nearest_first(
        imbalanced_df.withColumn("gives", col("surplus") > 0), radius_m
    )
    abs_surplus_df = imbalanced_df.select("id", F.abs("surplus"))
    return (
        pairs_df.join(abs_surplus_df.toDF("giver", "spare"), "giver")
        .join(abs_surplus_df.toDF("taker", "lacking"), "taker")
        .select(
            col("giver").alias("from_stt_id"),
            col("taker").alias("to_stt_id"),
            least("spare", "lacking").alias("bike_cnt"),
            col("metres").alias("distance_m"),
        )
    )


def station_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours within 1 km, as alternatives for riders when it is empty."""
    return nearest_stations(
        readings(read_snapshot_log(spark, data_dir), POSITION_FIELDS)
    )


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into service areas by walking distance."""
    return service_areas(readings(read_snapshot_log(spark, data_dir), POSITION_FIELDS))


def station_rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overstocked and understocked stations with the number of bikes to move."""
    return rebalancing_moves(
        readings(
            read_snapshot_log(spark, data_dir),
            ["tot_rack_cnt", "tot_prk_cnt", *POSITION_FIELDS],
        )
    )
