"""Greedy nearest-neighbour matching within map tiles, limited to results that points outside the tile cannot change."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from spokewise.functions.geo import AXES, EARTH_RADIUS_M, to_grid_cell, shift_point
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage
from spokewise.operators.spatial import TIE_MARGIN_M, explode_grid_cells

# How far a tile extends beyond its grid cell, as a fraction of the cell size.
_HALO = 0.375


def match_within_tiles(
    unmatched: DataFrame, max_distance_m: float, tile_size: float, max_points: int
) -> DataFrame:
    """Return the ``(giver, taker, metres)`` matches resolvable within a tile, skipping tiles over ``max_points``.

    A row with a null giver or taker marks a point that can never be matched. A point's *clearance* is its
    distance to the tile boundary: its nearest candidate in the tile is also the global nearest if it is closer
    than that. Points whose match depends on an unconfirmed candidate are deferred and not returned.
    """
    point = col("point")
    tile = col("tile")
    halo = _HALO * tile_size
    tiled_points = explode_grid_cells(
        unmatched,
        to_grid_cell(shift_point(point, -halo), tile_size),
        to_grid_cell(shift_point(point, halo), tile_size),
        "tile",
    )
    oversized_tiles = cut_lineage(
        tiled_points.groupBy("tile").count().filter(col("count") > max_points)
    )
    centre_offset = greatest(
        *[F.abs(point[axis] - (tile[axis] + 0.5) * tile_size) for axis in AXES]
    )
    clearance = (tile_size / 2 + halo - TIE_MARGIN_M - centre_offset).alias("clearance")
    eligible_points = skew_safe_left_join(
        tiled_points, oversized_tiles, ["tile"], spread_by=["id"]
    ).filter(col("count").isNull())

    def match_tile(points: pd.DataFrame) -> pd.DataFrame:
        """Match by nearest-neighbour chain. Distances decrease along a chain, so it ends in a mutually nearest pair."""
        points = points.sort_values("id")
        ids, is_giver, clearances = (
            points[name].to_numpy() for name in ("id", "gives", "clearance")
        )
        coords = points[list(AXES)].to_numpy()
        resolved = np.zeros(len(ids), bool)
        deferred = np.zeros(len(ids), bool)
        rows = []

        def find_nearest(current: int) -> tuple[int | None, float]:
            candidates = np.flatnonzero(~resolved & (is_giver != is_giver[current]))
            chords = np.sqrt(((coords[candidates] - coords[current]) ** 2).sum(axis=1))
            distances = (
                2
                * EARTH_RADIUS_M
                * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_M), 1))
            )
            candidates = candidates[distances <= max_distance_m]
            distances = distances[distances <= max_distance_m]
            if not len(candidates):
                return None, max_distance_m
            best = np.floor(distances * 1000 + 0.5).argmin()
            return candidates[best], distances[best]

        for start in range(len(ids)):
            chain = [] if resolved[start] or deferred[start] else [start]
            while chain:
                current = chain[-1]
                neighbour, distance = find_nearest(current)
                if (
                    distance >= clearances[current]
                    or neighbour is not None
                    and deferred[neighbour]
                ):
                    deferred[chain], chain = True, []
                elif neighbour is None:
                    resolved[chain.pop()] = True
                    rows.append(
                        (ids[current], None, None)
                        if is_giver[current]
                        else (None, ids[current], None)
                    )
                elif chain[-2:-1] == [neighbour]:
                    resolved[[chain.pop(), chain.pop()]] = True
                    rows.append(
                        (
                            *ids[
                                (
                                    [current, neighbour]
                                    if is_giver[current]
                                    else [neighbour, current]
                                )
                            ],
                            distance,
                        )
                    )
                else:
                    chain.append(neighbour)
        return pd.DataFrame(rows, columns=["giver", "taker", "metres"], dtype=object)

    id_type = unmatched.schema["id"].dataType.simpleString()
    tiles = eligible_points.select("tile", "id", "gives", "point.*", clearance).groupBy(
        "tile"
    )
    return tiles.applyInPandas(
        match_tile, f"giver {id_type}, taker {id_type}, metres double"
    ).distinct()
