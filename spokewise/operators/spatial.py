"""Exact neighbour searches on a density-adaptive grid.

A fixed grid compares every point in a cell with every point in adjacent cells, which is quadratic in dense
areas such as city centres. Here dense cells are searched at a finer resolution, and coincident points are deduplicated.
Inputs have an ``id`` column and a ``point`` column from :func:`spokewise.functions.geo.to_cartesian`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from spokewise.functions.geo import (
    AXES,
    chord_distance,
    arc_to_chord,
    to_grid_cell,
    great_circle_distance,
    to_millimetres,
    shift_point,
)
from spokewise.operators.graph import connected_components
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage
from spokewise.operators.relational import top_per_key, union_all

# Extra search distance beyond the k-th neighbour, so that all ties at millimetre precision are found.
TIE_MARGIN_M = 0.002

# Cells with more points than this are sampled for pairwise comparison.
_MAX_SAMPLES_PER_CELL = 16


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    max_distance_m: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Add a ``nearest`` array of each query's ``k`` nearest targets within ``max_distance_m``, or null if there are none.

    Elements are ``(mm, id, metres)`` structs, ordered by whole millimetres and then by id. Only targets
    that match the query on the ``on`` columns are considered. Both inputs are scanned several times.

    The search radius is halved for as long as the query's own cell still contains ``k`` targets,
    so the number of candidates per query does not depend on target density.
    """
    location_key = [*on, "point"]
    eligible_targets = top_per_key(
        targets.select(*location_key, "id"), location_key, ["id"], k
    ).drop("rank_no")
    max_radius = arc_to_chord(max_distance_m) + TIE_MARGIN_M
    query_points = cut_lineage(
        _with_search_radius(
            queries.select(*location_key).distinct(),
            eligible_targets,
            k,
            max_radius,
            on,
        )
    )

    distance = great_circle_distance(col("point"), col("target"))
    candidates = _join_within_radius(query_points, eligible_targets, on).filter(
        distance <= max_distance_m
    )
    with_distance = candidates.select(
        *location_key,
        to_millimetres(distance).alias("mm"),
        "id",
        distance.alias("metres"),
    )
    sorted_neighbours = sort_array(collect_list(struct("mm", "id", "metres")))
    neighbours = (
        top_per_key(with_distance, location_key, ["mm", "id"], k)
        .groupBy(*location_key)
        .agg(sorted_neighbours.alias("nearest"))
    )
    return skew_safe_left_join(
        queries, cut_lineage(neighbours), location_key, spread_by=["id"]
    )


def _join_within_radius(
    query_points: DataFrame, targets: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each query point to the ``id`` and ``target`` point of every target within its search radius.

    Targets are indexed once per distinct radius, in cells twice that wide, so each query point probes eight cells.
    """
    point, radius = col("point"), col("radius")
    cell_size = 2 * radius
    min_cell = to_grid_cell(shift_point(point, -radius), cell_size)
    max_cell = to_grid_cell(shift_point(point, radius), cell_size)
    probes = explode_grid_cells(query_points, min_cell, max_cell, into="cube")

    radii = lit(query_points.agg(collect_set("radius")).first()[0]).cast(
        "array<double>"
    )
    per_radius = targets.withColumn("radius", explode(radii))
    indexed_targets = per_radius.select(
        *on,
        "radius",
        to_grid_cell(point, cell_size).alias("cube"),
        "id",
        point.alias("target"),
    )
    return probes.join(indexed_targets, [*on, "radius", "cube"]).filter(
        chord_distance(point, col("target")) <= radius
    )


def _with_search_radius(
    query_points: DataFrame,
    targets: DataFrame,
    k: int,
    max_radius: float,
    on: Sequence[str],
) -> DataFrame:
    """Add the smallest search ``radius`` guaranteed to contain ``k`` targets, falling back to ``max_radius``."""
    num_levels = int(math.log2(max_radius / TIE_MARGIN_M))
    radii = lit([max_radius / 2**level for level in range(1, num_levels)]).cast(
        "array<double>"
    )
    inscribed_cell = to_grid_cell(
        col("point"), (col("radius") - TIE_MARGIN_M) / math.sqrt(3)
    )

    def explode_radii(points: DataFrame) -> DataFrame:
        return points.withColumn("radius", explode(radii)).withColumn(
            "cube", inscribed_cell
        )

    cell_key = [*on, "radius", "cube"]
    dense_cells = (
        explode_radii(targets).groupBy(*cell_key).count().filter(col("count") >= k)
    )
    sufficient_radii = (
        explode_radii(query_points)
        .join(dense_cells, cell_key, "semi")
        .select(*query_points.columns, "radius")
    )
    candidate_radii = sufficient_radii.unionByName(
        query_points.withColumn("radius", lit(max_radius))
    )
    return candidate_radii.groupBy(*query_points.columns).agg(
        F.min("radius").alias("radius")
    )


def explode_grid_cells(
    df: DataFrame, min_cell: Column, max_cell: Column, into: str
) -> DataFrame:
    """Explode each row into one row per grid cell in the bounding box from ``min_cell`` to ``max_cell``."""
    exploded = df
    for axis in AXES:
        exploded = exploded.withColumn(
            axis, explode(sequence(min_cell[axis], max_cell[axis]))
        )
    return exploded.select(*df.columns, struct(*AXES).alias(into))


def cluster_by_proximity(points: DataFrame, max_distance_m: float) -> DataFrame:
    """Add a ``group`` label shared by points transitively linked by distances of at most ``max_distance_m``.

    Cells are small enough that all points in one cell are within that distance of each other. The clusters
    are then the connected components of a graph of cells, with a bounded number of edges per cell.
    """
    cell_size = 0.999 * arc_to_chord(max_distance_m) / math.sqrt(3)
    components = connected_components(
        _find_cell_edges(
            points.select("point").distinct(), cell_size, arc_to_chord(max_distance_m)
        )
    )
    labelled = skew_safe_left_join(
        points.withColumn("node", to_grid_cell(col("point"), cell_size)),
        components,
        ["node"],
        spread_by=["id"],
    )
    return labelled.select(
        *points.columns, coalesce("component", "node").alias("group")
    )


def _find_cell_edges(
    points: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Return the cell pairs ``(a, b)`` linked by two points at most ``max_chord`` apart.

    A small sample from each cell resolves nearly every pair. Unresolved pairs involving a crowded cell
    are subdivided into the pairs of half-size cells that may still be in range, until none remain.
    """
    pairs = _find_nearby_cell_pairs(
        _sample_cells(points, cell_size), span=math.ceil(max_chord / cell_size)
    )
    edges = []
    while True:
        compared = cut_lineage(_compare_cells(pairs, cell_size, max_chord))
        edges.append(compared.filter("linked").select("a", "b"))
        unresolved = compared.join(edges[-1], ["a", "b"], "anti")
        if unresolved.isEmpty():
            return union_all(edges)
        cell_size /= 2
        pairs = _subdivide_cells(unresolved, _sample_cells(points, cell_size))


def _sample_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell (``cube``) with its ``points``, or a sample of them if it is ``crowded``."""
    indexed = points.withColumn("cube", to_grid_cell(col("point"), cell_size))
    sampled = top_per_key(
        indexed, ["cube"], [xxhash64("point"), "point"], _MAX_SAMPLES_PER_CELL + 1
    )
    is_crowded = count("*") > _MAX_SAMPLES_PER_CELL
    return sampled.groupBy("cube").agg(
        collect_list("point").alias("points"), is_crowded.alias("crowded")
    )


def _find_nearby_cell_pairs(cells: DataFrame, span: int) -> DataFrame:
    """Return the cell pairs ``(a, b)`` at most ``span`` cells apart, with their samples ``one`` and ``other``."""
    left = cells.select(col("cube").alias("a"), struct("*").alias("one"))
    right = cells.select(col("cube").alias("b"), struct("*").alias("other"))
    neighbours = explode_grid_cells(
        left, shift_point(col("a"), -span), shift_point(col("a"), span), into="b"
    )
    return neighbours.filter(col("a") < col("b")).join(right, "b")


def _compare_cells(pairs: DataFrame, cell_size: float, max_chord: float) -> DataFrame:
    """Keep the pairs that are ``linked`` by their samples or could still be linked by unsampled points."""
    left, right = col("one"), col("other")
    cell_gaps = [
        greatest(F.abs(left["cube"][axis] - right["cube"][axis]) - 1, lit(0))
        for axis in AXES
    ]
    min_distance = cell_size * sqrt(sum(F.pow(gap, 2) for gap in cell_gaps))
    is_linked = exists(
        left["points"],
        lambda p: exists(right["points"], lambda q: chord_distance(p, q) <= max_chord),
    )
    compared = pairs.filter(min_distance <= max_chord).withColumn("linked", is_linked)
    return compared.filter(col("linked") | left["crowded"] | right["crowded"]).select(
        "a",
        "b",
        "linked",
        left["cube"].alias("one_cube"),
        right["cube"].alias("other_cube"),
    )


def _subdivide_cells(pairs: DataFrame, child_cells: DataFrame) -> DataFrame:
    """Replace both cells of each pair with the samples of their half-size child cells."""
    parent_cell = to_grid_cell(col("cube"), 2)
    for side in "one", "other":
        pairs = pairs.join(
            child_cells.select(
                parent_cell.alias(f"{side}_cube"), struct("*").alias(side)
            ),
            f"{side}_cube",
        )
    return pairs
