"""Greedy nearest-first bipartite matching of points, without enumerating all candidate pairs.

The result is equivalent to scanning every pair within the search radius in order of distance (whole
millimetres, then giver id, then taker id) and accepting those whose points are both still unmatched. No
global sort is needed: two unmatched points that are mutual nearest neighbours are guaranteed to be paired.

Nearly all points are resolved within spatial tiles, where one task can run any number of matching rounds.
Only points too dense for every tile size fall back to iterative joins.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, size, struct, when

from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage
from spokewise.operators.ordered import with_range_blocks, with_running_aggregates
from spokewise.operators.relational import union_all
from spokewise.operators.spatial import nearest
from spokewise.operators.tiles import match_within_tiles

_PAIR_COLUMNS = ("giver", "taker", "metres")

# Tile side lengths to try in order, as multiples of the search radius.
_TILE_SCALES = (4, 1, 1 / 4, 1 / 16)


def pair_nearest_first(
    points: DataFrame, metres: float, tile_points: int = 20_000, shortlist: int = 16
) -> DataFrame:
    """Match points with a unique ``id``, a ``point`` and a ``gives`` flag into ``(giver, taker, metres)`` pairs.

    No task receives more than ``tile_points`` points. That limit and ``shortlist`` affect only performance.
    """
    unmatched = cut_lineage(points.select("id", "point", "gives"))
    matches = []
    for scale in _TILE_SCALES:
        while not (
            resolved := cut_lineage(
                match_within_tiles(unmatched, metres, scale * metres, tile_points)
            )
        ).isEmpty():
            matches.append(resolved.dropna())
            unmatched = cut_lineage(_exclude_matched(unmatched, resolved, "id"))
            if unmatched.isEmpty():
                return union_all(matches)
    return union_all([*matches, _pair_by_shortlists(unmatched, metres, shortlist)])


def _pair_by_shortlists(
    unmatched: DataFrame, metres: float, shortlist: int
) -> DataFrame:
    """Match points using shortlists of their nearest candidates, rebuilding all lists if a full one is exhausted."""
    matches = []
    while True:
        if (
            bulk_matches := _pair_coincident_points(unmatched, metres, shortlist)
        ) is not None:
            matches.append(bulk_matches)
            unmatched = cut_lineage(_exclude_matched(unmatched, bulk_matches, "id"))
            continue
        candidate_lists = _with_nearest_candidates(
            unmatched, unmatched, shortlist, metres
        )
        matches.append(
            cut_lineage(
                union_all(_accept_mutual_pairs(_build_proposals(candidate_lists)))
            )
        )
        remaining = cut_lineage(
            _exclude_matched(
                candidate_lists.dropna(subset=["nearest"]), matches[-1], "id"
            )
        )
        if remaining.filter(size("nearest") == shortlist).isEmpty():
            return union_all(matches)
        unmatched = remaining.select(*unmatched.columns)


def _with_nearest_candidates(
    query_points: DataFrame, points: DataFrame, count: int, metres: float
) -> DataFrame:
    """Add ``nearest``: each query point's nearest neighbours with the opposite ``gives`` flag."""
    is_giver = col("gives")
    return nearest(
        query_points.withColumn("kind", ~is_giver),
        points.withColumn("kind", is_giver),
        count,
        metres,
        on=["kind"],
    )


def _build_pair(partner: Column) -> Column:
    """Build the pair struct for a row and its partner. It is identical from both sides and sorts in matching order."""
    is_giver, point_id = col("gives"), col("id")
    return struct(
        partner["mm"].alias("mm"),
        when(is_giver, point_id).otherwise(partner["id"]).alias("giver"),
        when(is_giver, partner["id"]).otherwise(point_id).alias("taker"),
        partner["metres"].alias("metres"),
    )


def _build_proposals(candidate_lists: DataFrame) -> DataFrame:
    candidates = candidate_lists.select(
        "id", "gives", explode("nearest").alias("option")
    )
    return candidates.select(
        "id",
        col("option.id").alias("partner"),
        _build_pair(col("option")).alias("pair"),
    )


def _find_mutual_pairs(choices: DataFrame) -> DataFrame:
    """Return the pairs selected by both of their points."""
    return (
        choices.groupBy("pair")
        .count()
        .filter(col("count") == 2)
        .select("pair.*")
        .select(*_PAIR_COLUMNS)
    )


def _exclude_matched(rows: DataFrame, pairs: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of ``columns`` references a matched point."""
    matched_ids = pairs.select(explode(array("giver", "taker")))
    for column in columns:
        rows = rows.join(matched_ids.toDF(column), column, "anti")
    return rows


def _accept_mutual_pairs(proposals: DataFrame) -> Iterator[DataFrame]:
    """Yield mutual nearest pairs and remove their points from the proposals, until no such pairs remain."""
    while True:
        pairs = cut_lineage(
            _find_mutual_pairs(proposals.groupBy("id").agg(F.min("pair").alias("pair")))
        )
        yield pairs
        if pairs.isEmpty():
            return
        proposals = cut_lineage(_exclude_matched(proposals, pairs, "id", "partner"))


def _pair_coincident_points(
    unmatched: DataFrame, metres: float, size_threshold: int
) -> DataFrame | None:
    """Bulk-match large groups of coincident points, or return None if no two groups qualify.

    Two groups that are strictly nearest to each other are paired in id order. Matching one pair at a
    time would take as many passes as the smaller group has points.
    """
    groups = unmatched.groupBy("gives", "point").agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    large_groups = groups.filter(col("size") > size_threshold)
    if large_groups.isEmpty():
        return None
    first = get("nearest", 0)
    second = get("nearest", 1)
    unambiguous = _with_nearest_candidates(large_groups, groups, 2, metres).filter(
        ~first["mm"].eqNullSafe(second["mm"])
    )
    choices = unambiguous.select("gives", "point", _build_pair(first).alias("pair"))
    mutual_pairs = choices.groupBy("pair").count().filter(col("count") == 2)
    matched_groups = cut_lineage(choices.join(mutual_pairs, "pair", "semi"))
    if matched_groups.isEmpty():
        return None

    members = skew_safe_left_join(
        unmatched, matched_groups, ["gives", "point"], spread_by=["id"]
    ).dropna(subset=["pair"])
    blocks = with_range_blocks(members, ["pair", "gives", "id"])
    ranked = with_running_aggregates(
        blocks, ["pair", "gives"], ["id"], col("block"), {"place": (F.sum, lit(1))}
    )
    givers = ranked.filter("gives").select("pair", "place", col("id").alias("giver"))
    takers = ranked.filter(~col("gives")).select(
        "pair", "place", col("id").alias("taker")
    )
    return cut_lineage(
        givers.join(takers, ["pair", "place"]).select("giver", "taker", "pair.metres")
    )
