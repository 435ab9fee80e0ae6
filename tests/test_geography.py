"""Test spatial jobs against all-pairs brute force, covering dense clusters, ties, a pole and the antimeridian."""

from __future__ import annotations

import math
from functools import partial
from random import Random
from unittest.mock import patch

import pytest

from spokewise.operators import matching
from spokewise.plans.stations import geography
from spokewise.plans.stations.geography import (
    nearest_stations,
    rebalancing_moves,
    service_areas,
)
from tests.builders import at, make_df, collect_rows
from tests.oracle import assert_same_rows

SCHEMA = "stt_id string, crt_dttm timestamp, tot_rack_cnt int, tot_prk_cnt int, stt_lttd string, stt_lgtd string"


def haversine(point_a, point_b) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    hav_angle = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(hav_angle))


def generate_random_coordinates(rng, count, min_lat, min_lon, lat_span, lon_span):
    points = [
        (min_lat + rng.uniform(0, lat_span), min_lon + rng.uniform(0, lon_span))
        for _ in range(count)
    ]
    return [(round(lat, 8), round((lon + 180) % 360 - 180, 8)) for lat, lon in points]


def assign_station_ids(points, rng) -> dict:
    return {f"s{i}": point for i, point in enumerate(rng.sample(points, len(points)))}


def create_readings_df(spark, coords: dict, surplus: dict | None = None):
    parked = {station: 10 + (surplus or {}).get(station, 0) for station in coords}
    rows = [
        (station, at(), 21, parked[station], f"{lat:.8f}", f"{lon:.8f}")
        for station, (lat, lon) in coords.items()
    ]
    invalid_coord_rows = [
        ("nowhere", at(), 20, 0, "0", "0"),
        (rows[0][0], at(5), 20, 0, "", None),
    ]
    return make_df(spark, rows + invalid_coord_rows, SCHEMA)


@pytest.fixture(scope="module")
def city():
    rng = Random(4)
    points = generate_random_coordinates(
        rng, 100, 37.5, 127, 0.06, 0.06
    ) + generate_random_coordinates(rng, 80, 37.52, 127.02, 0.00002, 0.00002)
    points += generate_random_coordinates(
        rng, 25, -16, 179.99, 0.02, 0.02
    ) + generate_random_coordinates(rng, 25, 89.99, -180, 0.01, 360)
    points += [(37.53, 127.03)] * 120
    points += [
        (1 + 0.001 * lat_step, 0.001 * lon_step)
        for lat_step in (-1, 0, 1)
        for lon_step in (-1, 0, 1)
    ]
    return assign_station_ids([*points, (-50, 50)], rng)


def test_nearest_stations_match_brute_force(spark, city, no_broadcasts):
    expected = []
    for station, point in city.items():
        distances = {
            other: haversine(point, city[other]) for other in city if other != station
        }
        neighbours = sorted(
            (round(metres * 1000), other, metres)
            for other, metres in distances.items()
            if metres <= 1000
        )
        expected += [
            (station, rank, other, metres)
            for rank, (_, other, metres) in enumerate(neighbours[:3], start=1)
        ]
    assert_same_rows(
        collect_rows(nearest_stations(create_readings_df(spark, city))), expected
    )


def brute_force_areas(coords: dict) -> list[tuple]:
    rows, unvisited = [], set(coords)
    while unvisited:
        component = [unvisited.pop()]
        for station in component:
            neighbours = {
                other
                for other in unvisited
                if haversine(coords[station], coords[other]) <= 500
            }
            unvisited -= neighbours
            component += neighbours
        rows += [(station, min(component), len(component)) for station in component]
    return rows


def test_service_areas_match_brute_force(spark, city, no_broadcasts):
    assert_same_rows(
        collect_rows(service_areas(create_readings_df(spark, city))),
        brute_force_areas(city),
    )


def test_single_station_connects_two_dense_clusters(spark):
    rng = Random(5)
    cluster_points = [
        point
        for lat in (10, 10.0046, 10.0092)
        for point in generate_random_coordinates(rng, 200, lat, 20, 0.00005, 0.00005)
    ]
    coords = assign_station_ids([*cluster_points, (10.00012, 20)], rng)
    expected = brute_force_areas(coords)
    assert {count for *_, count in expected} == {200, 401}
    assert_same_rows(
        collect_rows(service_areas(create_readings_df(spark, coords))), expected
    )


def brute_force_moves(coords: dict, surplus: dict) -> list[tuple]:
    sources, targets = (
        [station for station in coords if sign * surplus[station] >= 3]
        for sign in (1, -1)
    )
    pairs = [
        (haversine(coords[source], coords[target]), source, target)
        for source in sources
        for target in targets
    ]
    moves, matched = [], set()
    for metres, source, target in sorted(
        pairs, key=lambda pair: (round(pair[0] * 1000), *pair[1:])
    ):
        if metres <= 1000 and not {source, target} & matched:
            matched |= {source, target}
            moves.append(
                (source, target, min(surplus[source], -surplus[target]), metres)
            )
    return moves


@pytest.fixture(params=[20_000, 30], ids=["roomy tiles", "overfull tiles"])
def any_tile_size(request, monkeypatch):
    monkeypatch.setattr(
        geography,
        "pair_nearest_first",
        partial(matching.pair_nearest_first, tile_points=request.param),
    )


def test_rebalancing_matches_greedy_brute_force(spark, city, any_tile_size):
    rng = Random(6)
    surplus = {station: rng.randint(-10, 10) for station in city}
    assert_same_rows(
        collect_rows(rebalancing_moves(create_readings_df(spark, city, surplus))),
        brute_force_moves(city, surplus),
    )


def test_rebalancing_completes_with_identical_candidate_lists(spark, any_tile_size):
    rng = Random(7)
    south_points = generate_random_coordinates(rng, 45, 10, 20, 0.0001, 0.0001)
    north_points = generate_random_coordinates(rng, 40, 10.005, 20, 0.0001, 0.0001)
    coords = assign_station_ids(south_points + north_points, rng)
    surplus = {
        station: 5 if lat < 10.001 else -4 for station, (lat, _) in coords.items()
    }
    expected = brute_force_moves(coords, surplus)
    assert len(expected) == 40
    assert_same_rows(
        collect_rows(rebalancing_moves(create_readings_df(spark, coords, surplus))),
        expected,
    )


def test_rebalancing_resolves_long_dependency_chain_in_few_iterations(spark):
    # Two diverging rows of stations, 2.2 km long, so each pair can only be matched after the previous one.
    south_points = [(10, 20 + i * 2e-5) for i in range(1000)]
    north_points = [(10.001 + i * 4e-6, 20 + i * 2e-5) for i in range(1000)]
    coords = assign_station_ids(south_points + north_points, Random(8))
    surplus = {station: 5 if lat == 10 else -4 for station, (lat, _) in coords.items()}
    with patch.object(
        matching, "cut_lineage", wraps=matching.cut_lineage
    ) as cut_lineage_spy:
        moves = collect_rows(
            rebalancing_moves(create_readings_df(spark, coords, surplus))
        )
    assert_same_rows(moves, brute_force_moves(coords, surplus))
    assert len(moves) > 900 and cut_lineage_spy.call_count <= 7
