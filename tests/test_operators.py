"""Tests comparing the generic operators with brute-force results on skewed data with one hot key."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from spokewise.operators.graph import connected_components
from spokewise.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    index_intervals,
    skew_safe_left_join,
    lookup_as_of,
)
from spokewise.operators.layout import cached, cut_lineage
from spokewise.operators.merge import merge_additive, upsert_non_null, upsert_rows
from spokewise.operators.ordered import (
    with_range_blocks,
    with_previous_value,
    with_running_aggregates,
)
from spokewise.operators.relational import top_per_key
from spokewise.operators.sketches import merge_frequent_items
from spokewise.session import settings, shared_folder
from tests.builders import at, make_df, plan_of, collect_rows
from tests.oracle import assert_same_rows

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def skewed():
    rng = Random(1)
    keys = ["hot", "hot", "a", "b", None]
    values = [None, *range(-3, 9)]
    return [(rng.choice(keys), position, rng.choice(values)) for position in range(300)]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_accumulate_across_blocks(spark, skewed, inclusive):
    aggregations = {"total": (F.sum, col("value")), "peak": (F.max, col("value"))}
    blocks_df = with_range_blocks(make_df(spark, skewed, SCHEMA), ["place"])
    assert len(set(collect_rows(blocks_df, "block"))) > 1
    result_df = with_running_aggregates(
        blocks_df, ["key"], ["place"], col("block"), aggregations, inclusive=inclusive
    )

    expected = []
    for key, position, _ in skewed:
        values = [
            value
            for row_key, _, value in skewed[: position + inclusive]
            if row_key == key and value is not None
        ]
        expected.append(
            (position, sum(values) if values else None, max(values, default=None))
        )
    assert sorted(collect_rows(result_df, "place", "total", "peak")) == expected


def test_previous_value_skips_nulls(spark):
    df = make_df(spark, [("a", 1, 5), ("a", 2, None), ("a", 3, 7), ("b", 4, 1)], SCHEMA)
    actual = collect_rows(
        with_previous_value(df, ["key"], "place", "value"),
        "place",
        "prev_value",
        "prev_time",
    )
    assert sorted(actual) == [(1, None, None), (2, 5, 1), (3, 5, 1), (4, None, None)]


def test_top_per_key_limits_rows_before_shuffle(spark, skewed):
    top_df = top_per_key(make_df(spark, skewed, SCHEMA), ["key"], [desc("place")], 2)
    assert "row_number(), 2, Partial" in plan_of(top_df)
    hot_key_positions = [(position,) for key, position, _ in skewed if key == "hot"]
    assert (
        sorted(collect_rows(top_df.filter("key = 'hot'"), "place"))
        == hot_key_positions[-2:]
    )


def test_skew_safe_join_splits_hot_key_across_partitions_without_broadcast(
    spark, skewed, no_broadcasts
):
    labels = {"hot": "H", "a": "A", "unused": "U"}
    lookup_df = make_df(
        spark, [*labels.items(), (None, "never")], "key string, label string"
    )
    joined_df = skew_safe_left_join(
        make_df(spark, skewed, SCHEMA), lookup_df, ["key"], spread_by=["place"]
    )
    assert "Broadcast" not in plan_of(joined_df)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(joined_df.select("place", "label", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (position, labels.get(key)) for key, position, _ in skewed
    ]
    assert len({partition_id for _, label, partition_id in actual if label == "H"}) >= 4


def test_broadcast_depends_on_measured_size(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(make_df(spark, [("short",)] * 10, "text string"))
        assert not fits_broadcast(make_df(spark, [("long" * 300,)], "text string"))


def test_lookup_as_of_finds_containing_interval(spark, no_broadcasts):
    rows = [
        ("a", at(0), at(25), 1),
        ("a", at(26), at(26), 2),
        ("a", at(40), at(39), 3),
        ("b", at(0), at(99), 4),
    ]
    intervals_df = make_df(
        spark, rows, "key string, valid_from timestamp, valid_to timestamp, n int"
    )
    index = index_intervals(intervals_df, "key", 600)
    events_df = make_df(
        spark,
        [("a", at(minute)) for minute in (-1, 0, 15, 25, 26, 27, 40)],
        "key string, time timestamp",
    )
    actual = sorted(
        collect_rows(
            lookup_as_of(events_df, index, "key", "time", 600), "time", "as_of.n"
        )
    )
    assert [interval_id for _, interval_id in actual] == [None, 1, 1, 1, 2, None, None]


def test_merges_keep_keys_from_both_sides(spark):
    schema = "key string, x int, y int"
    state_df = make_df(spark, [("a", 1, 2), ("old", 3, None), (None, 5, 5)], schema)
    updates_df = make_df(
        spark, [("a", 10, None), ("new", None, 4), (None, 1, 1)], schema
    )
    common_rows = [("old", 3, None), ("new", None, 4), (None, 1, 1)]
    assert_same_rows(
        collect_rows(upsert_non_null(state_df, updates_df, ["key"])),
        [("a", 10, 2), *common_rows],
    )
    assert_same_rows(
        collect_rows(upsert_rows(state_df, updates_df, ["key"])),
        [("a", 10, None), *common_rows],
    )
    summed_df = merge_additive(
        state_df, updates_df.union(updates_df), ["key"], ["x", "y"]
    )
    assert_same_rows(
        collect_rows(summed_df),
        [("a", 21, 2), ("old", 3, 0), ("new", 0, 8), (None, 7, 7)],
    )


def test_frequent_item_summary_stays_within_size_and_error_bounds(spark):
    rng, exact = Random(2), Counter()
    summary_df = make_df(spark, [], "item int, n bigint")
    for _ in range(4):
        batch_counts = Counter(int(rng.paretovariate(0.5)) % 500 for _ in range(1000))
        exact += batch_counts
        counts_df = make_df(spark, list(batch_counts.items()), "item int, n bigint")
        summary_df = cut_lineage(
            merge_frequent_items(summary_df, counts_df, "item", "n", 9)
        )
    estimates = Counter(dict(collect_rows(summary_df)))
    assert 0 < len(estimates) <= 9
    assert all(
        0 <= count - estimates[item] <= exact.total() / 10
        for item, count in exact.items()
    )


def test_connected_components_on_long_chain_and_star(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [*chain, *star, (-1, -1), (0, 1)]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert sorted(collect_rows(stats_df)) == [
        (-1, -1, 1),
        (0, 400, 401),
        (1000, 1199, 200),
    ]


def test_cached_unpersists_after_exception(spark):
    df = spark.range(11)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_cut_lineage_writes_to_shared_folder(spark):
    df = cut_lineage(spark.range(5))
    assert df.count() == 5
    assert all(
        shared_folder(spark).removeprefix("file:") in file for file in df.inputFiles()
    )
