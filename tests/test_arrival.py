"""Tests that jobs sensitive to arrival order return the same rows when topic partitions are read at different rates."""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyarrow import concat_tables
from pyspark.sql import Row

from spokewise.plans.cross_checks import load_cross_check_sql
from spokewise.plans.stations.alerts import ALERT_SCHEMA, start_empty_alerts
from spokewise.plans.stations.change_feed import start_change_feed
from spokewise.plans.stations.dedup import FORWARDED_SCHEMA, start_snapshot_dedup
from spokewise.plans.stations.live_flow import quarantine_table, start_station_flow
from spokewise.plans.stations.occupancy_join import (
    finish_occupancy_join,
    start_occupancy_join,
)
from spokewise.sinks.parquet import ParquetTable
from spokewise.sources.topics import FolderTopic, KafkaTopic
from spokewise.streaming.arrival import advance_watermark
from tests.builders import at, crash_on_move_to, collect_rows
from tests.oracle import assert_matches_sql

# Cumulative fraction of a partition read after each micro-batch. The last pattern is idle during the second batch.
SPLIT_FRACTIONS = [(0, 0.5, 0.9, 1), (0, 0.1, 0.4, 1), (0, 0.6, 0.6, 1)]


def create_skewed_topic(data_dir: str, name: str, output_dir: Path) -> FolderTopic:
    log = pq.read_table(f"{data_dir}/{name}.parquet").sort_by("msg_offset")
    partitions = [
        log.filter(pc.field("partition_no") == partition_no)
        for partition_no in log["partition_no"].unique()
    ]
    (output_dir / name).mkdir()
    for batch_id in range(3):
        slices = []
        for i, records in enumerate(partitions):
            start, end = (
                round(fraction * len(records))
                for fraction in SPLIT_FRACTIONS[i % 3][batch_id : batch_id + 2]
            )
            slices.append(records[start:end])
        pq.write_table(concat_tables(slices), output_dir / name / f"{batch_id}.parquet")
    return FolderTopic(str(output_dir / name), max_files=1)


@pytest.fixture
def snapshots(data_dir, tmp_path):
    return create_skewed_topic(data_dir, "station_snapshots", tmp_path)


@pytest.fixture
def assert_gives(data_dir):
    return lambda name, df: assert_matches_sql(
        df.toArrow(), load_cross_check_sql(name), data_dir
    )


def test_flow_and_quarantine_handle_partition_skew_and_restart(
    spark, snapshots, table, location, progress, assert_gives
):
    with crash_on_move_to("held_back/commits", after=1):
        start_station_flow(spark, snapshots, table, location, progress, cap=None)
    start_station_flow(
        spark, snapshots, table, location, progress, cap=None
    ).awaitTermination()
    assert_gives("station_flow_stream", spark.table(table))
    assert_gives(
        "station_flow_quarantine",
        quarantine_table(spark, progress).read().drop("msg_key", "msg_value"),
    )


@pytest.mark.parametrize(
    "name", ["station_change_feed", "station_change_feed_with_warmup"]
)
def test_change_feed_handles_partition_skew(
    spark, snapshots, table, location, progress, assert_gives, name
):
    topic = FolderTopic(f"{location}-topic")
    include_warmup = name.endswith("warmup")
    start_change_feed(
        spark,
        snapshots,
        table,
        location,
        topic,
        progress,
        include_warmup=include_warmup,
        cap=None,
    )
    assert_gives(name, topic.messages(spark))
    assert_gives("station_flow_capacity_stream", spark.table(table))


def test_dedup_and_alerts_handle_partition_skew(
    spark, snapshots, location, progress, assert_gives
):
    start_snapshot_dedup(spark, snapshots, location, progress).awaitTermination()
    assert_gives(
        "snapshot_dedup_stream", ParquetTable(spark, location, FORWARDED_SCHEMA).read()
    )
    start_empty_alerts(
        spark, snapshots, f"{location}-alerts", f"{progress}-alerts"
    ).awaitTermination()
    assert_gives(
        "station_empty_alerts_stream",
        ParquetTable(spark, f"{location}-alerts", ALERT_SCHEMA).read(),
    )


def test_occupancy_join_handles_partition_skew_and_restart(
    spark, snapshots, data_dir, tmp_path, location, progress, assert_gives
):
    deltas = create_skewed_topic(data_dir, "station_deltas", tmp_path)
    with crash_on_move_to("held/commits", after=1):
        start_occupancy_join(
            spark, deltas, snapshots, location, progress
        ).awaitTermination()
    start_occupancy_join(
        spark, deltas, snapshots, location, progress
    ).awaitTermination()
    assert_gives(
        "delta_occupancy_join_stream", finish_occupancy_join(spark, location, progress)
    )


def test_interrupted_flush_completes_before_processing_new_records(
    spark, log, location, progress
):
    log.add_snapshot("A", at(0), 1)
    with crash_on_move_to("held_back/commits/1.json"):
        start_snapshot_dedup(spark, FolderTopic(log.deliver().path), location, progress)
    log.add_snapshot("B", at(0), 1)
    start_snapshot_dedup(spark, FolderTopic(log.deliver().path), location, progress)
    assert sorted(
        collect_rows(ParquetTable(spark, location, FORWARDED_SCHEMA).read(), "stt_id")
    ) == [("A",), ("B",)]


def make_end_offsets(*seconds_and_offsets):
    return [
        Row(partition_no=partition_no, mark=seconds * 1_000_000, first=0, last=offset)
        for partition_no, (seconds, offset) in enumerate(seconds_and_offsets)
    ]


def test_idle_partition_delays_watermark_only_until_timeout():
    state, watermarks = {}, []
    for batch in (
        make_end_offsets((30, 1), (10, 1)),
        make_end_offsets((70, 2)),
        [],
        make_end_offsets((100, 3)),
    ):
        state = advance_watermark(
            state, batch, FolderTopic("unused"), None, patience=60
        )
        watermarks.append(state["horizon"] // 1_000_000)
    assert watermarks == [10, 10, 10, 40]


def test_kafka_batch_below_cap_does_not_delay_watermark():
    topic = KafkaTopic("unused:9092", "docks")
    lagging = advance_watermark(
        {}, make_end_offsets((30, 59), (10, 39)), topic, cap=100
    )
    caught_up = advance_watermark(
        lagging, make_end_offsets((50, 70), (40, 45)), topic, cap=100
    )
    assert [(state["level"], state["horizon"]) for state in (lagging, caught_up)] == [
        (False, 10**7),
        (True, 5 * 10**7),
    ]
