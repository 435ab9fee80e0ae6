"""Test rental and return counts against a hand-computed trace: batch, streaming, late-data repair and change feed."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by

from spokewise.plans.stations.change_feed import (
    change_totals_table,
    start_change_consumer,
    start_change_feed,
)
from spokewise.plans.stations.flow import (
    flow_rows,
    measure_flow,
    rebuild_flow_table,
    segmented_readings,
)
from spokewise.plans.stations.late_repair import start_flow_repair
from spokewise.plans.stations.live_flow import quarantine_table, start_station_flow
from spokewise.plans.stations.snapshots import read_snapshot_log
from spokewise.sources.topics import FolderTopic
from spokewise.streaming.offsets import offset_table
from tests.builders import at, crash_on_move_to, collect_rows
from tests.oracle import assert_same_rows

FLOW_COLUMNS = ("stt_id", "crt_dttm", "rent_cnt", "return_cnt")

# Minute, station, parked bikes, racks, then the expected (rentals, returns) without and with the rack baseline.
TRACE = [
    (0, "A", 10, 20, None, None),
    (0, "B", 5, 10, None, None),
    (1, "A", 7, 20, (3, 0), (3, 0)),
    (1, "B", None, 10, (0, 0), (0, 0)),
    (1, "C", 4, 15, (0, 0), (11, 0)),
    (1, "A", 99, 20, None, None),
    (1, "B", 99, 10, None, None),
    (11, None, 1, 5, None, None),
    (21, "A", 9, 20, (0, 2), (0, 2)),
    (21, "B", 8, 10, (0, 3), (0, 3)),
    (32, None, 1, 5, None, None),
    (33, "A", 2, 20, None, None),
    (34, "A", 2, 20, (0, 0), (0, 0)),
    (34, "B", 6, 10, (0, 0), (4, 0)),
    (34 + 24 * 60 + 5, "A", 0, 20, None, None),
]


def add_snapshots(log, trace_rows):
    for minute, station, parked, racks, *_ in trace_rows:
        log.add_snapshot(station, at(minute), parked, racks)


def get_expected_flows(baseline):
    column_index = 4 if baseline == "none" else 5
    return [
        (row[1], at(row[0]), *row[column_index]) for row in TRACE if row[column_index]
    ]


@pytest.mark.parametrize("baseline", ["none", "racks"])
def test_batch_flow_matches_trace(spark, log, baseline, no_broadcasts):
    add_snapshots(log, TRACE)
    assert_same_rows(
        collect_rows(flow_rows(log.records(spark), baseline), *FLOW_COLUMNS),
        get_expected_flows(baseline),
    )


def test_rebuild_overwrites_existing_table(spark, log, table, location):
    add_snapshots(log, TRACE)
    records_df = log.records(spark)
    rebuild_flow_table(records_df, table, location, max_gap=10**6)
    assert_same_rows(
        collect_rows(rebuild_flow_table(records_df, table, location), *FLOW_COLUMNS),
        get_expected_flows("none"),
    )


def test_net_rentals_equal_stock_decrease(spark, data_dir):
    segmented_df = segmented_readings(
        read_snapshot_log(spark, data_dir), ["tot_prk_cnt"], 600
    )
    flow_df = measure_flow(segmented_df, "none").dropna(
        subset=["stt_id", "tot_prk_cnt"]
    )
    stock_decrease = min_by("tot_prk_cnt", "crt_dttm") - max_by(
        "tot_prk_cnt", "crt_dttm"
    )
    discrepancy_df = flow_df.groupBy("stt_id", "warmup_tick").agg(
        (F.sum("rent_cnt") - F.sum("return_cnt") - stock_decrease).alias("gap")
    )
    assert set(collect_rows(discrepancy_df, "gap")) == {(0,)}


def test_stream_matches_trace_across_mid_tick_batch_boundaries_and_restarts(
    spark, log, table, location, progress
):
    for start, end in [(0, 1), (1, 5), (5, 8), (8, 11), (11, 15)]:
        add_snapshots(log, TRACE[start:end])
        start_station_flow(
            spark, log.deliver(), table, location, progress, baseline="racks"
        ).awaitTermination()
        assert collect_rows(
            offset_table(spark, f"{progress}/offsets").read(), "next_offset"
        ) == [(end,)]
    assert_same_rows(
        collect_rows(spark.table(table), *FLOW_COLUMNS), get_expected_flows("racks")
    )


def test_micro_batch_retry_is_idempotent(
    spark, log, table, location, progress, no_broadcasts
):
    add_snapshots(log, TRACE[:3])
    start_station_flow(
        spark, log.deliver(), table, location, progress
    ).awaitTermination()
    log.add_snapshot("A", at(0), 1)
    add_snapshots(log, TRACE[3:])
    log.add_snapshot("A", at(26), 1)
    log.add_snapshot("A", "yesterday", 1)
    source = log.deliver()
    with crash_on_move_to("stock/commits"):
        start_station_flow(spark, source, table, location, progress).awaitTermination()
    start_station_flow(spark, source, table, location, progress).awaitTermination()

    assert_same_rows(
        collect_rows(spark.table(table), *FLOW_COLUMNS), get_expected_flows("none")
    )
    reasons = sorted(
        collect_rows(quarantine_table(spark, progress).read(), "msg_offset", "reason")
    )
    assert reasons == [
        (3, "late"),
        (8, "no_station"),
        (11, "no_station"),
        (16, "late"),
        (17, "bad_tick"),
    ]
    payload_columns = "msg_offset", "msg_key", "msg_value"
    expected_payloads = sorted(
        row
        for row in collect_rows(spark.read.parquet(log.path), *payload_columns)
        if row[0] in dict(reasons)
    )
    assert (
        sorted(collect_rows(quarantine_table(spark, progress).read(), *payload_columns))
        == expected_payloads
    )


def test_late_records_rewrite_only_affected_hourly_partitions(
    spark, log, table, location, progress
):
    def repair_and_verify(source):
        start_flow_repair(spark, source, table, location, progress).awaitTermination()
        assert_same_rows(
            collect_rows(spark.table(table)),
            collect_rows(flow_rows(spark.read.parquet(log.path))),
        )

    midnight = 14 * 60
    for minute in [
        *range(midnight - 120, midnight + 1, 10),
        midnight + 20,
        midnight + 30,
    ]:
        log.add_snapshot("A", at(minute), minute % 7)
    log.add_snapshot("B", at(midnight - 120), 9)
    log.add_snapshot("B", at(midnight + 30), 2)
    repair_and_verify(log.deliver())
    unaffected_files = sorted(Path(location).glob("ymd=20250301/hh=22/*.parquet"))

    log.add_snapshot(None, at(midnight + 10), 0)
    repair_and_verify(log.deliver())
    assert ("B", at(midnight + 30), 7, 0) in collect_rows(
        spark.table(table), *FLOW_COLUMNS
    )

    log.add_snapshot("B", at(midnight - 10), 1)
    source = log.deliver()
    with crash_on_move_to("calendar/commits"):
        repair_and_verify(source)
    repair_and_verify(source)
    assert ("B", at(midnight + 30), 0, 1) in collect_rows(
        spark.table(table), *FLOW_COLUMNS
    )
    assert (
        sorted(Path(location).glob("ymd=20250301/hh=22/*.parquet"))
        == unaffected_files
        != []
    )


def test_repair_reads_only_daily_partitions_of_late_reading_and_next_reading(
    spark, log, table, location, progress
):
    def run_repair():
        start_flow_repair(
            spark, log.deliver(), table, location, progress, max_gap=86_400
        ).awaitTermination()

    for day in range(5):
        log.add_snapshot("A", at(day * 24 * 60), day)
    log.add_snapshot("B", at(3 * 24 * 60), 2)
    run_repair()
    for file in Path(progress).glob("readings/ymd=2025030[235]/*.parquet"):
        file.write_text("not Parquet, so reading this day would fail")
    log.add_snapshot("B", at(30), 9)
    run_repair()
    assert ("B", at(3 * 24 * 60), 7, 0) in collect_rows(
        spark.table(table), *FLOW_COLUMNS
    )
    assert_same_rows(
        collect_rows(spark.table(table)),
        collect_rows(flow_rows(spark.read.parquet(log.path), max_gap=86_400)),
    )


def test_late_reading_does_not_recompute_earlier_hours(
    spark, log, table, location, progress, monkeypatch
):
    def measure_flow_spy(readings_df, baseline):
        recomputed_ticks.update(collect_rows(readings_df, "crt_dttm"))
        return measure_flow(readings_df, baseline)

    for minute in range(0, 200, 10):
        log.add_snapshot("A", at(minute), minute % 7)
    start_flow_repair(
        spark, log.deliver(), table, location, progress
    ).awaitTermination()
    recomputed_ticks = set()
    monkeypatch.setattr(
        "spokewise.plans.stations.late_repair.measure_flow", measure_flow_spy
    )
    log.add_snapshot("A", at(185), 9)
    start_flow_repair(
        spark, log.deliver(), table, location, progress
    ).awaitTermination()
    assert recomputed_ticks == {(at(minute),) for minute in (0, 170, 180, 185, 190)}
    assert_same_rows(
        collect_rows(spark.table(table)),
        collect_rows(flow_rows(spark.read.parquet(log.path))),
    )


def test_repair_matches_full_rebuild_after_each_out_of_order_batch(
    spark, log, table, location, progress
):
    rng, max_gap = Random(5), 8 * 3600
    for _ in range(4):
        for _ in range(9):
            log.add_snapshot(
                rng.choice([*"ABC", None]),
                at(240 * rng.randrange(24)),
                rng.choice([*range(6), None]),
            )
        start_flow_repair(
            spark, log.deliver(), table, location, progress, max_gap=max_gap
        ).awaitTermination()
        assert_same_rows(
            collect_rows(spark.table(table)),
            collect_rows(flow_rows(spark.read.parquet(log.path), max_gap=max_gap)),
        )


def test_consumer_deduplicates_republished_changes(
    spark, log, table, location, progress, tmp_path
):
    add_snapshots(log, TRACE)
    source = log.deliver()
    topic = FolderTopic(str(tmp_path / "topic"))
    totals_path = str(tmp_path / "totals")
    with crash_on_move_to("stock/commits"):
        start_change_feed(
            spark, source, table, location, topic, progress
        ).awaitTermination()
    start_change_consumer(
        spark, topic, totals_path, f"{progress}-consumer"
    ).awaitTermination()
    start_change_feed(
        spark, source, table, location, topic, progress
    ).awaitTermination()
    start_change_consumer(
        spark, topic, totals_path, f"{progress}-consumer"
    ).awaitTermination()

    messages = sorted(collect_rows(topic.messages(spark)))
    assert len(messages) == 10 and len(set(messages)) == 5
    assert messages[-1][0] == '{"stt_id":"C","ymd":"20250301","hh":"10"}'
    assert json.loads(messages[-1][1])["crt_dttm"] == "2025-03-01T10:01:00.000Z"
    totals_df = change_totals_table(spark, totals_path).read().drop("ymd", "hh")
    assert sorted(collect_rows(totals_df)) == [
        ("A", 2, 3, 2, 9),
        ("B", 2, 4, 3, 6),
        ("C", 1, 11, 0, 4),
    ]


def test_consumer_applies_late_changes_and_skips_duplicate_and_malformed_messages_across_crash(
    spark, log, location, progress
):
    def add_change(minute, rents, stock):
        value = {
            "rent_cnt": rents,
            "return_cnt": 0,
            "lst_prk_cnt": stock,
            "crt_dttm": f"{at(minute).isoformat()}Z",
        }
        log.add(value, {"stt_id": "A", "ymd": "20250301", "hh": "10"})

    log.add("ping")
    start_change_consumer(spark, log.deliver(), location, progress).awaitTermination()
    for _ in range(500):
        add_change(20, rents=2, stock=5)
    start_change_consumer(spark, log.deliver(), location, progress).awaitTermination()
    add_change(10, rents=3, stock=7)
    source = log.deliver()
    with crash_on_move_to("output/commits"):
        start_change_consumer(spark, source, location, progress).awaitTermination()
    start_change_consumer(spark, source, location, progress).awaitTermination()
    assert collect_rows(change_totals_table(spark, location).read()) == [
        ("A", "20250301", "10", 2, 5, 0, 5)
    ]
