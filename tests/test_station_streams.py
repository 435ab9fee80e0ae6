"""Tests that station streams recover state after restarts and crashes, and evict expired state."""

from __future__ import annotations

from datetime import date

import pytest

from spokewise.plans.stations.alerts import ALERT_SCHEMA, start_empty_alerts
from spokewise.plans.stations.dedup import (
    FORWARDED_SCHEMA,
    dedup_state_table,
    start_snapshot_dedup,
)
from spokewise.plans.stations.directory import LATEST_STATE_SCHEMA, start_latest_state
from spokewise.plans.stations.feed_health import PROFILE_SCHEMA, start_ingest_profile
from spokewise.plans.stations.occupancy_join import (
    OccupancyJoin,
    finish_occupancy_join,
    start_occupancy_join,
)
from spokewise.plans.stations.totals import (
    AREA_TOTALS_SCHEMA,
    CELL_DIRECTORY_SCHEMA,
    LOADED_TOTALS_SCHEMA,
    TOTALS_SCHEMA,
    apply_load,
    merge_daily_loads,
    parse_deltas,
    start_area_totals,
    start_station_totals,
)
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.replay import StoredLog
from tests.builders import LogBuilder, at, crash_on_move_to, make_df, collect_rows
from tests.oracle import assert_same_rows


def add_delta(log, station_id, rent_count, return_count, day="d1", **kwargs):
    log.add(
        {
            "STT_ID": station_id,
            "BASE_DT": day,
            "RENT_CNT": rent_count,
            "RETURN_CNT": return_count,
        },
        **kwargs,
    )


def test_running_totals_count_retried_micro_batch_once(spark, log, location, progress):
    totals = VersionedTable(spark, location, TOTALS_SCHEMA)
    add_delta(log, "A", 2, 1)
    add_delta(log, "B", None, 4)
    start_station_totals(spark, log.deliver(), location, progress).awaitTermination()
    assert sorted(collect_rows(totals.read())) == [("A", "d1", 2, 1), ("B", "d1", 0, 4)]

    add_delta(log, "A", 2**31 - 1, -3)
    add_delta(log, None, 9, 9, day=None)
    add_delta(log, None, 1, 1)
    source = log.deliver()
    with crash_on_move_to("output/commits", completed=True):
        start_station_totals(spark, source, location, progress).awaitTermination()
    start_station_totals(spark, source, location, progress).awaitTermination()
    add_delta(log, "B", 1, 0)
    start_station_totals(spark, log.deliver(), location, progress).awaitTermination()
    assert_same_rows(
        collect_rows(totals.read()),
        [("A", "d1", 2**31 + 1, -2), ("B", "d1", 1, 4), (None, "d1", 1, 1)],
    )


def test_area_totals_and_ingest_profile_resume_after_crash(
    spark, log, location, progress
):
    cell_lookup_path = f"{location}-directory"
    profile_path = f"{location}-profile"
    make_df(spark, [("A", 1, 2)], CELL_DIRECTORY_SCHEMA).write.parquet(cell_lookup_path)
    for rent_counts in [2], [3, 4]:
        for rent_count in rent_counts:
            add_delta(log, "A", rent_count, 0)
        source = log.deliver()
        with crash_on_move_to("output/commits", completed=True):
            start_area_totals(
                spark, source, cell_lookup_path, location, progress
            ).awaitTermination()
        start_area_totals(
            spark, source, cell_lookup_path, location, progress
        ).awaitTermination()
        with crash_on_move_to("receipts", completed=True):
            start_ingest_profile(
                spark, source, profile_path, f"{progress}-profile"
            ).awaitTermination()
        start_ingest_profile(
            spark, source, profile_path, f"{progress}-profile"
        ).awaitTermination()
    assert collect_rows(VersionedTable(spark, location, AREA_TOTALS_SCHEMA).read()) == [
        (1, 2, "d1", 3, 9, 0)
    ]
    profile_df = ParquetTable(spark, profile_path, PROFILE_SCHEMA).read()
    assert sorted(collect_rows(profile_df, "batch_id", "record_cnt")) == [
        (0, 1),
        (1, 2),
    ]


def test_daily_loads_resume_from_last_committed_version(spark, log, location):
    add_delta(log, "A", 2, 1)
    add_delta(log, "B", 1, 1, arrives=at(24 * 60))
    records_df = log.records(spark)
    with crash_on_move_to("output/commits", after=1):
        merge_daily_loads(records_df, location)
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    expected = [
        (first_day, "A", "d1", 2, 1),
        (second_day, "A", "d1", 2, 1),
        (second_day, "B", "d1", 1, 1),
    ]
    for _ in range(2):
        assert sorted(collect_rows(merge_daily_loads(records_df, location))) == expected
    with pytest.raises(ValueError, match="older"):
        apply_load(
            VersionedTable(spark, location, LOADED_TOTALS_SCHEMA),
            parse_deltas(records_df),
            date(2025, 2, 1),
        )


def test_daily_load_with_only_malformed_records_creates_version(spark, log, location):
    add_delta(log, "A", 2, 1)
    log.add("ping", arrives=at(24 * 60))
    versions = collect_rows(
        merge_daily_loads(log.records(spark), location), "load_day", "rent_cnt"
    )
    assert sorted(versions) == [(date(2025, 3, 1), 2), (date(2025, 3, 2), 2)]


def test_latest_state_ignores_duplicates_and_keeps_newer_values(
    spark, log, location, progress
):
    log.add_snapshot("A", at(0), 1, racks=None)
    log.add_snapshot("A", at(10), None, racks=None)
    log.add_snapshot("silent", at(-10), 4)
    log.add_snapshot("silent", at(0), 5)
    start_latest_state(spark, log.deliver(), location, progress).awaitTermination()
    log.add_snapshot("A", at(10), 99, racks=99)
    log.add_snapshot("A", at(-5), 7, racks=12)
    start_latest_state(spark, log.deliver(), location, progress).awaitTermination()

    state_df = VersionedTable(spark, location, LATEST_STATE_SCHEMA).read()
    expected = [("A", at(10), 12, 1), ("silent", at(0), 20, 5)]
    assert (
        sorted(
            collect_rows(state_df, "stt_id", "last_dttm", "tot_rack_cnt", "lst_prk_cnt")
        )
        == expected
    )


def test_dedup_retains_state_until_allowed_lateness_expires(
    spark, log, location, progress
):
    def run_and_collect_state():
        start_snapshot_dedup(
            spark, log.deliver(), location, progress
        ).awaitTermination()
        return sorted(collect_rows(dedup_state_table(spark, progress).read(), "stt_id"))

    log.add_snapshot("A", at(0), 1, arrives=at(60))
    log.add_snapshot("future", at(10**6), 1, arrives=at(60))
    assert run_and_collect_state() == [("A",), ("future",)]
    log.add_snapshot("A", at(0), 2, arrives=at(60))
    log.add_snapshot("B", at(0), 2, arrives=at(60))
    log.add_snapshot("C", at(0), 2, arrives=at(60, seconds=0.001))
    assert run_and_collect_state() == [("future",)]
    forwarded_df = ParquetTable(spark, location, FORWARDED_SCHEMA).read()
    assert sorted(collect_rows(forwarded_df, "stt_id", "msg_offset")) == [
        ("A", 0),
        ("B", 3),
        ("future", 1),
    ]


def test_empty_station_alerts_once_across_restarts(spark, log, location, progress):
    batches = [
        [(0, 0), (1, 5), (2, 0), (3, -1)],
        [(3, 9), (2.5, 9), (4, None), (5, 0)],
        [(900, 0), (901, 2), (902, 0)],
    ]
    for batch in batches:
        for minute, parked in batch:
            log.add_snapshot("A", at(minute), parked)
        source = log.deliver()
        with crash_on_move_to("runs/commits"):
            start_empty_alerts(spark, source, location, progress).awaitTermination()
        start_empty_alerts(spark, source, location, progress).awaitTermination()
    alerts_df = ParquetTable(spark, location, ALERT_SCHEMA).read()
    assert sorted(collect_rows(alerts_df)) == [
        ("A", at(5), "empty", at(2)),
        ("A", at(901), "recovered", at(2)),
    ]


@pytest.mark.parametrize("leading", ["deltas", "snapshots"])
def test_occupancy_join_is_independent_of_topic_delivery_order(
    spark, tmp_path, location, progress, leading
):
    logs = {name: LogBuilder(tmp_path / name) for name in ("deltas", "snapshots")}
    for minute, parked, arrival_minute in [
        (0, 5, 1),
        (0, 99, 2),
        (4, 6, 5),
        (3, 99, 6),
        (4.5, None, 6),
        (40, 7, 40),
    ]:
        logs["snapshots"].add_snapshot(
            "A", at(minute), parked, arrives=at(arrival_minute)
        )
    for arrival_minute in 0.5, 4, 5, 14, 14.01, 40:
        add_delta(logs["deltas"], "A", 1, 0, arrives=at(arrival_minute))
    sources = [StoredLog(log.path) for log in logs.values()]
    for name in sorted(logs, key=lambda name: name != leading):
        logs[name].deliver()
        start_occupancy_join(spark, *sources, location, progress).awaitTermination()

    job = OccupancyJoin(spark, location, progress)
    assert sorted(collect_rows(job.held.read(), "is_delta", "msg_ts")) == [
        (False, at(40)),
        (True, at(40)),
    ]
    job.flush()
    add_delta(logs["deltas"], "A", 1, 0, arrives=at(41))
    logs["deltas"].deliver()
    job.start(*sources).awaitTermination()
    job.flush()
    job.flush()
    counts = [
        count
        for _, count in sorted(
            collect_rows(job.joined.read(), "msg_offset", "tot_prk_cnt")
        )
    ]
    assert counts == [None, 5, 6, 6, None, 7, 7]


def test_finish_occupancy_join_raises_on_incomplete_micro_batch(
    spark, tmp_path, location, progress
):
    deltas = LogBuilder(tmp_path / "deltas")
    snapshots = LogBuilder(tmp_path / "snapshots")
    snapshots.add_snapshot("A", at(0), 5, arrives=at(1))
    add_delta(deltas, "A", 1, 0, arrives=at(2))
    sources = deltas.deliver(), snapshots.deliver()
    with crash_on_move_to("held/commits"):
        start_occupancy_join(spark, *sources, location, progress).awaitTermination()
    with pytest.raises(RuntimeError, match="start it again"):
        finish_occupancy_join(spark, location, progress)
    start_occupancy_join(spark, *sources, location, progress).awaitTermination()
    assert collect_rows(
        finish_occupancy_join(spark, location, progress), "tot_prk_cnt"
    ) == [(5,)]
