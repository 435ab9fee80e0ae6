"""Tests for how many times the flow streams scan their rows and how each single pass handles edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise.plans.stations.change_feed import (
    KEY_SCHEMA,
    VALUE_SCHEMA,
    change_totals_table,
    start_change_consumer,
)
from spokewise.plans.stations.flow import flow_rows
from spokewise.plans.stations.late_repair import start_flow_repair
from spokewise.plans.stations.live_flow import quarantine_table, start_station_flow
from spokewise.session import settings
from spokewise.streaming.offsets import offset_table
from tests.builders import LogBuilder, at, make_df, collect_rows
from tests.oracle import assert_same_rows

STATIONS, TICKS = 10, 200
NUM_READINGS = STATIONS * TICKS


def count_rows_read(spark: SparkSession, query: StreamingQuery) -> int:
    """Wait for the query to finish and return the number of rows it read from files, per Spark's task metrics."""
    query.awaitTermination()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(query.runId)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in tracked_stages
    )


def add_snapshots(log: LogBuilder) -> None:
    for tick in range(TICKS):
        for station in range(STATIONS):
            log.add_snapshot(f"S{station}", at(tick), (tick + station) % 7)


def add_change(
    log: LogBuilder,
    station: str | None,
    minute: int,
    rents: int | None,
    stock: int | None = 5,
) -> None:
    value = {
        "rent_cnt": rents,
        "return_cnt": 0,
        "lst_prk_cnt": stock,
        "crt_dttm": f"{at(minute).isoformat()}Z",
    }
    log.add(
        value,
        {"stt_id": station, "ymd": f"{at(minute):%Y%m%d}", "hh": f"{at(minute):%H}"},
    )


def test_repair_scans_history_and_flow_rows_once(spark, log, table, location, progress):
    add_snapshots(log)
    rows_read = count_rows_read(
        spark, start_flow_repair(spark, log.deliver(), table, location, progress)
    )
    # One pass each to parse, build the calendar, store the history, compute flow from it and write the table.
    assert NUM_READINGS <= rows_read < 5.5 * NUM_READINGS
    assert spark.table(table).count() == NUM_READINGS - STATIONS


@pytest.mark.parametrize("cap", [None, 100])
def test_repair_matches_full_rebuild_on_edge_cases(
    spark, log, table, location, progress, cap
):
    def repair_and_verify():
        start_flow_repair(
            spark, log.deliver(), table, location, progress, max_gap=86_400, cap=cap
        ).awaitTermination()
        assert_same_rows(
            collect_rows(spark.table(table)),
            collect_rows(flow_rows(spark.read.parquet(log.path), max_gap=86_400)),
        )

    day_minutes = 24 * 60
    # The malformed records are synthetic.
    log.add(None)
    log.add_snapshot("A", "yesterday", 1)
    repair_and_verify()

    log.add_snapshot(None, at(-10), 1)
    repair_and_verify()

    for minute, parked in (
        (0, 9),
        (10, 8),
        (20, 6),
        (20, 99),
        (30, None),
        (130, 5),
        (day_minutes, 3),
        (day_minutes + 70, None),
    ):
        log.add_snapshot("A", at(minute), parked)
        log.add_snapshot("", at(minute), None)
    repair_and_verify()

    # A record with an earlier arrival time replaces a day's last count, changing the next day before its first new hour.
    log.add_snapshot("A", at(130), 7, arrives=at(-60))
    log.add_snapshot("A", at(day_minutes + 130), 1)
    repair_and_verify()
    assert ("A", at(day_minutes), 4) in collect_rows(
        spark.table(table), "stt_id", "crt_dttm", "rent_cnt"
    )


def test_consumer_scans_stored_changes_once_per_delivery(
    spark, log, location, progress
):
    for _ in range(2):
        for tick in range(TICKS):
            for station in range(STATIONS):
                add_change(log, f"S{station}", tick, 1)
        # Reading one row counts as a full Parquet reader batch, and the default batch size exceeds this dataset.
        with settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": "64"}):
            rows_read = count_rows_read(
                spark, start_change_consumer(spark, log.deliver(), location, progress)
            )
        # One pass each over the messages, the parsed changes and the stored changes.
        assert NUM_READINGS <= rows_read < 3.5 * NUM_READINGS
        assert (
            sum(
                rents
                for (rents,) in collect_rows(
                    change_totals_table(spark, location).read(), "rent_cnt"
                )
            )
            == NUM_READINGS
        )


@pytest.mark.parametrize("cap", [None, 100])
def test_consumer_aggregates_edge_case_messages_and_changes_stored_without_batch_id(
    spark, log, location, progress, cap
):
    stored_df = make_df(
        spark,
        [("C", "20250302", "10", 4, 0, 5, None, None, at(24 * 60))],
        f"{KEY_SCHEMA}, {VALUE_SCHEMA}",
    )
    stored_df.write.partitionBy("ymd").parquet(f"{progress}/changes")
    # The malformed and conflicting messages are synthetic.
    log.add(None)
    add_change(log, None, 0, 1)
    start_change_consumer(
        spark, log.deliver(), location, progress, cap=cap
    ).awaitTermination()
    assert change_totals_table(spark, location).versions() == [0]

    for station, minute, rents in (
        ("A", 0, 2),
        ("A", 0, 2),
        ("A", 0, 3),
        ("A", 60, 1),
        ("", 0, None),
    ):
        add_change(log, station, minute, rents)
    start_change_consumer(
        spark, log.deliver(), location, progress, cap=cap
    ).awaitTermination()
    add_change(log, "A", 0, 1)
    add_change(log, "A", 5, 4, stock=None)
    add_change(log, "C", 24 * 60, 4)
    start_change_consumer(
        spark, log.deliver(), location, progress, cap=cap
    ).awaitTermination()
    assert sorted(collect_rows(change_totals_table(spark, location).read())) == [
        ("", "20250301", "10", 1, None, 0, 5),
        ("A", "20250301", "10", 2, 6, 0, None),
        ("A", "20250301", "11", 1, 1, 0, 5),
        ("C", "20250302", "10", 1, 4, 0, 5),
    ]


def test_flow_stream_tracks_offsets_and_stock_without_extra_scans(
    spark, log, table, location, progress
):
    add_snapshots(log)
    log.add_snapshot("S0", at(3), 1)
    rows_read = count_rows_read(
        spark,
        start_station_flow(spark, log.deliver(), table, location, progress, cap=None),
    )
    # One pass each to parse, find ticks, compute flow, find rejects, fetch their payloads and write the table.
    assert NUM_READINGS <= rows_read < 6.5 * NUM_READINGS
    assert collect_rows(
        quarantine_table(spark, progress).read(), "msg_offset", "reason"
    ) == [(NUM_READINGS, "late")]


@pytest.mark.parametrize("cap", [None, 100])
def test_flow_stream_handles_edge_case_and_duplicate_records(
    spark, log, table, location, progress, cap
):
    def run_stream():
        query = start_station_flow(
            spark, log.deliver(), table, location, progress, baseline="racks", cap=cap
        )
        query.awaitTermination()

    # The malformed record and its duplicate at the same offset are synthetic.
    log.add(None, partition=1, arrives=at(0))
    log.add(None, partition=1, arrives=at(0), skip=-1)
    run_stream()
    for minute, parked in enumerate([9, None, 7, 6, None, None]):
        log.add_snapshot("A", at(minute), parked)
        log.add_snapshot("", at(minute), None)
    run_stream()
    for station, minute, parked in (
        ("A", 5, 99),
        (None, 6, 1),
        ("A", 6, 2),
        ("", 6, 5),
        ("A", 2, 1),
    ):
        log.add_snapshot(station, at(minute), parked)
    run_stream()

    rents = sorted(collect_rows(spark.table(table), "stt_id", "crt_dttm", "rent_cnt"))
    assert [count for *_, count in rents] == [0, 0, 0, 0, 0, 15] + [0, 2, 1, 0, 0, 4]
    reasons = sorted(
        collect_rows(
            quarantine_table(spark, progress).read(),
            "partition_no",
            "msg_offset",
            "reason",
        )
    )
    assert reasons == [
        (0, 13, "no_station"),
        (0, 16, "late"),
        (1, 0, "bad_tick"),
        (1, 0, "bad_tick"),
    ]
    offsets = sorted(collect_rows(offset_table(spark, f"{progress}/offsets").read()))
    assert offsets == [("log", 0, 0, 17, 17, at(0, 17)), ("log", 1, 0, 1, 2, at(0))]
