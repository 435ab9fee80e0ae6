"""Tests for reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

import json
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from spokewise.plans.stations.bulk_moves import classify_moves
from spokewise.plans.stations.change_feed import start_change_feed
from spokewise.plans.stations.flow import FLOW_SCHEMA, flow_table
from spokewise.plans.stations.lost_demand import lost_rents
from spokewise.plans.stations.occupancy import frozen_counts
from spokewise.plans.stations.retention import retain_flow_days
from spokewise.plans.topics.monitoring import partition_load
from spokewise.sinks.parquet import CatalogTable
from spokewise.sources.csv import audit_export
from spokewise.sources.topics import FolderTopic
from tests.builders import at, make_df, plan_of, collect_rows
from tests.oracle import assert_same_rows

COUNTS_SCHEMA = "stt_id string, crt_dttm timestamp, tot_prk_cnt int"


def test_classify_moves_distinguishes_rebalancing_and_glitches_from_riders(spark, log):
    for minute, parked in [
        (0, 10),
        (5, 4),
        (6, None),
        (7, 11),
        (12, 9),
        (17, 3),
        (18, 3),
        (19, 15),
        (30, 2),
    ]:
        log.add_snapshot("A", at(minute), parked)
    log.add_snapshot(None, at(25), 0)
    moves = [
        move[2:] for move in sorted(collect_rows(classify_moves(log.records(spark))))
    ]
    assert moves == [
        ("glitch", 0, 0, -6),
        ("rider", 0, 0, 0),
        ("glitch", 0, 0, 7),
        ("rider", 2, 0, 0),
        ("pickup", 0, 0, -6),
        ("rider", 0, 0, 0),
        ("delivery", 0, 0, 12),
        ("rider", 13, 0, 0),
    ]


def test_lost_rents_at_empty_station_are_estimated_from_baseline_rate(spark):
    counts = [
        ("A", at(minute), parked)
        for minute, parked in [(0, 3), (10, -1), (15, 0), (26, 0), (60, 0), (62, 1)]
    ]
    expected = [
        ("A", "20250301", "10", 300, 18.0, 1.5),
        ("A", "20250301", "11", 120, None, None),
    ]
    assert_same_rows(
        collect_rows(lost_rents(make_df(spark, counts, COUNTS_SCHEMA))), expected
    )


def test_frozen_counts_flags_only_nonzero_counts_unchanged_for_min_duration(spark):
    counts_by_station = {
        "stuck": [4, 4, None, 4, 5],
        "empty": [0] * 5,
        "brief": [4, 4, 4, 5, 5],
    }
    counts = [
        (station, at(3 * i), parked)
        for station, series in counts_by_station.items()
        for i, parked in enumerate(series)
    ]
    frozen_df = frozen_counts(make_df(spark, counts, COUNTS_SCHEMA), min_seconds=540)
    assert collect_rows(
        frozen_df, "stt_id", "tot_prk_cnt", "first_dttm", "last_dttm"
    ) == [("stuck", 4, at(0), at(9))]


def test_partition_load_reports_most_frequent_key(spark, log):
    for key, partition in ("b", 0), ("a", 0), ("b", 0), (None, 1):
        log.add("12345", key, partition=partition)
    load_df = partition_load(log.records(spark).withColumn("log_name", lit("log")))
    assert sorted(collect_rows(load_df)) == [
        ("log", 0, 3, 18, 1.5, "b", 2),
        ("log", 1, 1, 5, 0.5, None, None),
    ]


def test_partition_load_scales_shuffle_partitions_with_input_size(
    spark, log, monkeypatch
):
    for key in range(60):
        log.add("1", f"{key:02d}")
    records_df = log.records(spark).withColumn("log_name", lit("log"))
    monkeypatch.setattr("spokewise.operators.layout._ROWS_PER_TASK", 2)
    with patch("spokewise.plans.topics.monitoring.cut_lineage", plan_of):
        assert re.search(
            r"hashpartitioning\(.*msg_key#\d+, 30\)", partition_load(records_df)
        )
    assert collect_rows(partition_load(records_df)) == [
        ("log", 0, 60, 180, 1.0, "00", 1)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_export_audit_distinguishes_empty_from_unparseable_fields(spark):
    records = [
        ("f", record_no, text)
        for record_no, text in enumerate(["n,text", "1,a", "17.0,", ',""', "many"])
    ]
    audit_df = audit_export(
        make_df(spark, records, "file_name string, record_no bigint, csv_text string"),
        "n int, t string",
    )
    assert sorted(collect_rows(audit_df)) == [("f", "n", 4, 1, 2), ("f", "t", 4, 3, 0)]


def test_include_warmup_publishes_first_tick_with_rack_count_baseline(
    spark, log, table, location, progress
):
    log.add_snapshot("A", at(0), 4, racks=15)
    log.add_snapshot("full", at(0), 9, racks=9)
    topic = FolderTopic(f"{location}-topic")
    start_change_feed(
        spark, log.deliver(), table, location, topic, progress, include_warmup=True
    ).awaitTermination()
    ((key, value),) = collect_rows(topic.messages(spark))
    assert (json.loads(key)["stt_id"], json.loads(value)["rent_cnt"]) == (
        "A",
        11,
    ) and spark.table(table).isEmpty()


def test_flow_table_ddl_supports_hive_format(spark, location):
    statement = flow_table(
        spark, "bikes.flow", location, hive_format=True
    ).declaration()
    assert statement.startswith(
        "CREATE TABLE IF NOT EXISTS `bikes`.`flow` (stt_id STRING,"
    )
    assert statement.endswith(
        f"STORED AS parquet PARTITIONED BY (`ymd`, `hh`) LOCATION 'file:{location}'"
    )


def test_retention_archives_each_day_exactly_once_after_crash(spark, table, location):
    def append_days(*days):
        rows = [
            {"stt_id": "A", "rent_cnt": 2, "return_cnt": 1, "ymd": day, "hh": hh}
            for day in days
            for hh in "78"
        ]
        make_df(spark, rows, FLOW_SCHEMA).write.partitionBy("ymd", "hh").parquet(
            location, mode="append"
        )

    def run_retention():
        totals = sorted(
            collect_rows(
                retain_flow_days(
                    spark, table, location, f"{table}_archive", f"{location}-archive"
                )
            )
        )
        assert {total[3:] for total in totals} == {(2, 4, 2)}
        return [total[1:3] for total in totals]

    append_days("20250227", "20250228", "20250301")
    with patch.object(
        CatalogTable, "unregister", side_effect=OSError("simulated crash")
    ), pytest.raises(OSError):
        run_retention()
    assert (
        run_retention()
        == run_retention()
        == [("20250227", "archive"), ("20250228", "live"), ("20250301", "live")]
    )
    append_days("20250303")
    assert [tier for _, tier in run_retention()] == ["archive"] * 3 + ["live"]
    assert len(list(Path(location).glob("ymd=*"))) == 4
