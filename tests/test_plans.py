"""Tests for query plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from spokewise.plans.hiring.skills import (
    skill_demand,
    skill_demand_sql,
    skill_weekly_trend,
)
from spokewise.plans.people.birth_years import birth_year_histogram
from spokewise.plans.people.profiles import person_demographics
from spokewise.plans.stations.feed_health import feed_ticks
from spokewise.plans.stations.flow import FLOW_SCHEMA, station_flow_capacity
from spokewise.plans.stations.occupancy import fleet_parked_by_tick
from spokewise.plans.stations.rollups import roll_up_days
from spokewise.plans.stations.snapshots import HOURLY, SNAPSHOT_LOG, readings
from spokewise.plans.topics.monitoring import topic_offset_gaps
from spokewise.sinks.parquet import ParquetTable
from spokewise.sources.topics import scan_log
from tests.builders import make_df, plan_of, collect_rows


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \S*\[(.*?)\]", plan)
    return {column for scan in scans for column in re.findall(r"(\w+)#", scan)}


def test_readings_parse_each_payload_once_and_deduplicate_before_single_shuffle(
    spark, data_dir
):
    plan = plan_of(readings(scan_log(spark, data_dir, SNAPSHOT_LOG)))
    assert plan.count("from_json(") == 2
    assert plan.count("Exchange") == 1 and "row_number(), 1, Partial" in plan


def test_computing_flow_from_stored_readings_adds_one_shuffle(spark, data_dir):
    plan = plan_of(station_flow_capacity(spark, data_dir))
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert "BroadcastHashJoin" in plan and "from_json" not in plan


@pytest.mark.parametrize(
    "job, columns",
    [
        (skill_demand, {"job_id", "work_type", "skill_abr"}),
        (skill_demand_sql, {"job_id", "work_type", "skill_abr"}),
        (feed_ticks, {"msg_key", "partition_no", "msg_offset", "msg_ts"}),
        (topic_offset_gaps, {"partition_no", "msg_offset", "msg_ts"}),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, job, columns):
    assert get_scanned_columns(plan_of(job(spark, data_dir))) == columns


@pytest.mark.parametrize(
    "job",
    [
        fleet_parked_by_tick,
        topic_offset_gaps,
        skill_weekly_trend,
        person_demographics,
        birth_year_histogram,
    ],
)
def test_execution_stays_distributed_and_in_jvm(spark, data_dir, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython", plan_of(job(spark, data_dir))
    )


def test_rollup_updates_only_requested_day(spark, tmp_path, location):
    flow_table = ParquetTable(spark, str(tmp_path / "flow"), FLOW_SCHEMA, HOURLY)
    for rent_count, days in (1, None), (5, ["20250302"]):
        rows = [
            {"stt_id": "A", "rent_cnt": rent_count, "ymd": day, "hh": "07"}
            for day in ("20250301", "20250302")
        ]
        flow_table.replace(make_df(spark, rows, FLOW_SCHEMA))
        summary_df = roll_up_days(spark, flow_table.folder.root, location, days)
    assert sorted(collect_rows(summary_df, "ymd", "hh", "rent_cnt")) == [
        ("20250301", "07", 1),
        ("20250302", "07", 5),
    ]
