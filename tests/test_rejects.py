"""Tests for quarantining snapshots. The corrupted records are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from spokewise.plans.stations import snapshots
from tests.builders import at, collect_rows


@pytest.mark.parametrize("copies_per_task", [2, 100])
def test_duplicates_are_classified_against_first_record(
    spark, log, monkeypatch, no_broadcasts, copies_per_task
):
    monkeypatch.setattr(snapshots, "_COPIES_PER_TASK", copies_per_task)
    for station, value in (
        ("A", "1"),
        ("A", "2"),
        ("A", "1"),
        ("B", None),
        ("B", None),
        ("C", "1"),
        (None, "1"),
    ):
        log.add(value, {"STT_ID": station, "CRT_DTTM": str(at(0))})
    log.add_snapshot("A", "yesterday", 1)
    reasons = sorted(
        collect_rows(snapshots.rejects(log.records(spark)), "msg_offset", "reason")
    )
    assert reasons == [
        (1, "conflict"),
        (2, "repeat"),
        (4, "repeat"),
        (6, "no_station"),
        (7, "bad_tick"),
    ]


def test_valid_unique_records_are_filtered_out_before_payload_shuffle(spark, log):
    for station in [*"ABCDEFA", None]:
        log.add_snapshot(station, at(0), 1)
    parsed_df = snapshots.parse_snapshots(log.records(spark), fields=())
    candidates_df = snapshots._find_reject_candidates(
        parsed_df, parsed_df.filter(col("msg_offset") == 0)
    )
    assert sorted(collect_rows(candidates_df, "msg_offset")) == [(0,), (6,), (7,)]
