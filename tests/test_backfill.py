"""Tests for backfills: streams with no rate limit, whose micro-batches may exceed cluster memory."""

from __future__ import annotations

from pathlib import Path

from spokewise.plans.stations.live_flow import start_station_flow
from spokewise.streaming.runner import for_each_batch
from tests.builders import at, plan_of, collect_rows


def test_backfill_splits_on_hour_boundaries_unless_hour_exceeds_cap(
    spark, log, progress, monkeypatch
):
    def collect_batch_offsets(minutes):
        batches = []
        for minute in minutes:
            log.add("1", arrives=at(minute))
        offsets_df = log.deliver().stream(spark, progress, None).select("msg_offset")
        for_each_batch(
            offsets_df,
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
            progress,
        ).awaitTermination()
        return [sorted(offset for (offset,) in batch) for batch in batches]

    monkeypatch.setattr("spokewise.sources.replay.BACKFILL_CAP", 3)
    assert collect_batch_offsets([0, 1, 60, 61, 120, 180]) == [[0, 1], [2, 3, 4], [5]]
    assert collect_batch_offsets([240, 241, 242, 243]) == [[6, 7, 8], [9]]


def test_flow_backfill_stages_rows_on_disk_and_cleans_up(
    spark, log, table, location, progress
):
    for minute, parked in (0, 5), (1, 3):
        log.add_snapshot("A", at(minute), parked)
    plans = []
    subscribers = [lambda batch_df, _: plans.append(plan_of(batch_df))]
    query = start_station_flow(
        spark,
        log.deliver(),
        table,
        location,
        progress,
        cap=None,
        subscribers=subscribers,
    )
    query.awaitTermination()
    assert collect_rows(spark.table(table), "crt_dttm", "rent_cnt") == [(at(1), 2)]
    assert len(plans) == 1 and "InMemoryRelation" not in plans[0]
    assert not list(Path(progress).glob("_staged-*"))
