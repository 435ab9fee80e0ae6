"""Tests for consuming and monitoring topics. The corrupted payloads are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from spokewise.plans.topics.follow import (
    decoded_table,
    line_table,
    start_line_copy,
    start_topic_decode,
)
from spokewise.plans.topics.monitoring import (
    DataLossError,
    field_profile,
    measure_lag,
    offset_gaps,
    start_offset_progress,
)
from spokewise.streaming.offsets import offset_table
from tests.builders import at, crash_on_move_to, collect_rows
from tests.oracle import assert_same_rows


def test_decoding_defaults_to_small_micro_batches(spark, log, location, progress):
    for _ in range(1200):
        log.add(b"\xff", key=b"")
    batch_sizes = {}
    start_topic_decode(
        spark, log.deliver(), location, progress, report=batch_sizes.__setitem__
    ).awaitTermination()
    assert sum(batch_sizes.values()) == 1200 and max(batch_sizes.values()) <= 500
    assert (
        collect_rows(decoded_table(spark, location).read(), "key", "value")
        == [("", "\N{REPLACEMENT CHARACTER}")] * 1200
    )


def test_line_copy_ingests_each_new_file_once(spark, tmp_path, location, progress):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in ("first", b"a\n\na\n"), ("second", b"b\r\nc\rd\n"):
        (input_dir / name).write_bytes(content)
        start_line_copy(spark, str(input_dir), location, progress).awaitTermination()
    assert sorted(collect_rows(line_table(spark, location).read())) == [
        (line,) for line in ["", "a", "a", "b", "c", "d"]
    ]


def test_offset_progress_keeps_idle_partitions_and_is_idempotent_on_retry(
    spark, log, location, progress
):
    log.add(None, partition=0, skip=10)
    log.add(None, partition=1)
    start_offset_progress(spark, [log.deliver()], location, progress).awaitTermination()
    log.add(None, partition=0, skip=5)
    sources = [log.deliver()]
    with crash_on_move_to("output/commits", completed=True):
        start_offset_progress(spark, sources, location, progress).awaitTermination()
    start_offset_progress(spark, sources, location, progress).awaitTermination()
    expected = [
        ("log", 0, 10, 17, 2, at(seconds=3)),
        ("log", 1, 0, 1, 1, at(seconds=2)),
    ]
    assert sorted(collect_rows(offset_table(spark, location).read())) == expected


def test_lag_counts_unread_records_and_ignores_offset_gaps(
    spark, log, location, progress
):
    log.add(None, partition=0)
    log.add(None, partition=1)
    start_offset_progress(spark, [log.deliver()], location, progress).awaitTermination()
    log.add(None, partition=0, skip=100)
    log.add(None, partition=2)
    log.add(None, partition=0)
    lag = collect_rows(measure_lag(spark, log.deliver().path, location).drop("topic"))
    assert sorted(lag) == [(0, 1, 2, 2), (1, 1, 0, 0), (2, None, 1, 0)]


def test_offset_gaps_reports_or_raises_on_data_loss(spark, log):
    for skip in 65_534, 0, 0, 2, 1_000_000:
        log.add(None, skip=skip)
    log_df = log.records(spark).withColumn("log_name", lit("log"))
    assert sorted(
        collect_rows(offset_gaps(log_df), "first_missing", "missing_cnt")
    ) == [(65_537, 2), (65_540, 1_000_000)]
    assert offset_gaps(log_df.filter("msg_offset < 65537"), fail_on_loss=True).isEmpty()
    with pytest.raises(DataLossError, match="1000002 records"):
        offset_gaps(log_df, fail_on_loss=True)


def test_field_profile_distinguishes_strings_from_other_json_types(spark, log):
    edge_case_payload = r'{"a": "1", "a": "2", "b\"": "true", "c": "[]", "d": 1e999, "e": {"x": 1, "x": 2}}'
    for payload in edge_case_payload, "{}", "[]", None:
        log.add(payload)
    profile_df = field_profile(log.records(spark).withColumn("log_name", lit("log")))
    field_types = [
        ("a", "string"),
        ('b"', "string"),
        ("c", "string"),
        ("d", "number"),
        ("e", "object"),
    ]
    expected = [
        (*name_and_type, 1)
        for name_and_type in [*field_types, (None, "unreadable"), (None, "absent")]
    ]
    assert_same_rows(
        collect_rows(profile_df, "field_name", "json_type", "record_cnt"), expected
    )
