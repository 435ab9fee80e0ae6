"""Tests for table, CSV, topic and replay sources."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from spokewise.functions.clock import HOUR
from spokewise.operators.records import ARRIVAL_ORDER
from spokewise.session import shared_folder
from spokewise.sources.csv import parse_export, read_csv
from spokewise.sources.replay import StoredLog, stored_log, unordered_log
from spokewise.sources.tables import as_struct, literal_table, sql_over_views
from spokewise.sources.topics import RECORD_SCHEMA, FolderTopic, KafkaTopic, scan_log
from spokewise.streaming.runner import for_each_batch
from tests.builders import LogBuilder, at, crash_on_move_to, make_df, collect_rows
from tests.oracle import assert_same_rows


def collect_micro_batches(spark, source, checkpoint_dir, cap=None) -> list[list[tuple]]:
    """Run the stream once and return the sorted arrival-order keys of each micro-batch."""
    batches = []
    stream_df = source.stream(spark, checkpoint_dir, cap)

    def collect_batch(batch_df, batch_id):
        batches.append(sorted(collect_rows(batch_df, *ARRIVAL_ORDER)))

    for_each_batch(stream_df, collect_batch, checkpoint_dir).awaitTermination()
    return batches


def test_replay_respects_arrival_order_and_batch_size_limit(spark, log, progress):
    rng = Random(3)
    for _ in range(60):
        log.add("x", arrives=at(seconds=rng.randrange(6)), partition=rng.randrange(3))
    expected = sorted(collect_rows(log.records(spark), *ARRIVAL_ORDER))
    batches = collect_micro_batches(spark, StoredLog(log.path), progress, cap=7)
    assert max(map(len, batches)) == 7
    assert [arrival_key for batch in batches for arrival_key in batch] == expected


def test_large_micro_batch_spans_multiple_files_within_size_limit(
    spark, data_dir, progress
):
    batches = collect_micro_batches(
        spark, stored_log(data_dir, "station_snapshots"), progress, cap=10_000
    )
    replayed = [arrival_key for batch in batches for arrival_key in batch]
    assert replayed == sorted(
        collect_rows(scan_log(spark, data_dir, "station_snapshots"), *ARRIVAL_ORDER)
    )
    assert max(map(len, batches)) <= 10_000
    assert len(list(Path(progress).glob("backlog/released/*/*/*.parquet"))) > len(
        batches
    )


def test_time_based_replay_emits_one_micro_batch_per_non_empty_period(
    spark, log, progress
):
    for minute in [0, *[61] * 9_000, 119.99, 300, 300]:
        log.add("x", arrives=at(minute))
    assert [
        len(batch)
        for batch in collect_micro_batches(spark, log.deliver(period=HOUR), progress)
    ] == [1, 9_001, 2]


def test_start_latest_skips_backlog_only_on_first_run(spark, log, progress):
    log.add("backlog")
    assert collect_micro_batches(spark, log.deliver(start="latest"), progress) == []
    log.add("while stopped")
    assert collect_micro_batches(spark, log.deliver(start="latest"), progress) == [
        [(at(seconds=2), 0, 1)]
    ]
    assert (
        collect_micro_batches(spark, StoredLog(log.path, start="latest"), progress)
        == []
    )


def test_replay_does_not_merge_or_duplicate_batches_after_crash(spark, log, progress):
    for _ in range(7):
        log.add("x")
    source, sizes = log.deliver(), []

    def run_stream():
        stream_df = source.stream(spark, progress, cap=2)
        for_each_batch(
            stream_df, lambda batch_df, _: sizes.append(batch_df.count()), progress
        ).awaitTermination()

    with crash_on_move_to("released", after=2, completed=True):
        run_stream()
    run_stream()
    assert sizes == [2, 2, 2, 1]


@pytest.mark.parametrize("files, sizes", [(1, [1]), (6, [2, 2, 2])])
def test_unordered_log_is_read_in_place_within_byte_limit(
    spark, tmp_path, progress, files, sizes
):
    log = LogBuilder(tmp_path / "many.parquet")
    for _ in range(files):
        log.add("x")
        log.deliver()
    topic = replace(
        unordered_log(str(tmp_path), "many"),
        batch_bytes=Path(log.path, "0.parquet").stat().st_size * 5 // 2,
    )
    assert [
        len(batch) for batch in collect_micro_batches(spark, topic, progress)
    ] == sizes
    assert not list(Path(progress).rglob("*.parquet"))


def test_folder_topic_raises_when_batch_size_limit_cannot_be_enforced(
    spark, log, progress
):
    for _ in range(3):
        log.add("x")
    path = log.deliver().path
    with pytest.raises(ValueError, match="cannot keep a cap of 500"):
        FolderTopic(path).stream(spark, progress, cap=500)
    with pytest.raises(Exception, match="more than 2 records"):
        collect_micro_batches(
            spark, FolderTopic(path, records_per_file=2), progress, cap=2
        )


def test_folder_topic_start_latest_does_not_read_existing_files(
    spark, tmp_path, progress
):
    log = LogBuilder(tmp_path / "spaced name")
    Path(log.path, "earlier.parquet").write_text(
        "not Parquet, so reading it would fail"
    )
    topic = FolderTopic(log.path, start="latest")
    assert collect_micro_batches(spark, topic, progress) == [[]]
    log.add("x")
    log.deliver()
    assert collect_micro_batches(spark, topic, progress) == [[(at(seconds=1), 0, 0)]]


def test_folder_topic_publishes_and_streams_messages(spark, location, progress):
    topic = FolderTopic(location, records_per_file=2)
    assert collect_rows(topic.messages(spark)) == []
    with pytest.raises(FileNotFoundError):
        topic.stream(spark, progress, cap=None)
    messages = [(None, "v"), ("k", None), ("k", "é"), ("k", "é"), ("", "")]
    topic.publish(
        make_df(spark, messages, "msg_key string, msg_value string").coalesce(1)
    )
    assert_same_rows(collect_rows(topic.messages(spark)), messages)
    assert sorted(map(len, collect_micro_batches(spark, topic, progress, cap=3))) == [
        1,
        2,
        2,
    ]


def test_kafka_stream_matches_stored_log_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    session = Mock()
    reader = session.readStream.format.return_value.options
    reader.return_value.load.return_value = make_df(spark, [], kafka_schema)

    records_df = KafkaTopic("one:9092", "docks", start="latest").stream(
        session, "unused", 500
    )
    assert records_df.schema == as_struct(RECORD_SCHEMA)
    session.readStream.format.assert_called_once_with("kafka")
    assert reader.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "docks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_publish_writes_to_configured_kafka_topic(spark):
    messages_df = Mock()
    KafkaTopic("one:9092", "changes").publish(messages_df)
    writer = messages_df.select.return_value.write
    writer.format.assert_called_once_with("kafka")
    assert writer.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "changes",
    }


def test_read_csv_casts_each_field_independently(spark, tmp_path):
    records = [
        '"a,""b""\nc\\",1,2025-03-01 10:00:00',
        '"",17.0,1740823200000',
        " x ",
        "#y,+2,,surplus",
        ",,",
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(["other,header,names", *records, ""])
    )
    assert_same_rows(
        collect_rows(
            read_csv(spark, str(tmp_path), "text string, n int, time timestamp")
        ),
        [
            ('a,"b"\nc\\', 1, at()),
            (None, None, None),
            (" x ", None, None),
            ("#y", 2, None),
            (None, None, None),
        ],
    )


def test_random_csv_fields_round_trip_through_files_and_archives(spark, tmp_path):
    rng = Random(8)
    schema = "a string, b string, c string"
    rows = [
        [
            "".join(rng.choices('a "",\n\r\\\t#\x00é\uffff', k=rng.randrange(5)))
            for _ in "abc"
        ]
        for _ in range(500)
    ]
    records = [
        "a,b,c",
        *[
            ",".join('"' + field.replace('"', '""') + '"' for field in row)
            for row in rows
        ],
    ]
    expected = [tuple(field or None for field in row) for row in rows]

    (tmp_path / "export.csv").write_bytes(
        "".join(f"{record}\n" for record in records).encode()
    )
    assert_same_rows(collect_rows(read_csv(spark, str(tmp_path), schema)), expected)
    archive_rows = [
        ("export.csv", record_no, record) for record_no, record in enumerate(records)
    ]
    archive_df = make_df(
        spark, archive_rows, "file_name string, record_no bigint, csv_text string"
    )
    assert_same_rows(collect_rows(parse_export(archive_df, schema), *"abc"), expected)


def test_literal_table_preserves_schema_when_empty(spark):
    schema = "name string, age int, married boolean"
    rows = [("a", 20, False), (None, None, None)]
    assert collect_rows(literal_table(spark, rows, schema)) == rows
    empty_df = literal_table(spark, [], schema)
    assert empty_df.isEmpty() and empty_df.schema.toNullable() == as_struct(schema)


def test_temp_views_are_dropped_after_query_is_built(spark):
    total_df = sql_over_views("SELECT sum(id) FROM numbers", numbers=spark.range(4))
    assert not spark.catalog.tableExists("numbers")
    assert collect_rows(total_df) == [(6,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
