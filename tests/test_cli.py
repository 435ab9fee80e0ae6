"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from spokewise.cli import build_parser, jobs, parse_source, parse_target, run_job
from spokewise.sources.replay import StoredLog
from spokewise.sources.topics import FolderTopic, KafkaTopic
from tests.builders import at, make_df, collect_rows


def run_command(spark, *args):
    run_job(spark, **vars(build_parser().parse_args(args)))


def test_parses_uris_into_topics_and_stored_logs():
    kafka_uri = "kafka://one:9092,two:9092/docks?start=latest&fail_on_data_loss=true"
    assert parse_source(kafka_uri) == KafkaTopic(
        "one:9092,two:9092", "docks", "latest", True
    )
    assert parse_source("hdfs:///logs/docks?period=3600") == StoredLog(
        "hdfs:///logs/docks", period=3600
    )
    assert (
        parse_source("folder:/inbox") == parse_target("/inbox") == FolderTopic("/inbox")
    )


def test_streaming_job_runs_to_completion(spark, log, table, location, progress):
    log.add({"name": "Ann"})
    io_args = (
        "--source",
        log.deliver().path,
        "--table",
        table,
        "--location",
        location,
        "--progress",
        progress,
    )
    run_command(
        spark, "start-person-ingest", *io_args, "--cap", "none", "--no-hive-format"
    )
    assert collect_rows(spark.table(table), "name") == [("Ann",)]


def test_batch_job_reads_input_and_saves_result(spark, log, location, tmp_path):
    log.add_snapshot("A", at(), 3)
    output_path = str(tmp_path / "saved")
    run_command(
        spark,
        "store-readings",
        "--records",
        log.deliver().path,
        "--location",
        location,
        "--save",
        output_path,
    )
    assert collect_rows(spark.read.parquet(output_path), "stt_id", "tot_prk_cnt") == [
        ("A", 3)
    ]


def test_publish_rows_accepts_arbitrary_schema(spark, location, tmp_path):
    input_path = str(tmp_path / "rows")
    make_df(spark, [(1, None, "x")], "id int, size int, tag string").write.parquet(
        input_path
    )
    run_command(
        spark,
        "publish-rows",
        "--rows",
        input_path,
        "--keys",
        "id",
        "--values",
        "tag",
        "size",
        "--topic",
        location,
    )
    assert collect_rows(FolderTopic(location).messages(spark)) == [
        ('{"id":1}', '{"tag":"x","size":null}')
    ]


def test_rejects_invalid_options(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["start-station-flow", "--baseline", "guess"])
    assert "invalid choice" in capsys.readouterr().err


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in jobs() if f"`{name}`" not in jobs_doc] == []
