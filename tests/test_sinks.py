"""Tests that table sinks stay consistent across retries and crashes."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from spokewise.filesystem import Folder
from spokewise.sinks.compaction import compact
from spokewise.sinks.parquet import CatalogTable, ParquetTable
from spokewise.sinks.versions import VersionedTable, hash_partition
from spokewise.streaming.runner import append_to
from tests.builders import crash_on_move_to, make_df, collect_rows
from tests.oracle import assert_same_rows

SCHEMA = "hh string, n int"
ROWS = [("07", 1), ("07", 1), ("08", None), ("a b:'c", 3), (None, 4)]


@pytest.fixture(params=["folder", "catalog"])
def hourly(request, spark, table, location):
    if request.param == "folder":
        return ParquetTable(spark, location, SCHEMA, ["hh"]).create()
    return CatalogTable(spark, table, location, SCHEMA, ["hh"]).create()


def count_files_per_partition(location: str) -> Counter:
    return Counter(file.parent.name for file in Path(location).glob("hh=*/*.parquet"))


@pytest.mark.parametrize("crash", [("receipt", 0), ("hh=", 0), ("hh=", 2)])
def test_append_once_is_idempotent_on_retry(spark, hourly, progress, crash):
    receipts = Folder(spark, progress)
    df = make_df(spark, ROWS, SCHEMA).select("n", "hh")
    assert collect_rows(hourly.read()) == []
    with crash_on_move_to(*crash):
        hourly.append_once(df, receipts, "receipt")
    hourly.append_once(df, receipts, "receipt")
    assert not hourly.append_once(df, receipts, "receipt")
    assert_same_rows(collect_rows(hourly.read()), ROWS)


def test_replace_partitions_preserves_other_partitions(spark, hourly):
    hourly.replace(make_df(spark, [("07", 1), ("08", 2)], SCHEMA))
    hourly.replace_partitions(make_df(spark, [("08", 3), ("09", 4)], SCHEMA))
    assert sorted(collect_rows(hourly.read())) == [("07", 1), ("08", 3), ("09", 4)]
    hourly.replace(make_df(spark, [("10", 5)], SCHEMA))
    assert collect_rows(hourly.read()) == [("10", 5)]


def test_replace_rejects_directory_with_unrelated_files(spark, hourly, location):
    unrelated_file = Path(location, "export.csv")
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="export.csv"):
        hourly.replace(make_df(spark, ROWS, SCHEMA))
    assert unrelated_file.exists()


def test_append_prunes_old_receipts_from_same_run(spark, hourly, progress):
    append = append_to(hourly, progress)
    for batch_id in range(4):
        append(make_df(spark, [("07", batch_id)], SCHEMA), batch_id)
    assert Folder(spark, progress).data_files() == [
        "receipts/rows/2.json",
        "receipts/rows/3.json",
    ]
    assert hourly.read().count() == 4


def test_catalog_table_rejects_same_name_at_different_location(spark, table, location):
    CatalogTable(spark, table, location, SCHEMA).create()
    with pytest.raises(ValueError, match="is stored at"):
        CatalogTable(spark, table, f"{location}-elsewhere", SCHEMA).create()


def test_catalog_table_discovers_existing_partitions(spark, table, tmp_path):
    location = str(tmp_path / "old files")
    ParquetTable(spark, location, SCHEMA, ["hh"]).append(make_df(spark, ROWS, SCHEMA))
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                CatalogTable(spark, table, location, SCHEMA, ["hh"]).create().read()
            ),
            ROWS,
        )


def test_failed_commit_leaves_previous_version_readable(spark, location):
    versioned_table = VersionedTable(spark, location, "id bigint")
    assert versioned_table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, location)
    versioned_table.write(spark.range(1), marks={"note": 1})
    with crash_on_move_to("commits"):
        versioned_table.write(spark.range(5))
    assert collect_rows(VersionedTable.open(spark, location).read()) == [(0,)]
    assert versioned_table.latest().marks == {"note": 1}
    assert not versioned_table.write(spark.range(9), 0)


def test_retention_only_expires_versions_from_same_run(spark, location):
    VersionedTable(spark, location, "id bigint").write(spark.range(1))
    second_run_table = VersionedTable(spark, location, "id bigint", keep=2)
    for row_count in range(2, 6):
        second_run_table.write(spark.range(row_count))
    assert second_run_table.versions() == [0, 3, 4]
    assert len(second_run_table.folder.children("data")) == 3
    assert second_run_table.before(4).rows.count() == 4


def test_upsert_rewrites_only_affected_partitions(spark, location):
    target = VersionedTable(spark, location, "day string, id int, n int", keep=2)

    def upsert(version, *rows):
        target.upsert(
            make_df(spark, list(rows), target.schema),
            ["day", "id"],
            hash_partition("day", 64),
            version,
        )
        return set(target.read().inputFiles())

    target.write(make_df(spark, [("mon", 1, 1), (None, 1, 1)], target.schema))
    initial_files = upsert(1, ("tue", 1, 1), ("tue", 2, 1))
    for version in 2, 3, 4, 4:
        assert len(upsert(version, ("tue", 2, version)) & initial_files) == 2
    upsert(5)
    assert_same_rows(
        collect_rows(target.read()),
        [("mon", 1, 1), (None, 1, 1), ("tue", 1, 1), ("tue", 2, 4)],
    )
    assert target.versions() == [4, 5] and len(target.folder.data_files("data")) == 3


@pytest.fixture
def fragments(spark, hourly):
    rows = [("07", n // 2) for n in range(25)] + [("08", n) for n in range(10)]
    for batch_index in range(5):
        hourly.append(make_df(spark, rows[batch_index::5], SCHEMA))
    return rows


def test_compaction_minimizes_file_count_and_preserves_rows(
    hourly, location, fragments
):
    compact(hourly, rows_per_file=10)
    assert count_files_per_partition(location) == {"hh=07": 3, "hh=08": 1}
    compacted_files = hourly.folder.data_files()
    compact(hourly, rows_per_file=10)
    assert hourly.folder.data_files() == compacted_files
    assert_same_rows(collect_rows(hourly.read()), fragments)


def test_compaction_rerun_recovers_rows_lost_in_crash(
    spark, hourly, location, fragments
):
    original_replace_partitions = hourly.replace_partitions

    def crash_after_partial_write(df, **options):
        original_replace_partitions(df.filter("hh = '07' AND n < 2"), **options)
        raise OSError("simulated crash")

    with patch.object(
        hourly, "replace_partitions", crash_after_partial_write
    ), pytest.raises(OSError):
        compact(hourly, rows_per_file=100)
    hourly.append(make_df(spark, [("07", 99)], SCHEMA))
    compact(hourly, rows_per_file=100)
    assert_same_rows(collect_rows(hourly.read()), [*fragments, ("07", 99)])
    assert count_files_per_partition(location) == {"hh=07": 1, "hh=08": 1}
