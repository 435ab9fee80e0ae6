"""Test the CSV jobs and the postings serving layer. All companies and postings here are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import UTC

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import spark_partition_id

from spokewise.operators.layout import spread_by
from spokewise.plans.hiring.closing import compute_job_ages, compute_survival_curve
from spokewise.plans.hiring.datasets import POSTING_SCHEMA
from spokewise.plans.hiring.directory import colocate_job_tables
from spokewise.plans.hiring.exports import (
    convert_companies,
    count_companies,
    count_full_time,
    start_postings_load,
    upsert_postings,
)
from spokewise.plans.hiring.serving import held_table, register_postings
from spokewise.plans.hiring.skills import SKILL_RANKING_SQL, skill_ranking
from spokewise.sinks.versions import VersionedTable
from spokewise.sources.tables import sql_over_views
from tests.builders import at, crash_on_move_to, make_df, plan_of, collect_rows
from tests.oracle import assert_same_rows

COMPANY_RECORDS = [
    '1,"A, ""B""","two\nlines",3,NY,US',
    "1,,,3.0,NY ,US,,007",
    ",C,,,NY,us",
]
ARCHIVE_SCHEMA = "file_name string, record_no bigint, csv_text string"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_to_inbox(inbox, file_name, records):
    (inbox / file_name).write_text("\n".join(["header", *records, ""]))
    return str(inbox)


def test_convert_companies_is_idempotent(spark, inbox, location):
    export_dir = write_to_inbox(inbox, "companies.csv", COMPANY_RECORDS)
    convert_companies(spark, export_dir, location)
    assert_same_rows(
        collect_rows(
            convert_companies(spark, export_dir, location),
            "name",
            "description",
            "company_size",
            "zip_code",
        ),
        [
            ('A, "B"', "two\nlines", 3, None),
            (None, None, None, "007"),
            ("C", None, None, None),
        ],
    )


def test_drilldown_filters_are_cumulative(spark, inbox):
    assert collect_rows(
        count_companies(spark, write_to_inbox(inbox, "empty.csv", []))
    ) == [(0, 0, 0)]
    export_dir = write_to_inbox(inbox, "companies.csv", COMPANY_RECORDS)
    assert collect_rows(count_companies(spark, export_dir)) == [(3, 2, 1)]
    counts_df = count_companies(
        spark, export_dir, {"in_ny": {"state": "NY"}, "named_c": {"name": "C"}}
    )
    assert counts_df.first().asDict() == {"company_cnt": 3, "in_ny": 2, "named_c": 1}


def test_count_full_time_uses_requested_partition_count(spark, inbox):
    work_types = "Full-time", "Full-time", "full-time", ""
    export_dir = write_to_inbox(
        inbox, "postings.csv", [f"x{',' * 11}{work_type}" for work_type in work_types]
    )
    partition_counts = {}
    assert collect_rows(
        count_full_time(
            spark, export_dir, partitions=4, report=partition_counts.__setitem__
        )
    ) == [(4, 2)]
    assert partition_counts == {1: 4}


def test_repartitioning_colocates_keys_and_reports_partition_counts(spark):
    partition_counts = {}
    with spread_by(
        spark.range(0, 600, 1, 3).selectExpr("id % 50 AS key"),
        6,
        ["key"],
        partition_counts.__setitem__,
    ) as repartitioned_df:
        key_partitions = set(
            collect_rows(repartitioned_df.select("key", spark_partition_id()))
        )
    assert (
        len(key_partitions) == 50
        and {partition for _, partition in key_partitions} == set(range(6))
        and partition_counts == {3: 6}
    )


def test_colocated_tables_are_copartitioned_and_join_without_shuffle(
    spark, table, location, no_broadcasts
):
    postings_df = spark.range(0, 1200, 1, 2).selectExpr(
        "nullif(id, 0) AS job_id", "'Cook' AS title"
    )
    skills_df = spark.range(0, 3000, 1, 3).selectExpr(
        "nullif(id % 1500, 0) AS job_id", "'KNIFE' AS skill_abr"
    )
    database = table.split(".")[0]
    partition_counts = []
    colocate_job_tables(postings_df.limit(5), skills_df, database, location)
    assignments = collect_rows(
        colocate_job_tables(
            postings_df,
            skills_df,
            database,
            location,
            report=lambda *args: partition_counts.append(args),
        )
    )

    assert partition_counts == [("postings", 2, 6), ("job_skills", 3, 6)]
    assert Counter(
        (table_name, row_count) for table_name, _, _, row_count in assignments
    ) == {("postings", 1): 1200, ("job_skills", 2): 1500}
    jobs_per_partition = Counter(
        partition
        for _, partition in {
            (job_id, partition) for _, job_id, partition, _ in assignments
        }
    )
    assert jobs_per_partition.total() == 1500 and all(
        125 <= jobs_per_partition[partition] <= 500 for partition in range(6)
    )
    joined_df = spark.table(f"{database}.postings").join(
        spark.table(f"{database}.job_skills"), "job_id"
    )
    assert "Exchange" not in plan_of(joined_df)


def test_survival_curve_right_censors_open_jobs(spark):
    day = 24 * 60
    spans = [
        (1, 0, 1.5),
        (1, 1, -1),
        (2, 8, None),
        (3, 0, 4),
        (4, 0, 10),
        (5, 10, None),
    ]
    postings = [
        {
            "job_id": job_id,
            "listed_time": at(start * day),
            "closed_time": end and at(end * day),
        }
        for job_id, start, end in spans
    ]
    ages_df = compute_job_ages(
        make_df(spark, postings, POSTING_SCHEMA), at(10 * day).replace(tzinfo=UTC)
    )
    expected = [
        (1, 4, 1, 0, 0.75),
        (2, 3, 0, 1, 0.75),
        (4, 2, 1, 0, 0.375),
        (10, 1, 0, 1, 0.375),
    ]
    assert_same_rows(
        collect_rows(compute_survival_curve(ages_df).drop("level")), expected
    )


def test_each_input_file_is_loaded_exactly_once(
    spark, inbox, table, location, progress
):
    for file_name, records in (
        ("a.csv", ["1,Acme", "1,Acme"]),
        ("b.csv", ["2.0,Late"]),
        ("c.csv", []),
    ):
        start_postings_load(
            spark, write_to_inbox(inbox, file_name, records), table, location, progress
        ).awaitTermination()
    assert_same_rows(
        collect_rows(spark.table(table), "job_id", "company_name"),
        [(1, "Acme"), (1, "Acme"), (None, "Late")],
    )


def test_upsert_is_atomic_and_idempotent(spark, location):
    existing_rows = [
        {"job_id": 1, "title": "old", "views": 5, "listed_time": at(1)},
        {"job_id": 1, "views": 9},
        {"job_id": 2},
    ]
    records = [
        ("a", 0, "header"),
        ("a", 1, "1,Acme,first"),
        ("b", 1, "1,,second"),
        ("b", 2, "3"),
    ]
    export_df = make_df(spark, records, ARCHIVE_SCHEMA)
    upsert_postings(export_df, location, make_df(spark, existing_rows, POSTING_SCHEMA))
    with crash_on_move_to("commits"):
        upsert_postings(make_df(spark, [("c", 1, "1,Lost")], ARCHIVE_SCHEMA), location)
    expected = [(1, "Acme", "second", 5), (2, None, None, None), (3, None, None, None)]
    for merged_df in VersionedTable(
        spark, location, POSTING_SCHEMA
    ).read(), upsert_postings(export_df, location):
        assert (
            sorted(collect_rows(merged_df, "job_id", "company_name", "title", "views"))
            == expected
        )


@pytest.mark.parametrize(
    "level",
    [StorageLevel.MEMORY_ONLY, StorageLevel.DISK_ONLY, StorageLevel.OFF_HEAP],
    ids=str,
)
def test_registered_table_can_be_cached_at_any_storage_level(
    spark, table, location, level
):
    make_df(
        spark, [{"job_id": 1, "title": ""}, {"job_id": 1}], POSTING_SCHEMA
    ).write.parquet(location)
    register_postings(spark, table, location)
    registered_rows = collect_rows(register_postings(spark, table, location))
    database, table_name = table.split(".")
    with held_table(spark, table_name, database, level) as cached_df:
        assert cached_df.storageLevel == level and spark.catalog.isCached(table)
        assert_same_rows(collect_rows(cached_df), registered_rows)
    assert len(registered_rows) == 2
    assert (
        not spark.catalog.isCached(table)
        and spark.catalog.currentDatabase() == "default"
    )


def test_skill_ranking_counts_duplicate_keys_without_join_explosion(spark):
    postings_df = spark.range(100_000).selectExpr(
        "1L AS job_id", "'full_time' AS work_type"
    )
    skills_df = spark.range(100_000).selectExpr(
        "1L AS job_id", "if(id = 0, 'rare', 'common') AS skill_abr"
    )
    expected = [("common", 99_999 * 100_000), ("rare", 100_000)]
    assert collect_rows(skill_ranking(postings_df, skills_df)) == expected
    assert (
        collect_rows(
            sql_over_views(
                SKILL_RANKING_SQL, postings=postings_df, job_skills=skills_df
            )
        )
        == expected
    )
