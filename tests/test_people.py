"""Tests for person message streams and birth year simulation."""

from __future__ import annotations

import math

import pytest

from spokewise.functions.rules import native, per_batch, per_value
from spokewise.plans.people.birth_years import (
    birth_year_histogram,
    simulate_birth_years,
)
from spokewise.plans.people.profiles import (
    start_person_ingest,
    start_person_sql,
    start_typed_persons,
)
from tests.builders import crash_on_move_to, collect_rows
from tests.oracle import assert_same_rows, fetch_sql_rows

ANN = {"name": "Ann", "address": {"country": "KR", "city": "X"}, "age": "30"}


def test_ingest_resumes_without_losing_or_duplicating_records(
    spark, log, table, location, progress
):
    saved_counts = {}
    for payloads in [ANN, ANN, "ping"], [{"name": 7, "address": "X", "age": 33.5}]:
        for payload in payloads:
            log.add(payload)
        source = log.deliver()
        with crash_on_move_to("output/part-", completed=True):
            start_person_ingest(
                spark, source, table, location, progress, cap=10
            ).awaitTermination()
        retry_query = start_person_ingest(
            spark,
            source,
            table,
            location,
            progress,
            cap=10,
            report=saved_counts.__setitem__,
        )
        retry_query.awaitTermination()

    assert saved_counts == {0: 3, 1: 1}
    assert_same_rows(
        collect_rows(spark.table(table)),
        [("Ann", "KR", "X", 30)] * 2 + [(None,) * 4, ("7", None, None, None)],
    )


@pytest.mark.parametrize(
    "scope, name", [("session", "batch"), ("global", "global_temp.batch")]
)
def test_sql_runs_on_every_micro_batch_with_session_or_global_view(
    spark, log, progress, scope, name
):
    for _ in range(3):
        log.add(ANN)
    results = []

    def collect_batch(batch_df, batch_id):
        results.extend(collect_rows(batch_df))

    sql = f"SELECT city, sum(age) FROM {name} GROUP BY city"
    start_person_sql(
        spark,
        log.deliver(),
        sql,
        collect_batch,
        progress,
        view="batch",
        scope=scope,
        cap=2,
    ).awaitTermination()
    assert sorted(results) == [("X", 30), ("X", 60)]


def test_simulated_birth_years_are_uniform_and_match_across_rule_implementations(spark):
    rules = [
        wrap(lambda age, year: year - age) for wrap in (native, per_value, per_batch)
    ]
    counts, *other_counts = [
        dict(
            collect_rows(simulate_birth_years(spark, 2025, 510_000, seed=3, rule=rule))
        )
        for rule in rules
    ]
    assert other_counts == [counts, counts]
    assert sorted(counts) == list(range(1965, 2016)) and sum(counts.values()) == 510_000
    assert all(
        abs(count - 10_000) <= 6 * math.sqrt(10_000) for count in counts.values()
    )


def test_simulated_population_size_matches_message_count(spark, data_dir):
    total = sum(
        count for _, count in collect_rows(birth_year_histogram(spark, data_dir))
    )
    assert [(total,)] == fetch_sql_rows(
        "SELECT count(*) FROM person_messages", data_dir
    )


def test_typed_persons_are_emitted_once_across_restart(spark, log, progress):
    batches = []
    for person in {"name": "Ann", "age": 30}, {"name": "Bo", "age": "30"}:
        log.add(person)
        query = start_typed_persons(
            spark,
            log.deliver(),
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
            progress,
        )
        query.awaitTermination()
    assert batches == [[("Ann", None, None, 30)], [("Bo", None, None, None)]]
