"""Tests for name counts across stream restarts and the error bounds of approximate counts."""

from __future__ import annotations

from collections import Counter

from spokewise.plans.names.counts import (
    COUNT_SCHEMA,
    UPDATE_SCHEMA,
    start_count_updates,
    start_running_counts,
)
from spokewise.plans.names.estimates import (
    COUNTER_SCHEMA,
    distinct_name_estimates,
    distinct_names_approx,
    frequent_names,
    frequent_names_approx,
    start_frequent_names,
    store_hourly_sketches,
)
from spokewise.plans.names.events import event_table, start_event_archive
from spokewise.plans.names.surges import recent_counts, start_surge_alerts
from spokewise.plans.names.windows import (
    SESSION_SCHEMA,
    WINDOW_SCHEMA,
    start_closed_windows,
    start_name_sessions,
    start_sliding_counts,
    start_watermarked_counts,
    start_window_counts,
)
from spokewise.sinks.parquet import ParquetTable
from spokewise.sinks.versions import VersionedTable
from tests.builders import at, crash_on_move_to, collect_rows
from tests.oracle import assert_same_rows, fetch_sql_rows

# (name, event minute) pairs per micro-batch. The watermark lags, so minute 3 is counted but minute 4 is dropped.
LATE_EVENTS = [[("a", 1), ("b", 2)], [("a", 120)], [("a", 3)], [("a", 4), ("b", 61)]]


def deliver_events(log, events):
    log.add(
        {
            "PERSON": [
                {"NAME": name, "EVN_TS": str(at(minute))} for name, minute in events
            ]
        }
    )
    return log.deliver()


def test_watermarked_counts_emit_updates_and_evict_expired_windows(
    spark, log, location, progress
):
    for events in LATE_EVENTS:
        query = start_watermarked_counts(
            spark, deliver_events(log, events), location, progress
        )
        query.awaitTermination()
    updates = collect_rows(
        ParquetTable(spark, location, WINDOW_SCHEMA).read(),
        "window_start",
        "name",
        "count",
    )
    assert sorted(updates) == [
        (at(0), "a", 1),
        (at(0), "a", 2),
        (at(0), "b", 1),
        (at(60), "b", 1),
        (at(120), "a", 1),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_closed_windows_are_appended_exactly_once_across_restarts(
    spark, log, location, progress
):
    for events in LATE_EVENTS:
        start_closed_windows(
            spark, deliver_events(log, events), location, progress
        ).awaitTermination()
    start_closed_windows(
        spark, deliver_events(log, [("c", 125)]), location, progress, drain=True
    ).awaitTermination()
    closed_windows = collect_rows(
        ParquetTable(spark, location, WINDOW_SCHEMA).read(),
        "window_start",
        "name",
        "count",
    )
    assert sorted(closed_windows) == [
        (at(0), "a", 2),
        (at(0), "b", 1),
        (at(60), "b", 1),
    ]


def make_batch_collector(batches, *columns):
    return lambda batch_df, batch_id: batches.append(collect_rows(batch_df, *columns))


def test_first_micro_batch_has_no_watermark_even_for_pre_epoch_events(
    spark, log, progress
):
    batches = []
    pre_epoch_minute = -56 * 365 * 24 * 60
    source = deliver_events(log, [("a", 7), ("a", pre_epoch_minute), ("a", 1)])
    start_watermarked_counts(
        spark, source, make_batch_collector(batches, "window_start"), progress
    ).awaitTermination()
    assert batches == [[(at(pre_epoch_minute),), (at(0),), (at(5),)]]


def test_callback_receives_complete_counts_in_window_order_across_restart(
    spark, log, progress
):
    windows, totals = [], []
    for minutes in range(100, 0, -5), [0, 100]:
        for minute in minutes:
            log.add({"NAME": ["a"], "EVN_TS": str(at(minute))})
        source = log.deliver()
        start_window_counts(
            spark,
            source,
            make_batch_collector(windows, "window_start", "count"),
            progress,
        ).awaitTermination()
        start_running_counts(
            spark, source, make_batch_collector(totals), f"{progress}-totals"
        ).awaitTermination()
    first_batch = [(at(minute), 1) for minute in range(5, 101, 5)]
    assert windows == [first_batch, [(at(0), 1), *first_batch[:-1], (at(100), 2)]]
    assert totals == [[("a", 20)], [("a", 22)]]


def test_sliding_counts_rewrite_only_changed_hours(spark, log, location, progress):
    counts_table = VersionedTable(spark, location, WINDOW_SCHEMA)
    files = []
    for minutes in [20, 90], [90]:
        for minute in minutes:
            log.add({"NAME": ["a"], "EVN_TS": str(at(minute))})
        start_sliding_counts(
            spark, log.deliver(), location, progress
        ).awaitTermination()
        files.append(set(counts_table.read().inputFiles()))
    expected = [(at(minute), 1 + (minute > 60)) for minute in (10, 15, 20, 80, 85, 90)]
    assert (
        sorted(collect_rows(counts_table.read(), "window_start", "count")) == expected
        and len(files[0] & files[1]) == 1
    )


def test_surge_alerts_keep_prior_hour_baseline_across_restarts(spark, log, progress):
    batches = []
    deliveries = [
        [("a", 0)] * 24 + [(None, 0)] * 9 + [("x", 66)],
        [("x", 66)],
        [("a", 60)] * 5 + [("a", 65)] * 5 + [("x", 130)],
    ]
    for events in deliveries:
        output = make_batch_collector(batches, "window_start", "count", "prior_cnt")
        is_last = events is deliveries[-1]
        start_surge_alerts(
            spark, deliver_events(log, events), output, progress, drain=is_last
        ).awaitTermination()
    assert batches == [[(at(0), 24, 0)], [(at(65), 5, 5)]]
    assert min(collect_rows(recent_counts(spark, progress).read(), "window_start")) == (
        at(60),
    )


def test_archive_stores_each_event_exactly_once_after_crash(
    spark, log, location, progress
):
    start_event_archive(
        spark, deliver_events(log, [("a", 0)]), location, progress
    ).awaitTermination()
    source = deliver_events(log, [("b", 1), ("c", 61)])
    with crash_on_move_to("hh=", after=1):
        start_event_archive(spark, source, location, progress).awaitTermination()
    start_event_archive(spark, source, location, progress).awaitTermination()
    assert sorted(collect_rows(event_table(spark, location).read(), "name", "hh")) == [
        ("a", "10"),
        ("b", "10"),
        ("c", "11"),
    ]


def test_late_event_merges_two_sessions(spark, log, location, progress):
    for events in [("a", 0), ("a", 20), ("a", 30.001), (None, 0)], [("a", 10)]:
        start_name_sessions(
            spark, deliver_events(log, events), location, progress
        ).awaitTermination()
    sessions = collect_rows(VersionedTable(spark, location, SESSION_SCHEMA).read())
    assert sorted(sessions) == [
        ("a", at(0), at(20), 3),
        ("a", at(30.001), at(30.001), 1),
    ]


def test_count_updates_are_written_exactly_once_to_changelog_and_serving_table(
    spark, log, location, progress
):
    serving_path = f"{location}-serving"
    log.add({"NAME": ["a", "a", "b", None]})
    start_count_updates(
        spark, log.deliver(), location, serving_path, progress
    ).awaitTermination()
    log.add({"NAME": ["a", None]}, arrives=at(61))
    source = log.deliver()
    with crash_on_move_to("serving/commits", completed=True):
        start_count_updates(
            spark, source, location, serving_path, progress
        ).awaitTermination()
    start_count_updates(
        spark, source, location, serving_path, progress
    ).awaitTermination()

    updates = [
        (at(0), "a", 2),
        (at(0), "b", 1),
        (at(0), None, 1),
        (at(60), "a", 3),
        (at(60), None, 2),
    ]
    assert_same_rows(
        collect_rows(ParquetTable(spark, location, UPDATE_SCHEMA).read()), updates
    )
    assert_same_rows(
        collect_rows(VersionedTable(spark, serving_path, COUNT_SCHEMA).read()),
        [("a", 3), ("b", 1), (None, 2)],
    )


def test_frequent_names_stay_within_error_bounds_with_bounded_state(
    spark, log, location, progress
):
    exact = Counter()
    for batch_id in range(3):
        names = (
            ["hot"] * 2000
            + ["edge"] * 30
            + ["rare"] * 17
            + [f"once-{batch_id}-{n}" for n in range(3953)]
        )
        exact.update(names)
        log.add({"NAME": [*names, None]})
        start_frequent_names(
            spark, log.deliver(), location, progress
        ).awaitTermination()
        assert VersionedTable(spark, location, COUNTER_SCHEMA).read().count() <= 1000

    estimates = collect_rows(frequent_names(spark, location))
    assert sorted(name for name, *_ in estimates) == ["edge", "hot"]
    assert all(
        total == exact.total() and abs(count - exact[name]) <= total / 1000
        for name, count, total in estimates
    )


def test_frequent_names_approx_respects_frequency_bounds_on_stored_log(spark, data_dir):
    exact = Counter(
        dict(
            fetch_sql_rows(
                "SELECT * FROM ${name_running_counts} WHERE name IS NOT NULL", data_dir
            )
        )
    )
    estimates = dict(
        collect_rows(frequent_names_approx(spark, data_dir), "name", "approx_cnt")
    )
    assert {
        name for name, count in exact.items() if count >= 0.005 * exact.total()
    } <= set(estimates)
    assert all(exact[name] >= 0.003 * exact.total() for name in estimates)


def test_distinct_name_estimates_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        "SELECT date_trunc('hour', evn_ts) AS hour, count(*), count(DISTINCT name) "
        "FROM ${timed_names} WHERE name IS NOT NULL GROUP BY ROLLUP (hour)",
        data_dir,
    )
    estimates = {
        hour: (num_events, num_names)
        for hour, num_events, num_names in collect_rows(
            distinct_names_approx(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact)
    for hour, num_events, num_names in exact:
        assert estimates[hour][0] == num_events and abs(
            estimates[hour][1] - num_names
        ) <= max(2, 0.05 * num_names)


def test_overall_estimate_is_zero_without_events(spark, log, location):
    log.add({"NAME": [None], "EVN_TS": str(at())})
    assert collect_rows(
        distinct_name_estimates(store_hourly_sketches(log.records(spark), location))
    ) == [(None, 0, 0)]
