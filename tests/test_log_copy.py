"""Test the per-task resource settings used when copying a stored log into micro-batches."""

from __future__ import annotations

from spokewise.functions.clock import HOUR
from spokewise.sources.backlog import Backlog
from tests.builders import at


def test_log_is_partitioned_by_period_with_small_splits_and_no_sort(
    spark, log, progress, monkeypatch
):
    original_add, captured_configs = Backlog.add, []

    def spy_add(backlog, records_df, delivery):
        config_keys = (
            "spark.sql.maxConcurrentOutputFileWriters",
            "spark.sql.files.maxPartitionBytes",
        )
        captured_configs.append(
            tuple(map(records_df.sparkSession.conf.get, config_keys))
        )
        original_add(backlog, records_df, delivery)

    monkeypatch.setattr(Backlog, "add", spy_add)
    for hour in [*range(20)] * 2:
        log.add("1", arrives=at(60 * hour))
    log.deliver(period=HOUR).stream(spark, progress, None)
    assert captured_configs == [("16", "16m")]
    batch_sizes_df = (
        spark.read.parquet(f"{progress}/backlog/waiting/{0:012d}")
        .groupBy("cut")
        .count()
    )
    assert [size for _, size in batch_sizes_df.collect()] == [2] * 20
