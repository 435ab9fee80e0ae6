"""Tests for the consumer's write overhead when a change message is redelivered."""

from __future__ import annotations

from spokewise.plans.stations.change_feed import (
    change_totals_table,
    start_change_consumer,
)
from tests.builders import at, collect_rows


def test_redelivery_does_not_rewrite_totals(spark, log, location, progress):
    files = []
    for _ in range(2):
        value = {
            "rent_cnt": 2,
            "return_cnt": 0,
            "lst_prk_cnt": 5,
            "crt_dttm": f"{at(0).isoformat()}Z",
        }
        log.add(value, {"stt_id": "A", "ymd": "20250301", "hh": "10"})
        start_change_consumer(
            spark, log.deliver(), location, progress
        ).awaitTermination()
        totals_df = change_totals_table(spark, location).read()
        assert collect_rows(totals_df) == [("A", "20250301", "10", 1, 2, 0, 5)]
        files.append(totals_df.inputFiles())
    assert files[0] == files[1]
