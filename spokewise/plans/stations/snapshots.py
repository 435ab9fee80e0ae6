"""Parse and deduplicate raw snapshot records into one typed reading per station and snapshot time.

A producer publishes the occupancy of all stations every few minutes. All records in one snapshot
share a timestamp. Records can be duplicated or malformed, so the first to arrive per station and
snapshot time is kept as the *reading*, and all others are quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.clock import time_partition_columns
from spokewise.functions.scalars import cast_int, parse_timestamp
from spokewise.operators.joins import broadcast_if_small, skew_safe_left_join
from spokewise.operators.layout import cut_lineage, limit_output_files, small_tasks
from spokewise.operators.ordered import before, with_previous_value, cumulative_frame
from spokewise.operators.records import ARRIVAL_ORDER, arrival, extract_json_paths
from spokewise.operators.relational import first_per_key
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import ParquetTable
from spokewise.sources.topics import read_log

SNAPSHOT_LOG = "station_snapshots"
READING_KEY = ("stt_id", "crt_dttm")
VALUE_FIELDS = ("stt_nm", "tot_rack_cnt", "tot_prk_cnt", "stt_lttd", "stt_lgtd")
HOURLY = ("ymd", "hh")

READING_SCHEMA = (
    "stt_id string, crt_dttm timestamp, stt_nm string, tot_rack_cnt int, tot_prk_cnt int, "
    "stt_lttd string, stt_lgtd string, ymd string, hh string"
)
QUARANTINE_SCHEMA = (
    "partition_no int, msg_offset bigint, reason string, stt_id string, crt_dttm timestamp, "
    "msg_key binary, msg_value binary"
)

# Hot key threshold: the maximum number of records per station and snapshot time to shuffle to a single task.
_COPIES_PER_TASK = 100_000

# Size of the duplicate-key Bloom filter in 64-bit words. This bounds the size of its broadcast.
_BLOOM_FILTER_WORDS = 1 << 20


def parse_snapshots(
    records: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Parse the station and snapshot time from the key and ``fields`` from the value. Malformed values become null.

    If ``fields`` is empty, the value is not parsed, so it can be pruned from the scan of a stored log.
    """
    paths = {name: f"msg_key.{name.upper()}" for name in READING_KEY}
    paths |= {name: f"msg_value.{name.upper()}" for name in fields}
    return extract_json_paths(
        records,
        paths,
        {
            "crt_dttm": parse_timestamp,
            "tot_rack_cnt": cast_int,
            "tot_prk_cnt": cast_int,
        },
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first record to arrive per station and snapshot time. State rows have no arrival order and sort first."""
    return first_per_key(
        snapshots.dropna(subset=READING_KEY), READING_KEY, ARRIVAL_ORDER
    )


def filter_in_order(snapshots: DataFrame) -> DataFrame:
    """Keep records whose snapshot time is later than that of every earlier arrival from the same station."""
    prev_max_ts = F.max("crt_dttm").over(
        before(Window.partitionBy("stt_id").orderBy(*ARRIVAL_ORDER))
    )
    flagged = deduplicate_snapshots(snapshots).withColumn(
        "_advances", prev_max_ts.isNull() | (col("crt_dttm") > prev_max_ts)
    )
    return flagged.filter("_advances").drop("_advances")


def readings(records: DataFrame, fields: Sequence[str] = VALUE_FIELDS) -> DataFrame:
    """Return one row per station and snapshot time with the selected fields."""
    return deduplicate_snapshots(parse_snapshots(records, fields)).select(
        *READING_KEY, *fields
    )


def _find_reject_candidates(
    snapshots: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return records whose key is null or matches a Bloom filter of ``duplicate_keys``, including false positives."""
    key_hash = xxhash64(*READING_KEY)
    word_idx = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_idx = key_hash.bitwiseAND(63).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_idx))
    bloom_filter = duplicate_keys.groupBy(word_idx.alias("_word")).agg(
        bitmask.alias("_bits")
    )
    joined = snapshots.withColumn("_word", word_idx).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.filter(_has_null_key() | (bit_get("_bits", bit_idx) == 1)).select(
        *snapshots.columns
    )


def _has_null_key() -> Column:
    return col("stt_id").isNull() | col("crt_dttm").isNull()


def rejects(records: DataFrame) -> DataFrame:
    """Return the invalid and duplicate records, each with a rejection ``reason``.

    A duplicate is a ``repeat`` if its value is byte-identical to that of the first record for its key, and
    a ``conflict`` otherwise. Only the payloads of reject candidates are shuffled, and only once.
    For hot keys, the first record comes from a join rather than a window, so their rows stay spread across tasks.
    """
    snapshots = parse_snapshots(records, fields=())
    record = struct(arrival().alias("arrival"), "msg_value")
    key_counts = snapshots.dropna(subset=READING_KEY).groupBy(*READING_KEY).count()
    duplicate_keys = cut_lineage(key_counts.filter(col("count") > 1))
    hot_keys = broadcast_if_small(
        duplicate_keys.filter(col("count") > _COPIES_PER_TASK)
    )
    first_records = (
        snapshots.join(hot_keys, list(READING_KEY), "semi")
        .groupBy(*READING_KEY)
        .agg(F.min(record).alias("first"))
    )
    candidates = skew_safe_left_join(
        _find_reject_candidates(snapshots, duplicate_keys),
        cut_lineage(first_records),
        READING_KEY,
        spread_by=ARRIVAL_ORDER,
    )

    should_salt = col("first").isNotNull() | _has_null_key()
    key_window = Window.partitionBy(
        *READING_KEY, when(should_salt, col("msg_offset"))
    ).orderBy(*ARRIVAL_ORDER)
    with_first = candidates.withColumn(
        "first", coalesce("first", F.min(record).over(cumulative_frame(key_window)))
    )
    is_duplicate = arrival() > col("first.arrival")
    reason = (
        when(col("crt_dttm").isNull(), "bad_tick")
        .when(col("stt_id").isNull(), "no_station")
        .when(
            is_duplicate & col("msg_value").eqNullSafe(col("first.msg_value")), "repeat"
        )
        .when(is_duplicate, "conflict")
    )
    return (
        with_first.withColumn("reason", reason).dropna(subset=["reason"]).drop("first")
    )


def store_readings(records: DataFrame, location: str) -> DataFrame:
    """Write the readings partitioned by day and hour, and read them back."""
    table = ParquetTable(records.sparkSession, location, READING_SCHEMA, HOURLY)
    table.replace(readings(records).withColumns(time_partition_columns("crt_dttm")))
    return table.read()


def quarantine_rejects(records: DataFrame, location: str) -> DataFrame:
    """Write the rejected records with their raw payloads, and read them back."""
    table = ParquetTable(records.sparkSession, location, QUARANTINE_SCHEMA)
    with small_tasks(records):
        table.replace(limit_output_files(rejects(records)))
    return table.read()


def read_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot records stored in ``data_dir``."""
    return read_log(spark, data_dir, SNAPSHOT_LOG)


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one typed reading per station and snapshot time, partitioned by day and hour."""
    return store_readings(
        read_snapshot_log(spark, data_dir), Workspace(spark, "readings").output
    )


def station_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected snapshot records and return them with their rejection reasons."""
    quarantined = quarantine_rejects(
        read_snapshot_log(spark, data_dir), Workspace(spark, "rejects").output
    )
    return quarantined.drop("msg_key", "msg_value")


def station_previous_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the station's previous known bike count and its timestamp, even across outages."""
    counts = readings(read_snapshot_log(spark, data_dir), ["tot_prk_cnt"])
    with_previous = with_previous_value(counts, ["stt_id"], "crt_dttm", "tot_prk_cnt")
    return with_previous.withColumnsRenamed(
        {"prev_value": "prev_prk_cnt", "prev_time": "prev_dttm"}
    )
