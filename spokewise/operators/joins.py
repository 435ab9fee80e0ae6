"""Join helpers that broadcast tables after checking their size, and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from spokewise.functions.clock import period_index
from spokewise.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.spokewise.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's size, serialised as JSON, is within the broadcast limit.

    Measuring triggers a job, so pass a DataFrame that is stored, cached or checkpointed. Files whose
    on-disk size already exceeds the limit are not read.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    plan = df._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() == "LogicalRelation"
        and int(str(plan.stats().sizeInBytes())) > limit_bytes
    ):
        return False
    size_bytes = df.select(
        F.sum(octet_length(to_json(struct("*"), {"ignoreNullFields": "false"})))
    ).first()[0]
    return (size_bytes or 0) <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the limit; otherwise leave it to be shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join ``df``, whose keys may be skewed, to ``lookup``, which has only a few rows per key.

    A small lookup table is broadcast. Otherwise ``df`` is salted by the ``spread_by`` columns, which should
    distinguish its rows, and each lookup row is replicated only for the salts that occur with its key.
    Hot keys are then distributed across all tasks, while rare keys are not replicated.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), "left")
    num_salts = shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(num_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def index_intervals(intervals: DataFrame, key: str, bucket_seconds: int) -> DataFrame:
    """Index each key's disjoint ``[valid_from, valid_to]`` intervals by the time buckets they overlap."""
    buckets = sequence(
        period_index("valid_from", bucket_seconds),
        period_index("valid_to", bucket_seconds),
    )
    interval = struct(*[name for name in intervals.columns if name != key])
    bucketed = intervals.filter(col("valid_from") <= col("valid_to")).withColumn(
        "_bucket", explode(buckets)
    )
    return bucketed.groupBy(key, "_bucket").agg(
        collect_list(interval).alias("_intervals")
    )


def lookup_as_of(
    events: DataFrame, index: DataFrame, key: str, time_col: str, bucket_seconds: int
) -> DataFrame:
    """Add the struct ``as_of``: the indexed interval for the event's key that contains its timestamp, or null.

    Uses an equi-join, so each event is compared only with the few intervals in its own bucket.
    """
    bucketed = events.withColumn("_bucket", period_index(time_col, bucket_seconds))
    matching_intervals = F.filter(
        "_intervals",
        lambda interval: col(time_col).between(
            interval["valid_from"], interval["valid_to"]
        ),
    )
    joined = skew_safe_left_join(
        bucketed, index, [key, "_bucket"], spread_by=events.columns
    )
    return joined.select(*events.columns, get(matching_intervals, 0).alias("as_of"))
