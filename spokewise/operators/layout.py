"""Helpers for partitioning, caching, staging and checkpointing DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from spokewise.filesystem import Folder
from spokewise.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    scratch_folder,
    settings,
    shuffle_partitions,
)

# Log records take about 20x more space in a task's sort buffer or hash table than in files or shuffle blocks.
_SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_ROWS_PER_TASK = 400_000

# With more writers than a boolean partition column has values, a task writes files concurrently and skips the sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit even if an action fails."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(
    rows: DataFrame, folder: str, apart: str | None = None
) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet for reuse across actions, in a new subfolder of ``folder`` that is removed on exit.

    Unlike caching, this uses no executor memory, and individual columns of a large table are faster to read back.
    The files are partitioned by the boolean column ``apart``, if given, so filters on it get partition pruning.
    """
    parent = Folder(rows.sparkSession, folder)
    name = f"_staged-{uuid.uuid4().hex}"
    try:
        with settings(
            rows.sparkSession, PARQUET_TIMESTAMP_SETTINGS | _CONCURRENT_WRITERS_CONF
        ):
            rows.write.parquet(parent.path(f"{name}/rows"), partitionBy=apart)
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            parent.path(f"{name}/rows")
        )
    finally:
        parent.remove(name)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder, where it is kept until the application exits.

    It is written as Parquet, so later steps read only the columns they need and Spark knows its actual
    size. ``DataFrame.checkpoint`` would propagate a size estimate, which every join in a loop multiplies.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "checkpoint")
    rows.write.parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def count_input_splits(scan: DataFrame) -> int:
    """Return the number of partitions in a file scan. No job is triggered as long as the plan has no shuffle."""
    return scan.rdd.getNumPartitions()


@contextmanager
def spread_by(
    scan: DataFrame,
    partitions: int,
    keys: Sequence[str],
    report: Callable[[int, int], None],
) -> Iterator[DataFrame]:
    """Repartition a scan by ``keys`` and cache it, calling ``report`` with the partition counts before and after."""
    with cached(scan.repartition(partitions, *keys)) as repartitioned:
        report(count_input_splits(scan), count_input_splits(repartitioned))
        yield repartitioned


def ensure_parallelism(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a file scan that has far fewer splits than there are cores, before expensive per-row work.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan if 2 * count_input_splits(scan) > cores else scan.repartition(cores, *keys)
    )


@contextmanager
def small_tasks(scan: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark so that task count, rather than task size, scales with a highly compressed input."""
    spark = scan.sparkSession
    num_partitions = max(shuffle_partitions(spark), scan.count() // _ROWS_PER_TASK)
    with settings(
        spark,
        {**_SMALL_SPLITS_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        yield


def limit_output_files(
    rows: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows so that each output partition has few files. Adaptive query execution splits large partitions."""
    return rows.hint("rebalance", *partition_cols)
