"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings do not affect results. A micro-batch uses more generated classes than Spark caches by default,
# and call-site capture adds several JVM round trips to every column expression.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For a job's own files. Spark's default 12-byte INT96 timestamps are slower to write and read.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the project defaults. The master and executor sizes come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/spokewise/{prefix}_{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return a local-mode default of one shuffle partition per core, as each adds overhead to every micro-batch."""
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_PARTITIONS_SETTING, None) is None
    ):
        return {_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
    return {}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
