"""Serve the stored postings to downstream consumers as a catalog table and as messages on a topic."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.layout import cached
from spokewise.operators.records import encode_json
from spokewise.plans.hiring.datasets import POSTINGS, POSTING_SCHEMA
from spokewise.plans.workspace import Workspace
from spokewise.sinks.parquet import CatalogTable
from spokewise.sources.tables import dataset_path, read_dataset, read_table
from spokewise.sources.topics import FolderTopic, MessageTarget

MESSAGE_KEY = ("job_id", "company_id")
MESSAGE_VALUE = ("title", "description", "work_type", "max_salary", "listed_time")


def register_postings(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Register a postings dataset as a catalog table without copying it, and read it by name."""
    return CatalogTable(spark, table, location, POSTING_SCHEMA).create().read()


@contextmanager
def held_table(
    spark: SparkSession,
    table: str,
    database: str | None = None,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> Iterator[DataFrame]:
    """Cache a catalog table for the duration of a ``with`` block, so all queries on it share one scan.

    Caching is lazy: nothing is read until the first query runs.
    ``StorageLevel.OFF_HEAP`` requires ``spark.memory.offHeap.enabled`` and ``.size`` to be set at session startup.
    """
    with cached(read_table(spark, table, database), level) as df:
        yield df


def publish_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    topic: MessageTarget,
) -> None:
    """Publish one message per row, with the given columns as its JSON key and value."""
    topic.publish(encode_json(df, key_cols, value_cols))


def postings_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored postings in a database and read them by unqualified table name."""
    workspace = Workspace(spark, "postings_catalog")
    register_postings(
        spark, workspace.table("postings"), dataset_path(data_dir, POSTINGS)
    )
    with held_table(spark, "postings", database=workspace.database) as postings:
        return postings


def postings_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored postings as JSON and return the published messages."""
    topic = FolderTopic(Workspace(spark, "postings_topic").output)
    publish_rows(
        read_dataset(spark, data_dir, POSTINGS), MESSAGE_KEY, MESSAGE_VALUE, topic
    )
    return topic.messages(spark)
