"""Compaction of the small files that frequent appends create in a partitioned table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, pmod

from spokewise.filesystem import Folder
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.layout import cut_lineage
from spokewise.operators.ordered import cumulative_frame
from spokewise.sinks.parquet import ParquetTable

_STARTED_MARKER = "started.json"
_FINISHED_MARKER = "finished.json"


def compact(table: ParquetTable, rows_per_file: int) -> None:
    """Compact each partition into ``ceil(row count / rows_per_file)`` files.

    Partitions already at the target file count are skipped. Overwriting a partition is not atomic, so its
    rows are first copied to a journal, from which the next run restores any rows lost to an interruption.
    No other writer may modify the table during compaction.
    """
    journal = Folder(table.spark, table.folder.path("_compaction"))
    _restore_interrupted(table, journal)

    df = table.read_with_files()
    files = cut_lineage(_files_to_merge(df, table.partition_by, rows_per_file))
    num_tasks = files.filter(col("_first_row") == 0).agg(F.sum("_wanted")).first()[0]
    if not num_tasks:
        return

    attempt_id = uuid.uuid4().hex
    file_no = floor((col("_first_row") + col("_row")) / rows_per_file)
    with_file_no = df.join(broadcast_if_small(files), "_file").select(
        *table.schema.names, file_no.alias("_file_no")
    )
    with_file_no.write.parquet(journal.path(f"{attempt_id}/rows"))
    journal.write_json(f"{attempt_id}/{_STARTED_MARKER}", {})

    # Assign a partition's output files to consecutive tasks so that no two collide and get written as one file.
    task_id = pmod(F.hash(*table.partition_by) + col("_file_no"), lit(num_tasks)).cast(
        "int"
    )
    staged = table.spark.read.schema(with_file_no.schema).parquet(
        journal.path(f"{attempt_id}/rows")
    )
    table.replace_partitions(staged.repartitionById(num_tasks, task_id), arranged=True)
    journal.write_json(f"{attempt_id}/{_FINISHED_MARKER}", {})
    journal.remove(f"{attempt_id}/{_STARTED_MARKER}")
    journal.remove(attempt_id)


def _files_to_merge(
    df: DataFrame, partition_by: list[str], rows_per_file: int
) -> DataFrame:
    """Return the files in partitions that need compaction, each with its starting row offset in the partition."""
    partition_window = Window.partitionBy(*partition_by)
    row_counts = df.groupBy(*partition_by, "_file").agg(count("*").alias("_rows"))
    file_stats = row_counts.select(
        "_file",
        (
            F.sum("_rows").over(cumulative_frame(partition_window.orderBy("_file")))
            - col("_rows")
        ).alias("_first_row"),
        ceil(F.sum("_rows").over(partition_window) / rows_per_file).alias("_wanted"),
        count("*").over(partition_window).alias("_present"),
    )
    return file_stats.filter(col("_wanted") != col("_present")).drop("_present")


def _restore_interrupted(table: ParquetTable, journal: Folder) -> None:
    for attempt_id in journal.children():
        if journal.exists(f"{attempt_id}/{_STARTED_MARKER}") and not journal.exists(
            f"{attempt_id}/{_FINISHED_MARKER}"
        ):
            staged = table.spark.read.schema(table.schema).parquet(
                journal.path(f"{attempt_id}/rows")
            )
            table.append(staged.exceptAll(table.read()))
            journal.write_json(f"{attempt_id}/{_FINISHED_MARKER}", {})
