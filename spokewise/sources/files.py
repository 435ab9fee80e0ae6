"""Streaming file sources that monitor a directory for new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files a week older than the newest it has seen, which would drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def watch_files(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Return a stream reader that reads a directory recursively, oldest first, up to ``max_files`` per trigger."""
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream text files as one ``value`` row per line. Lines are terminated by LF, CR or CRLF."""
    return watch_files(spark, max_files).text(path)
