"""Topics: partitioned logs of binary key-value records, backed by Kafka or a directory."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit, regexp_replace

from spokewise.filesystem import Folder
from spokewise.operators.layout import ensure_parallelism
from spokewise.sources.files import watch_files
from spokewise.sources.tables import dataset_path, literal_table

RECORD_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, "
    "msg_ts timestamp, ts_type int"
)

# Maps Spark's Kafka source columns to the column names used in stored logs.
KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}

StartingOffsets = Literal["earliest", "latest"]
_FIRST_START = "first_start.json"


class RecordSource(Protocol):
    """Interface for streaming record sources."""

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, cap: int | None
    ) -> DataFrame:
        """Stream ``RECORD_SCHEMA`` records, at most ``cap`` per micro-batch, for the job using ``checkpoint_dir``."""


class MessageTarget(Protocol):
    """Interface for message sinks."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``msg_key`` and ``msg_value`` pair with at-least-once delivery."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    ``start`` applies only to a job's first run. Offsets no longer available on the broker are skipped
    unless ``fail_on_data_loss`` is set.
    """

    servers: str
    topic: str
    start: StartingOffsets = "earliest"
    fail_on_data_loss: bool = False

    def read_options(self, cap: int | None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        return options if cap is None else {**options, "maxOffsetsPerTrigger": str(cap)}

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic}

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, cap: int | None
    ) -> DataFrame:
        records = (
            spark.readStream.format("kafka").options(**self.read_options(cap)).load()
        )
        return records.withColumnsRenamed(KAFKA_COLUMNS)

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, which are read in place as they arrive.

    Each micro-batch reads whole files, up to ``max_files`` if set and ``batch_bytes`` otherwise. A job's cap is
    enforced through ``records_per_file``: a lower cap is rejected, and a file with more records fails the job.
    Use a ``StoredLog`` to split large files or to read in arrival order.

    With ``start="latest"``, files present at a job's first start are skipped without being read.
    """

    path: str
    start: StartingOffsets = "earliest"
    records_per_file: int = 1_000_000
    max_files: int | None = None
    batch_bytes: int | None = 8 << 30

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, cap: int | None
    ) -> DataFrame:
        folder = Folder(spark, self.path)
        if not folder.exists():
            raise FileNotFoundError(f"no topic folder at {folder.root}")
        if cap is not None and cap < self.records_per_file:
            raise ValueError(
                f"files of {self.records_per_file} records cannot keep a cap of {cap}; use a stored log"
            )
        max_files = self.max_files if cap is None else cap // self.records_per_file
        reader = watch_files(spark, max_files).schema(RECORD_SCHEMA)
        if max_files is None and self.batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        parent, name = posixpath.split(folder.root)
        # Use a glob so the path can also be a single file, which the file source otherwise rejects.
        records = reader.parquet(f"{parent}/{{{name}}}")

        if skipped_files := self._skipped_files(spark, Folder(spark, checkpoint_dir)):
            records = records.filter(~_file_path().isin(skipped_files))
        if cap is not None:
            within_limit = col("_metadata.row_index") < self.records_per_file
            error_message = concat(
                _file_path(), lit(f" has more than {self.records_per_file} records")
            )
            records = records.filter(assert_true(within_limit, error_message).isNull())
        return records

    def _skipped_files(self, spark: SparkSession, checkpoint_dir: Folder) -> list[str]:
        """Return the files to skip, which are determined and persisted on the job's first run."""
        if not checkpoint_dir.exists(_FIRST_START):
            paths = []
            if self.start == "latest":
                files_df = (
                    spark.read.format("binaryFile")
                    .option("recursiveFileLookup", "true")
                    .load(self.path)
                )
                paths = [path for (path,) in files_df.select(_file_path()).collect()]
            checkpoint_dir.write_json(_FIRST_START, {"skipped": paths})
        return checkpoint_dir.read_json(_FIRST_START)["skipped"]

    def publish(self, messages: DataFrame) -> None:
        payloads = messages.select(
            col("msg_key").cast("binary"), col("msg_value").cast("binary")
        )
        payloads.write.option("maxRecordsPerFile", self.records_per_file).parquet(
            self.path, mode="append"
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read all published messages, with keys and values cast to strings."""
        if not Folder(spark, self.path).exists():
            return literal_table(spark, [], "msg_key string, msg_value string")
        records = spark.read.schema(RECORD_SCHEMA).parquet(self.path)
        return records.select(
            col("msg_key").cast("string"), col("msg_value").cast("string")
        )


def _file_path() -> Column:
    """Return each row's source file path without the URI scheme, whose format varies between sources."""
    return regexp_replace("_metadata.file_path", "^[^:/]*:/+", "")


def scan_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored log as a batch DataFrame, for jobs that do not parse the payloads."""
    return spark.read.schema(RECORD_SCHEMA).parquet(dataset_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored log as a batch DataFrame with enough partitions to parse payloads on all cores."""
    return ensure_parallelism(
        scan_log(spark, data_dir, name), ["partition_no", "msg_offset"]
    )
