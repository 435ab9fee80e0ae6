"""Parquet datasets, optionally registered in the catalog."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase
from typing import Literal, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokewise.filesystem import Folder
from spokewise.operators.layout import limit_output_files
from spokewise.session import settings
from spokewise.sources.tables import as_struct

OverwriteMode = Literal["static", "dynamic"]

# File creation is slow regardless of row count, so even a small write to many partitions should use all cores.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
}


class ParquetTable:
    """A directory of Parquet files with an explicit schema and optional ``column=value`` partitioning.

    Writes resolve columns by name. Reads use the declared schema, so ``hh=07`` is read as the string ``07``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = as_struct(schema)
        self.partition_by = list(partition_by)

    def create(self) -> Self:
        """Create an empty, readable table if it does not exist."""
        if not self.folder.exists():
            self.folder.make()
        return self

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan().select(*self.schema.names)

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's source file path (``_file``) and index in that file (``_row``)."""
        metadata_cols = col("_metadata.file_path").alias("_file"), col(
            "_metadata.row_index"
        ).alias("_row")
        return self._scan().select(*self.schema.names, *metadata_cols)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Raise ``FileExistsError`` if the location contains unrelated files."""
        pattern = f"{self.partition_by[0]}=*" if self.partition_by else "part-*.parquet"
        if unexpected := [
            name for name in self.folder.children() if not fnmatchcase(name, pattern)
        ]:
            raise FileExistsError(
                f"{self.folder.root} holds {unexpected[0]}, which is no part of this table"
            )
        self._overwrite(self._sized(df), "static")

    def replace_partitions(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        If ``arranged`` is set, ``df`` is written without repartitioning: one file per task and table partition.
        """
        self._overwrite(df if arranged else self._sized(df), "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Jobs that may be retried should use :meth:`append_once`."""
        self._publish(self._stage(df), made_here=True)

    def append_once(
        self, df: DataFrame, manifest_dir: Folder, manifest_name: str
    ) -> bool:
        """Append ``df`` idempotently. Return False without evaluating it if ``manifest_name`` already exists.

        Files are written to a hidden staging directory, recorded in the manifest, and only then moved
        into the table. A retry finds the manifest and completes any remaining moves.
        """
        if manifest_dir.exists(manifest_name):
            self._publish(manifest_dir.read_json(manifest_name), made_here=False)
            return False
        manifest = self._stage(df)
        manifest_dir.write_json(manifest_name, manifest)
        self._publish(manifest, made_here=True)
        return True

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder.root)

    def _overwrite(self, df: DataFrame, mode: OverwriteMode) -> None:
        self._save(df, self.folder.root, mode="overwrite", partitionOverwriteMode=mode)

    def _stage(self, df: DataFrame) -> dict:
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        self._save(self._sized(df), self.folder.path(staging_dir))
        return {"staging": staging_dir, "files": self.folder.data_files(staging_dir)}

    def _publish(self, manifest: dict, made_here: bool) -> None:
        staging_dir = manifest["staging"]
        for file in (
            manifest["files"] if made_here else self.folder.data_files(staging_dir)
        ):
            self.folder.move(f"{staging_dir}/{file}", file)
        self.register({posixpath.dirname(file) for file in manifest["files"]} - {""})
        if made_here:
            self.folder.remove(staging_dir)

    def register(self, partition_paths: Iterable[str]) -> None:
        """Register newly written partitions. A no-op here, as readers discover files by listing the directory."""

    def _sized(self, df: DataFrame) -> DataFrame:
        return limit_output_files(df, self.partition_by) if self.partition_by else df

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                col(field.name).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
        )

    def _save(self, df: DataFrame, path: str, **options: str) -> None:
        with settings(
            df.sparkSession, _SMALL_WRITE_SETTINGS if self.partition_by else {}
        ):
            self._conformed(df).write.save(
                path, "parquet", partitionBy=self.partition_by, **options
            )


class CatalogTable(ParquetTable):
    """A Parquet table registered in the catalog as ``name``.

    New partitions are registered on write, so they are immediately visible to catalog readers.
    If ``hive_format`` is set, the table is created as a Hive table, which requires a Hive-enabled session.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        *,
        hive_format: bool = False,
    ):
        super().__init__(spark, location, schema, partition_by)
        name_parts = [_identifier(part) for part in name.split(".")]
        self.name = ".".join(name_parts)
        self.database = ".".join(name_parts[:-1])
        self.hive_format = hive_format

    def create(self) -> Self:
        """Create the database and table if they do not exist, picking up any files already at the location.

        Raise ``ValueError`` if the table already exists at a different location.
        """
        super().create()
        if not self.spark.catalog.tableExists(self.name):
            self._declare()
        elif (
            location := Folder(self.spark, self._details()["Location"]).root
        ) != self.folder.root:
            raise ValueError(
                f"{self.name} is stored at {location}, not at {self.folder.root}"
            )
        return self

    def declaration(self) -> str:
        """Return the ``CREATE TABLE`` statement."""
        format_clause = "STORED AS parquet" if self.hive_format else "USING parquet"
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) {format_clause} {self._layout()} "
            f"LOCATION {_literal(self.folder.root)}"
        )

    def partition_values(self) -> list[str]:
        """Return the registered values of the first partition column in ascending order."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            {unquote(path.split("/")[0].split("=", 1)[1]) for (path,) in partition_rows}
        )

    def unregister(self, value: str) -> None:
        """Drop partitions whose first partition column equals ``value`` from the catalog, keeping their files."""
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is a managed table, whose partitions cannot go without their files"
            )
        partition_filter = (
            f"PARTITION ({_identifier(self.partition_by[0])} = {_literal(value)})"
        )
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_filter}"
        ).collect()
        if partition_specs := ", ".join(
            f"PARTITION ({_partition_spec(path)})" for (path,) in partition_rows
        ):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def _layout(self) -> str:
        return (
            f"PARTITIONED BY ({', '.join(map(_identifier, self.partition_by))})"
            if self.partition_by
            else ""
        )

    def _declare(self) -> None:
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(self.declaration())
        if self.partition_by and self.folder.children():
            self.spark.catalog.recoverPartitions(self.name)

    def _details(self) -> dict[str, str]:
        return {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }

    def _scan(self) -> DataFrame:
        return self.spark.table(self.name)

    def _overwrite(self, df: DataFrame, mode: OverwriteMode) -> None:
        aligned_df = self._conformed(df).select(*self.spark.table(self.name).columns)
        with settings(
            df.sparkSession,
            {"spark.sql.sources.partitionOverwriteMode": mode, **_SMALL_WRITE_SETTINGS},
        ):
            aligned_df.write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def register(self, partition_paths: Iterable[str]) -> None:
        partition_specs = " ".join(
            f"PARTITION ({_partition_spec(path)})" for path in sorted(partition_paths)
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)


class BucketedTable(CatalogTable):
    """A catalog table bucketed and sorted by ``key``, so that two such tables can be joined without a shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str | StructType,
        key: str,
        buckets: int,
    ):
        super().__init__(spark, name, location, schema)
        self.key, self.buckets = key, buckets

    def create(self) -> Self:
        """Create the catalog table if needed. Raise ``ValueError`` if it exists with a different bucket count."""
        super().create()
        if (actual_buckets := self._details().get("Num Buckets")) != str(self.buckets):
            raise ValueError(
                f"{self.name} has {actual_buckets} buckets, not {self.buckets}"
            )
        return self

    def _layout(self) -> str:
        return f"CLUSTERED BY ({_identifier(self.key)}) SORTED BY ({_identifier(self.key)}) INTO {self.buckets} BUCKETS"

    def _sized(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, self.key)


def _partition_spec(partition_path: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition_path.split("/"))
    return ", ".join(
        f"{_identifier(column)} = {_literal(unquote(value))}" for column, value in pairs
    )


def _identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
