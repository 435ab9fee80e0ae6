"""A copy-on-write table in which each new version rewrites all data or only the changed partitions."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from spokewise.filesystem import Folder
from spokewise.operators.layout import limit_output_files
from spokewise.operators.merge import upsert_rows
from spokewise.sources.tables import as_struct, literal_table

_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its rows and the small scalar metadata (``marks``) committed with them."""

    rows: DataFrame
    marks: dict = field(default_factory=dict)


class VersionedTable:
    """A Parquet dataset with numbered versions. A version becomes visible once its commit file is written.

    An interrupted write therefore leaves the previous version readable, and a job can read the
    table it is overwriting. Streaming jobs number versions by micro-batch, so a retry starts
    from the same version as the failed attempt.

    Only the last ``keep`` versions written by this instance are retained (all of them if None).
    Versions from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        keep: int | None = 3,
    ):
        if keep is not None and keep < 2:
            raise ValueError(
                "keep at least two versions: a retry needs the one before the last"
            )
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = as_struct(schema)
        self.keep = keep
        self._written: list[tuple[int, set[str]]] = []
        self._made: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing table using the schema of its latest version."""
        table = cls(spark, location, StructType())
        if not table.versions():
            raise FileNotFoundError(f"no version of a table at {location}")
        table.schema = StructType.fromJson(
            table.folder.read_json(_commit_file(table.versions()[-1]))["schema"]
        )
        return table

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            int(name.removesuffix(".json")) for name in self.folder.children("commits")
        )

    def version(self, version: int | None) -> Version:
        """Return the snapshot at ``version``, or the initial empty snapshot if it is None."""
        commit = self._commit(version)
        return Version(self._scan(commit["parts"].values()), commit["marks"])

    def before(self, version: int) -> Version:
        """Return the latest snapshot before ``version``."""
        return self.version(self._previous(version))

    def latest(self) -> Version:
        return self.version(max(self.versions(), default=None))

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.latest().rows

    def write(
        self, df: DataFrame, version: int | None = None, marks: dict | None = None
    ) -> bool:
        """Write ``df`` as ``version`` (default: the next) unless it already exists. Return whether it was written."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        elif self.folder.exists(_commit_file(version)):
            return False
        data_dir = _new_folder(version)
        df.to(self.schema).write.parquet(self.folder.path(data_dir))
        self._publish(version, {}, {_DEFAULT_PARTITION: data_dir}, marks or {})
        return True

    def upsert(
        self, df: DataFrame, keys: Sequence[str], partition_expr: Column, version: int
    ) -> None:
        """Upsert ``df`` into the previous snapshot on ``keys`` and commit it as ``version``, unless that exists.

        ``partition_expr``, such as :func:`hash_partition`, maps each key to one of a bounded set of integers.
        Unaffected partitions are neither read nor rewritten; the new version reuses their files.
        ``df`` is evaluated twice.
        """
        affected = {
            str(value) for (value,) in df.select(partition_expr).distinct().collect()
        } | {_DEFAULT_PARTITION}
        if self.folder.exists(_commit_file(version)):
            return
        previous_paths = self._commit(self._previous(version))["parts"]
        data_dir = _new_folder(version)
        existing_df = self._scan(
            previous_paths[name] for name in affected & previous_paths.keys()
        )
        merged_df = upsert_rows(existing_df, df.to(self.schema), keys).withColumn(
            "part", partition_expr
        )
        limit_output_files(merged_df, ["part"]).write.partitionBy("part").parquet(
            self.folder.path(data_dir)
        )
        new_paths = {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in self.folder.children(data_dir)
        }
        self._publish(
            version,
            {name: previous_paths[name] for name in previous_paths.keys() - affected},
            new_paths,
            {},
        )

    def _previous(self, version: int) -> int | None:
        return max((v for v in self.versions() if v < version), default=None)

    def _commit(self, version: int | None) -> dict:
        if version is None:
            return {"parts": {}, "marks": {}}
        commit = self.folder.read_json(_commit_file(version))
        # Backward compatibility: commits written by library version 0.1 reference a single data directory.
        return (
            commit
            if "parts" in commit
            else commit | {"parts": {_DEFAULT_PARTITION: commit["data"]}}
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [self.folder.path(folder) for folder in folders]
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return (
            reader.parquet(*paths)
            if paths
            else literal_table(self.spark, [], self.schema)
        )

    def _publish(
        self,
        version: int,
        reused_paths: dict[str, str],
        new_paths: dict[str, str],
        marks: dict,
    ) -> None:
        """Commit a version, then delete expired commits and unreferenced data written by this instance."""
        partition_paths = reused_paths | new_paths
        commit = {
            "parts": partition_paths,
            "schema": self.schema.jsonValue(),
            "marks": marks,
        }
        self.folder.write_json(_commit_file(version), commit)
        self._made.update(new_paths.values())
        self._written.append((version, set(partition_paths.values())))
        while self.keep is not None and len(self._written) > self.keep:
            expired_version, candidate_paths = self._written.pop(0)
            self.folder.remove(_commit_file(expired_version))
            for folder in (candidate_paths & self._made) - self._written[0][1]:
                self.folder.remove(folder)
                self._made.remove(folder)


def hash_partition(key: Column | str, num_partitions: int) -> Column:
    """Hash ``key`` to a deterministic partition ID in ``[0, num_partitions)``."""
    return pmod(xxhash64(key), lit(num_partitions))


def _new_folder(version: int) -> str:
    return f"data/{version}-{uuid.uuid4().hex}"


def _commit_file(version: int) -> str:
    return f"commits/{version}.json"
