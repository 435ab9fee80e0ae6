"""A queue of pending micro-batches stored in a job's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spokewise.filesystem import Folder


class Backlog:
    """Numbered ingestion batches, each partitioned into micro-batches by the ``cut`` column.

    The job's stream watches the :attr:`released` directory. Each partition is moved there with a single rename
    after the previous one has been processed, so it forms exactly one micro-batch regardless of its file count
    and file timestamps.
    """

    def __init__(self, spark: SparkSession, progress: str):
        self._folder = Folder(spark, f"{progress}/backlog")
        self.released = Folder(spark, self._folder.path("released"))

    def add(self, records: DataFrame, ingest_id: int) -> None:
        """Write ``records`` partitioned by ``cut``, unless ``ingest_id`` has already been written."""
        target_dir = f"waiting/{ingest_id:012d}"
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if self._folder.exists(target_dir):
            return
        records.write.partitionBy("cut").parquet(self._folder.path(staging_dir))
        if self._folder.children(staging_dir):
            self._folder.move(staging_dir, target_dir)
        else:
            self._folder.remove(staging_dir)

    def waiting(self) -> list[str]:
        """Return the paths of pending micro-batches in order. Only the latest ingestion batches can have any."""
        batch_paths: list[str] = []
        for ingest_dir in reversed(self._folder.children("waiting")):
            names = sorted(
                self._folder.children(f"waiting/{ingest_dir}"),
                key=lambda name: int(name.split("=")[1]),
            )
            if not names:
                break
            batch_paths = [f"{ingest_dir}/{name}" for name in names] + batch_paths
        return batch_paths

    def release(self, batch_path: str) -> None:
        self._folder.move(f"waiting/{batch_path}", f"released/{batch_path}")
