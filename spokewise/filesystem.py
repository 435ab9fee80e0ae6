"""Metadata operations on any Hadoop-compatible file system (HDFS, an object store, local disk)."""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path. This class never reads or writes row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def path(self, name: str = "") -> str:
        """Return the fully qualified path of an entry, for use with Spark readers and writers."""
        return f"{self.root}/{name}" if name else self.root

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def make(self, name: str = "") -> None:
        """Create a subdirectory, or the directory itself, including any missing parents."""
        self._fs.mkdirs(self._entry(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        return [child for child, _ in self._visible(name)]

    def data_files(self, name: str = "") -> list[str]:
        """Recursively list the files Spark would read in a subdirectory, as sorted paths relative to it."""
        files = []
        for child, is_dir in self._visible(name):
            if is_dir:
                files += [
                    f"{child}/{file}"
                    for file in self.data_files(posixpath.join(name, child))
                ]
            else:
                files.append(child)
        return files

    def move(self, source: str, target: str) -> None:
        """Rename an entry, creating the target's parent directories."""
        self.make(posixpath.dirname(target))
        if not self._fs.rename(self._entry(source), self._entry(target)):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Writers call this only on temporary entries they created."""
        if not name:
            raise ValueError("the folder itself cannot be removed")
        self._fs.delete(self._entry(name), True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Intended for a temporary directory the caller just created."""
        self._fs.deleteOnExit(self._entry(""))

    def write_json(self, name: str, content: dict) -> None:
        """Atomically write a small JSON marker file."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._entry(temp_name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

    def _visible(self, name: str) -> list[tuple[str, bool]]:
        if not self.exists(name):
            return []
        entries = [
            (status.getPath().getName(), status.isDirectory())
            for status in self._fs.listStatus(self._entry(name))
        ]
        return sorted(entry for entry in entries if not entry[0].startswith(("_", ".")))
