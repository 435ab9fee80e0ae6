"""Isolated scratch space for the tables and checkpoints of one ad-hoc run."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from spokewise.session import scratch_folder


class Workspace:
    """A unique directory under the cluster's shared checkpoint directory, with a database of the same name."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_folder(spark, job)
        self.database = posixpath.basename(self.root)
        self.output = self.path("output")
        self.progress = self.path("progress")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def own_database(self) -> str:
        """Create this run's database if it does not exist and return its name."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path",
            {"path": self.path("db")},
        )
        return self.database

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this run's database."""
        return f"{self.own_database()}.{name}"
