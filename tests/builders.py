"""Builders for small test inputs. All stations, people and companies are fictional."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spokewise.filesystem import Folder
from spokewise.sources.replay import StoredLog
from spokewise.sources.tables import as_struct
from spokewise.sources.topics import RECORD_SCHEMA
from tests.oracle import to_normalized_rows

START = datetime(2025, 3, 1, 10)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a naive UTC timestamp at the given offset from 10:00 on the test day."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(as_struct(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with naive UTC timestamps, optionally selecting only ``columns``."""
    return to_normalized_rows(
        (result.select(*columns) if columns else result).toArrow()
    )


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


def _encode_payload(payload: object) -> bytes | None:
    if payload is None or isinstance(payload, bytes):
        return payload
    return (payload if isinstance(payload, str) else json.dumps(payload)).encode()


class LogBuilder:
    """Builds a message log as a directory of Parquet files. Records arrive one second apart by default."""

    def __init__(self, log_dir: Path):
        log_dir.mkdir()
        self.path = str(log_dir)
        self._clock = START
        self._offsets: Counter[int] = Counter()
        self._waiting: list[tuple] = []
        self._files = 0

    def add(
        self,
        value: object,
        key: object = None,
        arrives: datetime | None = None,
        partition: int = 0,
        skip: int = 0,
    ):
        self._clock = arrives or self._clock + timedelta(seconds=1)
        self._offsets[partition] += 1 + skip
        topic = Path(self.path).stem
        offset = self._offsets[partition] - 1
        self._waiting.append(
            (
                _encode_payload(key),
                _encode_payload(value),
                topic,
                partition,
                offset,
                self._clock,
                1,
            )
        )

    def add_snapshot(
        self,
        station_id: str | None,
        event_time: object,
        parked_count: object,
        racks: object = 20,
        **kwargs,
    ):
        value = {
            "STT_NM": "Dock",
            "TOT_RACK_CNT": racks,
            "TOT_PRK_CNT": parked_count,
            "STT_LTTD": "1.5",
            "STT_LGTD": "2.5",
        }
        self.add(value, {"STT_ID": station_id, "CRT_DTTM": str(event_time)}, **kwargs)

    def deliver(self, **replay_options) -> StoredLog:
        """Flush the buffered records to a single Parquet file, in reverse order."""
        pq.write_table(
            arrow_table(self._waiting[::-1], RECORD_SCHEMA),
            f"{self.path}/{self._files}.parquet",
        )
        self._waiting, self._files = [], self._files + 1
        return StoredLog(self.path, **replay_options)

    def records(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.deliver().path)


@contextmanager
def crash_on_move_to(
    fragment: str, after: int = 0, completed: bool = False
) -> Iterator[None]:
    """Simulate a crash when a file is moved to a path containing ``fragment``, once ``after`` such moves succeed.

    The error is raised just before the move, or just after it if ``completed`` is true.
    """
    original_move = Folder.move
    allowed_moves = iter(range(after))

    def failing_move(folder: Folder, source: str, target: str) -> None:
        should_crash = (
            fragment in folder.path(target) and next(allowed_moves, None) is None
        )
        if completed or not should_crash:
            original_move(folder, source, target)
        if should_crash:
            raise OSError("simulated crash")

    with patch.object(Folder, "move", failing_move), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
