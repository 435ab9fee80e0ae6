"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Null, empty and blank texts, assorted whitespace, non-BMP characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a\xa0b c\x1fd \x00 e\x85f",
    "😀 𝒳𝒴 İß ǅ\r\n\r\n终 ▁",
    "ab" * 20_000,
]

CLASHING_NAMES = (
    "key",
    "found",
    "_found",
    "start",
    "end",
    "line",
    "host",
    "kind",
    "word",
    "count",
    "value",
    "score",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 50_000
) -> str:
    """Generate random alphabetic words. With the default vocabulary size, two texts almost never share a phrase."""
    digit_to_letter = str.maketrans("0123456789", "kaloremitu")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(num_words)
    )


def to_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text, lang, source)`` rows. ``lang`` and ``source`` are optional."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in full_rows], DOCUMENTS
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(to_documents_table(rows)).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def write_data_dir(
    data_dir: Path, rows: Iterable[Sequence], items: Sequence[str | None] = ()
) -> str:
    """Write the documents and benchmark items to ``data_dir`` and return its path."""
    pq.write_table(to_documents_table(rows), data_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=DOCUMENTS.names[:4])
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple for multiple columns. Asserts that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
