"""Tests for the corpus pipeline and its CLI. The email address and benchmark question are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from spokewise import cli
from spokewise.llm.__main__ import COMMANDS
from spokewise.llm.encoding import tokenizer_path
from spokewise.llm.packing import DEFAULT_TOKENIZER
from spokewise.operators.layout import cut_lineage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_random_text,
    with_conflicting_columns,
    write_data_dir,
)

QUESTION = "Which river flows through the old town of Vellmar, and where does it end?"
EMAIL_ADDRESS = "kim.lee@mail.example.org"


@pytest.fixture
def folder(tmp_path):
    rng = random.Random(1)
    first, second, third, long_text = (
        generate_random_text(rng, length) for length in (100, 100, 100, 30_000)
    )
    texts = [
        first,
        f"{first} again",
        f"{second} {QUESTION}",
        f"{third} {EMAIL_ADDRESS}",
        long_text,
        "buy now " * 40,
    ]
    rows = [(i, f"{text}\nAll rights reserved.") for i, text in enumerate(texts)]
    rows += [(10 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return write_data_dir(
        tmp_path,
        [*rows, rows[0], (None, generate_random_text(rng, 50), None, None)],
        [QUESTION, None],
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    passthrough_columns = {
        name: lit("mine") for name in ("kept", "n_words", "n_replaced", "row")
    }
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    ).withColumns(passthrough_columns)
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs_df = cut_lineage(stage(spark, docs_df, folder))
        rows = docs_df.orderBy("doc_id").collect()
        doc_ids_by_stage.append([row.doc_id for row in rows])
        assert docs_df.dtypes == input_dtypes and {
            row[name] for row in rows for name in passthrough_columns
        } == {"mine"}
    assert doc_ids_by_stage == [
        [None, 0, 0, 1, 2, 3, 4],
        [None, 0, 2, 3, 4],
        [None, 0, 3, 4],
        [None, 0, 3, 4],
    ]
    assert all(
        row.n_chars == len(row.text)
        and EMAIL_ADDRESS not in row.text
        and "rights" not in row.text
        for row in rows
    )

    segments = (
        STAGES[-1][1](spark, docs_df, folder).orderBy("sequence_id", "offset").collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))
    expected = [token for row in rows for token in (*tokenizer.encode(row.text).ids, 2)]
    assert (
        np.frombuffer(b"".join(segment.ids for segment in segments), "<u4").tolist()
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_data_dir(tmp_path, [])).count() == 0


def test_operator_runs_from_cli(spark, folder, location):
    input_args = (
        "--docs",
        f"{folder}/documents.parquet",
        "--items",
        f"{folder}/benchmark.parquet",
    )
    args = cli.build_parser(COMMANDS).parse_args(
        ["find-leaks", *input_args, "--error-percent", "0", "--save", location]
    )
    cli.run_job(spark, **vars(args))
    assert collect_by_doc_id(spark.read.parquet(location), "item_id") == {2: 0}
