"""Tests for substring deduplication, checked against a brute-force n-gram index."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from spokewise.llm import substrings
from spokewise.llm.substrings import remove_repeated_passages, repeated_passages
from spokewise.plans.cross_checks import load_cross_check_sql
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    to_documents_table,
    collect_by_doc_id,
    documents,
    generate_random_text,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)
from tests.oracle import assert_matches_sql


def brute_force_deduplicate(rows, window):
    words_by_doc_id = {
        row[0]: words_of(row[1]) for row in sorted(rows, key=lambda row: row[0])
    }
    first_doc_by_ngram, deduplicated = {}, {}
    for doc_id, words in words_by_doc_id.items():
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(removed_positions)
    return deduplicated


def assert_matches_brute_force(spark, rows, window, **options):
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows), window, **options),
        "text",
        "n_removed",
    )
    assert {
        doc_id: (words_of(text), n) for doc_id, (text, n) in result.items()
    } == brute_force_deduplicate(rows, window)


def test_stored_documents_match_brute_force(spark, data_dir):
    expected = {
        doc_id: (
            len(kept_words) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (kept_words, n_removed) in brute_force_deduplicate(
            read_stored_rows(data_dir), 13
        ).items()
    }
    result = repeated_passages(spark, data_dir)
    assert collect_by_doc_id(result, "n_words", "n_removed", "kept_sha256") == expected
    assert_matches_sql(
        result.toArrow(), load_cross_check_sql("repeated_passages"), data_dir
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (5, 4), (13, 2)])
def test_small_vocabulary_texts_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [
        generate_random_text(rng, rng.randrange(90), vocabulary) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    doc_ids = rng.sample(range(-(2**62), 2**62 - 1), len(texts))
    assert_matches_brute_force(spark, list(zip(doc_ids, texts)), window)


def test_very_long_texts_match_brute_force_across_batches(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_LOAD_BYTES", 1)
    rng = random.Random(1)
    long_text = generate_random_text(rng, 250_000)
    rows = [
        (1, long_text[-9000:]),
        (2, long_text),
        (3, long_text[:5000]),
        (4, "la " * 50_000),
        (5, "la " * 14),
        (6, long_text + " end"),
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_phrase_shared_by_all_documents_does_not_skew_buckets(spark):
    rng = random.Random(2)
    rows = [
        (
            i,
            f"{generate_random_text(rng, 3)} to be or not to be that is the whole question {generate_random_text(rng, 3)}",
        )
        for i in range(1500)
    ]
    assert_matches_brute_force(
        spark, [*rows, (9999, rows[7][1])], 13, bucket_bytes=16_384
    )

    def get_max_bucket_size(hot_minimisers):
        kmers = substrings._SuperKmerSplitter(
            13, hot_minimisers, buckets=200
        ).super_kmers(to_documents_table(rows).to_batches()[0])
        return np.bincount(kmers["bucket"]).max()

    hot_minimisers = substrings._find_hot_minimisers(
        documents(spark, rows), 13, bucket_bytes=16_384
    )
    assert (
        get_max_bucket_size(hot_minimisers)
        < 100
        < 400
        < get_max_bucket_size(hot_minimisers[:0])
    )


def test_preserves_line_breaks_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "x\ny a  b\tc z\n\nw")]
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows), 3), "text", "removed_spans"
    )
    assert result == {1: ("a b c", []), 2: ("x\ny z\n\nw", [(2, 5)])}


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c", None, None),
        (1, "a b c", None, None),
        (2, "a b c d"),
        (2, "a b c d"),
        (3, None),
    ]
    result = (
        remove_repeated_passages(with_conflicting_columns(documents(spark, rows)), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["a b c", "a b c", "a b c", "d", "d", None]
    assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
