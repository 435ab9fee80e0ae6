"""Tests for document scoring, checked against brute-force segmentation and unigram counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.encoding import tokenizer_path
from spokewise.llm.lattice import Lattice, PieceTrie, read_vocabulary
from spokewise.llm.scoring import (
    DEFAULT_VOCABULARY,
    document_likelihoods,
    fit_subword_model,
    score_documents,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    generate_random_text,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)

TOKEN_PROBABILITIES = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.1,
    b"c": 0.05,
    b" a": 0.15,
    b"ab": 0.1,
    b"aba": 0.1,
    b"bb": 0.1,
    b" cab": 0.1,
}


def enumerate_segmentations(text):
    if not text:
        yield []
    for token in filter(text.startswith, TOKEN_PROBABILITIES):
        yield from (
            [token, *rest] for rest in enumerate_segmentations(text[len(token) :])
        )


def assert_matches_baseline_scores(result, rows, train_rows):
    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    total = counts.total()
    actual = collect_by_doc_id(
        result, "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert len(actual) == len(rows)
    for doc_id, text, *_ in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        assert actual[doc_id] == pytest.approx(
            (len(frequencies), np.count_nonzero(frequencies), total, score), rel=1e-10
        )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=9),
        st.integers(1, 5),
        min_size=1,
        max_size=6,
    )
)
def test_lattice_sums_over_all_segmentations(counts):
    likelihoods, expected_counts = [], Counter()
    for word, count in counts.items():
        segmentations = [
            (tokens, math.prod(map(TOKEN_PROBABILITIES.get, tokens)))
            for tokens in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for tokens, probability in segmentations:
            for token in tokens:
                expected_counts[token] += count * probability / likelihoods[-1]
    lattice = Lattice(
        pa.array(counts),
        PieceTrie(list(TOKEN_PROBABILITIES)),
        np.log(list(TOKEN_PROBABILITIES.values())),
    )
    assert lattice.log_likelihoods() == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(np.array(list(counts.values()))) == pytest.approx(
        [expected_counts[token] for token in TOKEN_PROBABILITIES]
    )


def test_stored_documents_match_unigram_baseline(spark, data_dir):
    rows = read_stored_rows(data_dir)
    result = document_likelihoods(spark, data_dir)
    held_out = {row[0]: zlib.crc32(str(row[0]).encode()) % 5 == 1 for row in rows}
    assert collect_by_doc_id(result, "held_out") == held_out
    assert_matches_baseline_scores(
        result, rows, [row for row in rows if not held_out[row[0]]]
    )


def test_score_matches_forward_algorithm_over_full_text(spark):
    rng = random.Random(1)
    train_rows = list(
        enumerate(
            [
                "The cat sat.",
                *EDGE_CASE_TEXTS[:5],
                *[generate_random_text(rng, 50, 300) for _ in range(20)],
            ]
        )
    )
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "THE Cat\nsat.", generate_random_text(rng, 3000, 400)]
        )
    )
    result = score_documents(
        documents(spark, rows), documents(spark, train_rows), frequent_words=20
    )
    assert_matches_baseline_scores(result, rows, train_rows)

    vocabulary = read_vocabulary(tokenizer_path(DEFAULT_VOCABULARY))
    *log_probs, eos_log_prob = fit_subword_model(
        count_tokens(documents(spark, train_rows)), vocabulary
    ).log_probabilities
    assert np.exp([*log_probs, eos_log_prob]).sum() == pytest.approx(1)
    log_probs = dict(zip(vocabulary, log_probs))

    def compute_forward_score(text):
        data = "".join(f" {word}" for word in words_of(ascii_lower(text))).encode()
        log_alpha = [0.0]
        for stop in range(1, len(data) + 1):
            starts = [
                start
                for start in range(max(stop - 48, 0), stop)
                if data[start:stop] in log_probs
            ]
            log_alpha.append(
                np.logaddexp.reduce(
                    [log_alpha[start] + log_probs[data[start:stop]] for start in starts]
                )
            )
        return (log_alpha[-1] + eos_log_prob) / math.log(10)

    assert collect_by_doc_id(result, "score") == pytest.approx(
        {doc_id: compute_forward_score(text) for doc_id, text in rows}
    )


def test_training_raises_held_out_score_above_untrained_and_noise_scores(
    spark, data_dir
):
    (_, text, *_), *train_rows = read_stored_rows(data_dir)[1:200]
    # Shuffle the characters to get noise with the same character distribution.
    noise = "".join(random.Random(2).sample(text, len(text)))
    docs_df = documents(spark, [(1, text), (2, noise)])
    trained, untrained = (
        collect_by_doc_id(score_documents(docs_df, documents(spark, rows)), "score")
        for rows in (train_rows, [])
    )
    assert trained[1] > max(untrained[1], trained[2]) + 20


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a c", None, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_matches_baseline_scores(
        score_documents(docs_df, docs_df, frequent_words=1), rows[1:], rows
    )
    assert score_documents(documents(spark, []), docs_df).count() == 0
