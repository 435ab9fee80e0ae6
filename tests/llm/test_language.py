"""Tests for language identification, evaluated by accuracy on held-out texts."""

from __future__ import annotations

import random
import zlib
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from spokewise.llm.language import (
    LanguageModel,
    build_codewords,
    document_languages,
    fit_language_model,
    predict_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_stored_rows,
    with_conflicting_columns,
    write_data_dir,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    rows = read_stored_rows(data_dir)
    mislabelled = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang, None)
        for doc_id, text, lang, _ in rows
    ]
    result = collect_by_doc_id(
        document_languages(spark, write_data_dir(tmp_path, mislabelled)),
        "held_out",
        "lang_pred",
        "score",
    )
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, (held_out, _, score) in result.items()
    )
    assert (
        mean(
            result[doc_id][1] == lang
            for doc_id, _, lang, _ in rows
            if is_held_out(doc_id)
        )
        > 0.98
    )


def test_classifies_many_languages_and_flags_mixed_text_as_ambiguous(spark):
    # Twelve synthetic languages, each with its own syllables.
    rng = random.Random(1)
    syllables = {
        f"l{i:02}": [
            "".join(rng.choices("abcdefghiklmnoprstuéж", k=2)) for _ in range(25)
        ]
        for i in range(12)
    }

    def generate_text(lang, num_words=60):
        return " ".join(
            "".join(rng.choices(syllables[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )

    model = fit_language_model(
        documents(
            spark, [(0, generate_text(lang), lang) for lang in list(syllables) * 40]
        ),
        30,
    )
    labels = [*syllables] * 10
    texts = [*map(generate_text, labels[:-1]), generate_text(labels[-1], 100_000)]
    texts += [
        f"{generate_text(a)} {generate_text(b)}" for a, b in combinations(syllables, 2)
    ]
    result = collect_by_doc_id(
        predict_languages(documents(spark, enumerate(texts)), model),
        "lang_pred",
        "ambiguous",
    )
    assert [result[doc_id] for doc_id in range(len(labels))] == [
        (lang, False) for lang in labels
    ]
    assert mean(result[doc_id][1] for doc_id in range(len(labels), len(texts))) > 0.7


@pytest.mark.parametrize("languages", [4, 7, 8, 100])
def test_codewords_correct_bit_errors(languages):
    codewords = build_codewords(languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    margins = codewords.astype(float)
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        [], codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert min_distance >= 4 and model.probabilities(margins).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_unreliable_bit_is_downweighted():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -0.5]])
    uniform_model, weighted_model = (
        LanguageModel([], codewords, np.empty(0), np.array([weights] * 2))
        for weights in ([0.5, 0.5], [0.1, 0.9])
    )
    assert (
        uniform_model.probabilities(margins).argmax(),
        weighted_model.probabilities(margins).argmax(),
    ) == (0, 1)


def test_single_language_model_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "12 ?! 😀"])
    ] + [(None, "x", None)] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    result = (
        predict_languages(docs_df, fit_language_model(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in result] == ["en"] * 2 + ["und"] * 3 + [
        "en"
    ] * 4 + ["und"]
    assert all(row.score == (row.lang_pred == "en") for row in result)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_by_doc_id(
        predict_languages(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == {1: ("und", 0)}
    assert predict_languages(documents(spark, []), model).count() == 0
