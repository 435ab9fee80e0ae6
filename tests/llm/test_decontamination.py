"""Tests for benchmark decontamination, checked against a dynamic-programming edit distance."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from spokewise.llm.decontamination import (
    benchmark_leaks,
    find_best_fuzzy_match,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    read_stored_rows,
    with_conflicting_columns,
)

# A synthetic benchmark question.
QUESTION = "Which river flows through the old town of Vellmar, and where does it end?"


def create_benchmark_items(spark, texts):
    return documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "item_id")


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best_match = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != text_symbol),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best_match = min(best_match, (column[-1], end))
    return best_match


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_fuzzy_match(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_finds_all_matches_within_max_edit_distance_across_blocks(spark):
    rng = random.Random(1)
    items = [generate_random_text(rng, rng.randrange(3, 30), 6) for _ in range(20)]
    texts = []
    for _ in range(80):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_random_text(
                rng, rng.randrange(2), 6
            ).split()
        texts.append(
            f"{generate_random_text(rng, rng.randrange(20), 6)} {' '.join(words)} {generate_random_text(rng, rng.randrange(20), 6)}"
        )
    expected = [
        (doc_id, item_id, len(words), *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(map(str.split, items))
        if len(words) >= 5
        and (best_match := reference_edit_distance(words, text.split()))[0]
        <= len(words) // 5
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_benchmark_items(spark, items),
        block_bytes=400,
    )
    assert sorted(map(tuple, leaks_df.collect())) == expected and len(expected) > 50


def test_flags_only_contaminated_documents_in_stored_corpus(spark, data_dir):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(item.lower().split()) for item in items]
    expected = {
        row[0]: any(item in " ".join(row[1].lower().split()) for item in items)
        for row in read_stored_rows(data_dir)
    }
    assert collect_by_doc_id(
        benchmark_leaks(spark, data_dir), "contaminated"
    ) == expected and any(expected.values())


def test_matching_ignores_case_punctuation_and_character_width(spark):
    items = [QUESTION, "哪条河流经老城区", "Yes.", *EDGE_CASE_TEXTS[:4]]
    texts = [
        "«ＷＨＩＣＨ river\nﬂows—through the old\xa0town of Vellmar» and where does it end",
        "问：哪条河流经老城区？答",
        f"{generate_random_text(random.Random(2), 300_000)} {QUESTION.replace('old', 'very new')}",
        "Yes. Which river flows through the old town?",
        *EDGE_CASE_TEXTS,
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), create_benchmark_items(spark, items)
    )
    assert collect_by_doc_id(leaks_df, "item_id", "distance") == {
        0: (0, 0),
        1: (1, 0),
        2: (0, 2),
    }


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (None, "clean"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    items_df = with_conflicting_columns(create_benchmark_items(spark, [QUESTION]))
    clean_rows = (
        drop_contaminated(docs_df, items_df.union(items_df)).orderBy("doc_id").collect()
    )
    assert [row[:2] for row in clean_rows] == rows[3:]
    assert {row[name] for row in clean_rows for name in CLASHING_NAMES} == {"mine"}
    assert find_leaks(docs_df, items_df.union(items_df)).count() == 2


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []), create_benchmark_items(spark, [QUESTION])
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, [(1, QUESTION)]), create_benchmark_items(spark, [])
        ).count()
        == 0
    )
