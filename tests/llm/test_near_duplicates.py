"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from spokewise.llm.batches import GOLDEN_RATIO_64, splitmix64
from spokewise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
)
from spokewise.llm.shingles import superminhash
from spokewise.llm.union_find import find_connected_components
from spokewise.plans.cross_checks import load_cross_check_sql
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    generate_random_text,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)
from tests.oracle import assert_matches_sql


def brute_force_duplicate_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = words_of(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right), 1):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                low, high = sorted([components[left_id], components[right_id]])
                components = {
                    doc_id: low if component == high else component
                    for doc_id, component in components.items()
                }
    return {
        doc_id: (
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_random_text(rng, 1)
    return " ".join(words)


def test_stored_corpus_groups_match_brute_force(spark, data_dir):
    result_df = near_duplicates(spark, data_dir)
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(read_stored_rows(data_dir), 4)
    assert_matches_sql(
        result_df.toArrow(), load_cross_check_sql("near_duplicates"), data_dir
    )


def test_chains_dense_clusters_and_shared_passages_match_brute_force(
    spark, no_broadcasts
):
    rng = random.Random(1)
    chain = [generate_random_text(rng, 150)]
    original = generate_random_text(rng, 150)
    passage = generate_random_text(rng, 100)
    long_text = generate_random_text(rng, 60_000)
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([2, 3, 3, 4])))
    cluster = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(120)]
    shared_passage_texts = [
        f"{passage} {generate_random_text(rng, rng.randrange(8, 30))}"
        for _ in range(100)
    ]
    short_texts = [
        "a b",
        "A\nB",
        "b a",
        "a b c d e",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    texts = [
        *chain,
        *cluster,
        *shared_passage_texts,
        *short_texts,
        long_text,
        apply_random_edits(rng, long_text, 50),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    result_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(tile_shingles=1500)
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(rows, 5)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A b", None, None),
        (None, "a b"),
        (None, "c"),
        (4, None),
        (5, None),
    ]
    deduplicated_rows = (
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduplicated_rows] == [None, None, 2, 4, 5]
    assert {row[name] for row in deduplicated_rows for name in CLASHING_NAMES} == {
        "mine"
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("count", [1, 3, 40, 400])
def test_superminhash_early_termination_matches_full_permutations(count):
    elements = np.random.default_rng(count).integers(0, 2**63, count).astype(np.uint64)
    signature_size = 32
    expected = [2**64] * signature_size
    for hashes in splitmix64(
        elements[:, None]
        + np.arange(1, signature_size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).tolist():
        slots = list(range(signature_size))
        for rank, bits in enumerate(hashes):
            swap_index = rank + ((bits & 0xFFFF) * (signature_size - rank) >> 16)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[slots[rank]] = min(expected[slots[rank]], rank << 48 | bits >> 16)
    assert (
        superminhash([elements[:0], elements, elements[:1]], signature_size)[1].tolist()
        == expected
    )


def test_superminhash_estimates_jaccard_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**63, (1000, 50)).astype(np.uint64)
    estimates = (
        superminhash(list(elements[:, :45]), 160)
        == superminhash(list(elements[:, 5:]), 160)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.var() < 0.7 * (0.8 * 0.2 / 160)


def test_finds_connected_components_across_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(5000, leaf) for leaf in range(1000, 1300)]
        + [(-7, -7), (-2, -3)]
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    )
    expected = (
        dict.fromkeys(range(301), 0)
        | dict.fromkeys([5000, *range(1000, 1300)], 1000)
        | {-7: -7, -2: -3, -3: -3}
    )
    assert dict(components_df.collect()) == expected
