"""Tests for sequence packing, using tokenizer round trips and a brute-force search over cut points."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokewise.llm.encoding import tokenizer_path
from spokewise.llm.packing import (
    DEFAULT_TOKENIZER,
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
    packed_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_stored_rows,
    with_conflicting_columns,
)


def tokenize_documents(rows, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return {
        row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
        for row in rows
    }


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def assert_packed_contiguously(pieces, expected_tokens, sequence_length):
    """Assert that all documents are packed in ID order, contiguously from offset 0, and return the fill ratio."""
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_offsets[piece.sequence_id],
        )
        assert piece.length > 0 and piece.doc_tokens == len(
            expected_tokens[piece.doc_id]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_offsets[piece.sequence_id] += piece.length
    assert list(doc_offsets.items()) == [
        (doc_id, len(expected_tokens[doc_id])) for doc_id in sorted(expected_tokens)
    ]
    assert max(sequence_offsets.values()) <= sequence_length
    return sequence_offsets.total() / (len(sequence_offsets) * sequence_length)


def test_packs_stored_corpus_with_low_padding(spark, data_dir):
    expected_tokens = tokenize_documents(read_stored_rows(data_dir))
    pieces = collect_sorted_pieces(packed_pieces(spark, data_dir))
    assert assert_packed_contiguously(pieces, expected_tokens, 4096) > 0.985
    for piece in pieces:
        token_ids = expected_tokens[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_tokens_match_tokenizer_for_edge_case_texts(spark, name):
    rng = random.Random(1)
    symbols = [*"aZ9.'s  \n\t\x0b\x1c\x85\xa0 ́ΣİßÅ终😀", "<|endoftext|>", "'ll"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 30_000),
        *["".join(rng.choices(symbols, k=60)) for _ in range(200)],
    ]
    texts += ["".join(rng.choices("aZsStéÉßÿЁй.,!?;:'   ", k=60)) for _ in range(200)]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    pieces = collect_sorted_pieces(
        pack_documents(
            documents(spark, rows),
            tokenizer_path(name),
            PackingConfig(512, stretch_bytes=5000),
        )
    )
    unpacked_tokens = defaultdict(list)
    for piece in pieces:
        unpacked_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert unpacked_tokens == tokenize_documents(rows, name)
    assert_packed_contiguously(pieces, unpacked_tokens, 512)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else 10**6
            for start, end in pairwise(cuts)
        )

    candidates = (
        inner_cuts
        for count in range(len(positions))
        for inner_cuts in combinations(positions[1:-1], count)
    )
    min_cost = min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (0, positions[-1], min_cost)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_cuts_prefer_document_then_sentence_boundaries(spark, name):
    rows = [(1, "a a a a a"), (2, "a a a a a. a a a"), (3, "a a")]
    pieces = collect_sorted_pieces(
        pack_documents(
            documents(spark, rows), tokenizer_path(name), PackingConfig(length=8)
        )
    )
    actual = [(piece.doc_id, piece.length, piece.offset) for piece in pieces]
    assert actual == [(1, 6, 0), (2, 6, 0), (2, 4, 0), (3, 3, 4)]


def test_packing_is_independent_of_input_partitioning(spark):
    rng = random.Random(2)
    config = PackingConfig(length=64, stretch_bytes=3000)
    rows = [(i * i, generate_random_text(rng, rng.randrange(80))) for i in range(200)]
    expected, actual = (
        collect_sorted_pieces(
            pack_documents(documents(spark, rows, num_partitions), packing=config)
        )
        for num_partitions in (1, 7)
    )
    assert (
        expected == actual and len({piece.sequence_id >> 32 for piece in expected}) > 5
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "a a a"), (2, "a a a a")]),
        packing=PackingConfig(length=6),
    )
    sequences = (
        assemble_sequences(pieces_df, length=6, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    a_id = tokenize_documents([(0, "a")])[0][0]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [a_id, a_id, a_id, 2],
        [a_id, a_id, a_id, a_id, 2, 9],
    ]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, "a a"), (0, None, None, None)])
    )
    actual = [
        (piece.doc_id, piece.length)
        for piece in collect_sorted_pieces(pack_documents(docs_df))
    ]
    assert actual == [(None, 3), (0, 1), (1, 2), (1, 2)]
    assert pack_documents(documents(spark, [])).count() == 0
