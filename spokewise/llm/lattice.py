"""Subword segmentation lattices over a fixed vocabulary of pieces, computed per batch inside tasks.

Based on Kudo, "Subword regularization" (2018): a segmentation's probability is the product of its pieces', and
a word's is the sum over its segmentations. Pieces are byte strings in which a leading space marks a word's start.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from spokewise.llm.batches import find_runs, sum_segments, get_utf8_buffer


def read_vocabulary(model_file: str) -> dict[bytes, float]:
    """Load probabilities for every byte and for each SentencePiece piece that can occur in a lowercase word.

    Unigram model scores are log-probabilities. BPE scores are only ranks, and are converted to probabilities
    using Zipf's law. Single bytes get at least the minimum probability, so any text can be segmented.
    """
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    scores = pd.Series([model.get_score(piece_id) for piece_id in piece_ids])
    weights = (
        1 / scores.rank(ascending=False) if (scores % 1 == 0).all() else np.exp(scores)
    )

    vocabulary = Counter(
        dict.fromkeys((bytes([byte]) for byte in range(256)), weights.min())
    )
    for piece_id, weight in zip(piece_ids, weights):
        piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
        if piece == piece.lower() and b" " not in piece[1:]:
            vocabulary[piece] += weight
    total = vocabulary.total()
    return {piece: weight / total for piece, weight in vocabulary.items()}


class PieceTrie:
    """Trie of pieces, which must include every single byte. ``shorter`` maps each to its longest proper suffix piece."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_to_id = {piece: i for i, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: i for i, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [
                nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1
                for prefix in prefixes
            ]
        )
        self._piece_at = np.array([piece_to_id.get(prefix, -1) for prefix in prefixes])
        self.lengths = np.array([len(piece) for piece in pieces])
        suffixes = (
            [
                piece_to_id[piece[i:]]
                for i in range(1, len(piece))
                if piece[i:] in piece_to_id
            ]
            for piece in pieces
        )
        self.shorter = np.array([[*suffix_ids, -1][0] for suffix_ids in suffixes])

    def longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position from 0 to ``len(data)``."""
        longest = np.full(len(data) + 1, -1)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions])
            matched = np.flatnonzero(nodes >= 0)
            positions = positions[matched] + 1
            nodes = nodes[matched]
            terminal = np.flatnonzero(self._piece_at[nodes] >= 0)
            longest[positions[terminal]] = self._piece_at[nodes[terminal]]
            num_in_bounds = np.searchsorted(positions, len(data))
            positions = positions[:num_in_bounds]
            nodes = nodes[:num_in_bounds]
        return longest


class Lattice:
    """Runs the forward algorithm in log space, vectorised over the lattices of many words.

    A position that no piece spans is a cut point: every path passes through it, so the lattice factors into
    independent *segments* there. The recursion advances all segments together, one byte per step.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray):
        data, bounds = get_utf8_buffer(words)
        self._trie = trie
        self._weights = log_probabilities
        self._bounds = bounds + np.arange(len(bounds))
        self._longest = trie.longest_pieces(np.insert(data, bounds[:-1], ord(" ")))

        positions = np.arange(len(self._longest))
        earliest_start = np.minimum.accumulate(
            (positions - trie.lengths[self._longest])[:0:-1]
        )[::-1]
        self._is_joint = np.r_[earliest_start == positions[:-1], True]
        depths = positions[1:] - np.maximum.accumulate(positions * self._is_joint)[:-1]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._order = order + 1
        self._steps = list(zip(*find_runs(depths[order])))

        # Forward log-probability of each position within its segment; reset to 0 for edges leaving a cut point.
        self._arriving = np.full(len(positions), -np.inf)
        self._leaving = np.zeros(len(positions))
        for step in self._steps:
            for ends, _, _, scores in self._edges(*step):
                self._arriving[ends] = np.logaddexp(self._arriving[ends], scores)
            ends = self._order[slice(*step)]
            self._leaving[ends] = np.where(
                self._is_joint[ends], 0, self._arriving[ends]
            )

    def _edges(
        self, step_start: int, step_end: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ends, starts, pieces and forward scores of the edges ending at one step's positions, longest first."""
        ends = self._order[step_start:step_end]
        pieces = self._longest[ends]
        while len(ends):
            starts = ends - self._trie.lengths[pieces]
            yield ends, starts, pieces, self._leaving[starts] + self._weights[pieces]
            pieces = self._trie.shorter[pieces]
            remaining = np.flatnonzero(pieces >= 0)
            ends, pieces = ends[remaining], pieces[remaining]

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all its segmentations."""
        return sum_segments(
            np.where(self._is_joint, self._arriving, 0)[1:], self._bounds
        )

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count with a backward pass, weighting words by ``word_counts``."""
        expected_counts = np.zeros(len(self._weights))
        node_counts = (
            np.r_[0.0, np.repeat(word_counts, np.diff(self._bounds))] * self._is_joint
        )
        for step in reversed(self._steps):
            for ends, starts, pieces, scores in self._edges(*step):
                edge_counts = node_counts[ends] * np.exp(scores - self._arriving[ends])
                np.add.at(expected_counts, pieces, edge_counts)
                node_counts[starts] += edge_counts * ~self._is_joint[starts]
        return expected_counts
