"""Shingle sets of texts and their SuperMinHash signatures, computed per batch inside tasks.

A text's set holds its distinct runs of ``width`` words, with A-Z in lower case. A text with fewer words
has their whole sequence as its one shingle, and one without words has the empty set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spokewise.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    splitmix64,
    concat_ranges,
    hash_windows,
)

MAX_SIGNATURE_SIZE = 256
_EMPTY = np.iinfo(np.uint64).max
_RANK_SEEDS = np.arange(1, MAX_SIGNATURE_SIZE + 1, dtype=np.uint64) * GOLDEN_RATIO_64


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's shingles as sorted 64-bit hashes, which are the same in every task."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    return [
        _deduplicate_sorted(hash_windows(own, min(width, len(own) or 1)))
        for own in np.split(words.hashes(), words.bounds[1:-1])
    ]


def encode_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's shingles as dense numbers, equal exactly if the words are. They hold among these texts only."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    padded_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.ids) + width * len(texts), np.int64)
    padded[concat_ranges(padded_starts, words.counts)] = words.ids + 1

    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(padded_starts, counts)
    numbers = np.zeros(len(starts), np.int64)
    for shift in range(width):
        numbers, _ = pd.factorize(
            numbers * (len(words.vocabulary) + 1) + padded[starts + shift]
        )
    return [
        _deduplicate_sorted(own) for own in np.split(numbers, np.cumsum(counts)[:-1])
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def superminhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One signature per set of hashes; two agree in a slot with a probability equal to their Jaccard similarity.

    After Ertl, "SuperMinHash - a new minwise hashing algorithm for Jaccard similarity estimation" (2017).
    Each element shuffles the slots in its own way and offers ``rank + fraction`` to the slot at each rank;
    a slot keeps its least offer. An element thus competes at rank 0 for one slot only, which lowers the
    variance. A set stops after the first rank that leaves no slot empty, as no later offer could win.
    """
    signatures = np.full((len(sets), size), _EMPTY)
    elements, owners = np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(own) for own in sets]
    )

    def draw(rank: int) -> tuple[np.ndarray, np.ndarray]:
        bits = splitmix64(elements + _RANK_SEEDS[rank])
        pick = rank + ((bits & np.uint64(0xFFFF)).view(np.int64) * (size - rank) >> 16)
        return pick, np.uint64(rank << 48) | bits >> np.uint64(16)

    def offer(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), owners * size + slots, values)
        return (signatures.max(axis=1) == _EMPTY)[owners]

    # Large sets finish at rank 0, before a shuffle has to be remembered.
    unfinished = offer(*draw(0))
    elements, owners = elements[unfinished], owners[unfinished]

    # One Fisher-Yates shuffle per element. An entry is stored XOR its position, so zeros are the identity.
    shuffles = np.zeros(len(elements) * size, np.uint8)
    rows = np.arange(len(elements)) * size
    for rank in range(size):
        if not len(elements):
            break
        pick, values = draw(rank)
        slots = shuffles[rows + pick] ^ pick
        shuffles[rows + pick] = shuffles[rows + rank] ^ rank ^ pick
        unfinished = offer(slots, values)
        elements, owners, rows = (
            elements[unfinished],
            owners[unfinished],
            rows[unfinished],
        )
    return signatures
