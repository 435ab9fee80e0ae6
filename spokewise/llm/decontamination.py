"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows ``k`` word edits is split into ``k + 1`` pieces, so every match contains at least one piece
unchanged. Documents are scanned for the pieces without a shuffle, and the text around each hit is verified
as in Myers, "A fast bit-vector algorithm for approximate string matching" (1999).
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from spokewise.llm.batches import (
    TokenizedTexts,
    concat_ranges,
    find_runs,
    split_batches,
    hash_windows,
)
from spokewise.llm.columns import join_results, read_documents, row_key
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.layout import cut_lineage
from spokewise.sources.tables import read_dataset

_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_PREFILTER_BITS = 22
_MATCH_METRICS = ("item_words", "distance", "end_word")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document and item ``(item_id, text)`` it contains with at most ``error_percent`` word edits.

    The columns are ``doc_id``, ``item_id``, ``item_words``, ``distance`` (the minimum word-level Levenshtein
    distance) and ``end_word``, where the first match at that distance ends. Words are runs of letters and
    digits after NFKC and case folding, and single characters in scripts without spaces.

    Items with fewer than ``min_words`` words are too short to indicate a leak and never match, nor do null or
    empty texts. Duplicate rows are reported once, ids may be null, other columns are ignored, and the result
    is empty if either input is. Items are sent to the tasks in blocks of about ``block_bytes``, with one
    scan of the documents per block.
    """
    leaks = _find_contamination(docs, items, error_percent, min_words, block_bytes)
    return leaks.select("key.doc_id", "item_id", *_MATCH_METRICS)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks`, given the same options, finds an item."""
    leak_keys = broadcast_if_small(
        _find_contamination(docs, items, error_percent, min_words, block_bytes)
        .select("key")
        .distinct()
    )
    return docs.join(leak_keys, row_key("text") == leak_keys["key"], "left_anti")


def _find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("the error budget must leave part of an item")
    texts = docs.select(row_key("text").alias("key"), "text")
    items = (
        items.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = (
        items.select(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    schema = "key struct<doc_id: long, content: long>, item_id long, " + ", ".join(
        f"{name} long" for name in _MATCH_METRICS
    )

    def scan_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = _PieceIndex(block_items.toArrow(), error_percent, max(min_words, 1))
        return cut_lineage(
            texts.mapInArrow(
                lambda batches: map(index.search, split_batches(batches)), schema
            )
        )

    return reduce(DataFrame.union, map(scan_block, range(num_blocks))).distinct()


def _normalise_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    casefolded = (
        unicodedata.normalize("NFKC", text or "").casefold().encode()
        for text in texts.to_pylist()
    )
    cleaned = pa.array(
        [text.translate(_ASCII_SEPARATORS) for text in casefolded], pa.large_binary()
    ).view(pa.large_string())
    cleaned = pc.replace_substring_regex(cleaned, _OTHER_SEPARATORS, " ")
    return TokenizedTexts(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPTS, r" \0 ")
    )


class _PieceIndex:
    """Sorted piece hashes for a block of items, with a bitmap prefilter that rejects most windows in one lookup."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = _normalise_and_tokenize(items["text"])
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.bounds = words.bounds
        self.lengths = words.counts
        self.budgets = words.counts * error_percent // 100

        piece_counts = np.where(self.lengths >= min_words, self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts, ends = (
            (piece_idx + offset) * self.lengths[item_idx] // piece_counts[item_idx]
            for offset in (0, 1)
        )
        self.widths = np.unique(ends - starts)
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self.widths:
            mask = ends - starts == width
            hashes[mask] = hash_windows(self.words, width)[
                self.bounds[item_idx[mask]] + starts[mask]
            ]
        order = np.argsort(hashes)
        self.pieces = hashes[order]
        self.piece_items = item_idx[order]
        self.piece_starts = starts[order]
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self._cells(hashes)] = True

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match of each item in each document, if it is within the item's maximum edit distance."""
        words = _normalise_and_tokenize(docs["text"])
        hashes, best_matches = words.hashes(), {}
        for row, item, start, end in self._regions(hashes, words.bounds):
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]]
            distance, match_end = find_best_fuzzy_match(
                pattern.tolist(), hashes[start:end].tolist()
            )
            if distance < best_matches.get((row, item), [self.budgets[item] + 1])[0]:
                best_matches[row, item] = (
                    distance,
                    start + match_end - words.bounds[row],
                )
        leaks = np.array(
            [(*pair, *match) for pair, match in best_matches.items()], np.int64
        )
        rows, items, distances, ends = leaks.reshape(-1, 4).T
        columns = (
            docs["key"].take(rows),
            self.item_ids.take(items),
            self.lengths[items],
            distances,
            ends,
        )
        return pa.record_batch(list(columns), ["key", "item_id", *_MATCH_METRICS])

    def _regions(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate word ranges around exact piece matches as ``(row, item, start, end)``, merging overlaps."""
        positions = [np.zeros(0, np.int64)]
        pieces = [np.zeros(0, np.int64)]
        for width in self.widths:
            windows = hash_windows(hashes, width)
            candidates = np.flatnonzero(self.sieve[self._cells(windows)])
            lo, hi = (
                np.searchsorted(self.pieces, windows[candidates], side)
                for side in ("left", "right")
            )
            positions.append(np.repeat(candidates, hi - lo))
            pieces.append(concat_ranges(lo, hi - lo))
        positions = np.concatenate(positions)
        pieces = np.concatenate(pieces)

        rows = np.searchsorted(bounds, positions, "right") - 1
        items = self.piece_items[pieces]
        aligned_starts = positions - self.piece_starts[pieces]
        order = np.lexsort((aligned_starts, items, rows))
        rows = rows[order]
        items = items[order]
        aligned_starts = aligned_starts[order]
        starts = np.maximum(aligned_starts - self.budgets[items], bounds[rows])
        ends = np.minimum(
            aligned_starts + self.lengths[items] + self.budgets[items], bounds[rows + 1]
        )
        is_new_region = (
            (rows != np.roll(rows, 1))
            | (items != np.roll(items, 1))
            | (starts > np.roll(ends, 1))
        )
        lo, hi = find_runs(np.cumsum(is_new_region))
        return zip(rows[lo], items[lo], starts[lo], ends[hi - 1])


def find_best_fuzzy_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and where the first such match ends.

    Each column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
        if distance < best[0]:
            best = distance, end
    return best


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching ``benchmark`` items and closest match."""
    docs = read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_dataset(spark, data_dir, "benchmark"))
    closest = F.min(struct("distance", "item_id")).alias("closest")
    per_document = leaks.groupBy(col("doc_id").alias("key")).agg(
        count("*").alias("n_items"), closest
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "n_items": coalesce(result["n_items"], lit(0)),
            "closest_item_id": result["closest"]["item_id"],
            "distance": result["closest"]["distance"],
        }

    return join_results(
        docs.select("doc_id"), col("doc_id"), per_document, build_columns
    )
