"""Order-preserving sequence packing, with cut points chosen by dynamic programming.

Documents are concatenated into one token stream in id order. Ending a sequence is free at a document
boundary, incurs a penalty at a sentence boundary, and a higher one inside a long sentence; each padding
token costs one. The stream is packed in independent shards (the ``stretch`` column) whose first documents
are sampled by id hash, so the texts are shuffled once and the result is independent of input partitioning.
Sharding adds at most one partially filled sequence per shard of about 350 full ones.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spokewise.llm.batches import lengths_to_offsets, concat_ranges, split_batches
from spokewise.llm.columns import select_id_and_text, text_or_empty
from spokewise.llm.encoding import TextEncoder, tokenizer_path
from spokewise.session import shuffle_partitions
from spokewise.sources.tables import read_dataset

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_MAX_SHARDS = 1_000_000
_MAX_CHUNK_TOKENS = 1 << 22


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold at most ``length`` tokens, and ``end_id`` is appended to each document.

    Penalties are measured in padding tokens. Shards average ``stretch_bytes`` of text, or more if the
    corpus would otherwise have over a million shards.
    """

    length: int = 4096
    end_id: int = 2
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    stretch_bytes: int = 4 << 20


class _Document(NamedTuple):
    stretch: int
    doc_id: int | None
    ids: np.ndarray
    ends_sentence: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document in a single sequence).

    Every token belongs to exactly one piece. The columns are ``doc_id``, ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (in the sequence). Sequence ids increase with document ids but are not consecutive. The
    tokenizer file is read on the driver and defaults to :data:`DEFAULT_TOKENIZER` in ``TOKENIZER_DIR``.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Duplicate rows
    are each packed, ties on id are ordered by text, and null ids sort first. Empty input produces empty
    output, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer_json = Path(
        tokenizer_file or tokenizer_path(DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    # Workers retain broadcast values between tasks, so the encoder stored here and its word cache are reused.
    tokenizer = spark.sparkContext.broadcast({"definition": tokenizer_json})
    shard_boundaries = _sample_shard_boundaries(texts, packing.stretch_bytes)

    @arrow_udf("long")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                shard_boundaries,
                doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(),
                "right",
            )
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
        for batch in split_batches(batches, limit=2 << 20):
            keys = zip(batch["stretch"].to_pylist(), batch["doc_id"].to_pylist())
            for key, tokens in zip(
                keys, tokenizer.value["encoder"].encode(batch["text"])
            ):
                yield _Document(*key, *tokens)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, documents in groupby(
            encode(batches), key=lambda document: document.stretch
        ):
            next_sequence_id = shard_id << 32
            for chunk in _chunk_documents(documents):
                pieces = _pack_chunk(chunk, packing, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    n_partitions = shuffle_partitions(spark)
    sharded = texts.withColumn("stretch", assign_shard("doc_id"))
    partitioned = sharded.repartitionById(
        n_partitions, (col("stretch") % n_partitions).cast("int")
    )
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def _sample_shard_boundaries(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the sorted ids that start a shard (at most 8 MB), sampled in proportion to document size."""
    sample_key = pmod(xxhash64("doc_id"), lit(shard_bytes)) / (
        octet_length(text_or_empty()) + 1
    )
    sampled = (
        texts.select("doc_id", sample_key.alias("draw"))
        .dropna()
        .filter(col("draw") < 1)
    )
    return np.sort(
        sampled.orderBy("draw", "doc_id")
        .limit(_MAX_SHARDS)
        .toArrow()["doc_id"]
        .to_numpy()
    )


def _chunk_documents(documents: Iterable[_Document]) -> Iterator[list[_Document]]:
    """Group whole documents into chunks of a few million tokens to bound memory use on large shards."""
    chunk, n_tokens = [], 0
    for document in documents:
        chunk.append(document)
        if (n_tokens := n_tokens + max(len(document.ids), 16)) >= _MAX_CHUNK_TOKENS:
            yield chunk
            chunk, n_tokens = [], 0
    if chunk:
        yield chunk


def _pack_chunk(
    documents: list[_Document], packing: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    end_id = np.array([packing.end_id], np.uint32)
    not_sentence_end = np.zeros(1, bool)
    ids = np.concatenate(
        [part for document in documents for part in (document.ids, end_id)], dtype="<u4"
    )
    ends_sentence = np.concatenate(
        [
            part
            for document in documents
            for part in (document.ends_sentence, not_sentence_end)
        ]
    )
    doc_bounds = lengths_to_offsets(
        np.array([len(document.ids) + 1 for document in documents])
    )
    positions, penalties = _find_candidate_cuts(
        doc_bounds, np.flatnonzero(ends_sentence) + 1, packing
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), packing.length)
    )

    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (doc_bounds, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((4 * piece_bounds).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in documents], pa.int64()
            ).take(doc_indices),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions at which a sequence may end, and their penalties.

    Sentences longer than 1/32 of the sequence length may also be cut at intervals of 1/128 of that length,
    so any text can be packed.
    """
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_bounds[1:] - 1] = -1
    penalties[doc_bounds] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    step = max(packing.length // 128, 1)
    gaps = np.diff(boundaries)
    n_extra_cuts = np.where(gaps > max(packing.length // 32, 1), (gaps - 1) // step, 0)
    penalties[
        np.repeat(boundaries[:-1], n_extra_cuts)
        + step * concat_ranges(np.ones_like(n_extra_cuts), n_extra_cuts)
    ] = packing.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the cut positions, at most ``length`` apart, that minimize padding plus penalties.

    The first and last positions are always included. Cutting at ``j`` after ``i`` costs
    ``cost[i] + length - (positions[j] - positions[i]) + penalties[j]``. Only ``cost[i] + positions[i]``
    depends on ``i``, so a monotonic queue on that term gives the sliding-window minimum in constant time.
    Ties are broken in favour of the later cut.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for j in range(1, len(positions)):
        position = positions[j]
        while queue[0][1] < position - length:
            queue.popleft()
        min_value, _, predecessors[j] = queue[0]
        value = min_value + length + penalties[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, j))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[j] for j in reversed(cut_indices)]


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    The ids are padded to ``length`` unless the token count is a power of two, which can be batched unpadded.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so readers can verify each piece, and move ``ids`` to the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 4096-token sequences, with a checksum instead of the token ids."""
    return with_checksums(
        pack_documents(read_dataset(spark, data_dir, "documents"))
    ).drop("ids")
