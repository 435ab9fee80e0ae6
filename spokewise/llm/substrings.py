"""Exact substring deduplication across documents using super-k-mer partitioning.

A *window* is a fixed number of consecutive words, and its *minimiser* is the short n-gram in it with
the lowest hash. Identical windows have the same minimiser, and adjacent windows usually do too. A run
of windows sharing a minimiser, a *super-k-mer*, is sent to that minimiser's bucket as a single string,
which shuffles about a quarter as many words as separate windows would. Each bucket is then sorted to find
duplicates. Based on Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015).

Bucket skew is limited in two ways. Identical strings are deduplicated before the shuffle, so even a passage
found in a third of all documents is emitted only once per chunk of a task. Windows with a hot minimiser,
such as a common phrase used in many different contexts, are partitioned by their window hash instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_set,
    desc,
    flatten,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spokewise.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    lengths_to_offsets,
    splitmix64,
    find_runs,
    split_batches,
    get_utf8_buffer,
    hash_windows,
)
from spokewise.llm.columns import (
    WORD_PATTERN,
    join_results,
    bind_once,
    select_id_and_text,
    matches,
    read_documents,
    text_or_empty,
)
from spokewise.operators.layout import cut_lineage
from spokewise.session import settings, shuffle_partitions

_MINIMISER_WORDS = 4
_LOAD_BYTES = 24 << 20
_MAX_HOT_MINIMISERS = 2_000_000
_SAMPLE_STRIDE = 64
_SPAN_SCHEMA = "doc_id long, start long, end long"

# The super-k-mers are the largest shuffle. Let Spark delete its files as soon as the spans are materialised.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also appears in a document with a smaller id.

    Words are compared without normalisation, and duplicates are detected on the original input. Returns ``docs``
    with the deduplicated ``text``, ``removed_spans`` (possibly overlapping word ranges) and ``n_removed``.
    Remaining words keep their trailing whitespace. ``bucket_bytes`` is the approximate amount of text per
    bucket and affects only the execution plan.

    Null, empty and short texts are unchanged, and repeats within one document are kept. Rows with a null id
    are excluded from matching. Rows sharing an id count as one document and have the same positions removed.
    Empty input gives empty output, and input columns with the same names as the added ones are overwritten.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = cut_lineage(
            _find_repeated_spans(
                select_id_and_text(docs).dropna(), window, bucket_bytes
            )
        )
    spans_by_doc = spans.groupBy(col("doc_id").alias("key")).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )

    def build_columns(result: Column) -> dict[str, Column]:
        removed_spans = coalesce(result["spans"], array())
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                _remove_spans(col("text"), removed_spans)
            ),
            "removed_spans": removed_spans,
            "n_removed": _covered_length(removed_spans),
        }

    return join_results(docs, col("doc_id"), spans_by_doc, build_columns)


def _find_gaps(spans: Column, end: Column) -> Column:
    """Return the ``(start, length)`` ranges between 0 and ``end`` that no span covers. Ranges may be empty."""
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(spans["start"], end)
    return zip_with(
        starts,
        ends,
        lambda a, b: struct(a.alias("start"), greatest(b - a, lit(0)).alias("length")),
    )


def _covered_length(spans: Column) -> Column:
    end = coalesce(array_max(spans["end"]), lit(0))
    return aggregate(_find_gaps(spans, end), end, lambda acc, gap: acc - gap["length"])


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        gaps = _find_gaps(spans, size(words).cast("long")).cast(
            "array<struct<start: int, length: int>>"
        )
        return flatten(
            transform(gaps, lambda gap: F.slice(words, gap["start"] + 1, gap["length"]))
        )

    return array_join(bind_once(matches(text, r"\S+\s*"), get_remaining_words), "")


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the ``[start, end)`` word ranges covered by duplicate windows in each document."""
    spark = texts.sparkSession
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = shuffle_partitions(spark)
    n_buckets = max(total_bytes // bucket_bytes, 2 * n_tasks)
    hot_minimisers = spark.sparkContext.broadcast(
        _find_hot_minimisers(texts, window, bucket_bytes)
    )

    def partition_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _SuperKmerSplitter(window, hot_minimisers.value, n_buckets)
        for chunk in _coalesce_tables(
            splitter.super_kmers(batch) for batch in split_batches(batches)
        ):
            unresolved, duplicates = _resolve_duplicate_kmers(chunk)
            yield _serialise_kmers(pa.concat_tables([unresolved, duplicates]))

    def find_bucket_duplicates(
        _: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in _coalesce_tables(
            _deserialise_kmers(batch) for batch in split_batches(batches, "strings")
        ):
            unresolved, duplicates = _resolve_duplicate_kmers(
                pa.concat_tables([*pending, chunk])
            )
            pending = [unresolved]
            yield from duplicates.select(["doc_id", "start", "end"]).to_batches()
        yield _find_repeated_windows(pending[0], window)

    # Chunking determines the buckets of known duplicates, so a retry after executor loss must build the same chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    blocks = sorted_texts.mapInArrow(
        partition_kmers, "bucket long, places binary, strings binary"
    )
    partitioned = blocks.withColumn(
        "task", (col("bucket") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "bucket").applyInArrow(
        find_bucket_duplicates, _SPAN_SCHEMA
    )


def _find_hot_minimisers(
    texts: DataFrame, window: int, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted minimisers estimated to fill a large share of a bucket, capped at the most frequent 16 MB.

    The list only affects which bucket a window is assigned to; every window is still checked.
    """

    def sample_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            starts, rows = words.windows(window)
            doc_ids = batch["doc_id"].to_numpy()[rows]
            offsets = starts - words.bounds[rows]
            position_keys = doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + offsets.view(
                np.uint64
            )
            sampled = starts[splitmix64(position_keys) % np.uint64(_SAMPLE_STRIDE) == 0]
            yield pa.record_batch(
                {
                    "minimiser": _compute_minimisers(words.hashes(), window)[
                        sampled
                    ].view(np.int64)
                }
            )

    sample_counts = (
        texts.mapInArrow(sample_minimisers, "minimiser long")
        .groupBy("minimiser")
        .count()
    )
    hot_minimisers = sample_counts.filter(
        col("count") * _SAMPLE_STRIDE > bucket_bytes // 64
    )
    top_minimisers = hot_minimisers.orderBy(desc("count"), "minimiser").limit(
        _MAX_HOT_MINIMISERS
    )
    return np.sort(top_minimisers.toArrow()["minimiser"].to_numpy().view(np.uint64))


def _compute_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash of the window starting at each word."""
    ngram_size = min(_MINIMISER_WORDS, window)
    ngram_hashes = hash_windows(hashes, ngram_size)
    n_windows = max(len(hashes) - window + 1, 0)
    minimisers = ngram_hashes[:n_windows].copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(minimisers, ngram_hashes[shift : shift + n_windows], out=minimisers)
    return minimisers


@dataclass(frozen=True)
class _SuperKmerSplitter:
    window: int
    busy: np.ndarray
    buckets: int

    def super_kmers(self, batch: pa.RecordBatch) -> pa.Table:
        """Return one row per run of windows sharing a partition key. ``string`` holds its space-terminated words."""
        words = TokenizedTexts(batch["text"])
        starts, rows = words.windows(self.window)
        keys = self._destinations(words.hashes(), starts)
        run_starts, run_ends = find_runs(
            np.cumsum(np.r_[False, keys[1:] != keys[:-1]][: len(keys)]) + rows
        )
        kmer_starts = starts[run_starts]
        kmer_ends = starts[run_ends - 1] + self.window
        rows = rows[run_starts]

        joined = pc.binary_join_element_wise(
            pc.binary_join(words.lists, " ").drop_null(), "", " "
        )
        text_bytes = get_utf8_buffer(joined)[0].tobytes()
        offsets = lengths_to_offsets(
            pc.binary_length(words.vocabulary).to_numpy()[words.ids] + 1
        )
        strings = [
            text_bytes[a:b]
            for a, b in zip(offsets[kmer_starts].tolist(), offsets[kmer_ends].tolist())
        ]
        return pa.table(
            {
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "start": kmer_starts - words.bounds[rows],
                "end": kmer_ends - words.bounds[rows],
                "string": pa.array(strings, pa.large_binary()),
                "bucket": (splitmix64(keys[run_starts]) % np.uint64(self.buckets)).view(
                    np.int64
                ),
            }
        )

    def _destinations(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        keys = _compute_minimisers(hashes, self.window)[starts]
        if len(self.busy):
            is_hot = (
                self.busy.take(np.searchsorted(self.busy, keys), mode="clip") == keys
            )
            keys[is_hot] = hash_windows(hashes, self.window)[starts[is_hot]]
        return keys


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables into chunks of bounded size."""
    buffer, buffer_bytes = [], 0
    for table in tables:
        buffer.append(table)
        if (buffer_bytes := buffer_bytes + table.nbytes) >= _LOAD_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _resolve_duplicate_kmers(kmers: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split super-k-mers into unresolved rows and known duplicates, which are marked with an empty string.

    If an earlier document has the same string, every window in that string is a duplicate.
    """
    strings = kmers["string"].combine_chunks()
    string_ids = strings.dictionary_encode().indices.to_numpy()
    doc_ids = kmers["doc_id"].to_numpy()
    is_duplicate = _has_earlier_document(string_ids, doc_ids) | (
        pc.binary_length(strings).to_numpy() == 0
    )
    duplicates = kmers.filter(is_duplicate)
    blanks = pa.repeat(pa.scalar(b"", pa.large_binary()), len(duplicates))
    return kmers.filter(~is_duplicate), duplicates.set_column(
        duplicates.column_names.index("string"), "string", blanks
    )


def _has_earlier_document(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group contains a smaller document id. Group ids must be dense."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _serialise_kmers(kmers: pa.Table) -> pa.RecordBatch:
    """Build one compressed block per bucket. Known duplicates can go anywhere, so reuse unresolved rows' buckets."""
    buckets = kmers["bucket"].to_numpy().copy()
    is_duplicate = pc.binary_length(kmers["string"]).to_numpy() == 0
    buckets[is_duplicate] = np.resize(buckets[~is_duplicate], is_duplicate.sum())
    order = np.argsort(buckets, kind="stable")
    kmers, buckets = kmers.take(order), buckets[order]

    data, offsets = get_utf8_buffer(kmers["string"].combine_chunks())
    doc_ids, starts, ends = (
        kmers[name].to_numpy() for name in ("doc_id", "start", "end")
    )
    metadata = np.stack([doc_ids, starts, ends - starts, np.diff(offsets)])
    blocks = list(zip(*find_runs(buckets)))
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": pa.array([buckets[a] for a, _ in blocks], pa.int64()),
            "places": pa.array(
                [compress(metadata[:, a:b].tobytes()) for a, b in blocks], pa.binary()
            ),
            "strings": pa.array(
                [compress(data[offsets[a] : offsets[b]]) for a, b in blocks],
                pa.binary(),
            ),
        }
    )


def _deserialise_kmers(blocks: pa.RecordBatch) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    metadata = [
        np.frombuffer(decompress(block), np.int64).reshape(4, -1)
        for block in blocks["places"].to_pylist()
    ]
    doc_ids, starts, word_counts, byte_lengths = np.concatenate(metadata, axis=1)
    data = b"".join(map(decompress, blocks["strings"].to_pylist()))
    strings = pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_lengths),
        [None, pa.py_buffer(lengths_to_offsets(byte_lengths)), pa.py_buffer(data)],
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts,
            "end": starts + word_counts,
            "string": strings,
        }
    )


def _find_repeated_windows(kmers: pa.Table, window: int) -> pa.RecordBatch:
    """Return the spans of a bucket's windows that also appear in a document with a smaller id.

    Sorting by hash filters out unique windows. The rest are sorted by their words for an exact comparison.
    """
    words = TokenizedTexts(kmers["string"].combine_chunks().view(pa.large_string()))
    starts, rows = words.windows(window)
    word_hashes = splitmix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    hashes = hash_windows(word_hashes[words.ids], window)[starts]
    sorted_hashes = np.sort(hashes)
    shares_hash = pc.is_in(
        pa.array(hashes),
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    starts, rows = (
        values[shares_hash.to_numpy(zero_copy_only=False)] for values in (starts, rows)
    )

    word_ids = words.ids[starts[:, None] + np.arange(window)]
    _, group_ids = np.unique(
        word_ids.view(f"V{word_ids.itemsize * window}").ravel(), return_inverse=True
    )
    doc_ids = kmers["doc_id"].to_numpy()
    is_duplicate = _has_earlier_document(group_ids, doc_ids[rows])
    starts, rows = starts[is_duplicate], rows[is_duplicate]

    run_starts, run_ends = find_runs(starts - np.arange(len(starts)) + rows)
    rows = rows[run_starts]
    shift = kmers["start"].to_numpy()[rows] - words.bounds[rows]
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "start": starts[run_starts] + shift,
            "end": starts[run_ends - 1] + window + shift,
        }
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows and return per-document total and removed word counts and a digest of the rest."""
    cleaned = remove_repeated_passages(
        select_id_and_text(read_documents(spark, data_dir))
    )
    return cleaned.select(
        "doc_id", "n_removed", matches(text_or_empty(), WORD_PATTERN).alias("kept")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )
