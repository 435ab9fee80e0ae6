"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized, and bucket sizes are not capped:

1. Deduplicate documents by shingle set, keeping the smallest id as the representative.
2. Compare each member of an LSH bucket with its pivot, the most central member. This resolves a group
   of near-duplicates of any size with about one comparison per document.
3. In buckets that still span multiple components, prune members that share too few shingles with other
   components. This resolves buckets caused by a common passage.
4. Compare the remaining members exhaustively in bounded-size tiles, skipping already connected pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.llm.batches import (
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    split_batches,
    sum_segments,
    hash_windows,
)
from spokewise.llm.columns import select_id_and_text, read_documents
from spokewise.llm.shingles import (
    MAX_SIGNATURE_SIZE,
    hash_shingles,
    encode_shingles,
    superminhash,
)
from spokewise.llm.union_find import find_connected_components
from spokewise.operators.joins import broadcast_if_small, skew_safe_left_join
from spokewise.operators.layout import cut_lineage


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair is a candidate if its signatures agree in any of ``bands`` bands of ``band_slots`` slots. With the
    defaults, the false negative rate is three in a million at exactly 80 percent similarity, and seven in a
    billion at 85 percent. Each side of a tile holds about ``tile_shingles`` shingles; this affects only the
    execution plan, not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 5
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.bands * self.band_slots <= MAX_SIGNATURE_SIZE:
            raise ValueError(f"a signature has 1 to {MAX_SIGNATURE_SIZE} slots")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``kept`` (whether the two ids are equal). Null, empty and blank texts never match. Rows with a null id
    never match either and are always kept. Duplicate rows produce duplicate results, empty input produces
    empty output, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    sketches = cut_lineage(_compute_sketches(texts, similarity))
    representative_aggs = [
        F.min("doc_id").alias("doc_id"),
        *[first(name).alias(name) for name in ("n_shingles", "bands")],
    ]
    by_fingerprint = sketches.dropna(subset="fingerprint").groupBy("fingerprint")
    representatives = cut_lineage(
        by_fingerprint.agg(count("*").alias("copies"), *representative_aggs)
    )

    components = _find_components(
        _find_bucket_members(representatives), texts, similarity
    )
    labelled = _with_component(representatives.drop("bands"), components)
    duplicates = labelled.filter(
        (col("copies") > 1) | (col("component") != col("doc_id"))
    )
    labels = cut_lineage(duplicates.select("fingerprint", "component"))
    joined = skew_safe_left_join(
        sketches.drop("bands"), labels, ["fingerprint"], spread_by=["doc_id"]
    )
    assignments = joined.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )
    return assignments.withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop duplicate rows."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set fingerprint and LSH band keys.

    The fingerprint is null for rows with no shingles or no id, so they never match.
    """
    bands = similarity.bands
    slots = similarity.band_slots

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = hash_shingles(batch["text"], similarity.shingle_words)
            band_keys = hash_windows(
                splitmix64(superminhash(shingle_sets, bands * slots).ravel()), slots
            )[::slots]
            id_mask = batch["doc_id"].is_valid().to_pylist()
            fingerprints = [
                xxhash.xxh3_128_digest(s) if len(s) and has_id else None
                for s, has_id in zip(shingle_sets, id_mask)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in shingle_sets],
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        np.arange(len(shingle_sets) + 1) * bands,
                        band_keys.view(np.int64),
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, bands array<long>",
    )


def _find_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents. ``centrality`` is a document's total collision count."""
    banded = representatives.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    shared_buckets = cut_lineage(
        banded.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = skew_safe_left_join(
        banded, shared_buckets, ["bucket"], spread_by=["doc_id"]
    ).filter(col("count").isNotNull())
    centrality = F.sum(col("count") - 1).over(Window.partitionBy("doc_id"))
    return cut_lineage(members.withColumn("centrality", centrality).drop("count"))


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for bucket members that match at least one other document."""
    candidates = broadcast_if_small(cut_lineage(members.select("doc_id").distinct()))
    texts = cut_lineage(texts.join(candidates, "doc_id", "left_semi"))

    pivots = cut_lineage(
        members.groupBy("bucket").agg(_most_central("doc_id").alias("group"))
    )
    pivot_groups = skew_safe_left_join(
        members, pivots, ["bucket"], spread_by=["doc_id"]
    )
    pivot_groups = pivot_groups.withColumns(
        {"component": col("doc_id"), "probe": col("doc_id") == col("group")}
    )
    components = find_connected_components(
        _find_verified_edges(pivot_groups, texts, similarity)
    )

    # Each pivot has been compared with its whole bucket, so only pairs of non-pivot members remain.
    non_pivots = pivot_groups.filter(~col("probe")).select(*members.columns)
    unresolved = _find_unresolved_members(
        cut_lineage(_with_component(non_pivots, components))
    )
    unresolved = _find_unresolved_members(
        cut_lineage(_prune_by_overlap_bound(unresolved, texts, similarity))
    )
    if unresolved.isEmpty():
        return components
    merged = find_connected_components(
        _find_verified_edges(unresolved, texts, similarity)
    )
    relabelled = skew_safe_left_join(
        components,
        merged.toDF("component", "merged"),
        ["component"],
        spread_by=["node"],
    )
    return (
        relabelled.select("node", coalesce("merged", "component").alias("component"))
        .union(merged)
        .distinct()
    )


def _most_central(column: str) -> Column:
    return max_by(column, struct("centrality", "doc_id"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, marking those outside the central one as probes.

    ``group`` is a hash of the member ids, so buckets with identical members are compared only once.
    """
    buckets = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("open"),
        bit_xor(xxhash64("doc_id")).alias("group"),
        F.min("n_shingles").alias("least_shingles"),
        _most_central("component").alias("centre"),
    )
    joined = skew_safe_left_join(
        members, cut_lineage(buckets.filter("open")), ["bucket"], spread_by=["doc_id"]
    ).filter("open")
    return joined.withColumn("probe", col("component") != col("centre")).drop(
        "open", "centre"
    )


def _prune_by_overlap_bound(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with a document in another component.

    The number of shingles shared with other components is an upper bound on the overlap, so no match is lost.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = hash_shingles(batch["text"], similarity.shingle_words)
            doc_rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])
            )
            yield doc_rows.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    documents = (
        unresolved.select("doc_id", "component").distinct().join(texts, "doc_id")
    )
    shingles = cut_lineage(
        documents.mapInArrow(
            explode_shingles, "doc_id long, component long, shingle long"
        )
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("crosses")
    )
    # Both sides are materialized, so AQE can split the skewed partition of a very common shingle.
    shared_shingles = shingles.join(
        cut_lineage(shingle_flags.filter("crosses")), "shingle", "left_semi"
    )
    with_bounds = unresolved.join(shared_shingles.groupBy("doc_id").count(), "doc_id")

    min_union_size = col("n_shingles") + greatest(
        col("least_shingles") - col("count"), lit(0)
    )
    candidates = with_bounds.filter(
        100 * col("count") >= similarity.percent * min_union_size
    )
    return candidates.drop("count", "group", "least_shingles", "probe")


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing each probe with every member of its group.

    A large group's probes and members are split into blocks, and each pair of blocks forms a tile. A retried
    tile may produce different but equivalent edges, so the result must be materialized before a shuffle.
    """

    def count_blocks(size: Column) -> Column:
        return ceil(F.sum(size) / similarity.tile_shingles)

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    members = cut_lineage(
        members.select("group", "doc_id", "n_shingles", "component", "probe").distinct()
    )
    size = least(col("n_shingles"), lit(similarity.tile_shingles))
    probe_size = when(col("probe"), size)
    grids = members.groupBy("group").agg(
        count_blocks(probe_size).alias("rows"), count_blocks(size).alias("columns")
    )
    with_grid = skew_safe_left_join(
        members,
        cut_lineage(grids.filter(col("columns") > 1)),
        ["group"],
        spread_by=["doc_id"],
    )

    n_rows = coalesce("rows", lit(1))
    n_columns = coalesce("columns", lit(1))
    probe_row = pmod(xxhash64("doc_id"), n_rows)
    member_column = pmod(xxhash64("doc_id"), n_columns)
    member_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: make_tile(row, member_column)
    )
    probe_tiles = transform(
        sequence(lit(0), n_columns - 1), lambda column: make_tile(probe_row, column)
    )
    tiles = when(col("probe"), array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    tiled = with_grid.join(texts, "doc_id").select("*", inline(tiles))
    is_tile_probe = col("probe") & (col("row") == probe_row)
    tiled = tiled.select(
        "group", "row", "column", "component", "text", is_tile_probe.alias("probe")
    )

    def verify_tile(table: pa.Table) -> pa.Table:
        return _find_tile_edges(table, similarity)

    return tiled.groupBy("group", "row", "column").applyInArrow(
        verify_tile, "a long, b long"
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the matches between a tile's probes and members, comparing words, not hashes."""
    shingle_sets = encode_shingles(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    shingles = np.concatenate(shingle_sets)
    sizes = np.array([len(s) for s in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    components = tile["component"].to_numpy().copy()
    in_probe = np.zeros(len(shingles), bool)
    edges = []
    for probe in np.flatnonzero(tile["probe"].to_numpy() & (sizes > 0)):
        probe_component, size = components[probe], sizes[probe]
        size_compatible = 100 * np.minimum(
            sizes, size
        ) >= similarity.percent * np.maximum(sizes, size)
        candidates = np.flatnonzero(size_compatible & (components != probe_component))
        in_probe[shingle_sets[probe]] = True
        overlaps = sum_segments(
            in_probe[shingles[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_probe[shingle_sets[probe]] = False
        matched = np.unique(
            components[
                candidates[
                    100 * overlaps
                    >= similarity.percent * (sizes[candidates] + size - overlaps)
                ]
            ]
        )
        components[np.isin(components, matched)] = probe_component
        edges += [(probe_component, other) for other in matched]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80 percent Jaccard threshold."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
