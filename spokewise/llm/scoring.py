"""Document likelihood scoring with a subword lattice model and a word unigram baseline.

A text is tokenized into ASCII-lowercased words followed by one end token. Both models are trained on the
same table of token counts from all training documents. That table grows with the corpus and stays
distributed; only the piece weights and a fixed number of frequent words are sent to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    when,
)

from spokewise.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    split_batches,
    sum_segments,
)
from spokewise.llm.columns import in_fold, read_documents, row_key
from spokewise.llm.encoding import tokenizer_path
from spokewise.llm.lattice import Lattice, PieceTrie, read_vocabulary
from spokewise.operators.layout import cut_lineage

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
END_TOKEN = ""
_SLICE_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 17
_MAX_FREQUENT_WORD_BYTES = 64
_KEY_SCHEMA = "key struct<doc_id: long, content: long>"


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``token``. Every row, even with a null text, adds one :data:`END_TOKEN`."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            yield pa.record_batch(
                {"token": words.vocabulary, "count": np.bincount(words.ids)}
            )
            yield pa.record_batch({"token": [END_TOKEN], "count": [len(batch)]})

    partial_counts = docs.select("text").mapInArrow(
        count_batch_tokens, "token string, count long"
    )
    return cut_lineage(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    return (
        (batch, TokenizedTexts(pc.ascii_lower(batch["text"])))
        for batch in split_batches(batches, limit=_SLICE_BYTES)
    )


@dataclass(frozen=True)
class SubwordModel:
    """Unigram language model over subword pieces. The last log-probability belongs to the end token."""

    trie: PieceTrie
    log_probabilities: np.ndarray

    def lattices(
        self, tokens: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
        for chunk in split_batches([tokens], "token", _LATTICE_BYTES):
            yield chunk, Lattice(chunk["token"], self.trie, self.log_probabilities)


def fit_subword_model(
    counts: DataFrame,
    vocabulary: Mapping[bytes, float],
    n_iterations: int = 2,
    prior_tokens: float = 10_000.0,
) -> SubwordModel:
    """Fit an existing vocabulary's probabilities to the output of :func:`count_tokens`, keeping its pieces fixed.

    Each iteration is one expectation maximisation (EM) step over all distinct words, with the initial
    probabilities as a prior worth ``prior_tokens`` observations. With no iterations or no counts the model
    equals the prior, in which the end token has probability 0.001.
    """
    prior = prior_tokens * np.r_[0.999 * np.array(list(vocabulary.values())), 0.001]
    model = SubwordModel(PieceTrie(list(vocabulary)), np.log(prior / prior.sum()))
    for _ in range(n_iterations):
        piece_counts = prior + _compute_expected_counts(counts, model)
        model = replace(
            model, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return model


def _compute_expected_counts(counts: DataFrame, model: SubwordModel) -> np.ndarray:
    vocab_size = len(model.log_probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(vocab_size)
        for batch in batches:
            is_end = pc.equal(batch["token"], END_TOKEN)
            piece_counts[-1] += batch.filter(is_end)["count"].to_numpy().sum()
            for chunk, lattice in model.lattices(batch.filter(pc.invert(is_end))):
                piece_counts += lattice.expected_uses(chunk["count"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = counts.mapInArrow(run_e_step, "piece long, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), vocab_size
    )


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    vocabulary_file: str | None = None,
    frequent_words: int = 250_000,
) -> DataFrame:
    """Compute each document's log10 probability under models fitted on the ``training`` documents.

    ``score`` sums over all segmentations of the text into the pieces of a SentencePiece file, by default
    :data:`DEFAULT_VOCABULARY` in ``TOKENIZER_DIR``. ``base_score`` uses additive smoothing: a token seen ``c``
    times among ``N`` tokens, ``V`` of them distinct, has probability ``(c + 0.5) / (N + 0.5 * (V + 1))``. The
    other columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (``N``).

    The top ``frequent_words`` words of at most 64 bytes are looked up map-side. Only the remaining words are
    joined, which avoids hot keys. This setting affects only the execution plan, not the result.

    A null or empty text yields only the end token. Duplicate rows each count in training but are scored
    once. Ids may be null, either table may be empty, and other columns are ignored.
    """
    counts = count_tokens(training)
    model = fit_subword_model(
        counts, read_vocabulary(vocabulary_file or tokenizer_path(DEFAULT_VOCABULARY))
    )
    is_end = col("token") == END_TOKEN
    totals = counts.select(
        F.sum("count"), count("*"), F.sum(when(is_end, col("count")))
    ).first()
    n_train_tokens, n_distinct, n_end_tokens = (value or 0 for value in totals)
    short_words = counts.filter(
        ~is_end & (octet_length("token") <= _MAX_FREQUENT_WORD_BYTES)
    )
    frequent_counts = (
        short_words.orderBy(desc("count"), "token").limit(frequent_words).toArrow()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_partial_scores(
                batch["key"], words, model, frequent_counts, n_end_tokens
            )
            for batch, words in _tokenize_batches(batches)
        )

    schema = f"{_KEY_SCHEMA}, n_tokens long, score double, n_frequent long, log_counts double, rare array<string>"
    partial_scores = cut_lineage(
        docs.select(row_key("text").alias("key"), "text")
        .mapInArrow(score_batches, schema)
        .dropDuplicates(["key"])
    )
    rare_counts = partial_scores.select("key", explode("rare").alias("token")).join(
        counts, "token", "left"
    )
    rare_counts = rare_counts.groupBy("key").agg(
        count("count").alias("n_rare"),
        F.sum(log10(coalesce("count", lit(0)) + 0.5)).alias("rare_log_counts"),
    )
    log_normaliser = math.log10(n_train_tokens + 0.5 * (n_distinct + 1))
    return (
        partial_scores.join(rare_counts, "key", "left")
        .fillna(0, ["n_rare", "rare_log_counts"])
        .select(
            "key.doc_id",
            "n_tokens",
            (col("n_frequent") + col("n_rare")).alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                col("log_counts")
                + col("rare_log_counts")
                - col("n_tokens") * log_normaliser
            ).alias("base_score"),
            "score",
        )
    )


def _compute_partial_scores(
    keys: pa.Array,
    words: TokenizedTexts,
    model: SubwordModel,
    frequent_counts: pa.Table,
    n_end_tokens: int,
) -> pa.RecordBatch:
    """Return each text's lattice score, baseline terms for frequent words and the end token, and list of rare words.

    Pieces never cross word boundaries, so a text's lattice is a chain of word lattices, each evaluated once per batch.
    """
    lattices = model.lattices(pa.record_batch({"token": words.vocabulary}))
    log_likelihoods = np.concatenate(
        [[], *(lattice.log_likelihoods() for _, lattice in lattices)]
    )
    counts = (
        frequent_counts["count"]
        .take(pc.index_in(words.vocabulary, frequent_counts["token"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[words.ids]
    n_rare = sum_segments(is_rare, words.bounds)
    log_counts = np.where(counts > 0, np.log10(counts + 0.5), 0)
    return pa.record_batch(
        {
            "key": keys,
            "n_tokens": words.counts + 1,
            "score": (
                sum_segments(log_likelihoods[words.ids], words.bounds)
                + model.log_probabilities[-1]
            )
            / math.log(10),
            "n_frequent": words.counts - n_rare + (n_end_tokens > 0),
            "log_counts": sum_segments(log_counts[words.ids], words.bounds)
            + math.log10(n_end_tokens + 0.5),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), words.vocabulary.take(words.ids[is_rare])
            ),
        }
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on 80 percent of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    scored = score_documents(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
