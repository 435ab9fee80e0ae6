"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code has a binary classifier over hashed byte n-grams that
separates its +1 languages from its -1 languages. The predicted language is the one whose codeword minimises
the loss against the classifiers' margins, with each bit weighted by its reliability for that language.
Based on Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, asc, avg, col, get, lit, log, xxhash64

from spokewise.llm.batches import split_batches, get_utf8_buffer
from spokewise.llm.columns import select_id_and_text, in_fold, read_documents
from spokewise.operators.layout import cut_lineage
from spokewise.operators.relational import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 500
_FEATURE_BITS = 17
_NGRAM_BYTES = (2, 3, 4)
_MAX_CODE_BITS = 63
_SMOOTHING = 2e-6
_SCORE_SCALE = 8.0
_HALF_EVIDENCE_BYTES = 12
_AMBIGUITY_MARGIN = 0.5
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``reliability`` have a row per language and a column per bit; ``weights`` has a row per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities per row of margins: a softmax over the negated weighted exponential losses."""
        margins = margins.clip(-2, 2)
        losses = sum(
            np.exp(-sign * margins) @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        exp_scores = np.exp(-_SCORE_SCALE * losses)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else a well-separated random code."""
    if (num_splits := 2 ** (num_languages - 1) - 1) <= _MAX_CODE_BITS:
        return (
            np.arange(1, max(num_splits, 1) + 1) >> np.arange(num_languages)[:, None]
            & 1
        ) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_signs = np.resize([1, -1], num_languages)
    num_bits = min(math.ceil(10 * math.log2(num_languages)), _MAX_CODE_BITS)
    candidates = (
        rng.permuted(np.repeat(balanced_signs[:, None], num_bits, axis=1), axis=0)
        for _ in range(100)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit_language_model(
    labelled_docs: DataFrame, docs_per_language: int = 1000
) -> LanguageModel | None:
    """Fit a model on ``text`` and ``lang``, or return None if no labelled text contains a letter.

    The model is fitted on a sample: per language, the ``docs_per_language`` distinct texts with the lowest
    hashes, untruncated. It takes at most 33 MB. More than :data:`MAX_LANGUAGES` labels raise ``ValueError``.
    """
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text", xxhash64("text").alias("draw")
    )
    sampled_hashes = top_per_key(
        valid_docs.drop("text").distinct(), ["lang"], [asc("draw")], docs_per_language
    )
    thresholds = dict(
        sampled_hashes.groupBy("lang")
        .agg(F.max("draw"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different values of lang")
    if not thresholds:
        return None
    label = array_position(lit(list(thresholds)), col("lang")).cast("int") - 1
    sample = valid_docs.filter(
        col("draw") <= get(lit(list(thresholds.values())), label)
    )
    sample = cut_lineage(sample.select(label.alias("label"), "text").distinct())

    code = build_codewords(len(thresholds))
    weights, reliability = _calibrate(sample, code, _fit_log_odds(sample, code))
    return LanguageModel(list(thresholds), code, weights, reliability)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams starting at each byte of the lowercased texts, and each text's offsets into them."""
    data, bounds = get_utf8_buffer(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), "   ", "")
    )
    letters = np.r_[_LETTERS_ONLY[data], np.full(3, ord(" "), np.uint8)]
    four_grams = np.ndarray(len(data), "<u4", letters, strides=(1,)).copy()
    features = np.empty((len(data), len(_NGRAM_BYTES)), np.intp)
    for column, size in enumerate(_NGRAM_BYTES):
        ngrams = four_grams & np.uint32(256**size - 1)
        features[:, column] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(
            32 - _FEATURE_BITS
        )
    return features.ravel(), bounds * len(_NGRAM_BYTES)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weight for each text and bit."""
    features, bounds = _hash_ngrams(texts)
    totals = [
        np.add.reduceat(bit_weights.take(features, mode="wrap"), bounds[:-1])
        for bit_weights in weights
    ]
    return np.stack(totals, axis=1) / np.diff(bounds)[:, None]


def _fit_log_odds(sample: DataFrame, code: np.ndarray) -> np.ndarray:
    """Fit naive Bayes per bit: each n-gram's log-odds between the two classes, weighting their languages equally."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for label in batch["label"].unique():
                counts = np.bincount(
                    _hash_ngrams(batch.filter(pc.equal(batch["label"], label))["text"])[
                        0
                    ]
                )
                feature_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(feature_ids)),
                        "feature": feature_ids,
                        "count": counts[feature_ids],
                    }
                )

    counts = cut_lineage(
        sample.mapInArrow(count_ngrams, "label int, feature long, count long")
    )
    totals = np.array(
        [
            total
            for _, total in counts.groupBy("label")
            .sum("count")
            .orderBy("label")
            .collect()
        ]
    )

    def log_frequency(class_mask: np.ndarray) -> Column:
        label_weights = class_mask / max(class_mask.sum(), 1) / totals
        return log(F.sum(col("count") * lit(label_weights)[col("label")]) + _SMOOTHING)

    log_odds = [
        (log_frequency(signs > 0) - log_frequency(signs < 0))
        .cast("float")
        .alias(f"bit{i}")
        for i, signs in enumerate(code.T)
    ]
    features, *columns = counts.groupBy("feature").agg(*log_odds).toArrow().columns
    weights = np.zeros((code.shape[1], 1 << _FEATURE_BITS), np.float32)
    weights[:, features.to_numpy()] = [column.to_numpy() for column in columns]
    # Runs of digits and punctuation become whitespace-only n-grams, which carry no language signal.
    weights[:, _hash_ngrams(pa.array([""]))[0]] = 0
    return weights


def _calibrate(
    sample: DataFrame, code: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights rescaled so the two classes' closest languages have margins +1 and -1, and per-bit reliability."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=1 << 17):
            margins = _compute_margins(batch["text"], weights)
            rows, bits = np.indices(margins.shape, np.int32).reshape(2, -1)
            yield pa.record_batch(
                {
                    "label": batch["label"].take(rows),
                    "bit": bits,
                    "margin": margins.ravel(),
                }
            )

    margins = cut_lineage(
        sample.mapInArrow(score_batches, "label int, bit int, margin double")
    )

    def collect_means(value: Column) -> np.ndarray:
        mean_rows = margins.groupBy("label", "bit").agg(avg(value)).collect()
        return np.array([mean for _, _, mean in sorted(mean_rows)]).reshape(code.shape)

    mean_margins = collect_means(col("margin"))
    min_positive = mean_margins.min(axis=0, where=code > 0, initial=mean_margins.max())
    max_negative = mean_margins.max(axis=0, where=code < 0, initial=mean_margins.min())
    midpoint = (min_positive + max_negative) / 2
    scale = np.maximum((min_positive - max_negative) / 2, 0.05)
    positive_rate = collect_means(
        (col("margin") > lit(midpoint)[col("bit")]).cast("int")
    )
    accuracy = np.where(code > 0, positive_rate, 1 - positive_rate) + 0.01
    calibrated = ((weights - midpoint[:, None]) / scale[:, None]).astype(np.float32)
    return calibrated, accuracy / accuracy.sum(axis=1, keepdims=True)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (the runner-up is close) for each row.

    Prediction uses only the untruncated text and needs no shuffle. Very short texts provide less evidence and
    score lower. A text that is null or has no letters is :data:`UNDETERMINED` and ambiguous with score 0, as
    is every text if ``model`` is None. Ties go to the language that sorts first. Duplicate rows are
    preserved, empty input gives empty output, and other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*(model.languages if model else []), UNDETERMINED])
        for batch in split_batches(batches, limit=1 << 17):
            probs = np.zeros((len(batch), len(labels) + 1))
            has_letter = (
                pc.match_substring_regex(batch["text"], r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            if model and has_letter.any():
                texts = batch["text"].filter(has_letter)
                byte_lengths = pc.binary_length(texts).to_numpy()[:, None]
                margins = (
                    _compute_margins(texts, model.weights)
                    * byte_lengths
                    / (byte_lengths + _HALF_EVIDENCE_BYTES)
                )
                probs[has_letter, :-2] = model.probabilities(margins)
            second_best, best = np.sort(probs, axis=1)[:, -2:].T
            predictions = labels.take(
                np.where(best > 0, probs.argmax(axis=1), len(labels) - 1)
            )
            columns = [
                batch["doc_id"],
                predictions,
                best.copy(),
                best - second_best < _AMBIGUITY_MARGIN,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the corpus from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = predict_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )
