"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Features are transformed text statistics, extracted in a single pass, and each class is modelled as
a Gaussian over them. Spark aggregates the moments of all labelled rows, so the model is fitted from
those sums alone. Each covariance is shrunk towards the pooled covariance and its own diagonal, then
factorised once, which reduces scoring to a small matrix product.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farelake.llm.adam import softmax
from farelake.llm.arrays import (
    list_array,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from farelake.llm.tasks import chunked_udf
from farelake.llm.words import Words, split_words
from farelake.scratch import materialize

_DIMENSIONS = 10
_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
# Smooth ratios with this pseudocount of ordinary words, since short texts give noisy estimates.
_PRIOR_WORDS = 20
_TYPICAL_WORD_CHARS = 5.5
_MIN_SPREAD = 0.03


class QualityModel(NamedTuple):
    """Means, inverse Cholesky factors and log weights for classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray


def _count_duplicates(tokens: Words) -> np.ndarray:
    """Count the tokens (words or lines) in each text that duplicate an earlier one."""
    text_token_keys = np.sort(
        offsets_to_row_indices(tokens.offsets) << 32 | tokens.codes
    )
    n_distinct = np.bincount(
        text_token_keys[run_offsets(text_token_keys)[:-1]] >> 32,
        minlength=len(tokens.offsets) - 1,
    )
    return np.diff(tokens.offsets) - n_distinct


def compute_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text, log- or arcsine-transformed to be roughly Gaussian."""
    words = split_words(texts)
    lines = split_words(texts, _NOT_NEWLINE)
    n_words = np.diff(words.offsets) + _PRIOR_WORDS
    n_lines = np.diff(lines.offsets) + 1

    def sum_per_text(per_distinct_word: pa.Array) -> np.ndarray:
        return row_sums(per_distinct_word.to_numpy(False)[words.codes], words.offsets)

    def count_matching_words(pattern: str) -> np.ndarray:
        return sum_per_text(pc.match_substring_regex(words.distinct, pattern))

    runs = run_offsets(offsets_to_row_indices(words.offsets), words.codes)
    n_consecutive_repeats = np.diff(words.offsets) - np.diff(
        np.searchsorted(runs, words.offsets)
    )
    word_counts = [
        count_matching_words(r"^[^\pL\pN]+$"),
        count_matching_words(r"[#*$%&|<>]|[!?]{2}"),
        count_matching_words(r"\pL[.!?]$"),
        sum_per_text(pc.utf8_is_upper(words.distinct)),
        _count_duplicates(words),
        n_consecutive_repeats,
    ]
    n_chars = (
        sum_per_text(pc.utf8_length(words.distinct))
        + _PRIOR_WORDS * _TYPICAL_WORD_CHARS
    )
    ratios = np.vstack([word_counts / n_words, _count_duplicates(lines) / n_lines])
    lengths = np.vstack([n_words, n_chars / n_words, n_words / n_lines])
    return np.vstack([np.arcsin(np.sqrt(ratios)), np.log(lengths)]).T


def extract_features(documents: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id` and feature vector `x`. Null text is treated as empty."""

    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_features(texts).ravel(), np.arange(len(texts) + 1) * _DIMENSIONS
        )

    x = chunked_udf(build_feature_vectors, "array<double>")("text").alias("x")
    return materialize(documents.select("doc_id", x))


def fit(moments: np.ndarray, pooling: float, shrinkage: float) -> QualityModel:
    """Fit the model from per-class sums of outer products of the augmented vectors `[1, x]`."""
    counts = moments[:, 0, 0]
    overall_mean = moments[:, 0, 1:].sum(axis=0) / max(counts.sum(), 1)
    means = (
        np.where(counts[:, None] > 0, moments[:, 0, 1:], overall_mean)
        / counts.clip(1)[:, None]
    )
    scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
    pooled_cov = scatters.sum(axis=0) / max(counts.sum(), 1)
    # Stabilise small classes with the pooled covariance as a prior, weighted as one row per dimension.
    class_covs = (scatters + _DIMENSIONS * pooled_cov) / (counts + _DIMENSIONS)[
        :, None, None
    ]
    blended_covs = (1 - pooling) * class_covs + pooling * pooled_cov
    identity = np.eye(_DIMENSIONS)
    covariances = (
        blended_covs * (1 - shrinkage + shrinkage * identity)
        + _MIN_SPREAD**2 * identity
    )
    cholesky_factors = np.linalg.cholesky(covariances)
    log_weights = np.log(counts + 1) - np.log(
        np.diagonal(cholesky_factors, axis1=1, axis2=2)
    ).sum(axis=1)
    return QualityModel(means, np.linalg.inv(cholesky_factors), log_weights)


def train(
    features: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Train a model to predict `labels.quality` from all labelled rows of `extract_features`.

    Labels other than 0 and 1 are ignored, and duplicate labels count once. Unless both classes are
    present, every text is scored with the smoothed positive rate, which is 0.5 without any labels.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality in (0, 1)"
    )
    terms = ["1d", *(f"x[{i}]" for i in range(_DIMENSIONS))]
    rows, columns = np.triu_indices(len(terms))
    sums_sql = ", ".join(f"sum({terms[i]} * {terms[j]})" for i, j in zip(rows, columns))
    by_class = features.join(valid_labels.distinct(), "doc_id").groupBy("quality")
    moments = np.zeros((2, len(terms), len(terms)))
    for label, totals in by_class.agg(expr(f"array({sums_sql})")).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = totals
    return fit(moments, pooling, shrinkage)


def score(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return each `doc_id` with its `score`, the posterior probability of class 1."""

    def predict_proba(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy().reshape(-1, _DIMENSIONS)
        whitened = (x - model.means[:, None, :]) @ model.whiteners.mT
        log_densities = model.log_weights[:, None] - (whitened**2).sum(axis=2) / 2
        return pa.array(softmax(log_densities, axis=0)[1].round(7))

    return features.select(
        "doc_id", chunked_udf(predict_proba, "double")("x").alias("score")
    )
