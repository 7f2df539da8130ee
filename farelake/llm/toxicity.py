"""Bag-of-subwords toxicity classifier, based on Joulin et al. and Bojanowski et al. (2017).

A word embedding is the sum of its character n-gram vectors, and a text embedding is the mean of its
word embeddings, which feeds a linear softmax layer. The vectors and softmax are trained jointly. An
unseen misspelling shares most n-grams with the correct word, so it gets a similar embedding.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farelake.llm.adam import AdamOptimizer, softmax
from farelake.llm.arrays import (
    to_byte_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from farelake.llm.tasks import broadcast, chunked_udf, chunks
from farelake.llm.training import sample_labelled_texts
from farelake.llm.words import ALPHANUMERIC, Words, split_words, hash_windows

SAMPLE_BYTES = 12 * 2**20
THRESHOLD = 0.7

# Extracting n-grams uses about 100 bytes of memory per byte of text.
_BAG_CHUNK_BYTES = 2**16
_NGRAM_CHARS = (3, 4, 5, 6)
_BUCKETS = 2**21
_DIMENSIONS = 8
_MAX_VECTORS = 2**15
_MIN_EVIDENCE = 3.0
_STEPS = 200
_LEARNING_RATE = 0.1
# Group lasso penalty on the vectors, which drives most to zero, and L2 penalty on softmax weights.
_SPARSITY, _WEIGHT_DECAY = 1e-3, 1e-2
# A word that makes a text toxic may have a term frequency this low. Updates are scaled to match.
_TELLING_RATE = 0.01
# Subwords above this mean frequency strongly affect all text embeddings, so they get smaller steps.
_COMMON_RATE = 0.001
# Each mean is padded with this many zero vectors so that short texts don't amplify weak signals.
_BLANK_WORDS = 20


class ToxicityModel(NamedTuple):
    """Subword embeddings and the softmax layer applied to their mean."""

    slots: (
        np.ndarray
    )  # n-gram bucket -> row of `vectors`; pruned buckets map to row 0 (all zeros)
    vectors: np.ndarray
    weights: np.ndarray  # shape: (dimensions, classes)
    bias: np.ndarray


class _SubwordMatrix(NamedTuple):
    """Sparse (COO) text-by-subword matrix of counts, normalized by padded word count."""

    texts: np.ndarray
    subwords: np.ndarray
    rates: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _padded_lengths(words: Words) -> np.ndarray:
    return np.diff(words.offsets) + _BLANK_WORDS


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and per-word offsets for character n-grams, with boundary markers."""
    marked_words = pc.binary_join_element_wise("<", words, ">", "")
    utf32_bytes = (
        to_byte_buffers(marked_words)[0].tobytes().decode().encode("utf-32-le")
    )
    char_hashes = mix64(np.frombuffer(utf32_bytes, np.uint32))
    char_offsets = counts_to_offsets(pc.utf8_length(marked_words).to_numpy())
    ngrams_by_width = [
        hash_windows(char_hashes, char_offsets, width) for width in _NGRAM_CHARS
    ]
    offsets = sum(ngram_offsets for _, _, ngram_offsets in ngrams_by_width)
    buckets = np.empty(offsets[-1], np.int32)
    write_pos = offsets[:-1]
    for hashes, _, ngram_offsets in ngrams_by_width:
        buckets[concat_ranges(write_pos, np.diff(ngram_offsets))] = hashes & np.uint64(
            _BUCKETS - 1
        )
        write_pos = write_pos + np.diff(ngram_offsets)
    return buckets, offsets


def _build_subword_matrix(texts: pa.Array, row_slice: slice) -> _SubwordMatrix:
    words = _tokenize(texts[row_slice])
    buckets, offsets = _hash_subwords(words.distinct)
    ngram_counts = np.diff(offsets)[words.codes]
    text_indices = np.repeat(offsets_to_row_indices(words.offsets), ngram_counts)
    flat_indices = (
        text_indices * _BUCKETS
        + buckets[concat_ranges(offsets[words.codes], ngram_counts)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_indices, buckets = np.divmod(flat_indices, _BUCKETS)
    rates = (counts / _padded_lengths(words)[text_indices]).astype(np.float32)
    return _SubwordMatrix(
        (text_indices + row_slice.start).astype(np.int32),
        buckets.astype(np.int32),
        rates,
    )


def _select_feature_slots(
    matrices: Iterable[_SubwordMatrix], labels: np.ndarray
) -> np.ndarray:
    """Assign vectors only to buckets whose document frequency differs significantly by class."""
    doc_counts = np.zeros((2, _BUCKETS), np.float32)
    for matrix in matrices:
        np.add.at(
            doc_counts.reshape(-1),
            labels[matrix.texts] * _BUCKETS + matrix.subwords,
            np.float32(1),
        )
    seen_buckets = np.flatnonzero(doc_counts.any(axis=0))
    class_sizes = np.bincount(labels)
    clean_freq, toxic_freq = doc_counts[:, seen_buckets] / class_sizes[:, None]
    pooled_freq = doc_counts[:, seen_buckets].sum(axis=0) / (len(labels) + 1)
    z_scores = np.abs(toxic_freq - clean_freq) / np.sqrt(
        pooled_freq * (1 - pooled_freq) * (1 / class_sizes).sum()
    )
    top_indices = np.argsort(-z_scores, kind="stable")[:_MAX_VECTORS]
    selected_buckets = seen_buckets[top_indices[z_scores[top_indices] >= _MIN_EVIDENCE]]
    slots = np.zeros(_BUCKETS, np.uint16)
    slots[selected_buckets] = np.arange(1, len(selected_buckets) + 1)
    return slots


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit the model by minimizing class-balanced cross-entropy."""
    if len(set(labels)) < 2:
        bias = np.log(np.bincount(labels, minlength=2) + 1.0)
        slots, vectors = np.zeros(_BUCKETS, np.uint16), np.zeros(
            (1, _DIMENSIONS), np.float32
        )
        return ToxicityModel(slots, vectors, np.zeros((_DIMENSIONS, 2)), bias)

    # Unpruned n-gram matrices are far larger than the texts, so build them twice instead of caching.
    row_slices = chunks(texts, _BAG_CHUNK_BYTES)
    slots = _select_feature_slots(
        (_build_subword_matrix(texts, row_slice) for row_slice in row_slices), labels
    )
    matrices = (_build_subword_matrix(texts, row_slice) for row_slice in row_slices)
    pruned = (
        [column[slots[matrix.subwords] > 0] for column in matrix] for matrix in matrices
    )
    text_indices, buckets, rates = map(np.concatenate, zip(*pruned))
    text_indices = text_indices.astype(np.intp)
    vector_indices = slots[buckets].astype(np.intp)
    num_vectors = int(slots.max()) + 1
    lr_scale = 1 / (
        1
        + np.bincount(vector_indices, rates, num_vectors)[:, None]
        / len(labels)
        / _COMMON_RATE
    )
    rates = rates / _TELLING_RATE
    sample_weights = 1 / (2 * np.bincount(labels)[labels])

    rng = np.random.default_rng(0)
    vectors = np.zeros((num_vectors, _DIMENSIONS))
    bias = np.zeros(2)
    weights = rng.normal(0, 1 / _DIMENSIONS, (_DIMENSIONS, 2))
    optimizers = AdamOptimizer(), AdamOptimizer(), AdamOptimizer()
    for step in range(_STEPS):
        # With two classes only the logit difference matters, so the sparse operations are 1-D.
        weight_diff = weights[:, 1] - weights[:, 0]
        margins = np.bincount(
            text_indices, rates * (vectors @ weight_diff)[vector_indices], len(labels)
        )
        probs = softmax(np.outer(margins, [0, 1]) + bias, axis=1)[:, 1]
        errors = (probs - labels) * sample_weights
        subword_grad = np.bincount(
            vector_indices, rates * errors[text_indices], num_vectors
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-3
        vectors_grad = np.outer(subword_grad, weight_diff) + _SPARSITY * vectors / norms
        weights_grad = (
            np.outer(subword_grad @ vectors, [-1, 1]) + _WEIGHT_DECAY * weights
        )
        lr = _LEARNING_RATE * (1 - step / _STEPS)
        vectors -= lr * lr_scale * optimizers[0].direction(vectors_grad)
        weights -= lr * optimizers[1].direction(weights_grad)
        bias -= lr * optimizers[2].direction(errors.sum() * np.array([-1, 1]))
    return ToxicityModel(
        slots, vectors.astype(np.float32), weights / _TELLING_RATE, bias
    )


def train(
    documents: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Train on `labels.toxic` using at most `sample_bytes` of whole texts, split evenly by class.

    Labels other than 0 and 1 are ignored. If either class has no examples, every text gets the same
    score: the smoothed fraction of toxic examples, or 0.5 if there are no examples at all.
    """
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = sample_labelled_texts(
        documents, int_labels.filter(col("label").isin(0, 1)), sample_bytes
    )
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return the probability that each text is toxic."""
    words = _tokenize(texts)
    buckets, offsets = _hash_subwords(words.distinct)
    vector_indices = model.slots[buckets]
    nonzero = np.flatnonzero(vector_indices)
    word_vectors = row_sums(
        model.vectors[vector_indices[nonzero]],
        np.searchsorted(nonzero, offsets),
        np.float32,
    )
    sums = row_sums(word_vectors.take(words.codes, axis=0), words.offsets, np.float64)
    means = sums / _padded_lengths(words)[:, None]
    return softmax(means @ model.weights + model.bias, axis=1)[:, 1].round(9)


def _score_column(model: ToxicityModel) -> Column:
    broadcast_model = broadcast(model)
    return chunked_udf(
        lambda texts: pa.array(predict(broadcast_model.value, texts)), "double"
    )("text")


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`. Null texts and those with no words use bias only."""
    return documents.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents.filter(_score_column(model) < threshold)
