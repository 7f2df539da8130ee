"""Vectorized word tokenization, n-gram hashing and span operations over batches of texts."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    list_offsets,
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from farelake.llm.tasks import CHUNK_BYTES, map_chunks

# Lookup tables that flag whether each UTF-8 byte value is part of a word.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 0x7F or chr(byte).isalpha() for byte in range(256))

# Half-open [start, end) ranges of zero-based word indices within a text.
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_HASH_FACTOR = np.uint64(0xD1342543DE82EF95)
# Each vectorized round consumes 8 bytes. The rare words that need more are hashed individually.
_HASH_ROUNDS = 6


class Words:
    """The words of a batch of texts, in order, as byte ranges into the concatenated text buffer.

    `offsets` holds the index of each text's first word. Use `distinct` to process each unique
    word only once.
    """

    def __init__(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self._data = data
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, text_offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self._data)
        )
        tokens = binary_array(self._data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        return tokens.view(pa.string()).dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The unique words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index into `distinct`."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, seeded by its length and mixed 8 bytes at a time."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self._data) + 1, "<u8", padded, strides=(1,))
        positions = self.starts
        remaining = self.ends - self.starts
        hashes = remaining.astype(np.uint64) * _HASH_FACTOR
        pending = np.arange(len(remaining))
        for _ in range(_HASH_ROUNDS):
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
            hashes[pending] = mix64(
                hashes[pending] ^ (uint64_view[positions] << excess_bits)
            )
            longer = np.flatnonzero(remaining > 8)
            pending = pending[longer]
            positions = positions[longer] + 8
            remaining = remaining[longer] - 8
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self.starts[index] : self.ends[index]]
            )
        return hashes


def classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Tokenize each text into maximal runs of word bytes. Null texts produce no words."""
    data, text_offsets = to_byte_buffers(texts)
    in_word = classify_bytes(data, word_bytes).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(data, text_offsets, starts, inclusive_ends + 1)


def count_words(
    documents: DataFrame, tokenize: Callable[[pa.Array], Words]
) -> DataFrame:
    """Return each distinct `word` with its `count`, pre-aggregating map-side before the shuffle."""

    def count_chunk(chunk: pa.RecordBatch):
        words = tokenize(chunk["text"])
        yield {"word": words.distinct, "count": np.bincount(words.codes)}

    counts = map_chunks(
        documents.select("text"),
        count_chunk,
        "word string, count long",
        2 * CHUNK_BYTES,
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Hash every sliding window of `width` words within each text.

    Returns the window hashes, each window's first word index, and per-text offsets into both.
    """
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    window_starts = concat_ranges(offsets[:-1], counts)
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for step in range(width):
        window_hashes *= _HASH_FACTOR
        window_hashes += hashes[step : step + len(window_hashes)]
    return mix64(window_hashes[window_starts]), window_starts, counts_to_offsets(counts)


def mask_from_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any range, given as batch-wide word indices."""
    size = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return coverage[:-1] > 0


def mask_from_spans(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words covered by any of their text's spans (`SPANS_SCHEMA`)."""
    text_start = words.offsets[offsets_to_row_indices(list_offsets(spans))]
    starts, ends = (
        text_start + field.to_numpy() for field in spans.flatten().flatten()
    )
    return mask_from_ranges(words, starts, ends)


def mask_to_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return each text's maximal runs of words selected by `mask`, as `SPANS_SCHEMA`."""
    word_indices = np.flatnonzero(mask)
    text_indices = np.searchsorted(words.offsets, word_indices, "right") - 1
    runs = run_offsets(text_indices, word_indices - np.arange(len(word_indices)))
    text_indices = text_indices[runs[:-1]]
    starts = word_indices[runs[:-1]] - words.offsets[text_indices]
    offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
    return list_array(struct_array(start=starts, end=starts + np.diff(runs)), offsets)


def remove_words(texts: pa.Array, words: Words, mask: np.ndarray) -> pa.Array:
    """Remove the words selected by `mask` from the texts, along with their trailing separators."""
    data, text_offsets = to_byte_buffers(texts)
    starts = words.starts[mask]
    next_starts = np.append(words.starts, len(data))[1:][mask]
    sizes = (
        np.minimum(
            next_starts, text_offsets[np.searchsorted(text_offsets, starts, "right")]
        )
        - starts
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, sizes)] = False
    new_offsets = (
        text_offsets - counts_to_offsets(sizes)[np.searchsorted(starts, text_offsets)]
    )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    row_indices = pa.array(np.arange(len(texts)), mask=is_null)
    return (
        binary_array(data[keep_mask], new_offsets).view(pa.string()).take(row_indices)
    )
