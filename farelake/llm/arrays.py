"""Utilities for ragged arrays stored as flat NumPy arrays of values and row offsets."""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), dtype)
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = (
        texts := texts.fill_null(b"") if texts.null_count else texts
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per row."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into `lists.flatten()`. Nulls are treated as empty."""
    return counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's integers as varints (7 bits per byte), so small values shuffle cheaply."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= np.uint64(1 << bits)
    byte_offsets = counts_to_offsets(widths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > np.uint64(0x7F)
        packed[positions] = remaining.astype(np.uint8) | has_more * np.uint8(0x80)
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> np.uint64(7)
        positions = positions[pending] + 1
    return binary_array(packed, byte_offsets[offsets])


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_varints` back into values and offsets."""
    data, offsets = to_byte_buffers(packed)
    ends = np.flatnonzero(data < 0x80)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for lookback in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > lookback)
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - lookback] & 0x7F
        )
    return values, np.searchsorted(ends, offsets)
