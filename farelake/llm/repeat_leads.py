"""Find candidate matches (leads) between documents and earlier ones by hashing word windows.

Leads only determine which passages belong in reference shards and which shards each passage must be
streamed through. Without them, every document would have to be compared against every shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length

from farelake.llm.arrays import (
    binary_array,
    to_byte_buffers,
    pack_varints,
    offsets_to_row_indices,
    run_offsets,
    unpack_varints,
)
from farelake.llm.tasks import CHUNK_BYTES, map_chunks
from farelake.llm.words import split_words, hash_windows
from farelake.session import get_target_parallelism

# Texts are addressed in blocks of this many words to bound passage size in long documents.
BLOCK_WORDS = 512

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_LEAD = ["doc_id", "place", "source_id", "source_place"]
_PACKET = "bucket int, hashes binary, id_steps binary, places binary, leads binary"


def _link_to_first_source(
    hashes: np.ndarray, ids: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Link each window to the lowest-id document that contains the same hash.

    Returns `_LEAD` rows and, sorted by hash, the indices of the windows in those source documents.
    """
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    has_min_id = ids[order] == np.repeat(
        np.minimum.reduceat(ids[order], runs[:-1]), np.diff(runs)
    )
    first_indices = np.minimum.reduceat(
        np.where(has_min_id, order, len(order)), runs[:-1]
    )
    source_indices = np.empty_like(order)
    source_indices[order] = np.repeat(first_indices, np.diff(runs))

    repeats = np.flatnonzero(ids[source_indices] < ids)
    leads = [
        ids[repeats],
        places[repeats],
        ids[source_indices[repeats]],
        places[source_indices[repeats]],
    ]
    return np.column_stack(leads), order[has_min_id]


def _boundary_windows(
    indices: np.ndarray, hashes: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Keep the first and last window per hash and block of those `_link_to_first_source` left unlinked.

    If another chunk has an earlier source, both link to it, so their range covers those in between.
    """
    hash_counts = np.diff(run_offsets(hashes[indices]))
    is_unique = np.repeat(hash_counts == 1, hash_counts)
    duplicates = indices[~is_unique]
    duplicates = duplicates[np.lexsort((places[duplicates], hashes[duplicates]))]
    runs = run_offsets(hashes[duplicates], places[duplicates] // BLOCK_WORDS)
    return np.concatenate(
        [indices[is_unique], duplicates[np.union1d(runs[:-1], runs[1:] - 1)]]
    )


def _run_endpoints(leads: np.ndarray) -> np.ndarray:
    """Reduce each run of leads between the same blocks to two rows covering the same ranges."""
    starts = run_offsets(*(leads // [1, BLOCK_WORDS, 1, BLOCK_WORDS]).T)[:-1]
    return np.concatenate(
        [np.minimum.reduceat(leads, starts), np.maximum.reduceat(leads, starts)]
    )


def _build_packets(chunk: pa.RecordBatch, width: int, n_buckets: int) -> Iterator[dict]:
    """Resolve repeats within a chunk so each hash is shuffled only for its lowest-id document."""
    chunk = chunk.sort_by("doc_id")
    words = split_words(chunk["text"])
    hashes, window_starts, offsets = hash_windows(words.hashes(), words.offsets, width)
    if not len(hashes):
        return
    row_indices = offsets_to_row_indices(offsets)
    ids = chunk["doc_id"].to_numpy()[row_indices]
    places = window_starts - words.offsets[row_indices]
    leads, source_indices = _link_to_first_source(hashes, ids, places)
    leads = _run_endpoints(leads)
    source_indices = _boundary_windows(source_indices, hashes, places)

    bucket_ids = (hashes[source_indices] % np.uint64(n_buckets)).astype(np.int64)
    bucket_ids, source_indices = np.divmod(
        np.sort(bucket_ids * len(hashes) + source_indices), len(hashes)
    )
    runs = run_offsets(bucket_ids)
    id_deltas = np.diff(ids[source_indices], prepend=0)
    id_deltas[runs[:-1]] = ids[source_indices[runs[:-1]]]
    # Resolved leads only pass through to the next stage, so distribute them evenly across packets.
    lead_offsets = np.arange(len(runs)) * len(leads) // (len(runs) - 1) * len(_LEAD)
    yield {
        "bucket": bucket_ids[runs[:-1]],
        "hashes": binary_array(hashes[source_indices], runs),
        "id_steps": pack_varints(id_deltas, runs),
        "places": pack_varints(places[source_indices], runs),
        "leads": binary_array(leads.ravel(), lead_offsets),
    }


def _link_bucket(packets: pa.Table) -> pa.Table:
    columns = {name: packets[name].combine_chunks() for name in packets.column_names}
    id_deltas, offsets = unpack_varints(columns["id_steps"])
    prefix_sums = np.cumsum(id_deltas)
    ids = prefix_sums - np.repeat(
        (prefix_sums - id_deltas)[offsets[:-1]], np.diff(offsets)
    )
    hashes = to_byte_buffers(columns["hashes"])[0].view(np.uint64)
    leads, _ = _link_to_first_source(hashes, ids, unpack_varints(columns["places"])[0])
    resolved_leads = (
        to_byte_buffers(columns["leads"])[0].view(np.int64).reshape(-1, len(_LEAD))
    )
    return pa.table(list(np.concatenate([resolved_leads, leads]).T), _LEAD)


def find_leads(documents: DataFrame, width: int) -> DataFrame:
    """Return window ranges, each paired with a candidate source range in a lower-id document.

    Windows `first` to `last` lie in one `block` of `doc_id`, and likewise for the `source_` columns.
    Barring 64-bit hash collisions, every window that also occurs in an earlier document is covered
    by a row whose source range contains it.
    """
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_target_parallelism(documents.sparkSession)
    n_buckets = n_partitions * (
        text_bytes // (n_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )
    packets = map_chunks(
        documents,
        lambda chunk: _build_packets(chunk, width, n_buckets),
        _PACKET,
        2 * CHUNK_BYTES,
    )
    schema = ", ".join(f"{name} long" for name in _LEAD)
    return (
        packets.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_link_bucket, schema)
        .withColumn("block", floor(col("place") / BLOCK_WORDS))
        .withColumn("source_block", floor(col("source_place") / BLOCK_WORDS))
        .groupBy("doc_id", "block", "source_id", "source_block")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.min("source_place").alias("source_first"),
            F.max("source_place").alias("source_last"),
        )
    )
