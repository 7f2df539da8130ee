"""Detect and remove benchmark passages in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set, so the corpus is never shuffled.
Every window of a document is looked up, and each hit is verified word by word. Words are runs of
ASCII alphanumerics and non-ASCII characters; only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    length,
    sort_array,
    struct,
)

from farelake.llm.arrays import (
    list_array,
    list_offsets,
    mix64,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from farelake.llm.tasks import broadcast, chunked_udf, with_text
from farelake.llm.words import (
    ALPHANUMERIC,
    SPANS_SCHEMA,
    Words,
    mask_from_ranges,
    mask_from_spans,
    mask_to_spans,
    split_words,
    hash_windows,
    remove_words,
)
from farelake.scratch import materialize

_HITS_SCHEMA = f"n_words long, n_hit long, spans {SPANS_SCHEMA}, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination settings. An item shorter than `window_words` words forms a single window."""

    window_words: int = 13
    # A document is contaminated if it has a hit and at least this percentage of its words match.
    hit_percent: int = 5
    # Maximum benchmark characters per broadcast. Larger benchmarks take one corpus pass per shard.
    shard_chars: int = 8 * 2**20


def _normalize_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


class _WindowIndex:
    """Hash index from each distinct window of a given width to the items that contain it."""

    def __init__(self, item_words: Words, item_mask: np.ndarray, width: int):
        self.codes, self.width = item_words.codes, width
        # Retry with a new seed until there are no hash collisions between distinct windows.
        for self.seed in count():
            hashes, starts, offsets = self._windows(
                item_words.codes, item_words.offsets
            )
            item_indices = offsets_to_row_indices(offsets)
            order = np.flatnonzero(item_mask[item_indices])
            order = order[np.argsort(hashes[order])]
            group_offsets = run_offsets(hashes[order])
            self.firsts = starts[order[group_offsets[:-1]]]
            if self._verified(
                item_words.codes, starts[order], offsets_to_row_indices(group_offsets)
            ).all():
                break
        self.hashes = pd.Index(hashes[order[group_offsets[:-1]]])
        self.owners = list_array(item_indices[order].astype(np.int32), group_offsets)

    def _windows(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return hash_windows(
            mix64(codes + np.int64(self.seed << 32)), offsets, self.width
        )

    def _verified(
        self, codes: np.ndarray, starts: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(starts), bool)
        entry_starts = self.firsts[entries]
        for i in range(self.width):
            is_match &= codes[starts + i] == self.codes[entry_starts + i]
        return is_match

    def find(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index of every matching window, and (text, item) index pairs."""
        hashes, starts, _ = self._windows(codes, offsets)
        entries = self.hashes.get_indexer(hashes)
        hits = np.flatnonzero(entries >= 0)
        hits = hits[self._verified(codes, starts[hits], entries[hits])]
        text_indices = np.searchsorted(offsets, starts[hits], "right") - 1
        text_indices, entries = np.unique([text_indices, entries[hits]], axis=1)
        item_lists = self.owners.take(entries)
        return starts[hits], np.stack(
            [
                text_indices[offsets_to_row_indices(list_offsets(item_lists))],
                item_lists.flatten(),
            ]
        )


class _BenchmarkShard:
    """Window indexes for a subset of the benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = _normalize_words(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = words.distinct
        widths = np.minimum(np.diff(words.offsets), window_words)
        self.sets = [
            _WindowIndex(words, widths == width, width) for width in set(widths) - {0}
        ]

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return each text's hits merged with `previous_spans`, and this shard's matching items."""
        words = _normalize_words(texts)
        codes = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        is_hit = mask_from_spans(words, previous_spans)
        pairs = [np.empty((2, 0), np.int64)]
        for window_index in self.sets:
            starts, matched_pairs = window_index.find(codes, words.offsets)
            is_hit |= mask_from_ranges(words, starts, starts + window_index.width)
            pairs.append(matched_pairs)
        text_indices, item_indices = np.unique(np.concatenate(pairs, axis=1), axis=1)
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return struct_array(
            n_words=np.diff(words.offsets),
            n_hit=row_sums(is_hit, words.offsets),
            spans=mask_to_spans(words, is_hit),
            item_ids=list_array(self.item_ids.take(item_indices), item_offsets),
        )


def _build_shards(
    benchmark_df: DataFrame, rule: ContaminationRule
) -> Iterator[_BenchmarkShard]:
    """Split the benchmark into one or more shards, never splitting an item."""
    items, num_chars = [], 0
    items_df = benchmark_df.select(col("item_id").cast("string"), "text").where(
        length("text") > 0
    )
    for item_id, text in items_df.toLocalIterator():
        if items and num_chars + len(text) > rule.shard_chars:
            yield _BenchmarkShard(items, rule.window_words)
            items, num_chars = [], 0
        items.append((item_id, text))
        num_chars += len(text)
    yield _BenchmarkShard(items, rule.window_words)


def _scan_shard(annotated_df: DataFrame, shard: _BenchmarkShard) -> DataFrame:
    broadcast_shard = broadcast(shard)
    scan_udf = chunked_udf(
        lambda texts, spans: broadcast_shard.value.scan(texts, spans), _HITS_SCHEMA
    )
    hits_df = annotated_df.select(
        "row", "item_ids", scan_udf("row.text", "spans").alias("hits")
    )
    item_ids = array_compact(array_union("item_ids", "hits.item_ids"))
    return hits_df.select(
        "row",
        "hits.n_words",
        "hits.n_hit",
        "hits.spans",
        sort_array(item_ids).alias("item_ids"),
    )


def _annotate_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each document as a `row` struct, alongside the `find_contamination` columns."""
    annotated_df = documents_df.select(
        struct("*").alias("row"),
        array().cast(SPANS_SCHEMA).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for shard_idx, shard in enumerate(_build_shards(benchmark_df, rule)):
        annotated_df = _scan_shard(
            materialize(annotated_df) if shard_idx else annotated_df, shard
        )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.hit_percent * col("n_words"))
    return annotated_df.withColumn("contaminated", is_contaminated)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each row.

    A word is a hit if it falls within any matching window; `spans` are the contiguous runs of hits.
    `item_ids` lists the distinct matching items, sorted as strings. A null text has no words. An
    item with a null id produces hits but isn't listed. Duplicate rows get identical results.
    """
    annotated_df = _annotate_contamination(
        documents_df.select("doc_id", "text"), benchmark_df, rule
    )
    return annotated_df.select("row.doc_id", *annotated_df.columns[1:])


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Filter out contaminated rows, leaving the rest unchanged."""
    return (
        _annotate_contamination(documents_df, benchmark_df, rule)
        .where(~col("contaminated"))
        .select("row.*")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = _normalize_words(texts)
    return remove_words(texts, words, mask_from_spans(words, spans))


def cut_contaminated_spans(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return all rows with matching words removed from `text`. A null text stays null."""
    cleaned_text = chunked_udf(_remove_spans, "string")("row.text", "spans")
    cleaned_df = _annotate_contamination(documents_df, benchmark_df, rule).select(
        col("row").withField("text", cleaned_text)
    )
    return with_text(cleaned_df.toDF("row").select("row.*"), col("text"))
