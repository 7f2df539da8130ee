"""Jaccard similarity self-join of documents on word n-grams (shingles).

Identical texts are deduplicated into one shingle set, and Chosen Path search generates candidate
groups of sets. Each candidate set is assigned to one cell, a size-bounded block of likely matches.
Cells that share a group are compared exactly with a matrix product. Each pair is therefore verified
and counted once, however many search runs found it, and a very large group of near duplicates is
distributed across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from farelake.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from farelake.llm.chosen_path import EMBEDDING, find_candidate_groups, embed
from farelake.llm.components import min_component_ids, find_component_roots
from farelake.llm.tasks import chunked_udf, early_shuffle_cleanup, map_batches
from farelake.llm.words import split_words, hash_windows
from farelake.operators.skew import size_aware_join, join_skewed, with_salt
from farelake.scratch import materialize

_CELL_SETS = 512
_CELL_SHINGLES = 2**18
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and candidate search parameters for the Jaccard join."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Minimum probability of finding a pair at the threshold; recall is higher for more similar pairs.
    recall: float = 0.999
    bucket_size: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )


def _hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets, padding short non-empty texts to one shingle."""
    word_counts = np.diff(offsets)
    padded_offsets = counts_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    shingles, _, shingle_offsets = hash_windows(padded_hashes, padded_offsets, width)
    return shingles, shingle_offsets


def _meets_similarity_threshold(
    texts: pa.Array, left: slice, right: slice, settings: JoinSettings
) -> np.ndarray:
    """Return a boolean matrix of the left/right text pairs that meet the Jaccard threshold."""
    words = split_words(pc.utf8_lower(texts))
    shingles, offsets = _hash_shingles(
        mix64(words.codes), words.offsets, settings.shingle_words
    )
    entries = np.sort(
        np.unique(shingles, return_inverse=True)[1] * len(texts)
        + offsets_to_row_indices(offsets)
    )
    columns, rows = np.divmod(entries[run_offsets(entries)[:-1]], len(texts))
    set_sizes = np.bincount(rows, minlength=len(texts))

    # Drop shingles that occur in only one text, since they cannot contribute to an intersection.
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = counts_to_offsets(is_shared)[columns[is_shared[columns]]]
    size_sums = set_sizes[left, None] + set_sizes[right]
    intersection = np.zeros_like(size_sums)
    block_offsets = run_offsets(columns // _MATRIX_COLUMNS)
    for block in map(slice, block_offsets[:-1], block_offsets[1:]):
        block_columns = columns[block] % _MATRIX_COLUMNS
        incidence = np.zeros((len(texts), block_columns[-1] + 1), np.float32)
        incidence[rows[block], block_columns] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    threshold = Fraction(settings.threshold).limit_denominator()
    return (
        intersection * threshold.denominator
        >= (size_sums - intersection) * threshold.numerator
    )


def _compare_cells(
    cell: pa.Array, other_cell: pa.Array | None, settings: JoinSettings
) -> np.ndarray:
    """Compare the sets of two cells, or of one cell with itself if `other_cell` is None.

    Returns a row per matched set: its id, its component's minimum id and its linked document count.
    """
    sets = cell if other_cell is None else pa.concat_arrays([cell, other_cell])
    right_start = 0 if other_cell is None else len(cell)
    is_similar = _meets_similarity_threshold(
        sets.field("text"), slice(len(cell)), slice(right_start, None), settings
    )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if other_cell is None else is_similar
    )
    right = right + right_start
    set_ids = sets.field("set_id").to_numpy()
    copy_counts = sets.field("copies").to_numpy()
    link_counts = np.zeros(len(set_ids), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    return np.column_stack(
        [set_ids, min_component_ids(set_ids, left, right), link_counts]
    )[link_counts > 0]


def _fingerprint() -> Column:
    return unhex(md5("text")).alias("fingerprint")


def _assign_cells(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each candidate set to one `cell`, keyed by the minimum set id across its groups."""
    min_anchors = groups.groupBy("set_id").agg(F.min("anchor").alias("home"))
    anchored_sets = materialize(
        min_anchors.join(sets.drop("tokens", "sketch"), "set_id")
    )
    capacity_fraction = greatest(col("size") / _CELL_SHINGLES, lit(1 / _CELL_SETS))
    cell = xxhash64("home", "part").alias("cell")
    salted_sets = with_salt(anchored_sets, "home", "set_id", capacity_fraction)
    return salted_sets.select("set_id", "fingerprint", "copies", cell)


def _links(
    documents: DataFrame, cells: DataFrame, groups: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the matched sets of each cell comparison, with component `root` and `links` count."""
    texts = documents.select(col("doc_id").alias("set_id"), _fingerprint(), "text")
    sets_by_cell = materialize(
        size_aware_join(texts, cells, ["set_id", "fingerprint"])
        .repartition("cell")
        .groupBy("cell")
        .agg(collect_set(struct("set_id", "copies", "text")).alias("sets"))
    )
    group_cells = groups.join(cells, "set_id").select("group", "cell").distinct()
    cell_pairs = group_cells.join(group_cells.toDF("group", "other"), "group").filter(
        "cell < other"
    )
    comparisons = (
        cell_pairs.select("cell", "other")
        .distinct()
        .join(sets_by_cell.hint("merge"), "cell")
        .join(sets_by_cell.toDF("other", "other_sets").hint("merge"), "other")
        .unionByName(sets_by_cell, allowMissingColumns=True)
        .select("sets", "other_sets")
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            pairs = zip(batch["sets"], batch["other_sets"])
            rows = [
                _compare_cells(cell.values, other_cell.values, settings)
                for cell, other_cell in pairs
            ]
            yield dict(zip(["node", "root", "links"], np.concatenate(rows).T))

    return map_batches(comparisons, compare_batches, "node long, root long, links long")


def _find_duplicate_classes(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the `jaccard_join` result plus `n_rows`, the number of input rows per `doc_id`."""

    def embed_texts(texts: pa.Array) -> pa.Array:
        words = split_words(pc.utf8_lower(texts))
        return embed(
            *_hash_shingles(words.hashes(), words.offsets, settings.shingle_words)
        )

    documents = documents.select(col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    embedding = chunked_udf(embed_texts, EMBEDDING)("text").alias("embedding")
    with early_shuffle_cleanup(documents.sparkSession):
        embedded = documents.select("doc_id", _fingerprint(), embedding)
        nonblank_fingerprint = when(
            col("embedding.size") > 0, col("fingerprint")
        ).alias("fingerprint")
        embedded = materialize(
            embedded.select("doc_id", nonblank_fingerprint, "embedding.*")
        )
        doc_fingerprints = embedded.groupBy("doc_id").agg(
            F.min("fingerprint").alias("fingerprint"), count("*").alias("n_rows")
        )
        canonical_docs = (doc_fingerprints.dropna().groupBy("fingerprint")).agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
        distinct_embeddings = embedded.drop("doc_id").dropDuplicates(["fingerprint"])
        sets = materialize(canonical_docs.join(distinct_embeddings, "fingerprint"))
        groups = find_candidate_groups(
            sets, settings.threshold, settings.recall, settings.bucket_size
        )
        groups = materialize(groups)
        links = materialize(
            _links(documents, _assign_cells(sets, groups), groups, settings)
        )
        component_roots = find_component_roots(
            links.select("node", "root").filter("node != root")
        )

    linked_sets = (
        links.unionByName(component_roots, allowMissingColumns=True)
        .groupBy(col("node").alias("set_id"))
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    text_classes = sets.join(linked_sets, "set_id", "left").select(
        "fingerprint",
        coalesce("root", "set_id").alias("class_id"),
        n_links.alias("n_links"),
    )
    doc_classes = join_skewed(
        doc_fingerprints,
        text_classes.filter("n_links > 0"),
        ["fingerprint"],
        "doc_id",
        "left",
    )
    return doc_classes.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "n_rows",
    )


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` and `n_links`, the number of similar documents.

    Texts are lowercased and split on ASCII whitespace. A class is a connected component of the
    similarity graph, identified by its minimum id. Every link is verified against the full texts.
    A text shorter than a shingle counts as one shingle; null or blank texts have no links. Rows
    with a null id are dropped. Rows sharing an id are treated as one document; if their texts
    differ, only one is used.
    """
    return _find_duplicate_classes(documents, settings).drop("n_rows")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per class, with the lowest id. All columns and null-id rows are preserved."""
    is_canonical = col("doc_id") == col("class_id")
    duplicates = materialize(
        _find_duplicate_classes(documents, settings).filter(
            ~is_canonical | (col("n_rows") > 1)
        )
    )
    unique_docs = size_aware_join(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_id_docs = size_aware_join(
        documents, duplicates.filter(is_canonical), ["doc_id"], "left_semi"
    )
    deduplicated = unique_docs.unionByName(duplicate_id_docs.dropDuplicates(["doc_id"]))
    return deduplicated.select([f"`{name}`" for name in documents.columns])
