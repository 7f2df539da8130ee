"""Fold assignment and sampling of training data."""

from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from farelake.scratch import materialize

_ROW_OVERHEAD_BYTES = 64
_LEVELS_PER_HALVING = 16


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds`, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_bytes: int
) -> pa.Table:
    """Return a deterministic sample of at most `max_bytes` of whole texts, as `text` and `label`.

    `labels` has `doc_id` and `label`; rows with a null in either are ignored. Every class gets the
    same byte budget, so rare classes are as well represented as common ones. Texts larger than
    half of the per-class budget are excluded.
    """
    size = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    uniform_hash = (pmod(xxhash64("doc_id"), lit(2**52)) + 1) / 2**52
    candidates = materialize(
        documents.groupBy("doc_id")
        .agg(size)
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .withColumn("level", floor(log2(uniform_hash) * _LEVELS_PER_HALVING))
    )
    class_budget = max_bytes // max(candidates.select("label").distinct().count(), 1)
    candidates = candidates.filter(col("size") <= class_budget // 2)

    # Safe to collect: each class has fewer than 1,000 levels, regardless of its document count.
    levels = sorted(
        candidates.groupBy("label", "level").agg(F.sum("size").alias("size")).collect()
    )
    is_sampled = lit(False)
    for label, class_levels in groupby(levels, key=lambda row: row.label):
        class_levels = list(class_levels)
        running_totals = accumulate(row.size for row in class_levels)
        cutoff_level = next(
            (
                row.level
                for row, total in zip(class_levels, running_totals)
                if total > class_budget
            ),
            1,
        )
        is_sampled |= (col("label") == label) & (col("level") < cutoff_level)

    sampled_labels = broadcast(candidates.filter(is_sampled).select("doc_id", "label"))
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = texts.join(sampled_labels, "doc_id").select("text", "label").toArrow()
    deduplicated = sample.group_by(["text", "label"]).aggregate([])
    return deduplicated.sort_by([("text", "ascending"), ("label", "ascending")])
