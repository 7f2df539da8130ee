"""Candidate generation for a set similarity join, by recursive partitioning on sampled tokens.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
set is embedded as 128 MinHash tokens. A bucket samples 1 / threshold token positions on average,
and sets with the same token at a sampled position go to the same child bucket. Small buckets are
compared by brute force. Large ones are split again, unless their mean similarity is high enough to
treat all members as candidates. Spark splits buckets until they fit in a single task, which then
continues the recursion in memory.

Candidates are emitted as groups rather than pairs, so output grows linearly with near-duplicates.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
)

from farelake.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    mix64,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from farelake.llm.components import min_component_ids
from farelake.llm.tasks import map_batches, rebatch_by_key
from farelake.operators.skew import join_skewed
from farelake.scratch import materialize_with_metrics

TOKENS = 128
EMBEDDING = "size long, tokens array<int>, sketch binary"

# A bucket is processed in a single task if its sketches total at most 4 MB.
_TASK_SETS = 4 * 2**20 // TOKENS
_SPLITS_PER_PASS = 3
_SPLITS_IN_TASK = 9
# Stop splitting a bucket once its mean similarity reaches this fraction of the threshold.
_TIGHT_SHARE = 0.9
_COHESION_BITS = 32


def embed(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the MinHash `EMBEDDING` of sets of hashes. The sketch stores one byte per token."""
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    elements = hashes.astype(np.uint32) | np.uint32(1)
    starts = offsets[non_empty]
    tokens = np.zeros((len(sizes), TOKENS), np.uint32)
    permuted = np.empty_like(elements)
    for position, multiplier in enumerate(
        mix64(np.arange(TOKENS)).astype(np.uint32) | np.uint32(1)
    ):
        np.multiply(elements, multiplier, out=permuted)
        tokens[non_empty, position] = np.minimum.reduceat(permuted, starts)
    flat_tokens = tokens.ravel()
    token_offsets = np.arange(len(offsets)) * TOKENS
    sketches = binary_array(mix64(flat_tokens).astype(np.uint8), token_offsets)
    return struct_array(
        size=sizes,
        tokens=list_array(flat_tokens.view(np.int32), token_offsets),
        sketch=sketches,
    )


class RecallBound:
    """Tracks the probability that completed runs found a pair exactly at the threshold."""

    def __init__(self, threshold: float, target: float):
        self.threshold, self.target = threshold, target
        shared_counts = np.arange(TOKENS + 1)
        binomial_coeffs = np.array([math.comb(TOKENS, k) for k in shared_counts], float)
        self._unfound = (
            binomial_coeffs
            * threshold**shared_counts
            * (1 - threshold) ** (TOKENS - shared_counts)
        )
        # Brute force skips pairs with fewer shared tokens, using 1% of the allowed recall loss.
        self.min_shared = int(
            np.searchsorted(np.cumsum(self._unfound), (1 - target) / 100)
        )
        self._agreement = np.where(
            shared_counts < self.min_shared, 0, shared_counts / TOKENS
        )

    def _miss_chance(self, depth: int) -> np.ndarray:
        """Return the probability that a pair shares no path of `depth`, by shared token count."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(TOKENS + 1)
        for _ in range(depth):
            branch_miss_prob = 1 - self._agreement * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return miss_prob

    def runs_needed(self, depth: int) -> int:
        """Return the number of additional runs at this depth needed to reach the target recall."""
        miss_prob = self._miss_chance(depth)
        return next(
            num_runs
            for num_runs in count()
            if self._unfound @ miss_prob**num_runs <= 1 - self.target
        )

    def record(self, num_runs: int, depth: int) -> None:
        """Update the bound with completed runs whose depth was at most `depth`."""
        self._unfound = self._unfound * self._miss_chance(depth) ** num_runs


def _split_buckets(
    members_df: DataFrame, token_at: Callable[[Column], Column], threshold: float
) -> DataFrame:
    """Assign each member of a bucket (keyed by `path`) to one child per sampled token position."""
    uniform_draw = pmod(xxhash64("path"), lit(2**20)) / 2**20
    branches = sequence(lit(1), floor(uniform_draw + 1 / threshold).cast("int"))
    branch_hash = xxhash64("path", "branch")
    child_path = xxhash64(
        branch_hash, token_at(pmod(branch_hash, lit(TOKENS)).cast("int"))
    )
    exploded_df = members_df.withColumn("branch", explode(branches))
    return exploded_df.withColumn("path", child_path).drop("branch")


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from the balance of sampled sketch bits."""
    signs = (
        f"(hash(substr(sketch, {bit + 1}, 1)) & 1) * 2 - 1"
        for bit in range(_COHESION_BITS)
    )
    sum_of_squares = " + ".join(f"pow(sum({sign}) / count(*), 2)" for sign in signs)
    return expr(sum_of_squares) / _COHESION_BITS


def _classify_buckets(members_df: DataFrame, is_tight: Column) -> DataFrame:
    """Add each bucket's `state` and minimum id (`anchor`) to its members, dropping singletons."""
    size = F.count("*")
    state = when(size <= _TASK_SETS, "fits").when(is_tight, "tight").otherwise("open")
    buckets_df = members_df.groupBy("path").agg(
        when(size > 1, state).alias("state"), F.min("set_id").alias("anchor")
    )
    return join_skewed(members_df, buckets_df.dropna(), ["path"], "set_id")


def _run_bucket_passes(
    sets_df: DataFrame, run_ids: range, threshold: float
) -> tuple[list[DataFrame], int]:
    """Split buckets in Spark for several runs at once. Return each pass's buckets and the depth."""
    seeds = explode(sequence(lit(run_ids[0]), lit(run_ids[-1]))).alias("path")
    first_split_df = _split_buckets(
        sets_df.select("set_id", "tokens", seeds),
        lambda pos: get("tokens", pos),
        threshold,
    )
    # Most sets are singletons after one split, so join the sketches only after dropping those.
    level_df = _classify_buckets(first_split_df.drop("tokens"), lit(False))
    level_df = level_df.join(sets_df.select("set_id", "sketch"), "set_id")
    is_open = col("state") == "open"
    is_tight = _estimate_mean_similarity() >= _TIGHT_SHARE * threshold
    level_dfs, depth = [], 1
    while True:
        level_df, metrics = materialize_with_metrics(level_df, any_open=F.max(is_open))
        level_dfs.append(level_df)
        if not metrics["any_open"]:
            return level_dfs, depth
        members_df = level_df.filter(is_open).select("path", "set_id", "sketch")
        for _ in range(_SPLITS_PER_PASS):
            members_df = _split_buckets(
                members_df, lambda pos: substr("sketch", pos + 1, lit(1)), threshold
            )
        level_df = _classify_buckets(members_df, is_tight)
        depth = depth + _SPLITS_PER_PASS


def _find_similar_pairs(
    sketches: np.ndarray, sizes: np.ndarray, min_shared: int
) -> np.ndarray:
    """Brute-force the index pairs within each bucket that share at least `min_shared` tokens."""
    remaining_in_bucket = (
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(sketches)) - 1
    )
    pairs = [np.empty((2, 0), np.int32)]
    for distance in range(1, sizes.max(initial=0)):
        left = np.flatnonzero(remaining_in_bucket >= distance)
        matches = sketches.take(left, axis=0) == sketches.take(left + distance, axis=0)
        left = left[np.bitwise_count(matches.view(np.uint64)).sum(axis=1) >= min_shared]
        pairs.append(np.stack([left, left + distance], dtype=np.int32))
    return np.concatenate(pairs, axis=1)


def _finish_buckets_locally(
    batch: pa.RecordBatch, threshold: float, bucket_size: int, min_shared: int
) -> Iterator[dict]:
    """Finish the recursion in memory for a batch of complete buckets, yielding each level's groups.

    A bucket that is still large after the last split is emitted as one group, like a tight bucket.
    """
    ids = batch["set_id"].to_numpy()
    paths = batch["path"].to_numpy().view(np.uint64)
    sketches = to_byte_buffers(batch["sketch"])[0].reshape(-1, TOKENS)
    members = np.arange(len(ids))
    bits = sketches[:, :_COHESION_BITS] & 1
    for splits_left in range(_SPLITS_IN_TASK, -1, -1):
        order = np.argsort(paths)
        paths, members = paths[order], members[order]
        offsets = run_offsets(paths)
        sizes = np.diff(offsets)
        bucket_idx = offsets_to_row_indices(offsets)
        bit_balance = (
            2 * row_sums(bits[members], offsets, np.float32) / sizes[:, None] - 1
        )
        is_small = sizes <= bucket_size
        is_terminal = ((bit_balance**2).mean(axis=1) >= _TIGHT_SHARE * threshold) | (
            splits_left == 0
        )

        small_idx = np.flatnonzero(is_small[bucket_idx])
        terminal_idx = np.flatnonzero((is_terminal & ~is_small)[bucket_idx])
        similar_pairs = small_idx[
            _find_similar_pairs(
                sketches[members[small_idx]], sizes[is_small], min_shared
            )
        ]
        pairs = np.concatenate(
            [similar_pairs, [offsets[bucket_idx[terminal_idx]], terminal_idx]], axis=1
        )
        is_paired = np.bincount(pairs.ravel(), minlength=len(members)) > 0
        yield {
            "path": paths[is_paired].view(np.int64),
            "anchor": min_component_ids(ids[members], *pairs)[is_paired],
            "set_id": ids[members[is_paired]],
        }

        branch_counts = np.floor(mix64(paths) / 2**64 + 1 / threshold).astype(int)
        branch_counts[(is_small | is_terminal)[bucket_idx]] = 0
        if not branch_counts.any():
            return
        branch_hashes = mix64(
            np.repeat(paths, branch_counts)
            ^ mix64(concat_ranges(0 * branch_counts, branch_counts))
        )
        members = np.repeat(members, branch_counts)
        paths = mix64(branch_hashes ^ sketches[members, branch_hashes % TOKENS])


def find_candidate_groups(
    sets_df: DataFrame, threshold: float, recall: float, bucket_size: int
) -> DataFrame:
    """Group sets so that any similar pair shares a group with probability at least `recall`.

    `sets_df` must have a unique `set_id` and the `EMBEDDING` columns. The result has one row per
    (`group`, `set_id`), with the group's minimum id as `anchor`. Deeper runs miss more pairs, so
    runs are added until the recall bound holds for the depths actually reached.
    """
    recall_bound = RecallBound(threshold, recall)
    level_dfs = []
    completed_runs, depth = 0, 1
    while num_runs := recall_bound.runs_needed(depth + _SPLITS_IN_TASK):
        new_level_dfs, depth = _run_bucket_passes(
            sets_df, range(completed_runs, completed_runs + num_runs), threshold
        )
        recall_bound.record(num_runs, depth + _SPLITS_IN_TASK)
        level_dfs = level_dfs + new_level_dfs
        completed_runs = completed_runs + num_runs
    buckets_df = reduce(DataFrame.unionByName, level_dfs)
    min_shared = recall_bound.min_shared

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in rebatch_by_key(batches, "path"):
            yield from _finish_buckets_locally(
                batch, threshold, bucket_size, min_shared
            )

    local_buckets_df = buckets_df.filter(col("state") == "fits").select(
        "path", "set_id", "sketch"
    )
    local_buckets_df = local_buckets_df.repartition("path").sortWithinPartitions("path")
    local_groups_df = map_batches(
        local_buckets_df, process_partition, "path long, anchor long, set_id long"
    )
    groups_df = local_groups_df.unionByName(
        buckets_df.filter(col("state") == "tight").select(local_groups_df.columns)
    )
    return groups_df.select(
        xxhash64("path", "anchor").alias("group"), "anchor", "set_id"
    )
