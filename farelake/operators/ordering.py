"""Skew-resistant ordered operations that never send a large group to a single task."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from farelake.operators.skew import size_aware_join, join_skewed
from farelake.scratch import materialize

BLOCK_SIZE = 4096


def preceding_rows_window(group_cols: list[str], order_col: str) -> WindowSpec:
    """Return a window over all rows in the group before the current row."""
    return (
        Window.partitionBy(group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def first_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_cols`.

    Uses an aggregation, so rows are reduced map-side before the shuffle.
    """
    return _select_per_key(df, key_cols, order_cols, F.min)


def last_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_cols`."""
    return _select_per_key(df, key_cols, order_cols, F.max)


def _select_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str], agg_func
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    selected = df.groupBy(key_cols).agg(
        agg_func(struct(*order_cols, *other_cols)).alias("_picked")
    )
    return selected.select(*key_cols, "_picked.*")


def _range_partition_and_sort(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition and sort, adding the partition id `_slice` and an increasing id `_place`.

    The ordering must be unique so that a retried task assigns every row the same id. The result is
    materialized because re-evaluating it would sample different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    id_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def add_row_numbers(
    df: DataFrame, order_cols: list[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`. The ordering must be unique."""
    partitioned = _range_partition_and_sort(df, order_cols)
    # Collects only one row per shuffle partition, regardless of the input size.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    row_number = col("_place") + get(lit(offsets), col("_slice"))
    return partitioned.withColumn(output_col, row_number).drop("_slice", "_place")


def add_group_row_numbers(
    df: DataFrame, group_cols: list[str], order_cols: list[str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 1, allowing a group to span multiple tasks.

    The ordering must be unique. The result is range-partitioned by ascending group and row number.
    """
    partitioned = _range_partition_and_sort(df, [*group_cols, *order_cols])
    segment_key = [*group_cols, "_slice"]
    preceding_count = (
        F.sum("count")
        .over(preceding_rows_window(group_cols, "_slice"))
        .alias("_before")
    )
    # Only a partition's first group can have rows in earlier partitions, so this broadcasts at most
    # one row per partition.
    offsets = broadcast(
        partitioned.groupBy(segment_key)
        .count()
        .select(*segment_key, preceding_count)
        .dropna()
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(segment_key).orderBy("_place")
    )
    numbered = partitioned.repartitionByRange(*segment_key).withColumn(
        output_col, local_row_number
    )
    group_row_number = (col(output_col) + zeroifnull("_before")).alias(output_col)
    return numbered.join(offsets, segment_key, "left").select(
        *df.columns, group_row_number
    )


@dataclass(frozen=True)
class Walk:
    """Compute running aggregates (prefix scans) over groups whose rows have distinct integer positions.

    Small groups use a single window. Large groups are split into blocks by position. The blocks are
    scanned in parallel, and only one summary row per block is propagated across the group.
    """

    group: str
    position: str
    block_size: int | None = None

    @classmethod
    def through(cls, df: DataFrame, group: str, position: str) -> "Walk":
        """Choose a single-window or blocked scan for `df`. Parquet statistics usually answer the check."""
        fits_one_block = df.filter(~col(position).between(0, BLOCK_SIZE)).isEmpty()
        return cls(group, position, None if fits_one_block else BLOCK_SIZE)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows across all tasks. Small groups stay co-located and need no further shuffle."""
        if self.block_size is None:
            return df.repartition(self.group)
        return df.repartition(self.group, self.position)

    def join(self, df: DataFrame, per_group: DataFrame) -> DataFrame:
        """Inner-join a table with one row per group, without shuffling a large group to one task."""
        if self.block_size is None:
            return size_aware_join(df, per_group, [self.group])
        return join_skewed(df, per_group, [self.group], self.position)

    def look_back(
        self,
        df: DataFrame,
        counts: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group, excluding the current row.

        `counts` maps output columns to conditions whose matching rows are counted. `latest` maps
        output columns to expressions whose last non-null value is taken.
        """
        counts, latest = counts or {}, latest or {}
        indicators = {
            name: condition.cast("bigint") for name, condition in counts.items()
        }
        df = df.withColumns({**indicators, **latest})

        def running_aggregates(window: WindowSpec) -> dict[str, Column]:
            sums = {name: zeroifnull(F.sum(name).over(window)) for name in counts}
            return sums | {
                name: last(name, ignorenulls=True).over(window) for name in latest
            }

        if self.block_size is None:
            return df.withColumns(
                running_aggregates(preceding_rows_window([self.group], self.position))
            )

        position = col(self.position)
        block_key = [self.group, "_block"]
        df = materialize(df.withColumn("_block", floor(position / self.block_size)))
        block_summaries = df.groupBy(block_key).agg(
            *(F.sum(name).alias(name) for name in counts),
            *(
                max_by(name, when(isnotnull(name), position)).alias(name)
                for name in latest
            ),
        )
        block_prefixes = block_summaries.withColumns(
            running_aggregates(preceding_rows_window([self.group], "_block"))
        ).select(*block_key, struct(*counts, *latest).alias("_carried"))
        return (
            df.withColumns(
                running_aggregates(preceding_rows_window(block_key, self.position))
            )
            .join(block_prefixes, block_key)
            .withColumns({name: col(name) + col(f"_carried.{name}") for name in counts})
            .withColumns({name: coalesce(name, f"_carried.{name}") for name in latest})
            .drop("_block", "_carried")
        )
