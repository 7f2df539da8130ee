"""Helpers for repartitioning, splitting tables into batches, and pruning scans to a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx, when

from farelake import folders
from farelake.operators.skew import join_skewed

# Typical maximum size of a Parquet row group, which can't be split across tasks.
_SMALL_SCAN_BYTES = 128 * 2**20
_BYTES_PER_PARSE_TASK = 256 * 2**10


def spread(rows: DataFrame) -> DataFrame:
    """Repartition small, CPU-heavy data across all cores; Spark sizes partitions by bytes."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan of long text values so that parsing doesn't run in a single task.

    A larger scan already has multiple input splits and is returned unchanged.
    """
    size_bytes = folders.get_input_size_bytes(scan, _SMALL_SCAN_BYTES) or 0
    num_partitions = min(
        size_bytes // _BYTES_PER_PARSE_TASK,
        scan.sparkSession.sparkContext.defaultParallelism,
    )
    return scan.repartition(num_partitions) if num_partitions > 1 else scan


def get_min_max(rows: DataFrame, column: str) -> tuple:
    """Return a column's minimum and maximum, or `(None, None)` if the DataFrame is empty.

    Filtering a large table by the range of a small one enables file skipping.
    """
    return tuple(rows.agg(F.min(column), F.max(column)).first())


def filter_to_batch_searches(
    rows: DataFrame, batch: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Return the rows whose `search_id` is in `batch`, skipping files outside its id range.

    If `search_id` may be skewed, set `spread_by` to a column that varies within a search to salt
    the join.
    """
    rows_in_range = rows.filter(
        col("search_id").between(*get_min_max(batch, "search_id"))
    )
    search_ids = batch.select("search_id").distinct()
    if spread_by:
        return join_skewed(
            rows_in_range, search_ids, ["search_id"], spread_by, "left_semi"
        )
    return rows_in_range.join(search_ids, "search_id", "left_semi")


def build_range_bucket_expr(
    rows: DataFrame, column: str, max_buckets: int
) -> tuple[Column, int]:
    """Build an expression that assigns rows to at most `max_buckets` range buckets of similar size.

    Equal values of `column` share a bucket. Returns the expression for the zero-based, ascending
    bucket index, and the number of buckets.
    """
    data_type = rows.schema[column].dataType
    value = col(column)
    percentiles = [(bucket + 1) / max_buckets for bucket in range(max_buckets)]
    quantiles = percentile_approx(value, percentiles, 100 * max_buckets)
    # Collect the bounds as strings so that timestamps aren't converted to Python's time zone.
    upper_bounds = (
        rows.agg(array_distinct(quantiles).cast("array<string>")).first()[0] or []
    )

    def build_binary_search(low: int, high: int) -> Column:
        if low >= high:
            return lit(low)
        mid = (low + high) // 2
        in_lower_half = value <= lit(upper_bounds[mid]).cast(data_type)
        return when(in_lower_half, build_binary_search(low, mid)).otherwise(
            build_binary_search(mid + 1, high)
        )

    return build_binary_search(0, len(upper_bounds) - 1), len(upper_bounds)


def split_by_range(rows: DataFrame, column: str, max_buckets: int) -> list[DataFrame]:
    """Return one DataFrame per bucket of `build_range_bucket_expr`."""
    bucket_expr, num_buckets = build_range_bucket_expr(rows, column, max_buckets)
    return [rows.filter(bucket_expr == bucket) for bucket in range(num_buckets)]
