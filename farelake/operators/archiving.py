"""Reconciliation checks for fares split between the fare table and its archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, zeroifnull


def find_misplaced_ids(
    source_df: DataFrame, retained_df: DataFrame, archived_df: DataFrame
) -> DataFrame:
    """Return IDs that don't appear exactly once across both tables, with their count as `copies`."""
    expected_ids = source_df.select("id", lit(0).alias("copies"))
    actual_ids = (
        retained_df.select("id")
        .union(archived_df.select("id"))
        .withColumn("copies", lit(1))
    )
    counts = (
        expected_ids.union(actual_ids)
        .groupBy("id")
        .agg(F.sum("copies").alias("copies"))
    )
    return counts.filter(col("copies") != 1)


def reconcile_zones(
    retained_df: DataFrame, archived_df: DataFrame, capacity: int
) -> DataFrame:
    """Return row counts and fare totals per zone for both tables.

    `reopened` flags zones that exceeded `capacity` before archiving and no longer do.
    """
    combined_df = retained_df.withColumn("is_kept", lit(True))
    combined_df = combined_df.unionByName(archived_df.withColumn("is_kept", lit(False)))
    is_kept = col("is_kept")

    def sum_fares_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("fare"))))

    zones = combined_df.groupBy("zone_id").agg(
        count("*").alias("rows_before"),
        count_if(~is_kept).alias("rows_archived"),
        count_if(is_kept).alias("rows_kept"),
        sum_fares_if(~is_kept).alias("archived_fare_total"),
        sum_fares_if(is_kept).alias("kept_fare_total"),
    )
    is_back_within_capacity = (col("rows_before") > capacity) & (
        col("rows_kept") <= capacity
    )
    return zones.withColumn("reopened", isnotnull("zone_id") & is_back_within_capacity)
