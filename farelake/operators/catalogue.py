"""Select the catalogue zones that need prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from farelake.operators.slicing import spread
from farelake.rules import ECONOMY_ID, PLANNED_CATEGORIES, ZONE_CAPACITY


def filter_routes_by_stops(
    zone_airport: DataFrame, min_stops: int = 0, max_stops: int = 0
) -> DataFrame:
    """Keep catalogue routes whose stop limits match exactly; this is not a range filter."""
    matches_limits = (col("min_stops") == min_stops) & (col("max_stops") == max_stops)
    return zone_airport.filter(matches_limits).select(
        "zone_id",
        "airline_id",
        col("depart_airport_set").alias("origin"),
        col("arrive_airport_set").alias("destination"),
    )


def count_valid_cabins(zone_cabin: DataFrame, cabin_id: int = ECONOMY_ID) -> DataFrame:
    """Count the rows that mark the cabin as valid in each zone, as `cabin_rows`."""
    valid_cabins = zone_cabin.filter(
        (col("cabin_id") == cabin_id) & (col("is_valid") == 1)
    )
    return valid_cabins.groupBy("zone_id").agg(count("*").alias("cabin_rows"))


def sellable_routes(
    routes: DataFrame,
    zones: DataFrame,
    zone_cabin: DataFrame,
    cabin_id: int = ECONOMY_ID,
    categories: Sequence[int] = PLANNED_CATEGORIES,
) -> DataFrame:
    """Return the distinct routes in zones that have a planned category and a valid cabin.

    `listings` is the number of times the catalogue lists a route. Duplicates are counted rather than
    joined, so a zone with many of them doesn't cause row explosion in downstream joins.
    """
    planned_zones = (
        zones.filter(col("zone_category_id").isin(*categories))
        .select("id")
        .toDF("zone_id")
    )
    return (
        routes.groupBy(routes.columns)
        .agg(count("*").alias("listings"))
        .join(planned_zones, "zone_id", "left_semi")
        .join(count_valid_cabins(zone_cabin, cabin_id), "zone_id")
        .withColumn("listings", col("listings") * col("cabin_rows"))
        .drop("cabin_rows")
    )


def each_listing(routes: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Explode each row into `listings` copies, in chunks that can be distributed across tasks."""
    remaining = explode(sequence("listings", lit(1), lit(-chunk)))
    chunks = spread(routes.withColumn("listings", remaining))
    copies = explode(sequence(lit(1), least("listings", lit(chunk))))
    return chunks.withColumn("listings", copies).drop("listings")


def compute_zone_sizes(fares: DataFrame, capacity: int = ZONE_CAPACITY) -> DataFrame:
    """Count the stored rows in each non-empty zone and flag zones that exceed `capacity`."""
    zoned_fares = fares.dropna(subset="zone_id")
    counts = zoned_fares.groupBy("zone_id").agg(count("*").alias("stored_rows"))
    return counts.withColumn("saturated", col("stored_rows") > capacity)


def without_saturated(
    routes: DataFrame, fares: DataFrame, capacity: int = ZONE_CAPACITY
) -> DataFrame:
    """Drop routes whose zone exceeds `capacity`. Fares with a null `zone_id` aren't counted."""
    return routes.join(
        compute_zone_sizes(fares, capacity).filter("saturated"), "zone_id", "left_anti"
    )


def compute_zone_saturation(
    zones: DataFrame, fares: DataFrame, capacity: int = ZONE_CAPACITY
) -> DataFrame:
    """Extend `compute_zone_sizes` to every zone in either the catalogue or the fare table."""
    catalogue_zones = zones.select(
        col("id").alias("zone_id"), lit(True).alias("in_catalogue")
    )
    sizes = compute_zone_sizes(fares, capacity).join(catalogue_zones, "zone_id", "full")
    return sizes.fillna({"stored_rows": 0, "saturated": False, "in_catalogue": False})


def stale(
    fares: DataFrame, today: date, max_age_days: int, capacity: int = ZONE_CAPACITY
) -> DataFrame:
    """Return zones whose latest positive fare is older than `max_age_days`, or that have none."""
    is_priced = col("fare") > 0
    upcoming_date = when(
        is_priced & (col("dept_datetime") >= today), col("dept_datetime")
    )
    zone_stats = (
        fares.dropna(subset="zone_id")
        .groupBy("zone_id")
        .agg(
            F.max(when(is_priced, col("sample_datetime"))).alias("last_sampled"),
            count_distinct(upcoming_date).alias("future_dates"),
            count("*").alias("stored_rows"),
        )
    )
    return zone_stats.select(
        "zone_id",
        "last_sampled",
        datediff(lit(today), "last_sampled").alias("age_days"),
        "future_dates",
        "stored_rows",
        (col("stored_rows") > capacity).alias("saturated"),
    ).filter(isnull("age_days") | (col("age_days") > max_age_days))
