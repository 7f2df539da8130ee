"""Approximate fare table statistics in a single scan, shuffling only fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from farelake.functions.dates import month_label
from farelake.operators.ordering import add_row_numbers
from farelake.operators.slicing import spread
from farelake.rules import FARE_KEY, ROUTE_KEY

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Sketches with 2**14 buckets estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

# A theta sketch of that size takes at most 256 KB, which caps the broadcast at 64 MB.
_MAX_BROADCAST_SKETCHES = 256


def estimate_fare_quantiles(fares: DataFrame) -> DataFrame:
    """Estimate quantiles of the positive fares per airline and cabin."""
    estimates = percentile_approx("fare", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        fares.filter(col("fare") > 0)
        .groupBy("airline_id", "cabin_id")
        .agg(count("*").alias("fare_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def monthly_coverage(fares: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the priced routes and fare keys per airline and sample month."""
    return (
        fares.filter(col("fare") > 0)
        .dropna(subset=["airline_id", "sample_datetime", *FARE_KEY])
        .groupBy("airline_id", trunc("sample_datetime", "month").alias("sample_month"))
        .agg(
            count("*").alias("fare_count"),
            hll_sketch_agg(xxhash64(*ROUTE_KEY), SKETCH_BITS).alias("routes"),
            hll_sketch_agg(xxhash64(*FARE_KEY), SKETCH_BITS).alias("keys"),
        )
        .withColumn("sample_month", month_label(col("sample_month")))
    )


def estimate_coverage(monthly_sketches: DataFrame, period: Column) -> DataFrame:
    """Merge monthly sketches into estimates per airline and `period`, a label for any set of months."""
    return monthly_sketches.groupBy("airline_id", period.alias("sample_month")).agg(
        F.sum("fare_count").alias("fare_count"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("route_count"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("key_count"),
    )


def find_busiest_routes(fares: DataFrame, share_denominator: int) -> DataFrame:
    """Return the routes that account for at least 1 / `share_denominator` of all rows with a route.

    One counter per airport pair is small enough that no sketch is needed, so the counts are exact.
    """
    counts = (
        fares.dropna(subset=ROUTE_KEY)
        .groupBy(ROUTE_KEY)
        .agg(count("*").alias("row_estimate"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("row_estimate")).scalar()
    )
    return with_total.filter(
        col("row_estimate") * share_denominator >= col("total_rows")
    )


def estimate_airline_overlap(fares: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the fare keys for each pair of airlines.

    Each airline is aggregated into one theta sketch, which avoids a self-join on fares. The pairs,
    one per output row, are generated by position and repartitioned before the sketches are joined.
    """
    sketches = (
        fares.dropna(subset=["airline_id", *FARE_KEY])
        .groupBy("airline_id")
        .agg(theta_sketch_agg(xxhash64(*FARE_KEY), SKETCH_BITS).alias("keys"))
    )
    airlines = add_row_numbers(sketches, ["airline_id"], "position")
    join_hint = (
        "broadcast" if airlines.count() <= _MAX_BROADCAST_SKETCHES else "shuffle_hash"
    )
    lower_positions = explode(sequence(lit(1), col("position") - 1))
    pairs = (
        airlines.filter(col("position") > 1)
        .select(
            lower_positions.alias("position_a"), col("position").alias("position_b")
        )
        .transform(spread)
        .join(
            airlines.toDF("airline_a", "keys_a", "position_a").hint(join_hint),
            "position_a",
        )
        .join(
            airlines.toDF("airline_b", "keys_b", "position_b").hint(join_hint),
            "position_b",
        )
    )

    def estimate_cardinality(sketch: Column) -> Column:
        return theta_sketch_estimate(sketch).cast("bigint")

    return pairs.select(
        "airline_a",
        "airline_b",
        estimate_cardinality(theta_union("keys_a", "keys_b", SKETCH_BITS)).alias(
            "union_keys"
        ),
        estimate_cardinality(theta_intersection("keys_a", "keys_b")).alias(
            "shared_keys"
        ),
    ).withColumn("shared_keys", least("shared_keys", "union_keys"))
