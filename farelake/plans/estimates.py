"""Jobs that compute approximate statistics on the fare table using sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.operators import sketches
from farelake.scratch import resolve_output_dir
from farelake.sources.files import write_table
from farelake.sources.tables import open_tables


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per airline and cabin, including implausible fares.

    The tail quantiles show whether the plausible fare range excludes real prices.
    """
    return sketches.estimate_fare_quantiles(open_tables(spark, data_dir).fares)


def approx_fare_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct routes and departures collected for each airline.

    Returns one row per sample month and one overall row for each airline. The monthly sketches are
    written to `monthly_coverage` for `coverage_between` to merge.
    """
    monthly_sketches = sketches.monthly_coverage(open_tables(spark, data_dir).fares)
    stored_sketches = write_table(
        monthly_sketches, f"{resolve_output_dir(spark, output_dir)}/monthly_coverage"
    )
    monthly_estimates = sketches.estimate_coverage(stored_sketches, col("sample_month"))
    return monthly_estimates.unionByName(
        sketches.estimate_coverage(stored_sketches, lit("all"))
    )


def coverage_between(
    spark: SparkSession, data_dir: str, *, first_month: str, last_month: str
) -> DataFrame:
    """Estimate coverage for a month range (yyyy-MM) from the output of `approx_fare_coverage`."""
    monthly_sketches = spark.read.parquet(f"{data_dir}/monthly_coverage")
    sketches_in_range = monthly_sketches.filter(
        col("sample_month").between(first_month, last_month)
    )
    return sketches.estimate_coverage(
        sketches_in_range, lit(f"{first_month}/{last_month}")
    )


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, *, one_in: int = 500
) -> DataFrame:
    """Find oversampled routes (heavy hitters): those with at least 1/`one_in` of all rows."""
    return sketches.find_busiest_routes(open_tables(spark, data_dir).fares, one_in)


def approx_airline_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in fare keys for each pair of airlines.

    The larger the overlap, the more prices a load discards unless it deduplicates per airline.
    """
    return sketches.estimate_airline_overlap(open_tables(spark, data_dir).fares)
