"""Intermediate report steps, exposed individually for debugging and tracing metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    row_number,
    when,
)

from farelake import folders
from farelake.operators import averages, blackouts, series
from farelake.operators.ordering import add_row_numbers
from farelake.plans.insights import blackout_flags
from farelake.rules import (
    BLACKOUT_FACTOR,
    DEPARTURE_KEY,
    FARE_KEY,
    MARKET_KEY,
    ROUTE_KEY,
    SERIES_KEY,
)
from farelake.scratch import resolve_output_dir
from farelake.sources import files
from farelake.sources.tables import open_tables


def scan_table(
    spark: SparkSession, data_dir: str, *, table: str = "flight_availability"
) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return open_tables(spark, data_dir).read(table)


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows per non-null fare key."""
    non_null_key_df = open_tables(spark, data_dir).fares.dropna(subset=FARE_KEY)
    return non_null_key_df.groupBy(FARE_KEY).agg(count("*").alias("stored_rows"))


def plausible_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares within the plausible range, which are the input to the averages."""
    return averages.filter_plausible(open_tables(spark, data_dir).fares).select(
        "id", *DEPARTURE_KEY, "fare"
    )


def average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean plausible fare per airline, route and cabin."""
    return averages.series_averages(plausible_fares(spark, data_dir))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fares for all airlines, with row numbers in report order."""
    sort_cols = [asc_nulls_last(col_name) for col_name in SERIES_KEY]
    return add_row_numbers(average_fare(spark, data_dir), sort_cols, "line_no")


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean fares for all airlines to `all_average_fares` and read them back."""
    path = f"{resolve_output_dir(spark, output_dir)}/all_average_fares"
    report_df = files.write_report(average_fare(spark, data_dir), path, SERIES_KEY)
    return (
        files.read_csv(spark, path, report_df.schema)
        if folders.exists(spark, path)
        else report_df
    )


def route_slice(
    spark: SparkSession, data_dir: str, *, airport_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Filter fares to a single route, defaulting to the route with the most rows."""
    fares_df = open_tables(spark, data_dir).fares.select("id", *DEPARTURE_KEY, "fare")
    route_counts_df = fares_df.dropna(subset=ROUTE_KEY).groupBy(ROUTE_KEY).count()
    route = (
        airport_ids
        or route_counts_df.orderBy(desc("count"), *ROUTE_KEY).select(ROUTE_KEY).first()
    )
    return series.filter_route(fares_df, *route) if route else fares_df.limit(0)


def chronological_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fares used for blackout analysis, numbered by date within each series."""
    date_no = row_number().over(Window.partitionBy(SERIES_KEY).orderBy("dept_datetime"))
    return series.daily_fares(open_tables(spark, data_dir).fares).withColumn(
        "date_no", date_no
    )


def peak_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum blackout fare per series, or null if the series has no blackout."""
    max_blackout_fare = F.max(when(col("is_blackout"), col("fare"))).alias("peak_price")
    return blackout_flags(spark, data_dir).groupBy(SERIES_KEY).agg(max_blackout_fare)


def off_peak_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare per series, excluding blackout dates."""
    avg_fare = avg(when(~col("is_blackout"), col("fare"))).alias(
        "avg_price_excluding_blackout"
    )
    return blackout_flags(spark, data_dir).groupBy(SERIES_KEY).agg(avg_fare)


def route_insights(
    spark: SparkSession, data_dir: str, *, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Summarize blackouts per route and cabin, using each date's minimum fare across airlines."""
    valid_df = (
        open_tables(spark, data_dir)
        .fares.filter(col("fare") > 0)
        .dropna(subset=FARE_KEY)
    )
    min_fares_df = valid_df.groupBy(FARE_KEY).agg(F.min("fare").alias("fare"))
    return blackouts.summarize_blackouts(
        blackouts.flag_blackouts(min_fares_df, MARKET_KEY, factor), MARKET_KEY
    )
