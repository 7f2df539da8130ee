"""Pricing reports built from the stored fares."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.operators import averages, comparisons, networks, series
from farelake.rules import (
    ECONOMY_ID,
    FARE_CEILING,
    FARE_FLOOR,
    REPORT_DAY,
    REPORTED_AIRLINE_ID,
    ROUTE_KEY,
    SERIES_KEY,
)
from farelake.scratch import resolve_output_dir
from farelake.sources.files import write_report, write_table
from farelake.sources.tables import open_tables


def average_fare_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    airline_id: int = REPORTED_AIRLINE_ID,
    floor: int = FARE_FLOOR,
    ceiling: int = FARE_CEILING,
) -> DataFrame:
    """Report one airline's average fare per route and cabin.

    Only fares strictly between `floor` and `ceiling` are included, which filters out unparseable
    prices and outliers. Writes `average_fare_report` unless the result is empty.
    """
    airline_fares_df = open_tables(spark, data_dir).fares.filter(
        col("airline_id") == airline_id
    )
    report_df = averages.series_averages(
        averages.filter_plausible(airline_fares_df, floor, ceiling)
    )
    return write_report(
        report_df,
        f"{resolve_output_dir(spark, output_dir)}/average_fare_report",
        SERIES_KEY,
    )


def average_fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the plausible fares at five rollup levels, from route to grand total.

    `grain` identifies each row's aggregation level. Every mean is computed from the underlying
    fares, not from lower-level means.
    """
    return averages.rollup(open_tables(spark, data_dir).fares)


def monthly_fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and exact median fare per series and month.

    `priced_dates` counts the distinct departure dates with a fare, as a measure of coverage.
    """
    return averages.monthly_calendar(open_tables(spark, data_dir).fares)


def route_price_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fares sorted by route and departure date, with a sequence number within each route.

    The output is `route_series`, from which `fetch_route` reads one route without a full scan.
    """
    numbered_df = series.number_by_departure(open_tables(spark, data_dir).fares)
    sorted_df = numbered_df.sortWithinPartitions(*ROUTE_KEY, "seq_no")
    return write_table(
        sorted_df, f"{resolve_output_dir(spark, output_dir)}/route_series"
    )


def fetch_route(
    spark: SparkSession, data_dir: str, *, dept_arpt_id: int, arrv_arpt_id: int
) -> DataFrame:
    """Read one route from the output directory of `route_price_series`, skipping other routes."""
    route_series_df = spark.read.parquet(f"{data_dir}/route_series")
    return series.filter_route(route_series_df, dept_arpt_id, arrv_arpt_id).orderBy(
        "seq_no"
    )


def rolling_fare_trend(
    spark: SparkSession, data_dir: str, *, trend_days: int = 14, nearby_days: int = 3
) -> DataFrame:
    """Return each date's fare with its centered moving average and rolling minimum.

    `nearby_date` is the cheapest departure date within `nearby_days` before or after it.
    """
    daily_fares_df = series.daily_fares(open_tables(spark, data_dir).fares)
    return series.compute_rolling_trend(daily_fares_df, trend_days, nearby_days)


def fare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 price history of each departure across sample dates.

    Each row is valid from `valid_from` (inclusive) to `valid_to` (exclusive). A null `valid_to`
    marks the current price.
    """
    return series.build_price_history(open_tables(spark, data_dir).fares)


def cheapest_dates(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DAY, places: int = 5
) -> DataFrame:
    """Return the `places` cheapest departure dates on or after `today` per route and cabin.

    Dates are ranked by their minimum plausible fare across all airlines and sample dates.
    """
    return comparisons.find_cheapest_departures(
        open_tables(spark, data_dir).fares, today, places
    )


def cabin_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's Business premium over Economy, using dates priced in both cabins.

    `inverted_dates` counts the dates on which Business is cheaper, which often indicates a search
    in the wrong cabin.
    """
    return comparisons.compute_business_premium(open_tables(spark, data_dir).fares)


def direction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an airline's average fare on each route with that of the reverse route.

    A null `reverse_avg_fare` means that the reverse route has not been collected.
    """
    return comparisons.compare_reverse_routes(open_tables(spark, data_dir).fares)


def airline_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the airlines on each route and cabin by how often they have the lowest fare.

    Only dates priced by at least two airlines are included, to avoid favoring an airline sampled in
    low season. `avg_excess` is the mean difference from the lowest fare.
    """
    return comparisons.rank_airlines(open_tables(spark, data_dir).fares)


def lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average relative fare per airline, cabin and booking lead time in weeks.

    Fares are normalized by their series mean so that routes at different price levels can be
    aggregated together.
    """
    return comparisons.compare_by_lead_time(open_tables(spark, data_dir).fares)


def airline_network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in each airline's graph of priced routes.

    `island_id` is the lowest airport id in the component. Any component other than the main one
    suggests that its connecting routes have not been collected.
    """
    return networks.find_connected_components(open_tables(spark, data_dir).fares)


def cheapest_connections(
    spark: SparkSession, data_dir: str, *, cabin_id: int = ECONOMY_ID
) -> DataFrame:
    """Find the cheapest path from each airline's busiest airport to every reachable airport.

    Each leg is weighted by its mean fare. A `total_fare` below `direct_fare` means that connecting
    is cheaper than flying direct.
    """
    legs_df = networks.compute_leg_prices(open_tables(spark, data_dir).fares, cabin_id)
    return networks.find_cheapest_paths_from_hubs(legs_df)
