"""Jobs that plan which routes and dates to collect next."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.urls import SEARCH_PAGE_URL
from farelake.operators import catalogue, readings, saved_lists, searches, series
from farelake.operators.searches import ROUTE_CODES
from farelake.rules import (
    BUSINESS,
    CURRENCY,
    ECONOMY_ID,
    OUTBOUND_DATE,
    PLANNED_AIRLINE_ID,
    REPORT_DAY,
    RETURN_DATE,
    SWEEP_DAYS,
    ZONE_CAPACITY,
)
from farelake.schemas import LONG, SEARCH_LIST, STRING, schema
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.files import write_csv
from farelake.sources.tables import empty_dataframe, open_tables

PLAN = schema(
    zone_id=LONG,
    origin=STRING,
    destination=STRING,
    status=STRING,
    url=STRING,
    cabin=STRING,
)


def plan_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    airline_id: int = PLANNED_AIRLINE_ID,
    min_stops: int = 0,
    max_stops: int = 0,
    cabin: str = BUSINESS,
    zone_cabin_id: int = ECONOMY_ID,
    capacity: int = ZONE_CAPACITY,
) -> DataFrame:
    """Select which of an airline's routes to collect next and write the collector's work lists.

    A route is eligible if its zone is valid for `zone_cabin_id`, has exactly the given stop limits
    and holds at most `capacity` fares. The URL comes from the route's latest page visit, rewritten
    for `cabin`; if that is not possible, `status` gives the reason. Writes the CSV lists `routes`,
    `search_list` and `failed_routes`, or nothing if the airline has no name or no eligible routes.
    """
    tables = open_tables(spark, data_dir)
    airline = tables.airline.filter(col("id") == airline_id).first()
    if not airline or not airline["name"]:
        return empty_dataframe(spark, PLAN)

    plan = materialize(
        catalogue.filter_routes_by_stops(tables.zone_airport, min_stops, max_stops)
        .filter(col("airline_id") == airline_id)
        .transform(
            catalogue.sellable_routes, tables.zones, tables.zone_cabin, zone_cabin_id
        )
        .transform(catalogue.without_saturated, tables.fares, capacity)
        .transform(searches.plan_routes, tables.route_pages, airline["name"], cabin)
        .transform(catalogue.each_listing)
        .select(PLAN.names)
        .hint("rebalance")
    )
    if not plan.isEmpty():
        output = resolve_output_dir(spark, output_dir)
        is_planned = col("status") == "planned"
        search_list = plan.filter(is_planned).select("url", *ROUTE_CODES, "cabin")
        write_csv(plan.select(ROUTE_CODES), f"{output}/routes")
        write_csv(search_list.toDF(*SEARCH_LIST.names), f"{output}/search_list")
        write_csv(
            plan.filter(~is_planned).select(ROUTE_CODES), f"{output}/failed_routes"
        )
    return plan


def retry_failed_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the routes to retry across all failure lists and write them to `retry_routes`.

    A route is excluded once a run that started after its last failure has searched it. The
    `failed_lists` count distinguishes recurring failures from one-off ones.
    """
    tables = open_tables(spark, data_dir)
    failures = saved_lists.parse_failed_route_lines(tables.saved_files)
    routes = materialize(searches.find_routes_to_retry(failures, tables.searches))
    write_csv(
        routes.select(ROUTE_CODES),
        f"{resolve_output_dir(spark, output_dir)}/retry_routes",
    )
    return routes


def build_search_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    cabin: str = BUSINESS,
    outbound_date: date = OUTBOUND_DATE,
    return_date: date = RETURN_DATE,
    page: str = SEARCH_PAGE_URL,
    currency: str = CURRENCY,
) -> DataFrame:
    """Build the URL, cabin and dates of the planner's initial search for each route.

    Returns one row per airline and pair of airport sets, whether or not the zone needs new prices.
    """
    zone_airports = open_tables(spark, data_dir).zone_airport
    routes = zone_airports.select(
        "airline_id", "depart_airport_set", "arrive_airport_set"
    )
    routes = routes.toDF("airline_id", *ROUTE_CODES).dropna().distinct()
    return searches.build_initial_searches(
        routes, cabin, outbound_date, return_date, page, currency
    )


def match_airline_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline filter option selected for each page and airline.

    The planner selects the first option that contains the airline name. Where `is_exact` is false,
    it may be collecting a subsidiary's or a partner's prices.
    """
    tables = open_tables(spark, data_dir)
    return searches.find_first_matching_options(tables.route_pages, tables.airline)


def rewrite_cabin_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the URL of each Business search so that it requests the Business cabin.

    The site defaults to Economy and encodes the cabin in the URL token. `changed` flags the
    searches that would otherwise have collected Economy prices.
    """
    url = searches.build_cabin_url(col("url"), col("cabin"))
    is_changed = ~url.eqNullSafe(col("url"))
    searches_df = open_tables(spark, data_dir).searches
    return searches_df.select(
        "search_id", url.alias("url"), is_changed.alias("changed")
    )


def date_sweep(
    spark: SparkSession, data_dir: str, *, days: int = SWEEP_DAYS
) -> DataFrame:
    """Generate the planned departure and return dates for each search.

    Each step shifts both dates back one day, starting the day before the initial dates and stopping
    at the run date or after `days` steps.
    """
    return searches.generate_sweep_dates(open_tables(spark, data_dir).searches, days)


def recollection_list(
    spark: SparkSession, data_dir: str, *, days: int = SWEEP_DAYS
) -> DataFrame:
    """List the planned dates to collect again for searches that already have readings.

    `reason` indicates whether the date was never reached, was imputed, or had no parseable price.
    """
    tables = open_tables(spark, data_dir)
    started_search_ids = tables.readings.select("search_id").distinct()
    planned = searches.generate_sweep_dates(
        tables.searches.join(started_search_ids, "search_id"), days
    )
    observed = readings.observations(tables.readings, tables.searches)
    return searches.find_dates_to_recollect(planned, observed)


def missing_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between priced departure dates in each series.

    `blocked_days` cannot be backfilled: a row with an unparseable fare already exists for their key.
    """
    return series.find_date_gaps(open_tables(spark, data_dir).fares)


def zone_saturation(
    spark: SparkSession, data_dir: str, *, capacity: int = ZONE_CAPACITY
) -> DataFrame:
    """Count the stored fares per zone and flag the `saturated` zones, which planning skips.

    Includes zones that have fares but are missing from the catalogue.
    """
    tables = open_tables(spark, data_dir)
    return catalogue.compute_zone_saturation(tables.zones, tables.fares, capacity)


def stale_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = REPORT_DAY,
    max_age_days: int = 90,
    capacity: int = ZONE_CAPACITY,
) -> DataFrame:
    """List the zones with no parseable price sampled in the last `max_age_days` days.

    Stale zones that are also `saturated` will never be refreshed, because planning is based on row
    count rather than age.
    """
    return catalogue.stale(
        open_tables(spark, data_dir).fares, today, max_age_days, capacity
    )
