"""Individual stages of the planning pipeline, for tracing where a route is filtered out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake import folders
from farelake.operators import catalogue, searches
from farelake.operators.searches import ROUTE_CODES
from farelake.plans.planning import plan_searches
from farelake.rules import (
    BUSINESS,
    OUTBOUND_DATE,
    PLANNED_AIRLINE_ID,
    RETURN_DATE,
    ZONE_CAPACITY,
)
from farelake.schemas import ROUTE_LIST, SEARCH_LIST
from farelake.scratch import resolve_output_dir
from farelake.sources.files import read_csv
from farelake.sources.tables import open_tables


def zone_predicates(
    spark: SparkSession, data_dir: str, *, min_stops: int = 0, max_stops: int = 0
) -> DataFrame:
    """Return the distinct routes of all airlines that pass the stop, category and cabin filters."""
    tables = open_tables(spark, data_dir)
    routes = catalogue.filter_routes_by_stops(tables.zone_airport, min_stops, max_stops)
    return catalogue.sellable_routes(routes, tables.zones, tables.zone_cabin)


def zone_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible nonstop routes, with duplicates from joining the three catalogue tables."""
    return catalogue.each_listing(zone_predicates(spark, data_dir))


def saturated_zones(
    spark: SparkSession, data_dir: str, *, capacity: int = ZONE_CAPACITY
) -> DataFrame:
    """Return the zones whose fare count exceeds `capacity`."""
    zone_sizes = catalogue.compute_zone_sizes(
        open_tables(spark, data_dir).fares, capacity
    )
    return zone_sizes.filter("saturated").drop("saturated")


def unsaturated_zones(
    spark: SparkSession, data_dir: str, *, capacity: int = ZONE_CAPACITY
) -> DataFrame:
    """Return the eligible nonstop routes of all airlines, excluding saturated zones."""
    fares = open_tables(spark, data_dir).fares
    routes = catalogue.without_saturated(
        zone_predicates(spark, data_dir), fares, capacity
    )
    return catalogue.each_listing(routes)


def search_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    cabin: str = BUSINESS,
    outbound_date: date = OUTBOUND_DATE,
    return_date: date = RETURN_DATE,
) -> DataFrame:
    """Build the initial search URL, cabin and dates for each route that still needs prices."""
    routes = unsaturated_zones(spark, data_dir)
    return searches.build_initial_searches(routes, cabin, outbound_date, return_date)


def match_airline_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching airline filter option on each eligible route's latest page."""
    tables = open_tables(spark, data_dir)
    latest_visits = searches.get_latest_visits(
        tables.route_pages.select(*ROUTE_CODES, "opened_at", "page_id")
    )
    options = searches.find_first_matching_options(tables.route_pages, tables.airline)
    latest_options = latest_visits.join(options, "page_id")
    routes = (
        zone_predicates(spark, data_dir).select("airline_id", *ROUTE_CODES).distinct()
    )
    matched = routes.join(latest_options, routes.columns, "left")
    return matched.select(*routes.columns, "option_pos", "option_text")


def write_work_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    airline_id: int = PLANNED_AIRLINE_ID,
) -> DataFrame:
    """Plan an airline's searches, then read back and union the three CSV work lists."""
    output = resolve_output_dir(spark, output_dir)
    plan = plan_searches(spark, data_dir, output, airline_id=airline_id)
    combined = plan.limit(0).select(
        lit("").alias("list_name"), *ROUTE_CODES, "url", "cabin"
    )
    list_schemas = {
        "routes": ROUTE_LIST,
        "search_list": SEARCH_LIST,
        "failed_routes": ROUTE_LIST,
    }
    for name, schema in list_schemas.items():
        if folders.exists(spark, f"{output}/{name}"):
            list_df = read_csv(spark, f"{output}/{name}", schema).withColumn(
                "list_name", lit(name)
            )
            list_df = list_df.withColumnsRenamed(
                {"depart": "origin", "arrive": "destination"}
            )
            combined = combined.unionByName(list_df, allowMissingColumns=True)
    return combined
