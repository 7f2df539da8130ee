"""Resolve the codes and names in searches to ids using lookup tables.

Strings must match exactly, and nulls never match. No broadcast hints are needed: Spark broadcasts
the lookup tables because their files are small, and falls back to a shuffle join if they grow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from farelake.functions.text import is_non_empty
from farelake.operators.skew import join_skewed
from farelake.rules import CURRENCY
from farelake.scratch import materialize
from farelake.sources.tables import Tables


def deduplicate_lookup(lookup: DataFrame, key_col: str) -> DataFrame:
    """Keep the lowest id per code or name, so joins are deterministic and don't duplicate rows."""
    return (
        lookup.filter(isnotnull(key_col)).groupBy(key_col).agg(F.min("id").alias("id"))
    )


def currency_id(currency: DataFrame, code: str = CURRENCY) -> Column:
    """Return a scalar subquery for the lowest id of a currency code (null if not found)."""
    return currency.filter(col("code") == code).agg(F.min("id")).scalar()


def with_airline_name(rows: DataFrame, airline: DataFrame) -> DataFrame:
    """Add `airline_name` by looking up `airline_id`."""
    names = airline.select("id", "name").toDF("airline_id", "airline_name")
    return rows.join(names, "airline_id", "left")


def with_airport_ids(searches: DataFrame, airport: DataFrame) -> DataFrame:
    """Add the airport ids for the `depart` and `arrive` codes."""
    airport_ids = deduplicate_lookup(airport, "code")
    with_origin = searches.join(
        airport_ids.toDF("depart", "dept_arpt_id"), "depart", "left"
    )
    return with_origin.join(
        airport_ids.toDF("arrive", "arrv_arpt_id"), "arrive", "left"
    )


def with_cabin_id(searches: DataFrame, cabin: DataFrame) -> DataFrame:
    """Add `cabin_id` by looking up the `cabin` name."""
    return searches.join(
        deduplicate_lookup(cabin, "name").toDF("cabin", "cabin_id"), "cabin", "left"
    )


def with_currency_id(
    rows: DataFrame, currency: DataFrame, code: str = CURRENCY
) -> DataFrame:
    """Add the id of the currency in which prices are quoted."""
    return rows.withColumn("currency_id", currency_id(currency, code))


def with_zone_id(searches: DataFrame, zone_airport: DataFrame) -> DataFrame:
    """Add the lowest `zone_id`, across airlines, whose airport sets equal the two airport codes."""
    zones = zone_airport.groupBy("depart_airport_set", "arrive_airport_set").agg(
        F.min("zone_id")
    )
    join_keys = ["depart", "arrive"]
    return join_skewed(
        searches, zones.toDF(*join_keys, "zone_id"), join_keys, "search_id", "left"
    )


def fill_cabin_ids(fares: DataFrame, cabin: DataFrame) -> DataFrame:
    """Fill null `cabin_id` values with the id of the cabin class that was searched for."""
    cabin_ids = deduplicate_lookup(cabin, "name").toDF(
        "search_by_cabin_class", "_searched_cabin_id"
    )
    joined = fares.join(cabin_ids, "search_by_cabin_class", "left")
    filled = joined.withColumn("cabin_id", coalesce("cabin_id", "_searched_cabin_id"))
    return filled.drop("_searched_cabin_id")


def resolve_ids(searches: DataFrame, tables: Tables) -> DataFrame:
    """Add ids to every search and set `reason` to the first failed lookup (null if all succeed)."""
    resolved = (
        searches.transform(with_airline_name, tables.airline)
        .transform(with_airport_ids, tables.airport)
        .transform(with_cabin_id, tables.cabin)
        .transform(with_currency_id, tables.currency)
    )
    reason = (
        when(~is_non_empty(col("airline_name")), "airline")
        .when(isnull("dept_arpt_id") | isnull("arrv_arpt_id"), "airport")
        .when(isnull("cabin_id"), "cabin")
        .when(isnull("currency_id"), "currency")
    )
    return resolved.withColumn("reason", reason)


def resolve_ids_for_loading(searches: DataFrame, tables: Tables) -> DataFrame:
    """Materialize `resolve_ids` with `zone_id` added. A missing zone doesn't reject a search."""
    return materialize(with_zone_id(resolve_ids(searches, tables), tables.zone_airport))


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Keep rows without a rejection `reason` and drop that column."""
    return rows.filter(isnull("reason")).drop("reason")


def rejected(rows: DataFrame) -> DataFrame:
    """Keep rows with a rejection `reason`."""
    return rows.filter(isnotnull("reason"))


def summarize_runs(resolved: DataFrame) -> DataFrame:
    """Count passed and failed searches per run and route, and flag whether the whole run passed."""
    route_stats = resolved.groupBy("run_id", "depart", "arrive").agg(
        count_if(isnull("reason")).alias("passed"), count("reason").alias("failed")
    )
    route_stats = route_stats.withColumn("route_passed", col("failed") == 0)
    run_status = route_stats.groupBy("run_id").agg(
        bool_and("route_passed").alias("run_passed")
    )
    return join_skewed(route_stats, run_status, ["run_id"], "depart")
