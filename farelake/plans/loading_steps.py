"""Individual stages of the load pipeline, for tracing a search or a reading through it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, zeroifnull

from farelake import loading
from farelake.functions.prices import read_price
from farelake.operators import lookups, ordering, pages, readings, records, saved_lists
from farelake.operators.readings import STEP
from farelake.rules import FARE_KEY, ROUTE_KEY
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.fare_table import FareTable
from farelake.sources.tables import Tables, open_tables

_DATED = [*STEP, "dept_datetime", "arrv_datetime", "imputed"]
_CLAIM = [*STEP, *FARE_KEY, "fare"]


def _build_candidates(tables: Tables) -> DataFrame:
    resolved = lookups.resolve_ids_for_loading(tables.searches, tables)
    return loading.reading_candidates(tables.readings, resolved)


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport code's usage count across searches and the id it resolves to."""
    tables = open_tables(spark, data_dir)
    codes = tables.searches.select(explode(array("depart", "arrive")).alias("code"))
    code_counts = codes.groupBy("code").agg(count("*").alias("uses"))
    return code_counts.join(
        lookups.deduplicate_lookup(tables.airport, "code"), "code", "left"
    )


def resolve_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the airline name for each search."""
    tables = open_tables(spark, data_dir)
    resolved = lookups.with_airline_name(tables.searches, tables.airline)
    return resolved.select("search_id", "airline_id", "airline_name")


def resolve_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the departure and arrival airport ids for each search."""
    tables = open_tables(spark, data_dir)
    resolved = lookups.with_airport_ids(tables.searches, tables.airport)
    return resolved.select("search_id", "depart", "arrive", *ROUTE_KEY)


def resolve_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cabin id for each search."""
    tables = open_tables(spark, data_dir)
    resolved = lookups.with_cabin_id(tables.searches, tables.cabin)
    return resolved.select("search_id", "cabin", "cabin_id")


def resolve_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the id of the currency in which each search's prices are stored."""
    tables = open_tables(spark, data_dir)
    return lookups.with_currency_id(
        tables.searches.select("search_id"), tables.currency
    )


def resolve_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the zone id assigned to each search's fares."""
    tables = open_tables(spark, data_dir)
    resolved = lookups.with_zone_id(tables.searches, tables.zone_airport)
    return resolved.select("search_id", "depart", "arrive", "zone_id")


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches a load would reject, with their parameters and the rejection reason."""
    tables = open_tables(spark, data_dir)
    rejects = lookups.rejected(lookups.resolve_ids(tables.searches, tables))
    return rejects.select(
        "search_id", "airline_id", "depart", "arrive", "cabin", "reason"
    )


def stamp_sample_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the sample date for each search's fares and the run timestamp for its export."""
    with_run_times = records.with_run_times(open_tables(spark, data_dir).searches)
    return with_run_times.select("search_id", "sample_datetime", "run_stamp")


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved page for each search and step, including its full body."""
    result_pages = pages.filter_result_pages(open_tables(spark, data_dir).saved_files)
    latest = pages.get_latest_page_per_step(
        result_pages.select(*STEP, "saved_at", "file_id")
    )
    return result_pages.join(latest, "file_id", "left_semi").select(
        *STEP, "file_id", "saved_at", "body"
    )


def cheapest_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest offer on the latest saved page for each search and step."""
    offers = pages.with_cheapest_offer(
        pages.filter_result_pages(open_tables(spark, data_dir).saved_files)
    )
    cheapest = offers.select(*STEP, "saved_at", "file_id", "price", "offer_pos")
    latest = pages.get_latest_page_per_step(cheapest)
    return latest.drop("saved_at")


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price label with its parsed price."""
    label_col = explode(array("initial_label", "updated_label")).alias("label")
    labels = open_tables(spark, data_dir).readings.select(label_col).dropna().distinct()
    return labels.withColumn("price", read_price(col("label")))


def failure_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful steps that precede each search's failure cutoff."""
    raw = open_tables(spark, data_dir).readings
    return readings.filter_usable_steps(
        raw.select(*STEP, "nav_ok").distinct(), readings.build_step_walk(raw)
    )


def impute_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each usable step's dates, imputing by counting back if its page showed no new ones."""
    tables = open_tables(spark, data_dir)
    return readings.build_dated_steps(tables.readings, tables.searches).select(
        *_DATED, "run_day"
    )


def stop_at_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the dated steps that depart on or after their run date."""
    return readings.drop_past_departures(impute_dates(spark, data_dir))


def distinct_search_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate steps by search and departure date, keeping the earliest step."""
    return readings.deduplicate_departures(stop_at_as_of(spark, data_dir)).select(
        _DATED
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the observations from readings and saved pages without deduplicating."""
    tables = open_tables(spark, data_dir)
    reading_obs = readings.observations(tables.readings, tables.searches)
    page_obs = pages.extract_page_observations(
        pages.filter_result_pages(tables.saved_files), tables.searches
    )
    return reading_obs.select(
        lit("reading").alias("source"), *_DATED, "fare"
    ).unionByName(page_obs.select(lit("page").alias("source"), *_DATED, "fare"))


def drop_sentinel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the export lines that have a real departure date rather than the sentinel value."""
    lines = saved_lists.parse_export_lines(open_tables(spark, data_dir).saved_files)
    valid_lines = lines.filter(isnotnull("layout") & ~records.has_placeholder_date())
    return valid_lines.select("file_id", "line_no", *FARE_KEY, "fare")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first observation for each fare key, ordered by search and step."""
    candidates = _build_candidates(open_tables(spark, data_dir)).select(_CLAIM)
    return ordering.first_per_key(candidates, FARE_KEY, STEP).select(_CLAIM)


def new_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first observation for each fare key that is not yet in the fare table."""
    candidates = materialize(first_per_key(spark, data_dir))
    return records.find_new_fares(
        candidates, open_tables(spark, data_dir).fares
    ).select(_CLAIM)


def max_fare_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest stored fare id, or 0 if there is none. The next load continues after it."""
    return open_tables(spark, data_dir).fares.agg(
        zeroifnull(F.max("id")).alias("max_id")
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ids the next load would assign, without inserting any fares."""
    tables = open_tables(spark, data_dir)
    table = loading.target_table(spark, tables, resolve_output_dir(spark, None), None)
    return loading.new_fares(
        table, _build_candidates(tables).select(_CLAIM), STEP
    ).select("id", *_CLAIM)


def fare_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observation to a full fare record with default values and no id."""
    return records.to_fare_records(
        _build_candidates(open_tables(spark, data_dir)), *STEP
    ).drop("id")


def append_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the new fares to a copy of the fare table and return the records as stored."""
    tables = open_tables(spark, data_dir)
    table = loading.target_table(
        spark, tables, resolve_output_dir(spark, output_dir), None
    )
    loading.insert_new(table, _build_candidates(tables), STEP)
    return FareTable(spark, table.path).read()
