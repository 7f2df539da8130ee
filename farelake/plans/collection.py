"""Jobs that parse and validate the collector's raw output."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import lookups, pages, readings
from farelake.operators.pages import DEFAULT_LAYOUT, PageLayout
from farelake.operators.readings import STEP
from farelake.rules import FAILURE_LIMIT, MARKET_KEY
from farelake.schemas import SEARCHES
from farelake.scratch import resolve_output_dir
from farelake.sources.files import write_table
from farelake.sources.tables import open_tables


def extract_page_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    price_class: str = DEFAULT_LAYOUT.price_class,
    date_class: str = DEFAULT_LAYOUT.date_class,
) -> DataFrame:
    """Extract from each saved page the fields the collector scrapes: a price label and two dates.

    Values are returned unparsed, so that a change in the site's markup shows up as nulls.
    """
    saved_pages = pages.prepare_pages_for_parsing(
        open_tables(spark, data_dir).saved_files
    )
    page_fields = pages.with_page_fields(
        saved_pages, PageLayout(price_class, date_class)
    )
    return page_fields.select("file_id", "price_label", "depart_text", "return_text")


def cheapest_offers(
    spark: SparkSession, data_dir: str, *, price_class: str = DEFAULT_LAYOUT.price_class
) -> DataFrame:
    """Return the cheapest parseable offer on each saved page.

    The site doesn't always sort its offers; an `offer_pos` above 1 means that the first offer
    wasn't the cheapest.
    """
    saved_pages = pages.prepare_pages_for_parsing(
        open_tables(spark, data_dir).saved_files
    )
    offers = pages.with_cheapest_offer(saved_pages, PageLayout(price_class))
    return offers.select("file_id", "offers", "readable_offers", "price", "offer_pos")


def settle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's fare as the lower of the prices before and after the page refresh.

    Cents are truncated. If the initial label can't be parsed, the fare is 0 and `price_ok` is
    false.
    """
    parsed_readings = readings.with_parsed_prices(open_tables(spark, data_dir).readings)
    return parsed_readings.select(
        *STEP, "initial_price", "updated_price", "fare", "price_ok"
    ).distinct()


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the departure and return date strings of each reading.

    The site's formats are year-first, with or without a time, and day-first. Any other format
    yields null.
    """
    parsed_readings = readings.with_dates(open_tables(spark, data_dir).readings)
    return parsed_readings.select(
        *STEP, "dept_date", "return_date", "dates_ok"
    ).distinct()


def collect_observations(
    spark: SparkSession, data_dir: str, *, failure_limit: int = FAILURE_LIMIT
) -> DataFrame:
    """Clean each search's raw readings into price observations that are candidates for loading.

    Failed clicks are skipped, and `failure_limit` consecutive failures end the search. A page
    without new dates is assumed to be one day earlier and flagged as `imputed`. Departures before
    the run date are dropped, and duplicate departures keep their first price.
    """
    tables = open_tables(spark, data_dir)
    return readings.observations(tables.readings, tables.searches, failure_limit)


def unreadable_label_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable price labels by pattern (`shape`), with digits masked.

    A pattern with a recent `first_seen` that spans many searches indicates a change to the site.
    """
    return readings.summarize_unparsed_labels(open_tables(spark, data_dir).readings)


def resolve_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search_table: str | None = None,
) -> DataFrame:
    """Resolve each search's codes and names to the ids used in the fare table.

    `reason` names the first failed lookup, and is null if the search can be loaded. Writes
    `accepted_searches` and `rejected_searches`. `search_table` overrides the input searches.
    """
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    reader = spark.read.schema(SEARCHES)
    searches = reader.parquet(search_table) if search_table else tables.searches
    resolved = lookups.resolve_ids_for_loading(searches, tables)
    write_table(lookups.filter_accepted(resolved), f"{output_path}/accepted_searches")
    write_table(lookups.rejected(resolved), f"{output_path}/rejected_searches")
    return resolved.select(
        "search_id", "airline_name", *MARKET_KEY, "currency_id", "zone_id", "reason"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pass/fail status of each collection run by route.

    A search passes if its airline, airports, cabin and currency all resolve. A run passes if all
    its searches do.
    """
    tables = open_tables(spark, data_dir)
    return lookups.summarize_runs(lookups.resolve_ids(tables.searches, tables))
