"""Jobs that insert new departures into the fare table.

They append to the table given by `fare_table`. If it is omitted, they leave the input unmodified
and append to a writable copy, whose new rows are stored under `fares` in the output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from farelake.loading import insert_new, reading_candidates, target_table
from farelake.operators import lookups, pages, readings, records, saved_lists
from farelake.operators.pages import DEFAULT_LAYOUT, PageLayout
from farelake.operators.readings import STEP
from farelake.rules import FARE_KEY, SERIES_KEY
from farelake.schemas import INSERTED_FARES
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.files import write_table
from farelake.sources.tables import open_tables


def ingest_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fare_table: str | None = None,
    per_airline: bool = False,
) -> DataFrame:
    """Insert collected prices for departures that aren't in the fare table yet.

    Duplicate departures keep the price from the earliest search. Deduplication applies across
    airlines unless `per_airline` is set. Writes `rejected_searches` and `inserted_per_search`, and
    returns the inserted fares.
    """
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    resolved = lookups.resolve_ids_for_loading(tables.searches, tables)
    write_table(lookups.rejected(resolved), f"{output_path}/rejected_searches")

    table = target_table(spark, tables, output_path, fare_table)
    dedup_key = [*FARE_KEY, "airline_id"] if per_airline else FARE_KEY
    inserted = insert_new(
        table, reading_candidates(tables.readings, resolved), STEP, dedup_key
    )

    counts = records.count_per_search(resolved, inserted, {"inserted": lit(True)})
    write_table(counts, f"{output_path}/inserted_per_search")
    return inserted.select(INSERTED_FARES.names)


def ingest_saved_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fare_table: str | None = None,
    price_class: str = DEFAULT_LAYOUT.price_class,
    date_class: str = DEFAULT_LAYOUT.date_class,
) -> DataFrame:
    """Insert prices for searches that produced saved pages instead of readings.

    Uses the cheapest offer on the last page of each step, or 0 if that page has no offers. Writes
    `rejected_pages` and returns the inserted fares.
    """
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    saved_pages = pages.filter_result_pages(tables.saved_files)
    resolved = lookups.resolve_ids_for_loading(tables.searches, tables)
    write_table(
        pages.find_rejected_pages(saved_pages, resolved),
        f"{output_path}/rejected_pages",
    )

    accepted = lookups.filter_accepted(resolved)
    observations = pages.extract_page_observations(
        saved_pages, accepted, PageLayout(price_class, date_class)
    )
    table = target_table(spark, tables, output_path, fare_table)
    inserted = insert_new(
        table, records.with_search_details(observations, accepted), STEP
    )
    return inserted.select(INSERTED_FARES.names)


def backfill_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fare_table: str | None = None,
) -> DataFrame:
    """Backfill missing departures in the fare table from saved exports.

    The earliest line for each missing departure is inserted with a new id. Invalid lines are
    written to `refused_lines` with a rejection reason. Returns the inserted fares.
    """
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    reason = when(isnull("layout"), "field_count").otherwise(records.rejection_reason())
    lines = materialize(
        saved_lists.parse_export_lines(tables.saved_files)
        .transform(lookups.fill_cabin_ids, tables.cabin)
        .withColumns({"fare": zeroifnull("fare"), "reason": reason})
        .withColumn("line", when(isnotnull("reason"), col("line")))
        .drop("id")
    )
    rejected_lines = lookups.rejected(lines).select(
        "file_id", "line_no", "line", "reason"
    )
    write_table(rejected_lines, f"{output_path}/refused_lines")

    table = target_table(spark, tables, output_path, fare_table)
    candidates = lookups.filter_accepted(lines).drop("line", "layout")
    inserted = insert_new(table, candidates, ["file_id", "line_no"])
    date_columns = ["sample_datetime", "dept_datetime", "arrv_datetime"]
    return inserted.select(
        "id", "file_id", *SERIES_KEY, "zone_id", *date_columns, "fare"
    )


def inserted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and count each search's prices by outcome, without writing any fares.

    A price is either inserted or skipped because its departure is already stored for the same
    airline, is stored only for other airlines, or is a duplicate of one from an earlier search.
    """
    tables = open_tables(spark, data_dir)
    accepted = lookups.filter_accepted(lookups.resolve_ids(tables.searches, tables))
    observations = materialize(
        readings.observations(tables.readings, tables.searches)
        .select("search_id", "dept_datetime")
        .join(accepted.select("search_id", *SERIES_KEY), "search_id")
    )
    return records.summarize_load_outcomes(tables.searches, observations, tables.fares)
