"""Jobs that read and write the files exchanged with the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from farelake.loading import reading_candidates
from farelake.operators import lookups, records, saved_lists
from farelake.operators.ordering import add_row_numbers
from farelake.operators.readings import STEP
from farelake.rules import ROUTE_KEY
from farelake.schemas import SEARCH_LIST
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.files import read_collector_folder, write_exports, write_table
from farelake.sources.tables import open_tables


def export_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all observations, whether loaded or not, as CSV files of full fare records.

    The exports retain the prices that a load discards, and `backfill_from_exports` can restore
    from them. Files are written under `exports`, partitioned by run start time.
    """
    tables = open_tables(spark, data_dir)
    resolved = lookups.resolve_ids_for_loading(tables.searches, tables)
    observations = reading_candidates(tables.readings, resolved, "run_stamp")
    observations_with_ids = add_row_numbers(observations, ["run_stamp", *STEP], "id")
    fare_records = records.to_fare_records(
        observations_with_ids, "run_stamp", "search_id"
    )
    write_exports(fare_records, f"{resolve_output_dir(spark, output_dir)}/exports")
    return fare_records.withColumnRenamed("fare", "price")


def load_search_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each line of the saved search lists before a collection run uses them.

    Valid lines are written to `usable_searches`. Lines with an empty field or the wrong field count
    are written to `quarantined_search_lines` with their raw text.
    """
    output_path = resolve_output_dir(spark, output_dir)
    is_valid = col("status") == "ok"
    lines = materialize(
        saved_lists.parse_search_list_lines(open_tables(spark, data_dir).saved_files)
    )
    valid_lines = lines.filter(is_valid).select(
        "file_id", "line_no", *SEARCH_LIST.names
    )
    invalid_lines = lines.filter(~is_valid).select(
        "file_id", "line_no", "line", "status"
    )
    write_table(valid_lines, f"{output_path}/usable_searches")
    write_table(invalid_lines, f"{output_path}/quarantined_search_lines")
    return lines.drop("line_no", "line")


def load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load saved exports into a table, accepting the legacy 43-column or full 46-column schema.

    Invalid values become null and their rows are kept. Writes `exported_fares`, and lines with any
    other field count to `quarantined_export_lines`. Returns the main columns.
    """
    output_path = resolve_output_dir(spark, output_dir)
    has_known_layout = isnotnull("layout")
    lines = saved_lists.parse_export_lines(open_tables(spark, data_dir).saved_files)
    invalid_lines = lines.filter(~has_known_layout).select("file_id", "line_no", "line")
    write_table(invalid_lines, f"{output_path}/quarantined_export_lines")
    return write_table(
        lines.filter(has_known_layout).drop("line"), f"{output_path}/exported_fares"
    ).select(
        "file_id",
        "layout",
        "id",
        "airline_id",
        *ROUTE_KEY,
        "sample_datetime",
        "search_by_cabin_class",
        "dept_datetime",
        "arrv_datetime",
        "fare",
        "airline_name",
        "currency_id",
        "zone_id",
        "cabin_id",
    )


def pack_collector_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the collector's page and list files in `data_dir` into a new `saved_files` table."""
    output_path = resolve_output_dir(spark, output_dir)
    read_collector_folder(spark, data_dir).write.parquet(
        f"{output_path}/saved_files.parquet"
    )
    return open_tables(spark, output_path).saved_files
