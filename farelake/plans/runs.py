"""Create collection runs from the search lists saved during planning."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from farelake import folders
from farelake.operators import lookups, saved_lists
from farelake.operators.ordering import add_row_numbers
from farelake.operators.skew import join_skewed
from farelake.rules import OUTBOUND_DATE, PLANNED_AIRLINE_ID, RETURN_DATE, RUN_START
from farelake.schemas import INT, LONG, SEARCHES, STRING, TIMESTAMP, schema
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.files import write_table
from farelake.sources.keyed_table import KeyedTable
from farelake.sources.tables import open_tables

_STARTED = schema(
    list_key=STRING,
    file_id=LONG,
    line_no=INT,
    **{field.name: field.dataType for field in SEARCHES},
)


def _ensure_writable_copy(searches: DataFrame, path: str) -> str:
    """Copy the searches to `path` unless a complete copy already exists, and return the path."""
    if not folders.is_complete(searches.sparkSession, path):
        searches.write.options(**folders.SUCCESS_MARKER_OPTIONS).mode(
            "overwrite"
        ).parquet(path)
    return path


def _assign_run_and_search_ids(
    lines_df: DataFrame, existing_df: DataFrame, run_cols: dict[str, Column]
) -> DataFrame:
    """Assign a `run_id` per file and a `search_id` per line, above the max ids in `existing_df`."""
    max_id_exprs = (zeroifnull(F.max(col_name)) for col_name in ("run_id", "search_id"))
    max_run_id, max_search_id = existing_df.agg(*max_id_exprs).first()
    runs_df = add_row_numbers(
        lines_df.select("file_id").distinct(), ["file_id"], "run_id", max_run_id
    )
    searches = add_row_numbers(
        lines_df, ["file_id", "line_no"], "search_id", max_search_id
    )
    return (
        join_skewed(searches, runs_df, ["file_id"], "line_no")
        .withColumns(run_cols)
        .to(_STARTED)
    )


def start_search_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search_table: str | None = None,
    airline_id: int = PLANNED_AIRLINE_ID,
    run_started_at: datetime = RUN_START,
    outbound_date: date = OUTBOUND_DATE,
    return_date: date = RETURN_DATE,
) -> DataFrame:
    """Start one collection run per saved search list, with one search per line.

    Searches are appended to `search_table`, which defaults to a copy of the input table at
    `searches.parquet` in the output directory. Files with an invalid header and lines with the
    wrong field count are written to `quarantined_list_parts`. Each list is first recorded in a
    write-ahead ledger next to the table, so no list is started twice, even after an interruption.
    Returns the searches for the input lists.
    """
    tables = open_tables(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    target_path = search_table or _ensure_writable_copy(
        tables.searches, f"{output}/searches.parquet"
    )
    folders.create(spark, target_path)
    target_df = spark.read.schema(SEARCHES).parquet(target_path)
    ledger = KeyedTable(
        spark, f"{target_path.rstrip('/')}_started", ["search_id"], _STARTED
    )

    lists_df = saved_lists.deduplicate_search_lists(tables.saved_files)
    lines_df = materialize(
        saved_lists.parse_searches_by_header(lookups.filter_accepted(lists_df))
    )
    invalid_lines_df = lookups.rejected(lines_df).select(
        "file_id", "line_no", "line", "reason"
    )
    invalid_files_df = lookups.rejected(lists_df).select("file_id", "reason")
    quarantined_df = invalid_lines_df.unionByName(
        invalid_files_df, allowMissingColumns=True
    )
    write_table(quarantined_df, f"{output}/quarantined_list_parts")

    prior_ledger_df = ledger.read()
    valid_df = lookups.filter_accepted(lines_df).drop("line")
    started_keys_df = prior_ledger_df.select("list_key").distinct()
    new_df = join_skewed(
        valid_df, started_keys_df, ["list_key"], "line_no", "left_anti"
    )
    run_cols = {
        "airline_id": lit(airline_id),
        "run_started_at": lit(run_started_at.isoformat()).cast(TIMESTAMP),
        "outbound_date": lit(outbound_date),
        "return_date": lit(return_date),
    }
    ledger.merge(
        _assign_run_and_search_ids(
            new_df,
            target_df.unionByName(prior_ledger_df, allowMissingColumns=True),
            run_cols,
        )
    )

    started_df = ledger.read()
    missing_df = materialize(
        started_df.join(target_df, "search_id", "left_anti").select(SEARCHES.names)
    )
    if not missing_df.isEmpty():
        missing_df.write.mode("append").parquet(target_path)
    input_keys_df = valid_df.select("list_key").distinct()
    return join_skewed(started_df, input_keys_df, ["list_key"], "line_no").drop(
        "list_key"
    )
