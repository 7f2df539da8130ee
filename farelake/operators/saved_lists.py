"""Parse the CSV files saved by the collector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    try_element_at,
    when,
)

from farelake.functions.csv_text import split_fields, cast_fields, cast_field
from farelake.operators.skew import size_aware_join
from farelake.operators.slicing import repartition_small_scan
from farelake.schemas import FARES, LEGACY_FARES, ROUTE_LIST, SEARCH_LIST


def parse_csv_lines(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the non-empty lines after each file's header, numbered and split into `fields`."""
    lines = files.select(
        "file_id",
        "file_name",
        "saved_at",
        *extra_cols,
        posexplode(split("body", r"\r?\n")).alias("line_no", "line"),
    )
    records = lines.filter((col("line_no") > 0) & (col("line") != ""))
    return records.withColumns(
        {"line_no": col("line_no") + 1, "fields": split_fields(col("line"))}
    )


def parse_search_list_lines(saved_files: DataFrame) -> DataFrame:
    """Parse search list lines and set each line's `status` to ok, incomplete or malformed."""
    lines = parse_csv_lines(
        saved_files.filter(col("kind") == "search_list")
    ).withColumn("fields", when(size("fields") == len(SEARCH_LIST), col("fields")))
    status = (
        when(isnull("fields"), "malformed")
        .when(array_contains("fields", ""), "incomplete")
        .otherwise("ok")
    )
    value_cols = cast_fields(col("fields"), SEARCH_LIST)
    return lines.select(
        "file_id", "line_no", "line", *value_cols, status.alias("status")
    )


def deduplicate_search_lists(saved_files: DataFrame) -> DataFrame:
    """Keep the first saved copy of each search list, adding its `header` and any rejection `reason`.

    Lists are deduplicated on `list_key`, a hash of the file name and body.
    """
    list_key = sha2(to_json(struct("file_name", "body")), 256).alias("list_key")
    search_lists = saved_files.filter(col("kind") == "search_list")
    first_file_ids = search_lists.groupBy(list_key).agg(
        F.min("file_id").alias("file_id")
    )
    header_line = regexp_replace(split("body", r"\r?\n", 2)[0], "\\A\ufeff", "")
    known_names = sort_array(
        F.filter("header", lambda name: name.isin(SEARCH_LIST.names))
    )
    reason = when(coalesce("body", lit("")) == "", "empty_file").when(
        known_names != lit(sorted(SEARCH_LIST.names)), "bad_header"
    )
    deduped = size_aware_join(search_lists, first_file_ids, ["file_id"])
    return deduped.withColumn("header", split_fields(header_line)).withColumn(
        "reason", reason
    )


def parse_searches_by_header(search_lists: DataFrame) -> DataFrame:
    """Parse lines by the column names in a valid `header`, adding any rejection `reason`."""

    def get_field(name: str) -> Column:
        return try_element_at("fields", array_position("header", name).cast("int"))

    value_cols = [
        cast_field(get_field(c.name), c.dataType).alias(c.name) for c in SEARCH_LIST
    ]
    reason = when(size("fields") != size("header"), "field_count").alias("reason")
    lines = parse_csv_lines(search_lists, "list_key", "header")
    return lines.select("list_key", "file_id", "line_no", "line", *value_cols, reason)


def parse_failed_route_lines(saved_files: DataFrame) -> DataFrame:
    """Parse the failed-route lists, returning each complete route with its source file."""
    lines = parse_csv_lines(saved_files.filter(col("kind") == "failed_routes"))
    lines = lines.filter(size("fields") == len(ROUTE_LIST))
    routes = lines.select(
        "file_name", "saved_at", *cast_fields(col("fields"), ROUTE_LIST)
    )
    return routes.dropna(subset=ROUTE_LIST.names)


def parse_export_lines(saved_files: DataFrame) -> DataFrame:
    """Parse export lines into 46-column records, padding the legacy layout with three nulls.

    `layout` is the field count, or null if the line matches neither schema.
    """
    field_count = size("fields")
    is_known_layout = field_count.isin(len(LEGACY_FARES), len(FARES))
    exports = repartition_small_scan(saved_files.filter(col("kind") == "export"))
    return parse_csv_lines(exports).select(
        "file_id",
        "line_no",
        "line",
        when(is_known_layout, field_count).alias("layout"),
        *cast_fields(col("fields"), FARES),
    )
