"""File readers and writers for work lists, reports, exports and result tables.

Jobs pass these writers a fixed subpath of their output directory, never the directory itself, so a
rerun overwrites only that job's previous output.
"""

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField, StructType

from farelake import schemas
from farelake.scratch import materialize
from farelake.sources.tables import empty_dataframe

# RFC 4180 quoting; whitespace in values is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps the collector's file name prefixes to file kinds.
FILE_KINDS = {
    "page_": "page",
    "search_list_": "search_list",
    "failed_routes_": "failed_routes",
    "flight_prices_": "export",
}
_PAGE_NAME_PATTERN = r"\Apage_([0-9]+)_([0-9]+)\b"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, serializing nested columns as JSON."""
    csv_cols = [
        (
            col(field.name)
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name)
        )
        for field in df.schema
    ]
    df.select(csv_cols).toDF(*df.columns).write.csv(
        path, mode="overwrite", **CSV_OPTIONS
    )


def write_csv_per_airline(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write `columns` as sorted CSV partitioned as `airline=<id>`, dropping null `airline_id`s."""
    output_df = df.dropna(subset="airline_id").select(
        col("airline_id").alias("airline"), *columns
    )
    sorted_df = output_df.orderBy(
        "airline", *(asc_nulls_last(name) for name in columns)
    )
    writer = sorted_df.write.partitionBy("airline").option(
        "partitionOverwriteMode", "static"
    )
    writer.csv(path, mode="overwrite", **CSV_OPTIONS)


def write_report(df: DataFrame, path: str, sort_cols: list[str]) -> DataFrame:
    """Sort `df` with nulls last, write it as CSV unless it is empty, and return the sorted rows."""
    df = materialize(df)
    report_df = df.orderBy([asc_nulls_last(name) for name in sort_cols])
    if not df.isEmpty():
        write_csv(report_df, path)
    return report_df


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[list[str], list[str]]]:
    """Return a (column names, file paths) pair for each distinct CSV header."""
    lines = spark.read.text(path).filter(col("_metadata.file_block_start") == 0)
    lines = lines.select("_metadata.file_path", "value")
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    headers = indexed_lines.groupBy("file_path").agg(
        min_by("value", "place").alias("header")
    )
    return [
        (next(csv.reader([header.removeprefix("\ufeff")])), list(map(unquote, files)))
        for header, files in headers.groupBy("header")
        .agg(collect_list("file_path"))
        .collect()
    ]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV lists or reports with one record per line, matching columns by each file's header.

    Extra columns are ignored; a missing or duplicated schema column raises `ValueError`. Large
    files are split across tasks.
    """
    result_df = empty_dataframe(spark, schema)
    for header, files in _group_files_by_header(spark, path):
        if invalid_cols := [name for name in schema.names if header.count(name) != 1]:
            raise ValueError(
                f"The header of {files[0]} must name {', '.join(invalid_cols)} exactly once."
            )
        fields = [
            (
                schema[name]
                if name in schema.names
                else StructField(f"_unused{i}", schemas.STRING)
            )
            for i, name in enumerate(header)
        ]
        csv_df = spark.read.csv(files, StructType(fields), **CSV_OPTIONS)
        result_df = result_df.union(csv_df.select(schema.names))
    return result_df


def write_exports(records: DataFrame, path: str) -> None:
    """Write fare records as CSV partitioned by `run_stamp`, preserving other runs' partitions."""
    (
        records.select("run_stamp", *schemas.FARES.names)
        .withColumnRenamed("fare", "price")
        .write.partitionBy("run_stamp")
        .option("partitionOverwriteMode", "dynamic")
        .csv(path, mode="overwrite", **CSV_OPTIONS)
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `write_exports`, including the `run_stamp` partition column."""
    stamp_field = StructField("run_stamp", schemas.STRING)
    return spark.read.csv(
        path, StructType([*schemas.FARES, stamp_field]), multiLine=True, **CSV_OPTIONS
    )


def read_collector_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the collector's files, one row per file, in the `saved_files` schema.

    Pages are named `page_<search_id>_<step>.html`. `file_id` is a hash of the file's path.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_name = col("_metadata.file_name")
    kind_exprs = [
        when(file_name.startswith(prefix), kind) for prefix, kind in FILE_KINDS.items()
    ]
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        coalesce(*kind_exprs, lit("other")).alias("kind"),
        file_name.alias("file_name"),
        col("_metadata.file_modification_time")
        .cast(schemas.TIMESTAMP)
        .alias("saved_at"),
        regexp_extract(file_name, _PAGE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("search_id"),
        regexp_extract(file_name, _PAGE_NAME_PATTERN, 2).try_cast("int").alias("step"),
        col("value").alias("body"),
    )
