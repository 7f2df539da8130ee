"""Jobs that audit, repair, compact and archive the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.loading import target_table
from farelake.operators import archiving, audits, repairs
from farelake.rules import REPORT_DAY, ZONE_CAPACITY
from farelake.schemas import FARES
from farelake.scratch import resolve_output_dir
from farelake.sources.fare_table import FareTable, by_month
from farelake.sources.files import write_table
from farelake.sources.tables import open_tables


def audit_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the stored fares with unknown ids, missing keys, invalid prices or inconsistent dates.

    Returns one row per check, even if it passes. Writes each failing id with its failed checks to
    `failing_fares`.
    """
    tables = open_tables(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    failures = write_table(audits.failing_fares(tables), f"{output}/failing_fares")
    return audits.count_failures_per_check(failures, tables.fares)


def audit_zone_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data quality issues for each zone in the catalogue.

    Missing parent rows, duplicate rows and unknown or ambiguous codes cause planning to silently
    drop, duplicate or misassign a route.
    """
    return audits.find_catalogue_problems(open_tables(spark, data_dir))


def duplicate_fare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fare keys with more than one row, which a load alone would never produce.

    The airline and sample date counts distinguish repeated loads from distinct observations.
    """
    return audits.profile_fare_keys(open_tables(spark, data_dir).fares).filter(
        col("stored_rows") > 1
    )


def compact_fare_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the fare table, partitioned by departure month.

    Among rows that differ only in id, the lowest id is kept. Writes `compacted_fares`,
    `removed_copies` and the returned `compaction_summary`. Raises if any month's row counts do not
    reconcile.
    """
    fares = open_tables(spark, data_dir).fares
    output = resolve_output_dir(spark, output_dir)
    duplicate_candidates, unique_fares = repairs.split_duplicate_candidates(fares)
    removed = write_table(
        repairs.surplus_copies(duplicate_candidates), f"{output}/removed_copies"
    )
    compacted = FareTable(spark, f"{output}/compacted_fares")
    deduplicated = unique_fares.unionByName(
        repairs.without_copies(duplicate_candidates)
    )
    by_month(deduplicated).mode("overwrite").parquet(compacted.path)

    monthly_counts = repairs.reconcile_monthly_counts(fares, compacted.read(), removed)
    summary = write_table(monthly_counts, f"{output}/compaction_summary")
    mismatch = summary.filter("rows_before != rows_after + rows_removed").first()
    if mismatch:
        raise RuntimeError(f"Compaction lost or gained rows: {mismatch}")
    return summary.drop("rows_removed")


def repair_fare_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the cabin, currency and zone ids, which are missing in early rows and wrong in others.

    Without them a fare has an incomplete key and does not count towards its zone. Writes all rows
    to `repaired_fares` and the returned changes to `repairs`.
    """
    tables = open_tables(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    repaired = repairs.repair_ids(tables.fares, tables)
    write_table(repaired.select(FARES.names), f"{output}/repaired_fares")
    return write_table(repairs.get_changed_ids(repaired), f"{output}/repairs")


def archive_departed_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = REPORT_DAY,
    fare_table: str | None = None,
    archive_table: str | None = None,
    capacity: int = ZONE_CAPACITY,
) -> DataFrame:
    """Archive the fares that departed before `today` and report the zones no longer saturated.

    Fares move from `fare_table` (default: the writable copy in the output directory) to
    `archive_table` (default: `archived_fares`). They are deleted only after verifying that every id
    will end up in exactly one of the two tables, so the job is idempotent and safe to retry after
    an interruption. Returns each zone's row counts and fare totals for both tables.
    """
    tables = open_tables(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    table = target_table(spark, tables, output, fare_table)
    archive = FareTable(spark, archive_table or f"{output}/archived_fares")
    fares = table.read()
    has_departed = (col("dept_datetime") < today).eqNullSafe(True)

    bounds = F.min("dept_datetime"), F.max("dept_datetime"), F.max("id")
    *departure_range, max_id = (
        fares.filter(col("dept_datetime") < today).agg(*bounds).first()
    )
    if max_id is not None:
        archived_ids = archive.read(departure_range).select("id")
        archive.append(
            table.read(departure_range).join(archived_ids, "id", "left_anti")
        )
        retained = fares.filter(~has_departed)
        if misplaced := archiving.find_misplaced_ids(
            fares, retained, archive.read()
        ).first():
            raise RuntimeError(f"Archiving would lose or double a fare: {misplaced}")
        table.remove_departed(today, max_id)
    return archiving.reconcile_zones(table.read(), archive.read(), capacity)
