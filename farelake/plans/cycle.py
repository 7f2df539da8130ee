"""End-to-end collection cycle: load fares, plan the next searches and write reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from farelake import folders
from farelake.functions.prices import is_plausible
from farelake.loading import target_table
from farelake.operators import averages, catalogue
from farelake.operators.searches import ROUTE_CODES
from farelake.plans.ingest import ingest_fares
from farelake.rules import SERIES_KEY, ZONE_CAPACITY
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.fare_table import FareTable
from farelake.sources.files import write_csv_per_airline
from farelake.sources.tables import Tables, open_tables


def _summarize_fares(fares: DataFrame, high_water_mark: int) -> DataFrame:
    """Pre-aggregate the counts and totals that later stages need, by series, zone and `is_new`."""
    plausible_fare = when(is_plausible(col("fare")), col("fare"))
    return fares.groupBy(
        *SERIES_KEY, "zone_id", (col("id") > high_water_mark).alias("is_new")
    ).agg(
        count("*").alias("rows"),
        F.sum(plausible_fare).alias("fare_total"),
        count(plausible_fare).alias("fare_count"),
    )


def _get_route_capacity_status(
    tables: Tables, summary: DataFrame, capacity: int
) -> DataFrame:
    """Flag each sellable nonstop route whose zone is within capacity before and after the load."""
    zone_counts = summary.groupBy("zone_id").agg(
        F.sum(when(~col("is_new"), col("rows"))).alias("before"),
        F.sum("rows").alias("after"),
    )
    return (
        catalogue.filter_routes_by_stops(tables.zone_airport)
        .transform(catalogue.sellable_routes, tables.zones, tables.zone_cabin)
        .join(zone_counts, "zone_id", "left")
        .withColumns(
            {column: zeroifnull(column) <= capacity for column in ("before", "after")}
        )
    )


def _compute_airline_changes(
    airline: DataFrame, summary: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return each airline's open zone count and mean fare before and after the load."""
    fare_stats = summary.groupBy("airline_id").agg(
        F.sum(when(col("is_new"), col("rows"))).alias("inserted"),
        averages.average_fare_where(~col("is_new")).alias("avg_fare_before"),
        averages.average_fare_where(lit(True)).alias("avg_fare_after"),
    )
    zones = routes.select("airline_id", "zone_id", "before", "after").distinct()
    open_zones = zones.groupBy("airline_id").agg(
        count_if("before").alias("open_zones_before"),
        count_if("after").alias("open_zones_after"),
    )
    count_columns = ["inserted", "open_zones_before", "open_zones_after"]
    return (
        airline.select(col("id").alias("airline_id"))
        .join(fare_stats, "airline_id", "left")
        .join(open_zones, "airline_id", "left")
        .fillna(0, count_columns)
        .select("airline_id", *count_columns, "avg_fare_before", "avg_fare_after")
    )


def _start_or_resume_cycle(table: FareTable, cycles_dir: str) -> tuple[str, int]:
    """Resume the unfinished cycle or start a new one; return its directory and starting max id."""
    spark = table.spark
    cycle_number = len(folders.list_dir(spark, cycles_dir))
    if not cycle_number or folders.exists(
        spark, f"{cycles_dir}/{cycle_number}/finished"
    ):
        cycle_number += 1
    high_water_mark_path = f"{cycles_dir}/{cycle_number}/last_old_id"
    if not folders.exists(spark, high_water_mark_path):
        folders.write_text(spark, high_water_mark_path, str(table.highest_id()))
    return f"{cycles_dir}/{cycle_number}", int(
        folders.read_text(spark, high_water_mark_path)
    )


def collection_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fare_table: str | None = None,
    capacity: int = ZONE_CAPACITY,
) -> DataFrame:
    """Load new readings, then plan searches and report for each airline from the updated table.

    In addition to the outputs of `ingest_fares`, writes `next_routes` and `average_fares` from a
    single scan. Returns each airline's open zone count and mean fare before and after the load.
    A failed stage raises, so later stages don't run. A retry in the same output directory reports
    the same results as an uninterrupted run: "before" is the input table, or `fare_table` as of
    the start of the unfinished cycle.
    """
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    table = target_table(spark, tables, output_path, fare_table)
    if fare_table:
        cycle_dir, high_water_mark = _start_or_resume_cycle(
            table, f"{output_path}/cycles"
        )
    else:
        cycle_dir = None
        high_water_mark = tables.fares.agg(zeroifnull(F.max("id"))).first()[0]
    ingest_fares(spark, data_dir, output_path, fare_table=fare_table)
    summary = materialize(_summarize_fares(table.read(), high_water_mark))

    routes = materialize(_get_route_capacity_status(tables, summary, capacity))
    next_routes = catalogue.each_listing(routes.filter("after")).select(
        "airline_id", *ROUTE_CODES
    )
    write_csv_per_airline(next_routes, f"{output_path}/next_routes", ROUTE_CODES)

    series_totals = (
        summary.filter(col("fare_count") > 0)
        .groupBy(SERIES_KEY)
        .agg(*averages.rollup_aggregates())
    )
    report = series_totals.select(*SERIES_KEY, averages.average_fare())
    write_csv_per_airline(report, f"{output_path}/average_fares", report.columns)
    if cycle_dir:
        folders.create(spark, f"{cycle_dir}/finished")
    return _compute_airline_changes(tables.airline, summary, routes)
