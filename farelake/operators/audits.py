"""Data quality checks for the fare table and the zone catalogue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    asc_nulls_last,
    bool_or,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from farelake.functions.prices import is_plausible
from farelake.operators.catalogue import count_valid_cabins
from farelake.operators.records import has_null_key
from farelake.rules import FARE_KEY
from farelake.sources.tables import Tables


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of the checks whose failure condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )


def _with_match_count(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Add `<column>_matches`, the number of lookup `values` equal to the column (null if none)."""
    counts = values.groupBy(values.columns).count().toDF(column, f"{column}_matches")
    return rows.join(counts, column, "left")


def _fare_checks() -> dict[str, Column]:
    def is_unmatched(column: str) -> Column:
        return isnotnull(column) & isnull(f"{column}_matches")

    fare = col("fare")
    return {
        "missing_key": has_null_key(),
        "unknown_airline": is_unmatched("airline_id"),
        "unknown_airport": is_unmatched("dept_arpt_id") | is_unmatched("arrv_arpt_id"),
        "unknown_cabin": is_unmatched("cabin_id"),
        "unreadable_fare": zeroifnull(fare) == 0,
        "implausible_fare": (fare != 0) & ~is_plausible(fare),
        "return_before_departure": col("arrv_datetime") < col("dept_datetime"),
        "departure_before_sample": col("dept_datetime") < col("sample_datetime"),
    }


def failing_fares(tables: Tables) -> DataFrame:
    """Return the `id` and `failed_checks` of every fare that fails at least one check."""
    checks = _fare_checks()
    airport_ids = tables.airport.select("id")
    return (
        tables.fares.transform(
            _with_match_count, "airline_id", tables.airline.select("id")
        )
        .transform(_with_match_count, "dept_arpt_id", airport_ids)
        .transform(_with_match_count, "arrv_arpt_id", airport_ids)
        .transform(_with_match_count, "cabin_id", tables.cabin.select("id"))
        .filter(greatest(*checks.values()))
        .select("id", _failed_check_names(checks).alias("failed_checks"))
    )


def count_failures_per_check(failures: DataFrame, fares: DataFrame) -> DataFrame:
    """Summarize the output of `failing_fares` as one row per check, including passing checks."""

    def summarize_check(name: str) -> Column:
        failed_id = when(array_contains("failed_checks", name), col("id"))
        return struct(
            lit(name).alias("check_name"),
            count(failed_id).alias("failed_rows"),
            F.min(failed_id).alias("first_id"),
        )

    summaries = failures.agg(
        array(*map(summarize_check, _fare_checks())).alias("checks")
    )
    total_rows = fares.agg(count("*")).scalar()
    return summaries.select(inline("checks")).withColumn("total_rows", total_rows)


def find_catalogue_problems(tables: Tables) -> DataFrame:
    """Return one row per zone and problem that would make planning skip, duplicate or misplace it."""
    entries = tables.zone_airport.dropna(subset="zone_id")
    airport_codes = tables.airport.select("code")
    depart_matches = col("depart_airport_set_matches")
    arrive_matches = col("arrive_airport_set_matches")
    entry_checks = {
        "repeated_route": col("copies") > 1,
        "unknown_airline": isnull("airline_id_matches"),
        "unknown_airport": depart_matches.isNull() | arrive_matches.isNull(),
        "ambiguous_airport": greatest(depart_matches, arrive_matches) > 1,
    }
    zone_checks = {
        "no_zone": isnull("zone_id_matches"),
        "no_valid_cabin": isnull("cabin_rows"),
        "repeated_cabin": col("cabin_rows") > 1,
        **{name: col(name) for name in entry_checks},
    }
    return (
        entries.groupBy(entries.columns)
        .agg(count("*").alias("copies"))
        .transform(_with_match_count, "airline_id", tables.airline.select("id"))
        .transform(_with_match_count, "depart_airport_set", airport_codes)
        .transform(_with_match_count, "arrive_airport_set", airport_codes)
        .groupBy("zone_id")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in entry_checks.items()
            )
        )
        .transform(_with_match_count, "zone_id", tables.zones.select("id"))
        .join(count_valid_cabins(tables.zone_cabin), "zone_id", "left")
        .select("zone_id", explode(_failed_check_names(zone_checks)).alias("problem"))
    )


def profile_fare_keys(fares: DataFrame) -> DataFrame:
    """Return the row count, distinct counts and fare range for each fare key without nulls.

    Fares are pre-aggregated to one row per airline and sample day, which bounds the rows per key.
    Distinct counts use `dense_rank`, because two distinct aggregates would triple the shuffle.
    """

    def dense_rank_by(column: str) -> Column:
        value_window = Window.partitionBy(FARE_KEY).orderBy(asc_nulls_last(column))
        return when(isnotnull(column), dense_rank().over(value_window)).otherwise(0)

    positive_fare = when(col("fare") > 0, col("fare"))
    samples = (
        fares.dropna(subset=FARE_KEY)
        .groupBy(*FARE_KEY, "airline_id", "sample_datetime")
        .agg(
            count("*").alias("rows"),
            F.min("id").alias("id"),
            min_by("fare", "id").alias("fare"),
            F.min(positive_fare).alias("low"),
            F.max(positive_fare).alias("high"),
        )
        .withColumns(
            {
                "airline_no": dense_rank_by("airline_id"),
                "day_no": dense_rank_by("sample_datetime"),
            }
        )
    )
    return samples.groupBy(FARE_KEY).agg(
        F.sum("rows").alias("stored_rows"),
        F.max("airline_no").cast("bigint").alias("airlines"),
        F.max("day_no").cast("bigint").alias("sample_days"),
        F.min("id").alias("first_id"),
        min_by("fare", "id").alias("first_fare"),
        F.min("low").alias("min_fare"),
        F.max("high").alias("max_fare"),
    )
