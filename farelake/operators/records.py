"""Build fare records from observations and find those not yet in the fare table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    to_date,
    when,
)
from pyspark.sql.types import StringType, StructField

from farelake.functions.dates import run_stamp
from farelake.operators.skew import can_broadcast, join_skewed
from farelake.rules import FARE_KEY, SERIES_KEY
from farelake.schemas import FARES

# Sentinel for a missing departure date in legacy files.
PLACEHOLDER_DATE = date(1900, 1, 1)

# Defaults for columns a page doesn't provide. Other strings default to null, other numbers to 0.
RECORD_DEFAULTS = {
    "fare_class": "2301",
    "flight_number1": 1,
    "economy_fare": None,
    "intl_economy_lowest_avail": 1,
}


def with_run_times(searches: DataFrame) -> DataFrame:
    """Add each search's run date as `sample_datetime` and its run time as `run_stamp`."""
    started_at = col("run_started_at")
    time_cols = {
        "sample_datetime": to_date(started_at),
        "run_stamp": run_stamp(started_at),
    }
    return searches.withColumns(time_cols)


def with_search_details(
    observations: DataFrame, searches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join observations to resolved `searches`, adding everything a record needs except an id."""
    details = with_run_times(searches).select(
        "search_id",
        *extra_cols,
        "sample_datetime",
        *SERIES_KEY,
        "zone_id",
        "currency_id",
        "airline_name",
        col("cabin").alias("search_by_cabin_class"),
    )
    prices = observations.select(
        "search_id", "step", "dept_datetime", "arrv_datetime", "fare"
    )
    return join_skewed(prices, details, ["search_id"], "step", costly=True)


def _default_value(field: StructField) -> Column:
    if field.name == "operating_airline1":
        return col("airline_name")
    type_default = None if isinstance(field.dataType, StringType) else 0
    return lit(RECORD_DEFAULTS.get(field.name, type_default)).cast(field.dataType)


def to_fare_records(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols` and then all 46 fare columns, using defaults for any missing in `df`."""
    existing_cols = set(df.columns)
    fare_cols = [
        c.name if c.name in existing_cols else _default_value(c).alias(c.name)
        for c in FARES
    ]
    return df.select(*leading_cols, *fare_cols)


def has_null_key() -> Column:
    """Return whether any fare key column is null."""
    return greatest(*(isnull(name) for name in FARE_KEY))


def has_placeholder_date() -> Column:
    """Return whether the departure date is `PLACEHOLDER_DATE`."""
    return col("dept_datetime") == PLACEHOLDER_DATE


def rejection_reason() -> Column:
    """Return the reason a record can't be stored, or null if it is valid."""
    return when(has_null_key(), "missing_key").when(
        has_placeholder_date(), "placeholder_date"
    )


def find_new_fares(
    candidates: DataFrame, fares: DataFrame, key: list[str] = FARE_KEY
) -> DataFrame:
    """Return the candidates whose key is not in `fares`. Expects one candidate per key.

    An anti join can't broadcast its left side, so for a small batch a broadcast semi join first
    filters the stored keys, which avoids shuffling the table. A large batch uses a sort-merge join
    against the distinct stored keys, regardless of its size on disk.
    """
    candidate_keys = candidates.select(key)
    stored_keys = fares.select(key).distinct()
    if not can_broadcast(candidate_keys, key):
        return candidates.join(stored_keys.hint("merge"), key, "left_anti")
    matched_keys = stored_keys.join(broadcast(candidate_keys), key, "left_semi")
    return candidates.join(broadcast(matched_keys), key, "left_anti")


def count_per_search(
    searches: DataFrame, df: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Count the rows of `df` that meet each condition for every search, including zero counts."""
    counts = df.groupBy("search_id").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return (
        searches.select("search_id")
        .join(counts, "search_id", "left")
        .fillna(0, list(conditions))
    )


def _find_key_conflicts(
    observed: DataFrame, fares: DataFrame, join_hint: str
) -> DataFrame:
    """Find conflicts with stored fares and other searches for each observed fare key and airline.

    `stored_same` and `stored_any` flag keys already stored for the same airline or for any airline.
    `first_search` is the lowest search id that observed the key, across all airlines.
    """
    airline_fare_key = [*FARE_KEY, "airline_id"]
    observed_keys = observed.select(FARE_KEY).distinct().hint(join_hint)
    stored = (
        fares.select(airline_fare_key)
        .distinct()
        .join(observed_keys, FARE_KEY, "left_semi")
    )
    combined = observed.select(*airline_fare_key, "search_id").unionByName(
        stored, allowMissingColumns=True
    )
    per_airline = combined.groupBy(airline_fare_key).agg(
        F.min("search_id").alias("search_id"),
        bool_or(isnull("search_id")).alias("stored_same"),
    )
    key_window = Window.partitionBy(FARE_KEY)
    return per_airline.select(
        *airline_fare_key,
        "stored_same",
        bool_or("stored_same").over(key_window).alias("stored_any"),
        F.min("search_id").over(key_window).alias("first_search"),
    )


def summarize_load_outcomes(
    searches: DataFrame, observed: DataFrame, fares: DataFrame
) -> DataFrame:
    """Count the observed departures a load would insert or skip, by search and skip reason."""
    join_key = [*FARE_KEY, "airline_id"]
    # Sweep dates compress to about a byte each on disk, so Spark would auto-broadcast many millions.
    join_hint = "broadcast" if can_broadcast(observed, join_key) else "merge"
    joined = observed.hint(join_hint).join(
        _find_key_conflicts(observed, fares, join_hint), join_key
    )
    is_stored = col("stored_any")
    is_first = col("search_id") == col("first_search")
    outcomes = {
        "observed": lit(True),
        "stored_same_airline": col("stored_same"),
        "stored_other_airline": is_stored & ~col("stored_same"),
        "taken_earlier": ~is_stored & ~is_first,
        "inserted": ~is_stored & is_first,
    }
    return count_per_search(searches, joined, outcomes)
