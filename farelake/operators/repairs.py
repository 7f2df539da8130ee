"""Deduplicate the fare table and repair its ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    sha2,
    struct,
    to_json,
    trunc,
    unhex,
    xxhash64,
)

from farelake.functions.dates import month_label
from farelake.operators.lookups import currency_id, fill_cabin_ids
from farelake.operators.skew import join_skewed, split_by_bloom_filter
from farelake.rules import DEPARTURE_KEY, ROUTE_KEY
from farelake.scratch import materialize
from farelake.sources.tables import Tables

REPAIRED_IDS = ["cabin_id", "currency_id", "zone_id"]


def _non_id_columns(fares: DataFrame) -> list[str]:
    return [name for name in fares.columns if name != "id"]


def split_duplicate_candidates(fares: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fares into possible duplicates and rows that are guaranteed to be unique.

    Only a hash of a few selective columns is shuffled.
    """
    hashed = fares.withColumn(
        "hint", xxhash64(*DEPARTURE_KEY, "sample_datetime", "fare")
    )
    duplicate_hashes = hashed.groupBy("hint").count().filter(col("count") > 1)
    candidates, unique_rows = split_by_bloom_filter(hashed, duplicate_hashes, "hint")
    return materialize(candidates.drop("hint")), unique_rows.drop("hint")


def without_copies(fares: DataFrame) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the lowest id. Aggregates before the shuffle."""
    return fares.groupBy(_non_id_columns(fares)).agg(F.min("id").alias("id"))


def surplus_copies(fares: DataFrame) -> DataFrame:
    """Return the `id` of each duplicate to remove and the `kept_id` of the row it duplicates.

    Rows are matched on a SHA-256 of all non-id columns to avoid shuffling wide rows. Hashing is
    expensive and only needed for the candidates from `split_duplicate_candidates`.
    """
    digest = unhex(sha2(to_json(struct(_non_id_columns(fares))), 256)).alias("digest")
    hashed = materialize(fares.select("id", "dept_datetime", digest))
    kept_ids = hashed.groupBy("digest").agg(F.min("id").alias("kept_id"))
    joined = join_skewed(hashed, kept_ids, ["digest"], "id")
    return joined.filter("id != kept_id").select("id", "kept_id", "dept_datetime")


def reconcile_monthly_counts(
    before_df: DataFrame, after_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Report the row counts before, removed by and after a compaction, per departure month."""

    def aggregate_by_month(
        df: DataFrame, count_col: str, *extra_aggs: Column
    ) -> DataFrame:
        month = trunc("dept_datetime", "month").alias("dept_month")
        totals = df.groupBy(month).agg(count("*").alias(count_col), *extra_aggs)
        return totals.withColumn("dept_month", month_label(col("dept_month")))

    id_range_aggs = [F.min("id").alias("min_id"), F.max("id").alias("max_id")]
    after_aggs = [*id_range_aggs, F.sum("fare").alias("fare_total")]
    return (
        aggregate_by_month(before_df, "rows_before")
        .join(aggregate_by_month(removed_df, "rows_removed"), "dept_month", "full")
        .join(
            aggregate_by_month(after_df, "rows_after", *after_aggs),
            "dept_month",
            "full",
        )
        .fillna(0, ["rows_before", "rows_removed", "rows_after", "fare_total"])
    )


def find_zone_corrections(
    fares: DataFrame, airport: DataFrame, zone_airport: DataFrame
) -> DataFrame:
    """Return `right_zone_id` for each route-zone `placement` that conflicts with `zone_airport`."""
    valid_zones = (
        zone_airport.dropna(subset="zone_id")
        .join(airport.toDF("dept_arpt_id", "depart_airport_set"), "depart_airport_set")
        .join(airport.toDF("arrv_arpt_id", "arrive_airport_set"), "arrive_airport_set")
        .select(*ROUTE_KEY, "zone_id")
        .distinct()
    )
    min_zones = valid_zones.groupBy(ROUTE_KEY).agg(
        F.min("zone_id").alias("right_zone_id")
    )
    unmatched = (
        fares.select(valid_zones.columns)
        .distinct()
        .join(valid_zones, valid_zones.columns, "left_anti")
    )
    placement = struct(*valid_zones.columns).alias("placement")
    return unmatched.join(min_zones, ROUTE_KEY).select(placement, "right_zone_id")


def repair_ids(fares: DataFrame, tables: Tables) -> DataFrame:
    """Repair the cabin, currency and zone ids, keeping the original values in `old_*` columns.

    Corrections are computed per distinct route and zone, and are usually small enough to broadcast,
    which avoids shuffling the wide fare rows.
    """
    corrections = find_zone_corrections(fares, tables.airport, tables.zone_airport)
    return (
        fares.withColumns({f"old_{name}": col(name) for name in REPAIRED_IDS})
        .transform(fill_cabin_ids, tables.cabin)
        .withColumn(
            "currency_id", coalesce("currency_id", currency_id(tables.currency))
        )
        .withColumn("placement", struct(*ROUTE_KEY, "zone_id"))
        .transform(join_skewed, corrections, ["placement"], "id", "left")
        .withColumn("zone_id", coalesce("right_zone_id", "zone_id"))
        .drop("placement", "right_zone_id")
    )


def get_changed_ids(repaired: DataFrame) -> DataFrame:
    """Return the old and new ids of the rows changed by `repair_ids`."""
    is_changed = greatest(
        *(~col(name).eqNullSafe(col(f"old_{name}")) for name in REPAIRED_IDS)
    )
    id_cols = [column for name in REPAIRED_IDS for column in (f"old_{name}", name)]
    return repaired.filter(is_changed).select("id", *id_cols)
