"""Jobs that incrementally refresh derived tables.

Each job builds its table on the first run. Later runs with the same output directory merge into it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, isnotnull, isnull, lit, when

from farelake.operators import averages, blackouts, freshness
from farelake.operators.blackouts import PERIOD_KEYS
from farelake.operators.series import daily_fares
from farelake.rules import BLACKOUT_FACTOR, DEPARTURE_KEY, REFRESH_SINCE, SERIES_KEY
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.files import write_table
from farelake.sources.keyed_table import KeyedTable
from farelake.sources.tables import open_tables


def _sampled_since(day: date) -> Column:
    return isnotnull("sample_datetime") & (col("sample_datetime") >= day)


def upsert_current_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest prices into `current_fares`, which unlike the fare table tracks price changes.

    The table is seeded with the latest stored fare per departure. An incoming price overwrites the
    existing one unless that is newer. Returns the full table with each row's `outcome`.
    """
    tables = open_tables(spark, data_dir)
    current_table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_fares", DEPARTURE_KEY
    )
    if not current_table.exists():
        current_table.merge(freshness.latest_prices(tables.fares, "id"))

    changes = materialize(
        freshness.latest_prices(freshness.fresh_prices(tables), "search_id")
    )
    upserts = materialize(freshness.drop_stale_changes(changes, current_table.read()))
    current_table.merge(upserts.drop("previous_fare"))

    outcome = when(isnull("previous_fare"), "inserted").otherwise("updated")
    outcomes = upserts.select(*DEPARTURE_KEY, outcome.alias("outcome"), "previous_fare")
    return (
        current_table.read()
        .join(outcomes, DEPARTURE_KEY, "left")
        .fillna({"outcome": "kept"})
    )


def refresh_average_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = REFRESH_SINCE,
) -> DataFrame:
    """Refresh the average fares of all airlines from the rows sampled on or after `since`.

    The summary table `fare_totals` stores totals per series and sample date. An increment replaces
    whole days, so repeated or overlapping increments never double-count a fare.
    """
    fares = averages.filter_plausible(open_tables(spark, data_dir).fares)
    is_new = _sampled_since(since)
    totals_key = [*SERIES_KEY, "sample_datetime"]
    totals_table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/fare_totals", totals_key
    )
    if not totals_table.exists():
        totals_table.merge(
            fares.filter(~is_new).groupBy(totals_key).agg(*averages.total_aggregates())
        )
    totals_table.merge(
        fares.filter(is_new).groupBy(totals_key).agg(*averages.total_aggregates())
    )

    outcome = when(bool_and(is_new), "inserted").when(bool_or(is_new), "updated")
    return (
        totals_table.read()
        .groupBy(SERIES_KEY)
        .agg(
            F.sum("fare_count").alias("fare_count"),
            averages.average_fare_where(lit(True)).alias("avg_fare"),
            averages.average_fare_where(~is_new).alias("previous_avg_fare"),
            outcome.otherwise("kept").alias("outcome"),
        )
    )


def refresh_blackout_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = REFRESH_SINCE,
    factor: float = BLACKOUT_FACTOR,
) -> DataFrame:
    """Update `blackout_periods` for the series sampled on or after `since` and write `period_changes`.

    A new fare shifts its series' mean and so may change any of its periods. Affected series are
    recomputed from `daily_fares`, which stores one fare per series and date. A refresh therefore
    reads only the new rows of the fare table and the affected airline partitions of its own tables.
    """

    def compute_periods(daily_df: DataFrame) -> DataFrame:
        return blackouts.periods(
            blackouts.flag_blackouts(daily_df, factor=factor)
        ).select(PERIOD_KEYS)

    fares = open_tables(spark, data_dir).fares
    output = resolve_output_dir(spark, output_dir)
    daily_table = KeyedTable(
        spark, f"{output}/daily_fares", DEPARTURE_KEY, part="airline_id"
    )
    periods_table = KeyedTable(
        spark, f"{output}/blackout_periods", PERIOD_KEYS, part="airline_id"
    )
    if not periods_table.exists():
        history = materialize(daily_fares(fares.filter(~_sampled_since(since))))
        daily_table.merge(history)
        periods_table.merge(compute_periods(history))

    increment = materialize(daily_fares(fares.filter(_sampled_since(since))))
    partitions = daily_table.parts_of(increment)
    affected_series = increment.select(SERIES_KEY).distinct()
    existing = daily_table.read(partitions).join(
        affected_series, SERIES_KEY, "left_semi"
    )
    combined = increment.withColumn("is_new", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    current = materialize(daily_fares(combined, "is_new"))
    daily_table.merge(current.filter("is_new").drop("is_new"))

    before = periods_table.read(partitions).join(
        affected_series, SERIES_KEY, "left_semi"
    )
    after = compute_periods(current)
    changes = write_table(
        blackouts.period_changes(before, after), f"{output}/period_changes"
    )
    is_added = col("outcome") == "added"
    periods_table.merge(
        changes.filter(is_added).select(PERIOD_KEYS), deletes=changes.filter(~is_added)
    )
    return changes
