"""Compare newly observed prices with stored fares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    floor,
    isnull,
    last,
    max_by,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from farelake.functions.prices import is_blackout
from farelake.operators import lookups, readings
from farelake.operators.blackouts import PERIOD_KEYS
from farelake.operators.ordering import last_per_key
from farelake.operators.series import filter_priced_fares
from farelake.rules import BLACKOUT_FACTOR, DEPARTURE_KEY, SERIES_KEY
from farelake.sources.tables import Tables

_BUCKET_DAYS = 16


def fresh_prices(tables: Tables) -> DataFrame:
    """Return accepted searches' priced, non-imputed observations with their series and run date."""
    searches = lookups.filter_accepted(lookups.resolve_ids(tables.searches, tables))
    observations = readings.observations(tables.readings, tables.searches)
    valid_observations = observations.filter((col("fare") > 0) & ~col("imputed"))
    sample_day = to_date("run_started_at").alias("sample_datetime")
    enriched = valid_observations.join(
        searches.select("search_id", *SERIES_KEY, sample_day), "search_id"
    )
    return enriched.select("search_id", *DEPARTURE_KEY, "fare", "sample_datetime")


def latest_prices(df: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return the most recently sampled positive fare for each departure."""
    output_cols = [*DEPARTURE_KEY, "fare", "sample_datetime"]
    samples = (
        filter_priced_fares(df)
        .dropna(subset="sample_datetime")
        .select(*output_cols, tiebreak_col)
    )
    return last_per_key(
        samples, DEPARTURE_KEY, ["sample_datetime", tiebreak_col]
    ).select(output_cols)


def drop_stale_changes(changes: DataFrame, current: DataFrame) -> DataFrame:
    """Keep changes that are new or at least as recent as the current price, adding `previous_fare`."""
    previous = current.join(changes, DEPARTURE_KEY, "left_semi").withColumnsRenamed(
        {"fare": "previous_fare", "sample_datetime": "previous_day"}
    )
    is_up_to_date = isnull("previous_day") | (
        col("sample_datetime") >= col("previous_day")
    )
    return (
        changes.join(previous, DEPARTURE_KEY, "left")
        .filter(is_up_to_date)
        .drop("previous_day")
    )


def join_nearest_stored_fare(
    fresh: DataFrame, fares: DataFrame, max_days_earlier: int
) -> DataFrame:
    """Join each fresh price to the nearest stored fare as of the day it was sampled.

    This is an as-of join on both sample day and departure date. Probe rows and stored fares are
    unioned, sorted per departure and forward-filled. The work is linear, whereas a regular join
    would pair every search for a departure with every stored sample of it.
    """
    probe_key = [*DEPARTURE_KEY, "sample_datetime"]
    lookback_dates = sequence(
        date_sub("dept_datetime", max_days_earlier), "dept_datetime"
    )
    probes = (
        fresh.select(probe_key)
        .withColumn("dept_datetime", explode(lookback_dates))
        .distinct()
    )
    samples = (
        filter_priced_fares(fares)
        .dropna(subset="sample_datetime")
        .groupBy(probe_key)
        .agg(F.max("id").alias("stored_id"), max_by("fare", "id").alias("stored_fare"))
        .join(fresh.select(SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
        .withColumn("stored_date", col("dept_datetime"))
        .select(
            *probe_key,
            struct("stored_id", "stored_date", "stored_fare").alias("stored"),
        )
    )

    last_stored = last("stored", ignorenulls=True)
    sample_day_window = (
        Window.partitionBy(DEPARTURE_KEY)
        .orderBy("sample_datetime", "is_question")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    departure_window = (
        Window.partitionBy(*SERIES_KEY, "sample_datetime")
        .orderBy(unix_date("dept_datetime"))
        .rangeBetween(-max_days_earlier, Window.currentRow)
    )
    matches = (
        samples.unionByName(probes, allowMissingColumns=True)
        .withColumn("is_question", isnull("stored"))
        .withColumn("stored", last_stored.over(sample_day_window))
        .filter("is_question")
        .withColumn("stored", last_stored.over(departure_window))
    )
    drift = (col("fare") - col("stored.stored_fare")).alias("drift")
    joined = fresh.join(matches, probe_key, "left")
    return joined.select("search_id", "dept_datetime", "fare", "stored.*", drift)


def validate_blackout_periods(
    periods: DataFrame, fresh: DataFrame, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Count the fresh prices in each blackout period and how many still exceed the threshold.

    Identical prices are pre-aggregated, and the range join is keyed on short date buckets as well
    as the series, so each price is compared only with the few periods near its date.
    """

    def date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / _BUCKET_DAYS)

    bucketed_periods = periods.withColumn(
        "slot", explode(sequence(date_bucket("start_date"), date_bucket("end_date")))
    )
    bucketed_prices = (
        fresh.groupBy(*DEPARTURE_KEY, "fare")
        .agg(count("*").alias("searches"))
        .withColumn("slot", date_bucket("dept_datetime"))
    )
    join_condition = [
        *(
            col(f"span.{name}") == col(f"price.{name}")
            for name in [*SERIES_KEY, "slot"]
        ),
        col("dept_datetime").between(col("start_date"), col("end_date")),
    ]
    exceeds_threshold = is_blackout(col("fare"), col("series_mean"), factor)
    return (
        bucketed_periods.alias("span")
        .join(bucketed_prices.alias("price"), join_condition, "left")
        .groupBy([f"span.{name}" for name in PERIOD_KEYS])
        .agg(
            zeroifnull(F.sum("searches")).alias("fresh_prices"),
            zeroifnull(F.sum(when(exceeds_threshold, col("searches")))).alias(
                "still_high"
            ),
            F.max("fare").alias("fresh_peak"),
        )
    )
