"""Streaming jobs that ingest and monitor prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr
from pyspark.sql.types import DoubleType

from farelake.functions.dates import read_date
from farelake.functions.prices import is_blackout
from farelake.loading import insert_new, journaled, reading_candidates
from farelake.operators import averages, lookups
from farelake.operators.ordering import last_per_key
from farelake.operators.readings import STEP, with_parsed_prices
from farelake.operators.skew import join_skewed
from farelake.operators.slicing import filter_to_batch_searches, get_min_max
from farelake.rules import BLACKOUT_FACTOR, SERIES_KEY
from farelake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, schema
from farelake.scratch import materialize
from farelake.sources.fare_table import FareTable
from farelake.sources.keyed_table import KeyedTable
from farelake.sources.tables import Tables
from farelake.streaming.jobs import StreamJob, for_each_batch, merge_into

_MONTH_PARTITION_EXPR = "trunc(dept_datetime, 'month')"

DISTINCT_DATES = schema(search_id=LONG, dept_datetime=DATE, step=INT)
LATEST_PRICES = schema(
    airline_id=LONG,
    depart=STRING,
    arrive=STRING,
    cabin=STRING,
    dept_datetime=DATE,
    fare=LONG,
    captured_at=TIMESTAMP,
    search_id=LONG,
    step=INT,
)
ALERTS = schema(
    search_id=LONG,
    step=INT,
    **dict.fromkeys(SERIES_KEY, LONG),
    dept_datetime=DATE,
    fare=LONG,
    stored_mean=DoubleType(),
)


def _filter_dated_readings(readings: DataFrame) -> DataFrame:
    """Return successful readings with a valid departure date, parsed into `dept_datetime`."""
    dated_df = readings.filter("nav_ok").withColumn(
        "dept_datetime", read_date(col("depart_text"))
    )
    return dated_df.dropna(subset="dept_datetime")


def ingest(
    readings: DataFrame, tables: Tables, table: FareTable, output: str
) -> StreamJob:
    """Run the batch ingest on each micro-batch. A search must not be split across input files."""
    journal_path = f"{output}/journal"

    def load_batch(batch_df: DataFrame) -> None:
        searches_df = filter_to_batch_searches(tables.searches, batch_df)
        resolved_df = lookups.resolve_ids_for_loading(searches_df, tables)
        insert_new(
            table, reading_candidates(batch_df, resolved_df), STEP, journal=journal_path
        )

    input_df = readings.drop("captured_at", "received_at")
    return for_each_batch(
        input_df, journal_path, load_batch, lambda: journaled(table, journal_path)
    )


def distinct_dates(readings: DataFrame, output: str) -> StreamJob:
    """Insert each search's departure dates into `distinct_dates` once, even if they arrive late.

    Rows are deduplicated against the target table, so there is no streaming state to expire.
    """
    key = ["search_id", "dept_datetime"]
    path = f"{output}/distinct_dates"
    dates_table = KeyedTable(
        readings.sparkSession, path, key, DISTINCT_DATES, "year(dept_datetime)"
    )

    def insert_new_dates(batch_df: DataFrame) -> None:
        id_ranges = batch_df.groupBy(expr(dates_table.part)).agg(
            F.min("search_id"), F.max("search_id")
        )
        if id_ranges := id_ranges.collect():
            years, min_ids, max_ids = zip(*id_ranges)
            in_id_range = col("search_id").between(min(min_ids), max(max_ids))
            existing_df = dates_table.read(map(str, years)).filter(in_id_range)
            first_steps_df = batch_df.groupBy(key).agg(F.min("step").alias("step"))
            dates_table.merge(first_steps_df.join(existing_df, key, "left_anti"))

    return for_each_batch(
        _filter_dated_readings(readings).select(*key, "step"),
        path,
        insert_new_dates,
        dates_table.read,
    )


def average_fares(fares: DataFrame, output: str) -> StreamJob:
    """Upsert running averages into `current_averages`. The state is one row of totals per series."""
    last_sampled = F.max("sample_datetime").alias("last_sampled")
    totals_df = (
        averages.filter_plausible(fares)
        .groupBy(SERIES_KEY)
        .agg(*averages.total_aggregates(), last_sampled)
    )
    averages_df = totals_df.select(
        *SERIES_KEY, "fare_count", averages.average_fare(), "last_sampled"
    )
    return merge_into(averages_df, f"{output}/current_averages", SERIES_KEY)


def latest_prices(readings: DataFrame, tables: Tables, output: str) -> StreamJob:
    """Upsert the latest price per key into `latest_prices`, by capture time, not arrival time.

    Each micro-batch reads and writes only the departure-month partitions it has prices for.
    """
    offer_cols = ["airline_id", "depart", "arrive", "cabin"]
    key = [*offer_cols, "dept_datetime"]
    path = f"{output}/latest_prices"
    prices_table = KeyedTable(
        readings.sparkSession, path, key, LATEST_PRICES, _MONTH_PARTITION_EXPR
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        offers_df = (
            filter_to_batch_searches(tables.searches, batch_df)
            .select("search_id", *offer_cols)
            .dropna()
        )
        priced_df = batch_df.filter(col("fare") > 0)
        latest_per_search_df = last_per_key(
            priced_df, ["search_id", "dept_datetime"], ["captured_at", "step"]
        )
        updates_df = materialize(latest_per_search_df.join(offers_df, "search_id"))
        existing_df = prices_table.read(prices_table.parts_of(updates_df)).join(
            updates_df.select(key).distinct(), key, "left_semi"
        )
        latest_df = last_per_key(
            updates_df.unionByName(existing_df), key, ["captured_at", *STEP]
        )
        prices_table.merge(latest_df.select(LATEST_PRICES.names))

    prices_df = with_parsed_prices(_filter_dated_readings(readings)).select(
        *STEP, "captured_at", "dept_datetime", "fare"
    )
    return for_each_batch(prices_df, prices_table.path, upsert_batch, prices_table.read)


def blackout_alerts(
    readings: DataFrame, tables: Tables, output: str, factor: float = BLACKOUT_FACTOR
) -> StreamJob:
    """Add a row to `blackout_alerts` for each price above its series' stored mean times `factor`.

    Each search's mean is looked up once, at job startup. Readings are deduplicated against the
    existing alerts, so no state is needed for the many readings that raise no alert.
    """
    stored_mean = avg("fare").alias("stored_mean")
    means_df = (
        averages.filter_plausible(tables.fares).groupBy(SERIES_KEY).agg(stored_mean)
    )
    series_df = lookups.filter_accepted(
        lookups.resolve_ids(tables.searches, tables)
    ).select("search_id", *SERIES_KEY)
    search_means_df = materialize(
        join_skewed(series_df, means_df, SERIES_KEY, "search_id")
    )
    alerts_table = KeyedTable(
        readings.sparkSession, f"{output}/blackout_alerts", STEP, ALERTS
    )

    def insert_new_alerts(batch_df: DataFrame) -> None:
        in_id_range = col("search_id").between(*get_min_max(batch_df, "search_id"))
        enriched_df = join_skewed(
            batch_df.distinct(),
            search_means_df.filter(in_id_range),
            ["search_id"],
            "step",
        )
        alerts_df = enriched_df.filter(
            is_blackout(col("fare"), col("stored_mean"), factor)
        )
        new_alerts_df = alerts_df.join(
            alerts_table.read().filter(in_id_range), STEP, "left_anti"
        )
        alerts_table.merge(new_alerts_df.select(ALERTS.names))

    prices_df = with_parsed_prices(_filter_dated_readings(readings)).select(
        *STEP, "dept_datetime", "fare"
    )
    return for_each_batch(
        prices_df, alerts_table.path, insert_new_alerts, alerts_table.read
    )
