"""Jobs that detect blackouts and compare newly collected prices with stored fares."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.operators import blackouts, freshness, lookups, readings
from farelake.operators.series import daily_fares
from farelake.rules import BLACKOUT_FACTOR, SERIES_KEY
from farelake.scratch import materialize, resolve_output_dir
from farelake.sources.files import write_report
from farelake.sources.tables import open_tables


def blackout_flags(
    spark: SparkSession, data_dir: str, *, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Flag each priced date whose fare exceeds its series mean times `factor`.

    Each date uses its first stored valid fare. All other blackout jobs build on these flags.
    """
    return blackouts.flag_blackouts(
        daily_fares(open_tables(spark, data_dir).fares), factor=factor
    )


def blackout_periods(
    spark: SparkSession, data_dir: str, *, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Merge consecutive blackout dates into periods, returning one row each with its peak fare.

    Only a priced non-blackout date ends a period; dates without a price don't.
    """
    return blackouts.periods(blackout_flags(spark, data_dir, factor=factor)).drop(
        "series_mean"
    )


def blackout_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factor: float = BLACKOUT_FACTOR,
    run_time: datetime | None = None,
) -> DataFrame:
    """Summarize each series' blackout periods, peak price and average off-peak price.

    Writes `blackout_report_<run time>` unless there are no series. `run_time` defaults to the
    current time in UTC.
    """
    report = blackouts.summarize_blackouts(
        blackout_flags(spark, data_dir, factor=factor)
    )
    report_name = f"blackout_report_{run_time or datetime.now(UTC):%Y%m%d_%H%M%S}"
    return write_report(
        report, f"{resolve_output_dir(spark, output_dir)}/{report_name}", SERIES_KEY
    )


def search_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factor: float = BLACKOUT_FACTOR,
) -> DataFrame:
    """Compute a blackout summary per search directly from its readings.

    It includes prices that a load would skip, so it is more current than the fare table's summary.
    Writes `search_insights` unless no search has a price.
    """
    tables = open_tables(spark, data_dir)
    search_key = ["search_id"]
    prices = readings.observations(tables.readings, tables.searches).filter(
        col("fare") > 0
    )
    insights = blackouts.summarize_blackouts(
        blackouts.flag_blackouts(prices, search_key, factor), search_key
    )
    accepted = lookups.filter_accepted(lookups.resolve_ids(tables.searches, tables))
    report = accepted.select(*search_key, "depart", "arrive").join(insights, search_key)
    return write_report(
        report, f"{resolve_output_dir(spark, output_dir)}/search_insights", search_key
    )


def blackout_calendar(
    spark: SparkSession, data_dir: str, *, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Count the series in a blackout per airline and date.

    A high `blackout_share` indicates a general holiday; a low one indicates local events.
    """
    return blackouts.build_blackout_calendar(
        blackout_flags(spark, data_dir, factor=factor)
    )


def blackout_threshold_sweep(
    spark: SparkSession, data_dir: str, *, markups: tuple[int, ...] = (10, 20, 30, 50)
) -> DataFrame:
    """Evaluate several `markups`, in percent above the mean, to help tune the blackout factor.

    For each markup and airline, counts the blackout dates, periods and affected series, and
    averages the off-peak fares.
    """
    return blackouts.sweep_thresholds(
        daily_fares(open_tables(spark, data_dir).fares), markups
    )


def settled_off_peak_price(
    spark: SparkSession, data_dir: str, *, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Compute an off-peak price per series that is robust to high outliers.

    Large peaks inflate the mean and mask smaller ones, so this iteratively removes blackout dates
    and recomputes the mean until none remain.
    """
    return blackouts.converge_off_peak(
        daily_fares(open_tables(spark, data_dir).fares), factor
    )


def confirm_blackouts(
    spark: SparkSession, data_dir: str, *, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Validate stored blackout periods against newly collected prices for the same dates.

    `still_high` counts how many of the `fresh_prices` exceed the stored threshold.
    """
    periods = blackouts.periods(blackout_flags(spark, data_dir, factor=factor))
    fresh_prices = freshness.fresh_prices(open_tables(spark, data_dir))
    return freshness.validate_blackout_periods(periods, fresh_prices, factor)


def price_drift(
    spark: SparkSession, data_dir: str, *, max_days_earlier: int = 7
) -> DataFrame:
    """Measure how far current prices have drifted from stored fares, which loads never update.

    Each fresh price is joined to the latest stored fare in its series for the same departure date,
    falling back to the nearest earlier departure within `max_days_earlier` days.
    """
    tables = open_tables(spark, data_dir)
    fresh_prices = materialize(freshness.fresh_prices(tables))
    return freshness.join_nearest_stored_fare(
        fresh_prices, tables.fares, max_days_earlier
    )
