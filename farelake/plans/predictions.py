"""Jobs that fit and apply models to the stored fares."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.models import blackout_risk, estimates, seasons
from farelake.operators import blackouts
from farelake.operators.series import daily_fares
from farelake.rules import BLACKOUT_FACTOR, DEPARTURE_KEY, REPORT_DAY
from farelake.scratch import materialize
from farelake.sources.tables import open_tables


def estimate_missing_fares(
    spark: SparkSession, data_dir: str, *, test_every: int = 5
) -> DataFrame:
    """Impute a price for each row whose fare is 0 or null.

    Plausible fares on every `test_every`-th day of the month are held out and also estimated, so
    that the error can be measured.
    """
    return estimates.impute_missing_fares(
        open_tables(spark, data_dir).fares, test_every
    )


def forecast_series_fares(
    spark: SparkSession, data_dir: str, *, horizon: int = 14, min_dates: int = 42
) -> DataFrame:
    """Backtest the forecast by holding out the last `horizon` dates of each long enough series.

    `forecast_coming_fares` applies the same model to dates that have not been collected yet.
    """
    return estimates.backtest_forecast(
        open_tables(spark, data_dir).fares, horizon, min_dates
    )


def forecast_coming_fares(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DAY, horizon: int = 14
) -> DataFrame:
    """Forecast each series for the upcoming dates after its last collected date."""
    return estimates.forecast_ahead(open_tables(spark, data_dir).fares, today, horizon)


def detect_fare_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratio: float = 2.5,
    min_score: float = 6.0,
    min_fares: int = 5,
) -> DataFrame:
    """Find fares that are within the plausible range but are outliers for their series and date.

    Each row includes the `expected_fare`, a `score` in units of the typical deviation, and a likely
    cause. A series with fewer than `min_fares` rows falls back to its market or route as the
    baseline, as recorded in `compared_with`.
    """
    return estimates.detect_anomalies(
        open_tables(spark, data_dir).fares, min_ratio, min_score, min_fares
    )


def predict_blackouts(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_out_every: int = 5,
    factor: float = BLACKOUT_FACTOR,
) -> DataFrame:
    """Score the blackout risk of each departure date on the held-out routes.

    Every `hold_out_every`-th route is excluded from training and treated as never collected. Its
    true labels are returned alongside the scores.
    """
    daily = daily_fares(open_tables(spark, data_dir).fares, "sample_datetime")
    labelled = materialize(
        blackouts.flag_blackouts(daily, factor=factor).drop("id", "series_mean")
    )
    dataset = blackout_risk.mark_held_out(labelled, hold_out_every)
    scorer = blackout_risk.fit_scorer(dataset.filter(~col("held_out")))
    return scorer(dataset.filter("held_out").drop("fare")).select(
        *DEPARTURE_KEY, "is_blackout", "score"
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's price index per calendar month, where 1 is a typical month.

    Raw monthly means would be biased, as different routes were collected in different months.
    """
    return seasons.price_index(open_tables(spark, data_dir).fares)


def cluster_season_profiles(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, min_months: int = 6
) -> DataFrame:
    """Cluster the series by seasonal price pattern, such as summer or winter destinations.

    A `profile` holds a series' twelve relative monthly prices and requires at least `min_months`
    months with prices.
    """
    profiles = seasons.build_seasonal_profiles(
        open_tables(spark, data_dir).fares, min_months
    )
    return seasons.cluster_profiles(profiles, clusters)
