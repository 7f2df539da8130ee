"""Fare imputation, forecasting and anomaly detection based on the fare model."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    mode,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from farelake.functions.prices import is_plausible
from farelake.models.fare_model import (
    CALENDAR,
    LEVELS,
    LEVELS_WITH_FALLBACKS,
    SEASONS,
    SEASONS_AND_EVENTS,
    FareModel,
)
from farelake.operators.averages import filter_plausible, filter_plausible_departures
from farelake.operators.series import daily_fares
from farelake.operators.skew import join_skewed
from farelake.rules import DEPARTURE_KEY, MARKET_KEY, ROUTE_KEY, SERIES_KEY
from farelake.scratch import materialize

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349

# Floor on the standard deviation of log fares. Without it, flat series would flag every change.
_MIN_SCATTER = 0.08

# A fare that is off by a factor in this range probably has an extra or missing digit.
_TENFOLD_RATIO_RANGE = (6, 16)

# Sentinel for a null airline or cabin ID, so that those fares can still be grouped into series.
_UNKNOWN_ID = -(2**63)


def impute_missing_fares(fares: DataFrame, test_every: int) -> DataFrame:
    """Estimate fares for rows that lack one, and for test rows used to measure accuracy.

    Plausible fares departing on every `test_every`-th day of the month are held out as test rows.
    """
    rows = fares.dropna(subset=DEPARTURE_KEY).select(
        "id", *DEPARTURE_KEY, "sample_datetime", "fare"
    )
    is_test_day = dayofmonth("dept_datetime") % test_every == 0
    training_df = filter_plausible(rows).filter(~is_test_day)
    model = FareModel.fit(
        training_df, [LEVELS_WITH_FALLBACKS, CALENDAR, SEASONS_AND_EVENTS]
    )

    is_missing = zeroifnull("fare") == 0
    row_kind = when(is_missing, "missing").when(
        is_plausible(col("fare")) & is_test_day, "test"
    )
    target_df = (
        rows.withColumn("row_kind", row_kind).dropna(subset="row_kind").drop("fare")
    )
    return model.predict_stored(target_df, "estimated_fare").select(
        "id", "row_kind", "estimated_fare"
    )


def backtest_forecast(fares: DataFrame, horizon: int, min_dates: int) -> DataFrame:
    """Hold out and forecast the last `horizon` dates of each series with at least `min_dates`."""
    latest_first = Window.partitionBy(SERIES_KEY).orderBy(desc("dept_datetime"))
    full_series = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_in_horizon = row_number().over(latest_first) <= horizon
    has_enough_dates = count("*").over(full_series) >= min_dates
    daily = daily_fares(filter_plausible(fares), "sample_datetime").drop("id")
    daily = materialize(daily.withColumn("held_out", is_in_horizon & has_enough_dates))

    model = FareModel.fit(daily.filter(~col("held_out")), [LEVELS, CALENDAR, SEASONS])
    forecast = model.predict(daily.filter("held_out"), "forecast_fare")
    return forecast.select(
        *DEPARTURE_KEY, col("fare").alias("actual_fare"), "forecast_fare"
    )


def forecast_ahead(fares: DataFrame, today: date, horizon: int) -> DataFrame:
    """Forecast fares as of `today` for the `horizon` days after each series' last priced date.

    If all of a series' dates are in the past, its forecast starts tomorrow.
    """
    history = filter_plausible_departures(fares)
    last_date = greatest(F.max("dept_datetime"), lit(today)).alias("last_date")
    dates = explode(sequence(date_add("last_date", 1), date_add("last_date", horizon)))
    future_df = (
        history.groupBy(SERIES_KEY)
        .agg(last_date)
        .select(*SERIES_KEY, dates.alias("dept_datetime"))
    )
    model = FareModel.fit(history, [LEVELS, CALENDAR, SEASONS])
    forecast = model.predict(
        future_df.withColumn("sample_datetime", lit(today)), "forecast_fare"
    )
    return forecast.drop("sample_datetime")


def _filter_near_series_median(fares: DataFrame, max_ratio: float) -> DataFrame:
    medians = fares.groupBy(SERIES_KEY).agg(
        percentile_approx("fare", 0.5, 100).alias("median")
    )
    is_near_median = (col("fare") / col("median")).between(1 / max_ratio, max_ratio)
    return join_skewed(fares, medians, SERIES_KEY, "id").filter(is_near_median)


def _fill_series_keys(fares: DataFrame) -> DataFrame:
    """Return plausible fares that have a route, with null series keys filled in.

    A null cabin is imputed as the most common cabin ID for the same searched cabin name, and any
    remaining nulls become `_UNKNOWN_ID`. The `stored` struct keeps the original values.
    """
    cabin_name_col = "search_by_cabin_class"
    rows = filter_plausible(fares).dropna(subset=ROUTE_KEY)
    cabin_lookup = rows.groupBy(cabin_name_col).agg(
        mode("cabin_id", deterministic=True).alias("named_id")
    )
    return join_skewed(rows, cabin_lookup, [cabin_name_col], "id", "left").select(
        struct("airline_id", "cabin_id").alias("stored"),
        coalesce("airline_id", lit(_UNKNOWN_ID)).alias("airline_id"),
        coalesce("cabin_id", "named_id", lit(_UNKNOWN_ID)).alias("cabin_id"),
        *ROUTE_KEY,
        "id",
        "dept_datetime",
        "sample_datetime",
        "fare",
    )


def _cabin_median_fares(fares: DataFrame, min_fares: int) -> DataFrame:
    """Return the median fare per cabin, using the overall median for unknown or sparse cabins."""
    median = percentile_approx("fare", 0.5, 1000)
    is_reliable = (col("cabin_id") != _UNKNOWN_ID) & (count("*") >= min_fares)
    cabins = fares.groupBy("cabin_id").agg(
        when(is_reliable, median).alias("cabin_level")
    )
    return cabins.withColumn(
        "cabin_level", coalesce("cabin_level", fares.agg(median).scalar())
    )


def _baseline_levels(levels: DataFrame, min_fares: int) -> DataFrame:
    """Return each series' baseline as `usual`, falling back to its market and then its route."""
    quartiles = percentile_approx("level", [0.25, 0.5, 0.75], 1000)
    robust_stddev = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA, lit(_MIN_SCATTER)
    )

    def compute_baseline(basis: str, keys: list[str], min_count: int) -> DataFrame:
        fields = (
            quartiles[1].alias("centre"),
            robust_stddev.alias("scatter"),
            lit(basis).alias("basis"),
        )
        baseline = when(count("*") >= min_count, struct(*fields))
        return levels.groupBy(keys).agg(baseline.alias(basis))

    return (
        compute_baseline("series", SERIES_KEY, min_fares)
        .join(compute_baseline("market", MARKET_KEY, min_fares), MARKET_KEY)
        .join(compute_baseline("route", ROUTE_KEY, 1), ROUTE_KEY)
        .select(*SERIES_KEY, coalesce("series", "market", "route").alias("usual"))
    )


def detect_anomalies(
    fares: DataFrame, min_ratio: float, min_score: float, min_fares: int
) -> DataFrame:
    """Return plausible fares that are far from the expected fare for their route and date.

    Every plausible fare with a route is scored after adjusting for cabin, season, weekday and lead
    time. The model is trained only on fares near their series median, so misparsed fares can't
    mask themselves. A fare is flagged if it deviates from its series baseline by at least a factor
    of `min_ratio` and by at least `min_score` robust standard deviations. A series with fewer than
    `min_fares` rows falls back to the baseline and standard deviation of its market, then its route.
    """
    rows = materialize(_fill_series_keys(fares))
    inliers = _filter_near_series_median(rows.dropna(subset="dept_datetime"), min_ratio)
    calendar_model = FareModel.fit(
        inliers, [LEVELS, CALENDAR, SEASONS]
    ).without_levels()
    with_date_factor = calendar_model.predict_stored(rows, "date_factor").fillna(
        {"date_factor": 1}
    )
    with_cabin_level = join_skewed(
        with_date_factor, _cabin_median_fares(rows, min_fares), ["cabin_id"], "id"
    )
    level = log(col("fare") / col("date_factor") / col("cabin_level")).alias("level")
    levels = materialize(
        with_cabin_level.select("stored", "id", *DEPARTURE_KEY, "fare", level)
    )

    deviation = col("level") - col("usual.centre")
    ratio = exp(F.abs(deviation))
    z_score = deviation / col("usual.scatter")
    cause = (
        when(ratio.between(*_TENFOLD_RATIO_RANGE) & (deviation > 0), "extra_digit")
        .when(ratio.between(*_TENFOLD_RATIO_RANGE), "lost_digit")
        .when(deviation > 0, "too_high")
        .otherwise("too_low")
    )
    return (
        join_skewed(levels, _baseline_levels(levels, min_fares), SERIES_KEY, "id")
        .filter((ratio >= min_ratio) & (F.abs(z_score) >= min_score))
        .select(
            "id",
            "stored.airline_id",
            *ROUTE_KEY,
            "stored.cabin_id",
            "dept_datetime",
            "fare",
            F.round(col("fare") / exp(deviation), 2).alias("expected_fare"),
            F.round(z_score, 2).alias("score"),
            cause.alias("likely_cause"),
            col("usual.basis").alias("compared_with"),
        )
    )
