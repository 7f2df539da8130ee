"""Predict the probability that a date is a blackout on routes without price data."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, col, count, exp, lit, log, sqrt

from farelake.models.fare_model import CALENDAR, LEVELS, FareModel, Term
from farelake.operators.ordering import add_row_numbers
from farelake.rules import ROUTE_KEY, SERIES_KEY
from farelake.scratch import materialize

_STAGES = [LEVELS, CALENDAR, [Term(["arrv_arpt_id", "month"], 30)]]


def mark_held_out(df: DataFrame, every_nth: int) -> DataFrame:
    """Add a `held_out` flag that is true for every nth route, ordered by airport IDs."""
    routes = add_row_numbers(df.select(ROUTE_KEY).distinct(), ROUTE_KEY, "route_no")
    held_out = (col("route_no") % every_nth == 0).alias("held_out")
    return df.join(routes.select(*ROUTE_KEY, held_out), ROUTE_KEY)


def _with_features(dates: DataFrame, seasonal_model: FareModel) -> DataFrame:
    """Add `features`: the date's predicted log lift over its series mean, and 1/sqrt(series size)."""
    series_window = Window.partitionBy(SERIES_KEY)
    lift = log(col("relative_fare") / avg("relative_fare").over(series_window))
    inverse_sqrt_count = 1 / sqrt(count("*").over(series_window))
    predictions = seasonal_model.predict(dates, "relative_fare")
    return predictions.withColumn("features", array(lift, inverse_sqrt_count))


def fit_scorer(labeled_fares: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Train on labeled daily fares and return a function that adds a `score` to other dates.

    The fare model captures seasonality, and a logistic regression converts a date's lift over its
    series mean into a probability. Scoring does not use prices.
    """
    if labeled_fares.isEmpty():
        return lambda dates: dates.withColumn("score", lit(0.5))

    seasonal_model = FareModel.fit(labeled_fares, _STAGES).without_levels()
    label = col("is_blackout").cast("double").alias("label")
    training_df = materialize(
        _with_features(labeled_fares, seasonal_model).select(label, "features")
    )
    training_df = training_df.withColumn("features", array_to_vector("features"))
    regression = LogisticRegression(regParam=1e-4, tol=1e-4).fit(training_df)
    weights = enumerate(regression.coefficients.toArray().tolist())
    logit = (
        sum(col("features")[i] * weight for i, weight in weights) + regression.intercept
    )

    def score(dates: DataFrame) -> DataFrame:
        probability = (1 / (1 + exp(-logit))).alias("score")
        return _with_features(dates, seasonal_model).select(*dates.columns, probability)

    return score
