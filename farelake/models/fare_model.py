"""Multiplicative fare model: a series' base level times calendar and seasonal effects.

The log fare is a sum of effects, one per term, where each term is a set of grouping keys. Terms
are fitted sequentially on the residuals of earlier terms. An effect is its group's mean residual,
shrunk towards zero for small groups; unseen groups have zero effect. Fitting coarse levels first
therefore lets an unseen series fall back to the level of its market, then its cabin.

The model is stored as DataFrames so that it scales with the number of routes. Fitting uses
aggregations and prediction uses joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    dayofmonth,
    dayofyear,
    exp,
    floor,
    isnotnull,
    least,
    lit,
    log,
    month,
    sqrt,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from farelake.operators.skew import can_broadcast, join_skewed
from farelake.rules import DEPARTURE_KEY, MARKET_KEY, ROUTE_KEY, SERIES_KEY
from farelake.scratch import materialize


@dataclass(frozen=True)
class Term:
    """Grouping keys for one effect. `prior` is a pseudo-count that shrinks group means to zero."""

    keys: Sequence[str]
    prior: float = 0.0


# All terms in a stage are fitted from a single pass over the data.
Stage = Sequence[Term]

LEVELS = (Term(SERIES_KEY),)
LEVELS_WITH_FALLBACKS = (Term(["cabin_id"], 5), Term(MARKET_KEY), *LEVELS)
CALENDAR = (
    Term(["lead_band", "weekday"], 10),
    Term(["week_of_year"], 10),
    Term(["day_of_year"], 10),
)
SEASONS = (Term(["arrv_arpt_id", "month"], 10), Term(SERIES_KEY))
SEASONS_AND_EVENTS = (*SEASONS, Term([*ROUTE_KEY, "week"], 2))

# The model's finest grain (a cell): fares that match on these columns have identical features.
_CELL_KEYS = [*DEPARTURE_KEY, "lead_band"]


def _with_lead_band(df: DataFrame) -> DataFrame:
    """Bucket lead time into `lead_band`, with narrow bands near departure where prices move fastest."""
    lead_days = datediff("dept_datetime", "sample_datetime")
    band = when(lead_days >= 0, floor(sqrt(lead_days))).otherwise(-1)
    return df.withColumn("lead_band", band)


def _with_calendar_features(df: DataFrame) -> DataFrame:
    dept_date = col("dept_datetime")
    return df.withColumns(
        {
            "weekday": weekday(dept_date),
            "week": floor(unix_date(dept_date) / 7),
            "month": month(dept_date),
            "week_of_year": floor(dayofyear(dept_date) / 7),
            "day_of_year": month(dept_date) * 100 + dayofmonth(dept_date),
        }
    )


def _add_effects(df: DataFrame, effects: Sequence[tuple[Term, DataFrame]]) -> DataFrame:
    """Join each effect table and add the matching effect to each row's `log_estimate`."""
    for term, table in effects:
        df = (
            df.join(table, list(term.keys), "left")
            .withColumn("log_estimate", col("log_estimate") + zeroifnull("effect"))
            .drop("effect")
        )
    return df


def _aggregate_residuals(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's fare count as `weight` and its sum of log residuals as `log_total`."""
    residual = col("log_total") - col("weight") * col("log_estimate")
    return cells.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), F.sum(residual).alias("log_total")
    )


def _summarize_cells(
    cells: DataFrame, effects: Sequence[tuple[Term, DataFrame]], grain: Sequence[str]
) -> DataFrame:
    """Aggregate cells to `grain`, accounting for `effects` in `log_total` and `log_estimate`.

    Effects that are constant within a group are joined after aggregation, on far fewer rows.
    """
    constant_effects = [
        (term, table) for term, table in effects if set(term.keys) <= set(grain)
    ]
    varying_effects = [
        (term, table) for term, table in effects if not set(term.keys) <= set(grain)
    ]
    groups = _aggregate_residuals(_add_effects(cells, varying_effects), grain)
    return materialize(
        _add_effects(groups.withColumn("log_estimate", lit(0.0)), constant_effects)
    )


@dataclass(frozen=True)
class FareModel:
    """A fitted model: the mean log fare (None without training data) and an effect table per term."""

    mean_log_fare: float | None
    effects: Sequence[tuple[Term, DataFrame]]

    @classmethod
    def fit(cls, fares: DataFrame, stages: Sequence[Stage]) -> "FareModel":
        """Fit the model. Fares must be positive, with non-null series keys and departure date."""
        cells = materialize(
            _with_lead_band(fares)
            .groupBy(_CELL_KEYS)
            .agg(count("*").alias("weight"), F.sum(log("fare")).alias("log_total"))
        )
        mean = cells.agg(F.sum("log_total") / F.sum("weight")).first()[0]
        cells = _with_calendar_features(cells).withColumn(
            "log_estimate", lit(mean).cast("double")
        )

        effects: list[tuple[Term, DataFrame]] = []
        for stage in stages:
            grain = sorted({key for term in stage for key in term.keys})
            summary = _summarize_cells(cells, effects, grain)
            for term in stage:
                effect = (col("log_total") / (col("weight") + term.prior)).alias(
                    "effect"
                )
                table = materialize(
                    _aggregate_residuals(summary, term.keys).select(*term.keys, effect)
                )
                effects.append((term, table))
                summary = _add_effects(summary, effects[-1:])
        return cls(mean, effects)

    def without_levels(self) -> "FareModel":
        """Return a model with a base level of 1 and only the effects that generalize across routes."""
        level_keys = {"cabin_id", "dept_arpt_id"}
        shared_effects = [
            (term, table)
            for term, table in self.effects
            if level_keys.isdisjoint(term.keys)
        ]
        return FareModel(0.0, shared_effects)

    def predict(self, dates: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted fare. Expects one row per series and date, with `sample_datetime`."""
        return self._estimate(_with_lead_band(dates), output_col).drop("lead_band")

    def predict_stored(self, fares: DataFrame, output_col: str) -> DataFrame:
        """Like `predict`, but for fare table rows, which may be heavily skewed on series and date.

        Rows with a null series key or date are kept with a null estimate. Small models are applied
        with broadcast joins; larger ones are evaluated once per distinct cell and joined back.
        """
        banded = _with_lead_band(fares)
        if all(can_broadcast(table, list(term.keys)) for term, table in self.effects):
            effects = [(term, broadcast(table)) for term, table in self.effects]
            estimated = FareModel(self.mean_log_fare, effects)._estimate(
                banded, output_col
            )
            has_all_keys = least(*(isnotnull(column) for column in DEPARTURE_KEY))
            return estimated.withColumn(
                output_col, when(has_all_keys, col(output_col))
            ).drop("lead_band")
        estimates = self._estimate(banded.select(_CELL_KEYS).distinct(), output_col)
        return join_skewed(banded, estimates, _CELL_KEYS, "id", "left").drop(
            "lead_band"
        )

    def _estimate(self, cells: DataFrame, output_col: str) -> DataFrame:
        intercept = lit(self.mean_log_fare).cast("double")
        features_df = _with_calendar_features(cells).withColumn(
            "log_estimate", intercept
        )
        estimated = _add_effects(features_df, self.effects)
        return estimated.select(*cells.columns, exp("log_estimate").alias(output_col))
