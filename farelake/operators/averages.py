"""Means and medians of plausible fares.

Means are stored as the partial aggregates `fare_total` and `fare_count`, which sum exactly across
tasks, rollup levels and loads. Rounding is applied once, to the final mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    dayofmonth,
    get,
    grouping_id,
    lit,
    median,
    trunc,
    when,
)

from farelake.functions.prices import is_plausible, rounded_mean
from farelake.rules import DEPARTURE_KEY, FARE_CEILING, FARE_FLOOR, SERIES_KEY

# Rollup levels from coarsest to finest, mapped to the grouping column that each adds.
GRAINS = {
    "airline": "airline_id",
    "cabin": "cabin_id",
    "origin": "dept_arpt_id",
    "route": "arrv_arpt_id",
}


def filter_plausible(
    fares: DataFrame, floor: int = FARE_FLOOR, ceiling: int = FARE_CEILING
) -> DataFrame:
    """Keep rows whose fare is strictly between `floor` and `ceiling`."""
    return fares.filter(is_plausible(col("fare"), floor, ceiling))


def filter_plausible_departures(fares: DataFrame) -> DataFrame:
    """Keep plausible fares with no nulls in the series key or departure date."""
    return filter_plausible(fares).dropna(subset=DEPARTURE_KEY)


def total_aggregates() -> list[Column]:
    """Return the sum and count aggregates needed to compute a mean fare."""
    return [F.sum("fare").alias("fare_total"), F.count("*").alias("fare_count")]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that merge the `total_aggregates` results of finer-grained groups."""
    return [
        F.sum("fare_total").alias("fare_total"),
        F.sum("fare_count").alias("fare_count"),
    ]


def average_fare() -> Column:
    """Compute `avg_fare` from `fare_total` and `fare_count`, in dollars rounded to the cent."""
    return rounded_mean(col("fare_total"), col("fare_count")).alias("avg_fare")


def average_fare_where(condition: Column) -> Column:
    """Return an aggregate for the mean fare of the pre-aggregated rows matching `condition`."""
    total, count = (
        F.sum(when(condition, col(c))) for c in ("fare_total", "fare_count")
    )
    return rounded_mean(total, count)


def series_averages(fares: DataFrame) -> DataFrame:
    """Compute the mean of the given fares per series. Keys with null ids form separate series."""
    return (
        fares.groupBy(SERIES_KEY)
        .agg(*total_aggregates())
        .select(*SERIES_KEY, average_fare())
    )


def rollup(fares: DataFrame) -> DataFrame:
    """Compute mean plausible fares per series with subtotals; `grain` names each row's level.

    Pre-aggregating by series before the rollup keeps Spark from expanding every fare into five rows.
    """
    keys = list(GRAINS.values())
    grains_finest_first = lit([*reversed(GRAINS), "all"])
    grain = get(grains_finest_first, bit_count(grouping_id())).alias("grain")
    rolled_up = (
        filter_plausible(fares)
        .groupBy(keys)
        .agg(*total_aggregates())
        .rollup(keys)
        .agg(*rollup_aggregates(), grain)
    )
    return rolled_up.select("grain", *keys, "fare_count", average_fare())


def monthly_calendar(fares: DataFrame) -> DataFrame:
    """Compute the minimum, exact median and maximum plausible fare per series and departure month.

    The median's aggregation buffer holds one count per distinct fare, so the plausible range bounds
    its size, and each month's dates are stored in a bitmask. Even the largest series is therefore
    reduced by partial aggregation before the single shuffle.
    """
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), dayofmonth("dept_datetime")
    )
    return (
        filter_plausible_departures(fares)
        .groupBy(*SERIES_KEY, trunc("dept_datetime", "month").alias("dept_month"))
        .agg(
            F.count("*").alias("fare_count"),
            bit_count(bit_or(day_bit)).cast("bigint").alias("priced_dates"),
            F.min("fare").alias("min_fare"),
            median("fare").alias("median_fare"),
            F.max("fare").alias("max_fare"),
        )
    )
