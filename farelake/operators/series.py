"""Time series operations on fares, ordered by departure date or sample day.

Every window here runs after the fares are aggregated to one row per date. This bounds each window
partition by the number of calendar days, even for a skewed series that holds a third of the table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    unix_date,
)

from farelake.operators.ordering import add_group_row_numbers
from farelake.rules import DEPARTURE_KEY, ROUTE_KEY, SERIES_KEY


def filter_priced_fares(fares: DataFrame) -> DataFrame:
    """Return rows with a positive fare and no nulls in the series key or departure date."""
    return fares.filter(col("fare") > 0).dropna(subset=DEPARTURE_KEY)


def daily_fares(fares: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the first stored positive fare per series and departure date, with its `extra_cols`."""
    first_values = (min_by(name, "id").alias(name) for name in ("fare", *extra_cols))
    return (
        filter_priced_fares(fares)
        .groupBy(DEPARTURE_KEY)
        .agg(F.min("id").alias("id"), *first_values)
    )


def number_by_departure(fares: DataFrame) -> DataFrame:
    """Number each route's dated fares as `seq_no`, ordered by departure date and id."""
    value_cols = ["dept_datetime", "airline_id", "cabin_id", "fare"]
    dated = fares.select("id", *ROUTE_KEY, *value_cols).dropna(
        subset=[*ROUTE_KEY, "dept_datetime"]
    )
    numbered = add_group_row_numbers(
        dated, ROUTE_KEY, ["dept_datetime", "id"], "seq_no"
    )
    return numbered.select("id", *ROUTE_KEY, "seq_no", *value_cols)


def filter_route(df: DataFrame, dept_arpt_id: int, arrv_arpt_id: int) -> DataFrame:
    """Return the rows for one directed route, or no rows if the route is unknown."""
    return df.filter(
        (col("dept_arpt_id") == dept_arpt_id) & (col("arrv_arpt_id") == arrv_arpt_id)
    )


def find_date_gaps(fares: DataFrame) -> DataFrame:
    """Find the ranges of unpriced days between the priced dates of each series.

    `blocked_days` counts days where an existing row with no usable fare prevents a new insert.
    """
    date_window = Window.partitionBy(SERIES_KEY).orderBy("dept_datetime")
    priced_dates = (
        fares.dropna(subset=DEPARTURE_KEY)
        .groupBy(DEPARTURE_KEY)
        .agg(bool_or(col("fare") > 0).alias("is_priced"))
        .withColumn("stored_no", row_number().over(date_window))
        .filter("is_priced")
    )
    next_date, next_row_no = (
        lead(name).over(date_window) for name in ("dept_datetime", "stored_no")
    )
    gaps = priced_dates.select(
        *SERIES_KEY,
        date_add("dept_datetime", 1).alias("start_date"),
        date_sub(next_date, 1).alias("end_date"),
        (datediff(next_date, "dept_datetime") - 1).cast("bigint").alias("missing_days"),
        (next_row_no - col("stored_no") - 1).cast("bigint").alias("blocked_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def compute_rolling_trend(
    daily_df: DataFrame, trend_days: int, nearby_days: int
) -> DataFrame:
    """Add the rolling mean fare and the cheapest nearby date, using centered calendar-day windows."""
    day_window = Window.partitionBy(SERIES_KEY).orderBy("day_no")
    trend_window = day_window.rangeBetween(-trend_days, trend_days)
    nearby_window = day_window.rangeBetween(-nearby_days, nearby_days)
    smoothed = daily_df.withColumn("day_no", unix_date("dept_datetime")).select(
        *DEPARTURE_KEY,
        "fare",
        avg("fare").over(trend_window).alias("trend_fare"),
        count("*").over(trend_window).alias("trend_dates"),
        F.min(struct("fare", "dept_datetime")).over(nearby_window).alias("best"),
    )
    cheapest_cols = {
        "nearby_fare": col("best.fare"),
        "nearby_date": col("best.dept_datetime"),
    }
    return smoothed.withColumns(cheapest_cols).drop("best")


def build_price_history(fares: DataFrame) -> DataFrame:
    """Build each departure's SCD Type 2 history, with one row per period of unchanged lowest fare."""
    day_window = Window.partitionBy(DEPARTURE_KEY).orderBy("valid_from")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_min_fares = (
        filter_priced_fares(fares)
        .dropna(subset="sample_datetime")
        .groupBy(*DEPARTURE_KEY, col("sample_datetime").alias("valid_from"))
        .agg(F.min("fare").alias("fare"))
    )
    changes = daily_min_fares.withColumns(
        {
            "fare_change": col("fare") - lag("fare").over(day_window),
            "day_no": row_number().over(day_window),
            "day_count": count("*").over(full_window),
        }
    ).filter(~col("fare_change").eqNullSafe(0))
    next_change_day_no = coalesce(lead("day_no").over(day_window), col("day_count") + 1)
    return changes.select(
        *DEPARTURE_KEY,
        "valid_from",
        lead("valid_from").over(day_window).alias("valid_to"),
        "fare",
        (next_change_day_no - col("day_no")).alias("sample_days"),
        "fare_change",
    )
