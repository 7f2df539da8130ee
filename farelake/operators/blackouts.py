"""Detect blackouts: departure dates whose fare is significantly above the series mean.

The input has one fare per group and date, so group size is bounded by the number of dates. All
steps partition by the group key and therefore share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from farelake.functions.prices import is_blackout
from farelake.rules import BLACKOUT_FACTOR, SERIES_KEY

PERIOD_KEYS = [*SERIES_KEY, "start_date", "end_date"]


def flag_blackouts(
    daily_fares: DataFrame,
    group_cols: list[str] = SERIES_KEY,
    factor: float = BLACKOUT_FACTOR,
) -> DataFrame:
    """Add each group's `series_mean` (including blackout dates) and an `is_blackout` flag."""
    with_mean = daily_fares.withColumn(
        "series_mean", avg("fare").over(Window.partitionBy(group_cols))
    )
    blackout_flag = is_blackout(col("fare"), col("series_mean"), factor)
    return with_mean.withColumn("is_blackout", blackout_flag)


def _with_run_no(flagged: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add `run_no`, a running count of non-blackout dates that consecutive blackouts share."""
    cumulative_window = (
        Window.partitionBy(group_cols)
        .orderBy("dept_datetime")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flagged.withColumn(
        "run_no", count_if(~col("is_blackout")).over(cumulative_window)
    )


def periods(flagged: DataFrame, group_cols: list[str] = SERIES_KEY) -> DataFrame:
    """Return one row per run of consecutive blackouts. Missing calendar days don't split a run."""
    peak_order = struct("fare", -unix_date("dept_datetime"))
    return (
        _with_run_no(flagged, group_cols)
        .filter("is_blackout")
        .groupBy(*group_cols, "run_no")
        .agg(
            F.min("dept_datetime").alias("start_date"),
            F.max("dept_datetime").alias("end_date"),
            count("*").alias("priced_dates"),
            F.max("fare").alias("peak_price"),
            max_by("dept_datetime", peak_order).alias("peak_date"),
            F.max("series_mean").alias("series_mean"),
        )
        .drop("run_no")
    )


def summarize_blackouts(
    flagged: DataFrame, group_cols: list[str] = SERIES_KEY
) -> DataFrame:
    """Return each group's blackout periods, peak price and mean price excluding blackouts."""
    blackout_flag = col("is_blackout")
    # Aggregate to one row per blackout period, plus one row for all of a group's other dates.
    segments = (
        _with_run_no(flagged, group_cols)
        .groupBy(*group_cols, blackout_flag, when(blackout_flag, col("run_no")))
        .agg(
            F.min("dept_datetime").alias("start_date"),
            F.max("dept_datetime").alias("end_date"),
            F.max("fare").alias("highest"),
            avg("fare").alias("mean"),
        )
    )
    period = when(blackout_flag, struct("start_date", "end_date"))
    return segments.groupBy(group_cols).agg(
        sort_array(collect_list(period)).alias("blackout_periods"),
        F.max(when(blackout_flag, col("highest"))).alias("peak_price"),
        F.max(when(~blackout_flag, col("mean"))).alias("avg_price_excluding_blackout"),
    )


def build_blackout_calendar(flagged: DataFrame) -> DataFrame:
    """Compute the share of priced series in a blackout for each airline and date."""
    counts = flagged.groupBy("airline_id", "dept_datetime").agg(
        count("*").alias("priced_series"),
        count_if("is_blackout").alias("blackout_series"),
    )
    return counts.withColumn(
        "blackout_share", col("blackout_series") / col("priced_series")
    )


def sweep_thresholds(daily_fares: DataFrame, markups: Sequence[int]) -> DataFrame:
    """Compute blackout statistics per airline for each percentage markup in a single pass."""
    date_window = Window.partitionBy(SERIES_KEY).orderBy("dept_datetime")
    fares_by_markup = (
        flag_blackouts(daily_fares)
        .withColumn("previous_fare", lag("fare", default=0).over(date_window))
        .withColumn("markup_percent", explode(lit(sorted(set(markups)))))
    )
    mean = col("series_mean")
    factor = (col("markup_percent") + 100) / 100
    blackout_flag = is_blackout(col("fare"), mean, factor)
    is_period_start = blackout_flag & ~is_blackout(col("previous_fare"), mean, factor)
    per_series = fares_by_markup.groupBy(*SERIES_KEY, "markup_percent").agg(
        count_if(blackout_flag).alias("dear_dates"),
        count_if(is_period_start).alias("periods"),
        count_if(~blackout_flag).alias("normal_dates"),
        F.sum(when(~blackout_flag, col("fare").cast("double"))).alias("normal_total"),
    )
    return per_series.groupBy("airline_id", "markup_percent").agg(
        F.sum("dear_dates").alias("blackout_dates"),
        F.sum("periods").alias("period_count"),
        count_if(col("dear_dates") > 0).alias("affected_series"),
        try_divide(F.sum("normal_total"), F.sum("normal_dates")).alias("off_peak_fare"),
    )


def converge_off_peak(
    daily_fares: DataFrame, factor: float = BLACKOUT_FACTOR
) -> DataFrame:
    """Iteratively remove blackout fares from each series and recompute its mean until convergence.

    The rule always removes the highest fares, so one fold in descending order covers all iterations.
    A fare above the current threshold is removed in the current iteration. The first fare that isn't
    is checked against the mean of the remaining fares and may start the next one. Additional
    iterations require no extra shuffle.
    """

    def make_state(
        total: Column, date_count: Column, mean: Column, iterations: Column
    ) -> Column:
        schema = (
            "struct<total: decimal(38, 0), dates: bigint, mean: double, rounds: int>"
        )
        return struct(total, date_count, mean, iterations).cast(schema)

    def update_state(acc: Column, fare: Column) -> Column:
        new_mean = acc["total"].cast("double") / acc["dates"]
        remaining = (acc["total"] - fare, acc["dates"] - 1)
        return (
            when(
                is_blackout(fare, acc["mean"], factor),
                make_state(*remaining, acc["mean"], acc["rounds"]),
            )
            .when(
                is_blackout(fare, new_mean, factor),
                make_state(*remaining, new_mean, acc["rounds"] + 1),
            )
            .otherwise(acc)
        )

    series = daily_fares.groupBy(SERIES_KEY).agg(
        sort_array(collect_list("fare"), asc=False).alias("fares"),
        F.sum(col("fare").cast("decimal(28, 0)")).alias("total"),
        count("*").alias("dates"),
    )
    initial_state = make_state(col("total"), col("dates"), lit(float("inf")), lit(0))
    return series.withColumn(
        "end", aggregate("fares", initial_state, update_state)
    ).select(
        *SERIES_KEY,
        "end.rounds",
        (col("dates") - col("end.dates")).alias("removed_dates"),
        col("end.dates").alias("remaining_dates"),
        (col("end.total").cast("double") / col("end.dates")).alias("off_peak_price"),
    )


def period_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the periods present in only one input, with `outcome` set to added or removed."""
    signed_periods = before.select(*PERIOD_KEYS, lit(-1).alias("sign")).union(
        after.select(*PERIOD_KEYS, lit(1))
    )
    net_changes = (
        signed_periods.groupBy(PERIOD_KEYS)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
    outcome = when(col("sign") > 0, "added").otherwise("removed")
    return net_changes.select(*PERIOD_KEYS, outcome.alias("outcome"))
