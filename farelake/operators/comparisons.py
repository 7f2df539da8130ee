"""Compare plausible fares across dates, cabins, directions, airlines and lead times.

Each comparison pre-aggregates the fares to reduce high-volume routes before any window or join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    rank,
    row_number,
    struct,
    when,
)

from farelake.functions.prices import rounded_mean_units
from farelake.operators.averages import (
    filter_plausible,
    filter_plausible_departures,
    total_aggregates,
)
from farelake.operators.ordering import first_per_key
from farelake.rules import (
    BUSINESS_ID,
    DEPARTURE_KEY,
    ECONOMY_ID,
    FARE_KEY,
    MARKET_KEY,
    ROUTE_KEY,
    SERIES_KEY,
)


def filter_comparable_fares(fares: DataFrame) -> DataFrame:
    """Keep plausible fares with a non-null airline and different origin and destination airports."""
    airports_differ = col("dept_arpt_id") != col("arrv_arpt_id")
    return filter_plausible(fares).filter(isnotnull("airline_id") & airports_differ)


def find_cheapest_departures(fares: DataFrame, today: date, top_n: int) -> DataFrame:
    """Return each market's `top_n` cheapest upcoming dates, with the lowest fare row for each."""
    upcoming = (
        filter_plausible(fares)
        .filter(col("dept_datetime") >= today)
        .dropna(subset=MARKET_KEY)
    )
    candidates = upcoming.select(*FARE_KEY, "fare", "id", "airline_id")
    price_window = Window.partitionBy(MARKET_KEY).orderBy("fare", "dept_datetime")
    return (
        first_per_key(candidates, FARE_KEY, ["fare", "id"])
        .withColumn("place", row_number().over(price_window))
        .filter(col("place") <= top_n)
        .select(*MARKET_KEY, "place", "dept_datetime", "id", "airline_id", "fare")
    )


def compute_business_premium(fares: DataFrame) -> DataFrame:
    """Compute the Business premium over Economy per airline and route, on dates priced in both."""
    route_key = ["airline_id", *ROUTE_KEY]
    cabin = col("cabin_id")
    both_cabins = (
        filter_plausible_departures(fares)
        .filter(cabin.isin(ECONOMY_ID, BUSINESS_ID))
        .groupBy(*route_key, "dept_datetime")
        .agg(
            F.min(when(cabin == ECONOMY_ID, col("fare"))).alias("economy"),
            F.min(when(cabin == BUSINESS_ID, col("fare"))).alias("business"),
        )
        .dropna(subset=["economy", "business"])
    )
    premium = col("business") - col("economy")
    return both_cabins.groupBy(route_key).agg(
        count("*").alias("shared_dates"),
        avg(premium).alias("avg_premium"),
        (F.sum("business") / F.sum("economy")).alias("premium_ratio"),
        count_if(premium < 0).alias("inverted_dates"),
    )


def compare_reverse_routes(fares: DataFrame) -> DataFrame:
    """Compare each series' mean fare with its reverse route's. Differences are computed in cents."""
    series_totals = (
        filter_comparable_fares(fares)
        .dropna(subset="cabin_id")
        .groupBy(SERIES_KEY)
        .agg(*total_aggregates())
    )
    mean_cents = rounded_mean_units(col("fare_total"), col("fare_count"), 100)
    airport_pair_window = Window.partitionBy("airline_id", "cabin_id", "airports")
    reverse_cents = nullif(
        F.sum(mean_cents).over(airport_pair_window) - mean_cents, lit(0)
    )
    return (
        series_totals.withColumn(
            "airports", struct(least(*ROUTE_KEY), greatest(*ROUTE_KEY))
        )
        .withColumn("reverse", reverse_cents)
        .select(
            *SERIES_KEY,
            (mean_cents / 100).alias("avg_fare"),
            (col("reverse") / 100).alias("reverse_avg_fare"),
            ((mean_cents - col("reverse")) / 100).alias("fare_gap"),
        )
    )


def rank_airlines(fares: DataFrame) -> DataFrame:
    """Rank each market's airlines by how often they are cheapest on dates with multiple airlines.

    The first aggregation leaves one row per market, airline and date. All remaining steps reuse a
    single repartition by market.
    """
    min_fares = (
        filter_plausible_departures(fares)
        .groupBy(DEPARTURE_KEY)
        .agg(F.min("fare").alias("fare"))
    )
    market_date_window = Window.partitionBy(FARE_KEY)
    competing_fares = (
        min_fares.repartition(*MARKET_KEY)
        .withColumns(
            {
                "excess": col("fare") - F.min("fare").over(market_date_window),
                "airlines": count("*").over(market_date_window),
            }
        )
        .filter(col("airlines") > 1)
    )
    scores = competing_fares.groupBy(SERIES_KEY).agg(
        count("*").alias("contested_dates"),
        count_if(col("excess") == 0).alias("cheapest_dates"),
        avg("excess").alias("avg_excess"),
    )
    rank_window = Window.partitionBy(MARKET_KEY).orderBy(desc("cheapest_dates"))
    return scores.withColumn("place", rank().over(rank_window))


def compare_by_lead_time(fares: DataFrame) -> DataFrame:
    """Compute fares relative to their series mean per airline, cabin and lead time in whole weeks."""
    lead_days = datediff("dept_datetime", "sample_datetime")
    weekly_totals = (
        filter_plausible_departures(fares)
        .filter(lead_days >= 0)
        .groupBy(*SERIES_KEY, floor(lead_days / 7).cast("int").alias("lead_weeks"))
        .agg(*total_aggregates())
    )
    series_window = Window.partitionBy(SERIES_KEY)
    series_mean = F.sum("fare_total").over(series_window) / F.sum("fare_count").over(
        series_window
    )
    return (
        weekly_totals.withColumn("relative_total", col("fare_total") / series_mean)
        .groupBy("airline_id", "cabin_id", "lead_weeks")
        .agg(
            F.sum("fare_count").alias("fare_count"),
            count("*").alias("route_count"),
            (F.sum("relative_total") / F.sum("fare_count")).alias("relative_fare"),
        )
    )
