"""Fare seasonality: monthly price indexes and clustering of seasonal profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from farelake.operators.averages import filter_plausible_departures
from farelake.rules import SERIES_KEY
from farelake.scratch import materialize

MONTHS = range(1, 13)


def _aggregate_by_series_month(fares: DataFrame, *aggregates: Column) -> DataFrame:
    month_no = F.month("dept_datetime").alias("month_no")
    return (
        filter_plausible_departures(fares)
        .groupBy(*SERIES_KEY, month_no)
        .agg(*aggregates)
    )


def _collect_by_month(column: str) -> Column:
    """Aggregate a column into a January-to-December array, with null for missing months."""
    return array(
        *(F.max(when(col("month_no") == month, col(column))) for month in MONTHS)
    )


def _solve_linear_system(augmented_matrix: Column) -> Column:
    """Solve a positive definite system by Gauss-Jordan elimination on its augmented matrix."""

    def eliminate(rows: Column, pivot: Column) -> Column:
        def reduce_row(row: Column, index: Column) -> Column:
            factor = (row[pivot] - (index == pivot).cast("double")) / rows[pivot][pivot]
            return zip_with(
                row,
                rows[pivot],
                lambda value, pivot_value: value - factor * pivot_value,
            )

        return transform(rows, reduce_row)

    pivots = sequence(lit(0), size(augmented_matrix) - 1)
    reduced_matrix = aggregate(
        pivots, augmented_matrix.cast("array<array<double>>"), eliminate
    )
    return transform(reduced_matrix, lambda row: element_at(row, -1))


def price_index(fares: DataFrame) -> DataFrame:
    """Compute a price index per airline and calendar month, controlling for route mix.

    Log fares are modeled as a level per series plus an effect per month, with an L2 penalty on the
    month effects. Eliminating the levels from the normal equations leaves twelve equations per
    airline. Their coefficients are simple sums over its series, and the system is solved exactly.
    """
    cells = _aggregate_by_series_month(
        fares, count("*").alias("n"), F.sum(log("fare")).alias("logs")
    )
    series = cells.groupBy(SERIES_KEY).agg(
        _collect_by_month("n").alias("counts"),
        _collect_by_month("logs").alias("log_totals"),
        F.sum("n").alias("size"),
        (F.sum("logs") / F.sum("n")).alias("mean_log"),
    )
    series_months = series.withColumn("month_no", explode(lit(list(MONTHS))))
    month_count = element_at("counts", col("month_no"))
    month_log_total = element_at("log_totals", col("month_no"))

    def coefficient(month: int) -> Column:
        diagonal = when(col("month_no") == month, zeroifnull(F.sum(month_count)) + 1)
        cross_term = F.sum(month_count / col("size") * element_at("counts", month))
        return zeroifnull(diagonal) - zeroifnull(cross_term)

    rhs = zeroifnull(F.sum(month_log_total - month_count * col("mean_log")))
    equations = series_months.groupBy("airline_id", "month_no").agg(
        F.sum(month_count).alias("fare_count"),
        array(*map(coefficient, MONTHS), rhs).alias("equation"),
    )
    monthly_equations = sort_array(
        collect_list(struct("month_no", "fare_count", "equation"))
    )
    systems = equations.groupBy("airline_id").agg(monthly_equations.alias("month"))
    solution = arrays_zip(
        "month", _solve_linear_system(col("month.equation")).alias("effect")
    )
    return (
        systems.select("airline_id", inline(solution))
        .filter(isnotnull("month.fare_count"))
        .select(
            "airline_id",
            "month.month_no",
            "month.fare_count",
            exp("effect").alias("price_index"),
        )
    )


def build_seasonal_profiles(fares: DataFrame, min_months: int) -> DataFrame:
    """Return each series' twelve monthly means divided by their average, with 1 for missing months."""
    series = (
        _aggregate_by_series_month(fares, avg("fare").alias("mean"))
        .groupBy(SERIES_KEY)
        .agg(
            _collect_by_month("mean").alias("means"),
            avg("mean").alias("level"),
            count("*").alias("months"),
        )
    )
    profile = transform("means", lambda mean: coalesce(mean / col("level"), lit(1.0)))
    return series.filter(col("months") >= min_months).select(
        *SERIES_KEY, profile.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, num_runs: int = 3
) -> DataFrame:
    """Add a 1-based `cluster_no` to each profile, using the lowest-cost of several k-means runs."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    if features_df.select("profile").distinct().limit(2).count() < 2:
        # Spark's k-means fails unless it can find at least two distinct centroids.
        return features_df.select(*profiles.columns, lit(1).alias("cluster_no"))
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=200).fit(features_df)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_no = (col("prediction") + 1).alias("cluster_no")
    return best_model.transform(features_df).select(*profiles.columns, cluster_no)
