"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

Implements the concentration algorithm of Rousseeuw and Van Driessen (1999), initialised from
quartiles. Each step refits a group to the 75% of its rows nearest to the previous fit, which lowers
the determinant. Rows are never sorted: their moments are pre-aggregated into narrow distance bands
before the shuffle, and the nearest bands are selected. Even the largest group therefore costs no
more than its share of a scan, and the fits stay in DataFrames regardless of the number of groups.

Input rows need a `group`, a `spread_by` value for salting skewed joins, and a feature vector `x`.
"""

import math
from bisect import bisect
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    flatten,
    least,
    lit,
    log2,
    transform,
)

from farelake.operators.skew import join_skewed
from farelake.scratch import materialize_with_metrics

_SUPPORT_FRACTION = 0.75
_REWEIGHTING_LEVEL = 0.975
_BANDS_PER_DOUBLING = 8
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Stop iterating once every group's log determinant decreases by less than this.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 30

# Sweeping a symmetric matrix on all its pivots gives its negated inverse, and the determinant is the
# product of the pivots (Goodnight, 1979).
_SWEEP_OPERATOR_SQL = """aggregate(
    sequence(0, size(covariance) - 1),
    named_struct('m', covariance, 'log_det', 0d),
    (s, k) -> named_struct(
        'm', transform(s.m, (line, i) -> transform(line, (cell, j) -> CASE
            WHEN i = k AND j = k THEN -1 / cell
            WHEN i = k OR j = k THEN cell / s.m[k][k]
            ELSE cell - s.m[i][k] * s.m[k][j] / s.m[k][k] END)),
        'log_det', s.log_det + ln(s.m[k][k])))"""


def chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    half = value / 2
    shapes = (degrees_of_freedom / 2 + term for term in range(500))
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes)


def chi_squared_quantile(level: float, degrees_of_freedom: int) -> float:
    """Return the inverse of `chi_squared_cdf`, rounded up to two decimal places."""
    hundredths = range(1, 50_000)
    index = bisect(
        hundredths,
        level,
        key=lambda value: chi_squared_cdf(value / 100, degrees_of_freedom),
    )
    return hundredths[index] / 100


def with_mahalanobis_distance(
    df: DataFrame, fits: DataFrame, n_features: int
) -> DataFrame:
    """Add each row's squared Mahalanobis `distance` from its group's fit, or null without a fit."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_features + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_features), 2)
    )
    joined = join_skewed(df, fits, ["group"], "spread_by", "left")
    return joined.withColumn("distance", expr(" + ".join(terms))).drop(
        "centre", "precision"
    )


def _invert_covariance(estimates: DataFrame) -> DataFrame:
    """Replace `covariance` with its flattened inverse, `precision`, and its `log_det`."""
    swept = estimates.withColumn("swept", expr(_SWEEP_OPERATOR_SQL))
    precision = transform(flatten("swept.m"), lambda entry: -entry)
    inverted = swept.withColumns(
        {"precision": precision, "log_det": col("swept.log_det")}
    )
    return inverted.drop("covariance", "swept")


def _build_matrix(entry_sql, size: int) -> Column:
    rows = (
        ", ".join(entry_sql(min(i, j), max(i, j)) for j in range(size))
        for i in range(size)
    )
    return expr("array(" + ", ".join(f"array({row})" for row in rows) + ")")


def _start(df: DataFrame, std_floors: list[float]) -> DataFrame:
    """Compute an initial fit from medians and interquartile ranges along all axes and diagonals.

    Projections are scaled by `std_floors` and rounded to limit the distinct values per group.
    """
    n_features = len(std_floors)
    directions = [{i: 1 / floor} for i, floor in enumerate(std_floors)] + [
        {i: math.sqrt(0.5) / std_floors[i], j: sign * math.sqrt(0.5) / std_floors[j]}
        for i, j in combinations(range(n_features), 2)
        for sign in (1, -1)
    ]

    def quartiles_sql(direction: dict[int, float]) -> str:
        projection = " + ".join(
            f"{coefficient}d * x[{i}]" for i, coefficient in direction.items()
        )
        return f"percentile(rint(4 * ({projection})) / 4, array(.25, .5, .75))"

    def precision_sql(i: int, j: int) -> str:
        return " + ".join(
            f"{direction[i] * direction[j] / n_features}d / variance[{k}]"
            for k, direction in enumerate(directions)
            if i in direction and j in direction
        )

    group_quartiles = df.groupBy("group").agg(
        expr(f"array({', '.join(map(quartiles_sql, directions))}) q")
    )
    variances = transform("q", lambda q: ((q[2] - q[0]) / _IQR_PER_SIGMA) ** 2 + 1)
    return group_quartiles.withColumn("variance", variances).select(
        "group",
        array(*(col("q")[i][1] * floor for i, floor in enumerate(std_floors))).alias(
            "centre"
        ),
        flatten(_build_matrix(precision_sql, n_features)).alias("precision"),
        lit(math.inf).alias("log_det"),
    )


def _refit(
    distances: DataFrame, std_floors: list[float], support_fraction: float, level: float
) -> DataFrame:
    """Refit each group to its nearest `support_fraction` of rows; `gained` is the drop in `log_det`.

    The covariance is scaled by a consistency factor, which assumes these rows are the central
    `level` fraction of a Gaussian.
    """
    n_features = len(std_floors)
    moments = {f"s{i}": f"x[{i}]" for i in range(n_features)}
    moments |= {
        f"s{i}_{j}": f"x[{i}] * x[{j}]"
        for i in range(n_features)
        for j in range(i, n_features)
    }
    band = F.floor(log2(col("distance") + 0.01) * _BANDS_PER_DOUBLING).alias("band")
    sums = (
        expr(f"sum({expression}) AS {name}") for name, expression in moments.items()
    )
    bands = distances.groupBy("group", "log_det", band).agg(
        count("*").alias("n"), *sums
    )

    # The band at the support boundary gets a fractional weight, so no tie-breaking is needed.
    group_window = Window.partitionBy("group")
    n_preceding = F.sum("n").over(group_window.orderBy("band")) - col("n")
    remaining_support = F.sum("n").over(group_window) * support_fraction - n_preceding
    weighted_bands = bands.withColumn(
        "weight", least(remaining_support / col("n"), lit(1))
    ).filter("weight > 0")
    means = (
        expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in moments
    )
    group_moments = weighted_bands.groupBy("group", col("log_det").alias("before")).agg(
        *means
    )

    consistency_factor = level / chi_squared_cdf(
        chi_squared_quantile(level, n_features), n_features + 2
    )

    def covariance_sql(i: int, j: int) -> str:
        return f"{consistency_factor}d * (s{i}_{j} - s{i} * s{j}) + {std_floors[i] ** 2 * (i == j)}d"

    centre = array(*(f"s{i}" for i in range(n_features))).alias("centre")
    fits = group_moments.select(
        "group",
        "before",
        centre,
        _build_matrix(covariance_sql, n_features).alias("covariance"),
    )
    return (
        _invert_covariance(fits)
        .withColumn("gained", col("before") - col("log_det"))
        .drop("before")
    )


def fit(df: DataFrame, std_floors: list[float]) -> DataFrame:
    """Return each group's reweighted MCD estimate as `centre`, `precision` and `log_det`.

    `std_floors` are added in quadrature to the features' standard deviations, so a mostly constant
    feature does not make every other value an outlier. `df` is scanned once per iteration.
    """
    fits = _start(df, std_floors)
    for _ in range(_MAX_ITERATIONS):
        fits = _refit(
            with_mahalanobis_distance(df, fits, len(std_floors)),
            std_floors,
            _SUPPORT_FRACTION,
            _SUPPORT_FRACTION,
        )
        fits, metrics = materialize_with_metrics(fits, gained=F.max("gained"))
        fits = fits.drop("gained")
        if (metrics["gained"] or 0) < _TOLERANCE:
            break
    cutoff = chi_squared_quantile(_REWEIGHTING_LEVEL, len(std_floors))
    inliers = with_mahalanobis_distance(df, fits, len(std_floors)).filter(
        col("distance") <= cutoff
    )
    return _refit(inliers, std_floors, 1.0, _REWEIGHTING_LEVEL).drop("gained")
