"""Tests for model accuracy on held-out rows and for target leakage."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from farelake.models.fare_model import CALENDAR, LEVELS, FareModel
from farelake.operators import skew
from farelake.plans import predictions
from farelake.plans.shared_sql import (
    FLAGGED_FARES,
    PLAUSIBLE_FARE_ROWS,
    PLAUSIBLE_DEPARTURES,
    select_daily_fares,
)
from farelake.rules import DEPARTURE_KEY, ROUTE_KEY, SERIES_KEY
from farelake.sources.tables import open_tables
from tests import rows
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    sorted_rows,
    get_physical_plan,
)
from tests.rows import day, fare, assign_ids

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])


def read_as_pandas(data_dir: str, source: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(f"SELECT * FROM {source}").df(date_as_object=True)


def mean_absolute_error(predicted, actual) -> float:
    return np.abs(np.asarray(predicted, float) - np.asarray(actual, float)).mean()


def predict_series_means(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.Series:
    means = train_df.groupby(SERIES_KEY)["fare"].mean().rename("guess")
    return test_df.join(means, on=SERIES_KEY)["guess"].fillna(train_df["fare"].mean())


def generate_seasonal_fares(rng: Random) -> list[dict]:
    """Generate 60 days of fares for 10 routes to one airport, with Friday peaks and a peak week."""
    return assign_ids(
        [
            fare(0, offset, round(price * rng.uniform(0.95, 1.05)), dept_arpt_id=origin)
            for origin in range(11, 21)
            for offset in range(60)
            for price in [
                50 * origin * (1 + 0.1 * (offset % 7 == 2) + 0.5 * (20 <= offset < 27))
            ]
        ]
    )


def test_estimates_beat_series_mean_baseline(spark, medium_dir):
    fares = (
        read_as_pandas(medium_dir, "flight_availability")
        .dropna(subset=DEPARTURE_KEY)
        .fillna({"fare": 0})
    )
    plausible = fares[fares["fare"].between(51, 17999)]
    is_test = plausible["dept_datetime"].map(lambda date: date.day % 5 == 0)
    test_df = plausible[is_test]
    train_df = plausible[~is_test]

    result = (
        predictions.estimate_missing_fares(spark, medium_dir).toPandas().set_index("id")
    )
    missing = fares.query("fare == 0")
    expected_kinds = dict.fromkeys(test_df["id"], "test") | dict.fromkeys(
        missing["id"], "missing"
    )
    assert result["row_kind"].to_dict() == expected_kinds and result.index.is_unique
    assert (
        np.isfinite(result["estimated_fare"]).all()
        and (result["estimated_fare"] > 0).all()
    )
    baseline = mean_absolute_error(
        predict_series_means(train_df, test_df), test_df["fare"]
    )
    assert (
        mean_absolute_error(
            result.loc[test_df["id"], "estimated_fare"], test_df["fare"]
        )
        <= 0.8 * baseline
    )


def test_unseen_series_are_estimated_unless_training_set_is_empty(spark, folder_with):
    unseen = fare(
        1, 3, None, airline_id=1, dept_arpt_id=7, cabin_id=4, sample_datetime=None
    )
    data_dir = folder_with(
        flight_availability=[unseen, fare(2, 1, 400), fare(3, None, 0)]
    )
    assert_same_rows(
        predictions.estimate_missing_fares(spark, data_dir), [(1, "missing", 400.0)]
    )
    data_dir = folder_with(flight_availability=[unseen, fare(2, 5, 400)])
    null_estimates = [(1, "missing", None), (2, "test", None)]
    assert (
        sorted_rows(predictions.estimate_missing_fares(spark, data_dir))
        == null_estimates
    )


def test_forecasts_beat_series_mean_baseline(spark, medium_dir):
    fares = read_as_pandas(
        medium_dir, select_daily_fares(PLAUSIBLE_FARE_ROWS)
    ).sort_values("dept_datetime")
    by_series = fares.groupby(SERIES_KEY)["fare"]
    held_out = (by_series.transform("size") >= 42) & (
        by_series.cumcount(ascending=False) < 14
    )

    result = predictions.forecast_series_fares(spark, medium_dir).toPandas()
    expected = fares[held_out][[*DEPARTURE_KEY, "fare"]]
    assert_same_rows(
        result.drop(columns="forecast_fare").values.tolist(), expected.values.tolist()
    )
    assert (result["forecast_fare"] > 0).all()
    baseline = mean_absolute_error(
        predict_series_means(fares[~held_out], result), result["actual_fare"]
    )
    assert (
        mean_absolute_error(result["forecast_fare"], result["actual_fare"])
        <= 0.9 * baseline
    )


def test_peak_after_series_end_is_forecast_from_other_routes(spark, folder_with):
    fares = generate_seasonal_fares(Random(3))
    held_out = {
        row["dept_datetime"]: row["fare"]
        for row in fares
        if row["dept_arpt_id"] == 11 and row["dept_datetime"] > day(15)
    }
    observed = [
        r
        for r in fares
        if r["dept_arpt_id"] != 11 or r["dept_datetime"] not in held_out
    ]
    edge_cases = [
        fare(901, -50, 300, airline_id=1),
        fare(902, 99, 0),
        fare(903, None, 300),
    ]
    data_dir = folder_with(flight_availability=observed + edge_cases)

    result = predictions.forecast_coming_fares(
        spark, data_dir, today=day(-20)
    ).toPandas()
    truncated = result.query("dept_arpt_id == 11")
    stale = result.query("airline_id == 1")
    assert len(result) == 11 * 14 and min(stale["dept_datetime"]) == day(-19)
    assert sorted(truncated["dept_datetime"]) == [
        day(offset) for offset in range(16, 30)
    ]
    actual = truncated["dept_datetime"].map(held_out)
    series_mean = np.mean(
        [row["fare"] for row in observed if row["dept_arpt_id"] == 11]
    )
    assert mean_absolute_error(
        truncated["forecast_fare"], actual
    ) <= 0.9 * mean_absolute_error(series_mean, actual)


def test_blackouts_are_ranked_above_normal_dates_on_unseen_routes(spark, medium_dir):
    labels = read_as_pandas(medium_dir, FLAGGED_FARES)
    held_out = labels[labels.groupby(ROUTE_KEY).ngroup() % 5 == 4][
        [*DEPARTURE_KEY, "is_blackout"]
    ]

    result = predictions.predict_blackouts(spark, medium_dir).toPandas()
    assert_same_rows(
        result.drop(columns="score").values.tolist(), held_out.values.tolist()
    )
    assert result["score"].between(0, 1).all()
    ranks = result["score"].rank()[result["is_blackout"]]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(result) - len(ranks))
    assert roc_auc >= 0.75


def test_routes_without_blackouts_are_still_scored(spark, folder_with):
    fares = assign_ids(
        [fare(0, d, 100, dept_arpt_id=origin) for origin in range(5) for d in range(3)]
    )
    scores = predictions.predict_blackouts(
        spark, folder_with(flight_availability=fares)
    ).collect()
    assert len(scores) == 3 and all(0 <= row["score"] < 0.5 for row in scores)


@pytest.mark.parametrize(
    ("job", "is_held_out", "truth"),
    [
        (
            predictions.estimate_missing_fares,
            lambda row: row["dept_datetime"].day % 5 == 0,
            "",
        ),
        (
            predictions.forecast_series_fares,
            lambda row: row["dept_datetime"] > day(45),
            "actual_fare",
        ),
        (
            predictions.predict_blackouts,
            lambda row: row["dept_arpt_id"] % 5 == 0,
            "is_blackout",
        ),
    ],
)
def test_held_out_prices_do_not_leak_into_predictions(
    spark, folder_with, job, is_held_out, truth
):
    rng = Random(2)
    fares = generate_seasonal_fares(rng)
    perturbed = [
        r | {"fare": rng.randint(60, 9000)} if is_held_out(r) else r for r in fares
    ]
    first, second = (
        job(spark, folder_with(flight_availability=f)) for f in (fares, perturbed)
    )
    assert first.count() == sum(map(is_held_out, fares))
    assert_same_rows(first.drop(truth), second.drop(truth))


def test_misread_fares_are_flagged_and_real_peaks_are_not(spark, folder_with):
    fares = generate_seasonal_fares(Random(4))
    true_fares = {row["id"]: row["fare"] for row in fares}
    # Inject synthetic price errors that all stay within the plausible fare range.
    anomalies = {7: (10, "extra_digit"), 323: (0.1, "lost_digit"), 400: (4, "too_high")}
    for fare_id, (factor, _) in anomalies.items():
        fares[fare_id - 1]["fare"] = round(true_fares[fare_id] * factor)
    # With only two fares on a route, there is no way to tell which one is the outlier.
    sparse = [fare(901, 1, 9000, dept_arpt_id=77), fare(902, 2, 90, dept_arpt_id=77)]

    flagged = predictions.detect_fare_anomalies(
        spark, folder_with(flight_availability=fares + sparse)
    )
    flagged = flagged.collect()
    expected_causes = {fare_id: cause for fare_id, (_, cause) in anomalies.items()}
    assert {row["id"]: row["likely_cause"] for row in flagged} == expected_causes
    assert all(
        row["expected_fare"] == pytest.approx(true_fares[row["id"]], 0.2)
        for row in flagged
    )


def test_anomaly_baseline_falls_back_to_market_or_route(spark, folder_with):
    normal = [fare(0, offset, 480 + offset % 41) for offset in range(200)]
    business = {"cabin_id": 2, "search_by_cabin_class": "Business"}
    normal += [fare(0, offset, 2000 + offset, **business) for offset in range(20)]
    normal += [fare(0, 5, 2010, **business | {"cabin_id": None})]
    normal += [fare(0, offset, 500, airline_id=148) for offset in range(3)]
    # Synthetic anomalies: one in a four-fare series, and one each with a null cabin, airline or date.
    null_columns = ["cabin_id", "airline_id", "dept_datetime"]
    overrides = [{"airline_id": 148}, *({name: None} for name in null_columns)]
    fares = rows.assign_ids(
        [fare(0, 7, 5000, **override) for override in overrides] + normal
    )

    flagged = predictions.detect_fare_anomalies(
        spark, folder_with(flight_availability=fares)
    )
    assert sorted_rows(
        flagged.select("id", "cabin_id", "likely_cause", "compared_with")
    ) == [
        (1, 1, "extra_digit", "market"),
        (2, None, "extra_digit", "route"),
        (3, 1, "extra_digit", "market"),
        (4, 1, "extra_digit", "series"),
    ]


def test_small_model_scores_fares_without_shuffle(spark, folder_with, monkeypatch):
    complete = [
        fare(0, n % 50, 300 + n % 70, dept_arpt_id=n // 50) for n in range(2000)
    ]
    incomplete = [fare(0, None, 300), fare(0, 1, 300, cabin_id=None)]
    fares = open_tables(
        spark, folder_with(flight_availability=assign_ids(complete + incomplete))
    ).fares
    model = FareModel.fit(
        fares.dropna(subset=DEPARTURE_KEY), [LEVELS, CALENDAR]
    ).without_levels()

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 2**15)
    scored = model.predict_stored(fares, "factor").select("id", "factor")
    assert " Exchange (" not in get_physical_plan(scored)
    assert sorted_rows(scored.where("factor IS NULL")) == [(2001, None), (2002, None)]
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert_same_rows(
        scored, model.predict_stored(fares, "factor").select("id", "factor")
    )


@PARAMETRIZE_DATASETS
def test_price_indexes_match_least_squares_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for airline_id, fares in read_as_pandas(data_dir, PLAUSIBLE_DEPARTURES).groupby(
        "airline_id"
    ):
        months = pd.get_dummies(fares["dept_datetime"].map(lambda date: date.month))
        design = np.hstack(
            [months, pd.get_dummies(fares.groupby(SERIES_KEY).ngroup())]
        ).astype(float)
        penalty = np.eye(months.shape[1], design.shape[1])
        target = np.concatenate(
            [np.log(fares["fare"].to_numpy(float)), np.zeros(len(penalty))]
        )
        effects = np.linalg.lstsq(np.vstack([design, penalty]), target)[0]
        for month, effect in zip(months, effects):
            expected.append((airline_id, month, months[month].sum(), np.exp(effect)))
    result = sorted_rows(predictions.monthly_price_index(spark, data_dir))
    np.testing.assert_allclose(result, sorted_rows(expected), rtol=1e-8)


@PARAMETRIZE_DATASETS
def test_season_profiles_match_reference_and_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    fares = read_as_pandas(data_dir, PLAUSIBLE_DEPARTURES)
    fares["month"] = fares["dept_datetime"].map(lambda date: date.month)
    means = fares.pivot_table("fare", SERIES_KEY, "month")
    means = means.reindex(columns=range(1, 13)).dropna(thresh=6)
    expected = means.div(means.mean(axis=1), axis=0).fillna(1)

    result = sorted_rows(predictions.cluster_season_profiles(spark, data_dir))
    profiles, clusters = (
        np.array([row[column] for row in result]) for column in (4, 5)
    )
    assert [row[:4] for row in result] == list(expected.index)
    np.testing.assert_allclose(profiles, expected.to_numpy(float))
    labels, assignments = np.unique(clusters, return_inverse=True)
    centroids = np.array([profiles[clusters == label].mean(axis=0) for label in labels])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments]
    assert set(labels) <= {1, 2, 3, 4}
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_single_series_forms_one_cluster(spark, folder_with):
    fares = assign_ids([fare(0, 31 * month, 100) for month in range(8)])
    clustered = predictions.cluster_season_profiles(
        spark, folder_with(flight_availability=fares)
    )
    assert sorted_rows(clustered) == [(150, 1, 2, 1, (1.0,) * 12, 1)]


@pytest.mark.parametrize(
    "job",
    [
        predictions.forecast_series_fares,
        predictions.detect_fare_anomalies,
        predictions.predict_blackouts,
        predictions.monthly_price_index,
        predictions.cluster_season_profiles,
    ],
)
def test_invalid_fares_produce_empty_result(spark, folder_with, job):
    invalid = [
        rows.fare(1, 1, 0),
        rows.fare(2, None, 100),
        rows.fare(3, 1, 100, cabin_id=None),
    ]
    assert job(spark, folder_with(flight_availability=invalid)).collect() == []
