"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from farelake.operators.sketches import QUANTILES
from farelake.plans import estimates
from farelake.rules import FARE_KEY
from tests import rows
from tests.rows import day, fare


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    """Write fares for three airlines with overlapping keys, two exceeding the sketch capacity."""
    key_ranges = {1: range(60_000), 2: range(35_000, 85_000), 3: range(59_990, 60_010)}
    fares = [
        fare(
            0,
            key % 300,
            1 + key * key % 20_011,
            airline_id=airline_id,
            dept_arpt_id=key // 300,
            sample_datetime=day(-(key % 90)),
        )
        for airline_id, keys in key_ranges.items()
        for key in keys
    ]
    tables = {"flight_availability": rows.assign_ids(fares)}
    return rows.write_tables(tmp_path_factory.mktemp("large"), tables)


@pytest.fixture(scope="module", params=["awkward_dir", "large_dir"])
def data(request) -> tuple[str, list[dict]]:
    data_dir = request.getfixturevalue(request.param)
    return data_dir, rows.read_table(data_dir, "flight_availability")


def get_fare_key(row: dict) -> tuple:
    return tuple(row[name] for name in FARE_KEY)


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_approx_quantiles_are_actual_fares_within_rank_error(spark, data):
    data_dir, fares = data
    prices_by_group = defaultdict(list)
    for row in fares:
        if (row["fare"] or 0) > 0:
            prices_by_group[row["airline_id"], row["cabin_id"]].append(row["fare"])

    for row in estimates.approx_fare_quantiles(spark, data_dir).collect():
        prices = sorted(prices_by_group.pop((row["airline_id"], row["cabin_id"])))
        assert row["fare_count"] == len(prices)
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(prices, row[name])
            upper_rank = bisect_right(prices, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(prices) and upper_rank >= (
                quantile - 0.002
            ) * len(prices)
    assert not prices_by_group


def test_approx_coverage_is_within_tolerance_for_months_and_month_ranges(
    spark, data, output
):
    data_dir, fares = data
    keys_by_group = defaultdict(list)
    for row in fares:
        required_values = (
            row["airline_id"],
            row["sample_datetime"],
            *get_fare_key(row),
        )
        if (row["fare"] or 0) > 0 and None not in required_values:
            month = f"{row['sample_datetime']:%Y-%m}"
            range_labels = (
                ["2023-12/2024-01"] if "2023-12" <= month <= "2024-01" else []
            )
            for period in (month, "all", *range_labels):
                keys_by_group[row["airline_id"], period].append(get_fare_key(row))

    result = estimates.approx_fare_coverage(spark, data_dir, output).collect()
    month_range = {"first_month": "2023-12", "last_month": "2024-01"}
    result += estimates.coverage_between(spark, output, **month_range).collect()
    for row in result:
        keys = keys_by_group.pop((row["airline_id"], row["sample_month"]))
        route_count = len({key[1:3] for key in keys})
        key_count = len(set(keys))
        assert row["fare_count"] == len(keys)
        assert is_within_tolerance(row["route_count"], route_count, route_count)
        assert is_within_tolerance(row["key_count"], key_count, key_count)
    assert not keys_by_group


def test_approx_overlap_is_within_tolerance_for_all_airline_pairs(spark, data):
    data_dir, fares = data
    keys_by_airline = defaultdict(set)
    for row in fares:
        if None not in (row["airline_id"], *get_fare_key(row)):
            keys_by_airline[row["airline_id"]].add(get_fare_key(row))

    result = sorted(estimates.approx_airline_overlap(spark, data_dir).collect())
    assert [row[:2] for row in result] == list(combinations(sorted(keys_by_airline), 2))
    for a, b, union_keys, shared_keys in result:
        exact_union = len(keys_by_airline[a] | keys_by_airline[b])
        assert is_within_tolerance(union_keys, exact_union, exact_union)
        assert is_within_tolerance(
            shared_keys, len(keys_by_airline[a] & keys_by_airline[b]), exact_union
        )
        assert 0 <= shared_keys <= union_keys


def test_empty_input_returns_no_estimates(spark, folder_with):
    jobs = [estimates.approx_fare_quantiles, estimates.approx_fare_coverage]
    for job in (*jobs, estimates.approx_airline_overlap):
        assert job(spark, folder_with()).collect() == []
