"""Tests for the average-fare and blackout reports."""

import json
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq

from farelake.plans import insights, report_steps, reports
from farelake.rules import SERIES_KEY
from tests.comparing import assert_same_rows, sorted_rows
from tests.rows import day, fare, assign_ids, read_csv_folder, reading, search


def make_fare_series(prices_by_airline: dict[int, dict | list]) -> list[dict]:
    """Build one fare series per airline and return the rows in reverse order.

    Prices are either a dict keyed by departure day or a list for consecutive days from day 1.
    """
    fares = []
    for airline_id, prices in prices_by_airline.items():
        daily_prices = (
            prices.items() if isinstance(prices, dict) else enumerate(prices, start=1)
        )
        fares += [
            fare(0, dept_day, price, airline_id=airline_id)
            for dept_day, price in daily_prices
        ]
    return assign_ids(fares[::-1])


def test_average_report_sorts_nulls_last_and_overwrites_output(
    spark, folder_with, output
):
    prices_by_origin = {
        None: [100] * 7 + [101],
        10: [0, 50, 51, 17999, 18000, None],
        9: [60],
        3: [0, 50],
    }
    fares = [
        fare(0, 1, p, dept_arpt_id=origin)
        for origin in prices_by_origin
        for p in prices_by_origin[origin]
    ]
    data_dir = folder_with(
        flight_availability=assign_ids([*fares, fare(0, 1, 70, airline_id=148)])
    )

    reports.average_fare_report(spark, data_dir, output)
    header, csv_rows = read_csv_folder(f"{output}/average_fare_report")
    assert header == [*SERIES_KEY, "avg_fare"]
    avg_fares = [(row[1], row[4]) for row in csv_rows]
    assert avg_fares == [("9", "60.0"), ("10", "9025.0"), ("", "100.13")]

    reports.average_fare_report(spark, data_dir, output, airline_id=148)
    assert read_csv_folder(f"{output}/average_fare_report")[1] == [
        ["148", "1", "2", "1", "70.0"]
    ]


def test_empty_reports_are_not_written(spark, folder_with, output):
    for report in (
        reports.average_fare_report,
        insights.blackout_report,
        insights.search_insights,
    ):
        assert report(
            spark, folder_with(flight_availability=[fare(1, 1, 0)]), output
        ).isEmpty()
    assert not Path(output).exists()


def test_blackout_rules(spark, folder_with):
    cases = {
        1: ([100, 100, 200, 220, 100, 100, 210], [(3, 4), (7, 7)], 220, 100.0),
        2: ([100, 100, 100], [], None, 100.0),
        3: ([80, 120], [], None, 100.0),
        4: ([75, 75, 100], [(3, 3)], 100, 75.0),
        5: ({1: 100, 2: 100, 3: 300, 10: 300}, [(3, 10)], 300, 100.0),
        6: ([0, 100, 100], [], None, 100.0),
        7: ([300, 0, 300, 100, 101], [(1, 3)], 300, 100.5),
        8: ([2**62, 2**62, 2**63 - 1], [(3, 3)], 2**63 - 1, 2.0**62),
    }
    data_dir = folder_with(
        flight_availability=make_fare_series({n: case[0] for n, case in cases.items()})
    )
    expected = [
        (
            airline_id,
            1,
            2,
            1,
            [(day(start), day(end)) for start, end in periods],
            peak,
            off_peak,
        )
        for airline_id, (_, periods, peak, off_peak) in cases.items()
    ]
    assert_same_rows(insights.blackout_report(spark, data_dir), expected)


def test_blackout_report_uses_timestamped_path_and_custom_factor(
    spark, folder_with, output
):
    data_dir = folder_with(flight_availability=make_fare_series({1: [80, 120]}))
    insights.blackout_report(
        spark, data_dir, output, factor=1.1, run_time=datetime(2024, 2, 3, 4)
    )
    _, (row,) = read_csv_folder(f"{output}/blackout_report_20240203_040000")
    assert json.loads(row[4]) == [{"start_date": str(day(2)), "end_date": str(day(2))}]
    assert row[5:] == ["120", "80.0"]


def test_insights_are_computed_per_search_on_same_route(spark, folder_with, output):
    readings = [reading(1, 1, 9, 300), reading(1, 2, 8, 100), reading(2, 1, 9, 300)]
    data_dir = folder_with(searches=[search(1), search(2)], readings=readings)
    insights.search_insights(spark, data_dir, output)
    _, csv_rows = read_csv_folder(f"{output}/search_insights")
    assert [(row[0], *row[4:]) for row in csv_rows] == [
        ("1", "300", "100.0"),
        ("2", "", "300.0"),
    ]


def test_off_peak_price_iterates_until_convergence(spark, folder_with):
    prices = [int(1.02**power) + 50 for power in range(1500)]
    remaining, iterations = prices, 0
    while max(remaining) > (threshold := sum(remaining) / len(remaining) * 1.2):
        remaining, iterations = [
            price for price in remaining if price <= threshold
        ], iterations + 1

    data_dir = folder_with(flight_availability=make_fare_series({1: prices}))
    counts = (iterations, len(prices) - len(remaining), len(remaining))
    expected = (1, 1, 2, 1, *counts, sum(remaining) / len(remaining))
    assert iterations > 10
    assert_same_rows(insights.settled_off_peak_price(spark, data_dir), [expected])


def test_route_series_is_written_sorted_and_can_be_fetched(spark, awkward_dir, output):
    series_df = reports.route_price_series(spark, awkward_dir, output)
    for path in series_df.inputFiles():
        sort_keys = (
            spark.read.parquet(path)
            .select("dept_arpt_id", "arrv_arpt_id", "seq_no")
            .collect()
        )
        assert sort_keys == sorted(sort_keys)

    route_rows = reports.fetch_route(
        spark, output, dept_arpt_id=1, arrv_arpt_id=2
    ).collect()
    assert route_rows and [row["seq_no"] for row in route_rows] == list(
        range(1, len(route_rows) + 1)
    )
    assert reports.fetch_route(
        spark, output, dept_arpt_id=1, arrv_arpt_id=404
    ).isEmpty()


def test_route_files_are_globally_sorted_with_broadcast_disabled(
    spark, folder_with, configure, output
):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    fares = [
        fare(n, n * 37 % 300, 100, arrv_arpt_id=9 if n % 2 else n % 40)
        for n in range(2000)
    ]
    reports.route_price_series(spark, folder_with(flight_availability=fares), output)
    files = [
        pq.read_table(path)
        for path in sorted(Path(output).glob("route_series/*.parquet"))
    ]
    written_rows = [row for file in files for row in file.to_pylist()]

    sorted_fares = sorted(fares, key=itemgetter("arrv_arpt_id", "dept_datetime", "id"))
    assert [row["id"] for row in written_rows] == [row["id"] for row in sorted_fares]
    assert [row["seq_no"] for row in written_rows if row["arrv_arpt_id"] == 9] == list(
        range(1, 1001)
    )
    assert max(map(len, files)) < 250


def test_cabins_with_different_constant_fares_have_no_blackout(spark, folder_with):
    fares = [fare(0, dept_day, 100) for dept_day in range(4)]
    fares += [fare(0, dept_day, 400, cabin_id=2) for dept_day in range(5)]
    insights_df = report_steps.route_insights(
        spark, folder_with(flight_availability=assign_ids(fares))
    )
    assert sorted_rows(insights_df) == [
        (1, 2, 1, (), None, 100.0),
        (1, 2, 2, (), None, 400.0),
    ]


def test_route_insights_use_lowest_fare_per_date(spark, folder_with):
    prices = [(1, 100), (2, 900), (3, 400), (2, 100), (3, 0)]
    fares = assign_ids([fare(0, dept_day, price) for dept_day, price in prices])
    insights_df = report_steps.route_insights(
        spark, folder_with(flight_availability=fares)
    )
    assert sorted_rows(insights_df) == [(1, 2, 1, ((day(3), day(3)),), 400, 100.0)]
