"""Job tests on small synthetic inputs with hand-computed results: ties, nulls and boundary values.

Days are offsets from 2024-01-31, so the reports' as-of date is day 14.
"""

from datetime import date, timedelta

import pytest

from farelake.cli import JOBS
from tests import rows
from tests.comparing import assert_same_rows
from tests.rows import RUN_START, day, reading, search, zone_route

SERIES_KEY = (150, 1, 2, 1)


def make_fare(dept_day: int | None, price: int | None, **overrides) -> dict:
    """Build a fare row with a placeholder id, which ``check`` replaces with its list position."""
    return rows.fare(0, dept_day, price, **overrides)


@pytest.fixture
def check(spark, folder_with):
    def assert_job_output(
        job_name: str, expected: list[tuple], fares: list[dict] = (), **tables
    ) -> None:
        data_dir = folder_with(flight_availability=rows.assign_ids(fares), **tables)
        assert_same_rows(JOBS[job_name](spark, data_dir), expected)

    return assert_job_output


def test_inserted_counts_assigns_each_price_to_first_matching_category(check):
    existing_fares = [
        make_fare(9, 0),
        make_fare(9, 100, airline_id=148),
        make_fare(8, None, airline_id=None),
    ]
    existing_fares.append(make_fare(7, 100, cabin_id=2))
    readings = [reading(1, step, 10 - step) for step in (1, 2, 3)]
    readings += [reading(2, 1, 8), reading(2, 2, 7), reading(2, 3, 6), reading(3, 1, 5)]
    expected = [
        (1, 3, 1, 1, 0, 1),
        (2, 3, 0, 1, 1, 1),
        (3, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]
    searches = [search(1), search(2), search(3, cabin="economy"), search(4)]
    check(
        "inserted_counts",
        expected,
        existing_fares,
        searches=searches,
        readings=readings,
    )


def test_failed_search_marks_route_and_run_as_failed(check):
    searches = [search(1), search(2, cabin="Economy ")]
    searches += [search(3, arrive="CCC"), search(4, depart=None)]
    expected = [
        (1, "AAA", "BBB", 1, 1, False, False),
        (1, "AAA", "CCC", 1, 0, True, False),
        (1, None, "BBB", 0, 1, False, False),
        (2, "AAA", "BBB", 2, 0, True, True),
    ]
    check(
        "run_summary",
        expected,
        searches=[*searches, search(5, run_id=2), search(6, run_id=2)],
    )


def test_zone_is_saturated_only_above_1000_rows(check):
    row_counts = {1: 1000, 2: 1001, None: 1001}
    fares = [
        make_fare(1, 0, zone_id=zone)
        for zone, num_rows in row_counts.items()
        for _ in range(num_rows)
    ]
    expected = [(1, 1000, False, True), (2, 1001, True, False), (3, 0, False, True)]
    check("zone_saturation", expected, fares, zones=[{"id": 1}, {"id": 3}])


def test_zone_is_stale_only_after_90_days(check):
    fares = [
        make_fare(20, 100, zone_id=1, sample_datetime=day(14 - 90)),
        make_fare(20, 100),
    ]
    fares += [
        make_fare(dept_day, 100, zone_id=2, sample_datetime=day(14 - 91))
        for dept_day in (13, 14, 14)
    ]
    fares += [
        make_fare(20, 0, zone_id=zone, sample_datetime=day(13)) for zone in (2, 3)
    ]
    check(
        "stale_zones",
        [(2, day(-77), 91, 1, 4, False), (3, None, None, 0, 1, False)],
        fares,
    )


def test_recollection_list_reports_first_matching_reason_per_planned_date(check):
    unpriced = {"initial_label": None}
    readings = [
        reading(1, 1, 3),
        reading(1, 2, None, **unpriced),
        reading(1, 3, 1, **unpriced),
    ]
    searches = [
        search(1, outbound_date=day(4)),
        search(2, outbound_date=day(4)),
        search(3),
    ]
    expected = [
        (1, day(2), "date_imputed"),
        (1, day(1), "no_price"),
        (1, day(0), "not_read"),
    ]
    check(
        "recollection_list",
        expected,
        searches=searches,
        readings=[*readings, reading(3, 1, 3)],
    )


def test_date_gaps_are_reported_only_between_priced_dates(check):
    fares = [
        make_fare(0, 0),
        make_fare(1, 9),
        make_fare(2, 9),
        make_fare(3, 0),
        make_fare(3, None),
        make_fare(6, 1),
        make_fare(8, 9),
        make_fare(11, -5),
    ]
    expected = [
        (*SERIES_KEY, day(3), day(5), 3, 1),
        (*SERIES_KEY, day(7), day(7), 1, 0),
    ]
    check("missing_date_ranges", expected, [*fares, make_fare(7, 9, cabin_id=None)])


def test_unparseable_labels_are_grouped_by_pattern(check):
    duplicate_reading = reading(
        1, 1, 9, initial_label="1,234 US dollars", updated_label="12,000 US dollars"
    )
    overrides = {"captured_at": RUN_START + timedelta(days=2), "nav_ok": False}
    failed_reading = reading(
        2, 1, 9, initial_label="5,0 US dollars", updated_label="", **overrides
    )
    readings = [duplicate_reading, duplicate_reading, failed_reading]
    readings.append(reading(2, 2, 9, initial_label="1" * 15, updated_label="1" * 16))
    expected = [
        ("9,9 US dollars", 3, 2, day(0), day(2)),
        ("", 1, 1, day(2), day(2)),
        ("9", 1, 1, day(0), day(0)),
    ]
    check("unreadable_label_shapes", expected, readings=readings)


def test_rollup_subtotals_are_row_weighted_and_keep_null_groups(check):
    fares = [
        make_fare(1, 50),
        make_fare(1, 18000),
        make_fare(1, 51),
        make_fare(1, 52),
        make_fare(1, 17999, cabin_id=None),
    ]
    expected = [
        ("route", 150, 1, 1, 2, 2, 51.5),
        ("route", 150, None, 1, 2, 1, 17999.0),
        ("origin", 150, 1, 1, None, 2, 51.5),
        ("origin", 150, None, 1, None, 1, 17999.0),
        ("cabin", 150, 1, None, None, 2, 51.5),
        ("cabin", 150, None, None, None, 1, 17999.0),
        ("airline", 150, None, None, None, 3, 6034.0),
        ("all", None, None, None, None, 3, 6034.0),
    ]
    check("average_fare_rollup", expected, fares)


def test_monthly_calendar_computes_exact_median(check):
    fares = [
        make_fare(0, 70),
        make_fare(1, 100),
        make_fare(1, 100),
        make_fare(29, 201),
        make_fare(29, 900),
        make_fare(30, 50),
        make_fare(None, 99),
    ]
    expected = [
        (*SERIES_KEY, date(2024, 1, 1), 1, 1, 70, 70.0, 70),
        (*SERIES_KEY, date(2024, 2, 1), 4, 2, 100, 150.5, 900),
    ]
    check("monthly_fare_calendar", expected, fares)


def test_trend_windows_are_inclusive_and_break_ties_by_earliest_date(check):
    fares = [
        make_fare(0, 100),
        make_fare(3, 100),
        make_fare(4, 400),
        make_fare(14, 200),
        make_fare(15, 300),
        make_fare(4, 1),
    ]
    expected = [
        (*SERIES_KEY, day(0), 100, 200.0, 4, 100, day(0)),
        (*SERIES_KEY, day(3), 100, 220.0, 5, 100, day(0)),
        (*SERIES_KEY, day(4), 400, 220.0, 5, 100, day(3)),
        (*SERIES_KEY, day(14), 200, 220.0, 5, 200, day(14)),
        (*SERIES_KEY, day(15), 300, 250.0, 4, 200, day(14)),
    ]
    check("rolling_fare_trend", expected, fares)


def test_fare_history_creates_new_version_when_price_reverts(check):
    samples = [(-1, 100), (-9, 100), (-9, 300), (-5, 100), (-4, 0), (-3, 80)]
    expected = [
        (*SERIES_KEY, day(1), day(-9), day(-3), 100, 2, None),
        (*SERIES_KEY, day(1), day(-3), day(-1), 80, 1, -20),
        (*SERIES_KEY, day(1), day(-1), None, 100, 1, 20),
    ]
    check(
        "fare_history",
        expected,
        [make_fare(1, price, sample_datetime=day(n)) for n, price in samples],
    )


def test_top_five_cheapest_dates_exclude_past_dates_and_break_ties(check):
    fares = [
        make_fare(13, 60),
        make_fare(16, 70),
        make_fare(14, 90),
        make_fare(14, 70, airline_id=None),
        make_fare(14, 70),
    ]
    fares += [
        make_fare(15, 50),
        *(make_fare(dept_day, 80) for dept_day in (20, 19, 18, 17)),
    ]
    expected = [
        (1, 2, 1, 1, day(14), 4, None, 70),
        (1, 2, 1, 2, day(16), 2, 150, 70),
        (1, 2, 1, 3, day(17), 10, 150, 80),
        (1, 2, 1, 4, day(18), 9, 150, 80),
        (1, 2, 1, 5, day(19), 8, 150, 80),
    ]
    check("cheapest_dates", expected, fares)


def test_cabin_premium_uses_only_dates_with_both_cabins(check):
    economy_fares = [
        make_fare(1, 200),
        make_fare(1, 100),
        make_fare(2, 300),
        make_fare(3, 400),
        make_fare(4, 100),
    ]
    business_fares = [
        make_fare(n, price, cabin_id=2)
        for n, price in [(1, 500), (2, 300), (3, 300), (4, 18000)]
    ]
    check(
        "cabin_premium",
        [(150, 1, 2, 3, 100.0, 1.375, 1)],
        economy_fares + business_fares,
    )


def test_direction_gap_is_negated_for_reverse_route(check):
    reverse_route = {"dept_arpt_id": 2, "arrv_arpt_id": 1}
    fares = [
        make_fare(1, 101),
        *[make_fare(1, 100)] * 7,
        make_fare(1, 90, **reverse_route),
        make_fare(1, 70, cabin_id=2),
    ]
    expected = [
        (*SERIES_KEY, 100.13, 90.0, 10.13),
        (150, 2, 1, 1, 90.0, 100.13, -10.13),
        (150, 1, 2, 2, 70.0, None, None),
    ]
    check("direction_gap", expected, [*fares, make_fare(1, 100, arrv_arpt_id=1)])


def test_tied_airlines_are_both_cheapest_and_share_rank(check):
    offers = [
        (1, 1, 100),
        (1, 1, 500),
        (2, 1, 100),
        (3, 1, 130),
        (3, 2, 60),
        (2, 2, 50),
    ]
    fares = [
        make_fare(dept_day, price, airline_id=airline)
        for airline, dept_day, price in offers
    ]
    expected = [
        (1, 1, 2, 1, 1, 1, 0.0, 1),
        (2, 1, 2, 1, 1, 1, 0.0, 1),
        (3, 1, 2, 1, 1, 0, 30.0, 3),
    ]
    check("airline_price_ranking", expected, fares)


def test_lead_time_curve_floors_weeks_and_normalizes_fares_per_series(check):
    lead_time_prices = [(-1, 900), (0, 300), (6, 200), (7, 100)]
    fares = [
        make_fare(lead_days - 100, price) for lead_days, price in lead_time_prices
    ] + [make_fare(-93, 77, arrv_arpt_id=3)]
    check("lead_time_curve", [(150, 1, 0, 2, 1, 1.25), (150, 1, 1, 2, 2, 0.75)], fares)


def test_fare_equal_to_threshold_is_not_blackout(check):
    fares = [
        make_fare(1, 80),
        make_fare(2, 120),
        make_fare(2, 900),
        make_fare(1, 79, cabin_id=2),
        make_fare(2, 121, cabin_id=2),
    ]
    check(
        "blackout_calendar", [(150, day(1), 2, 0, 0.0), (150, day(2), 2, 1, 0.5)], fares
    )


def test_raising_threshold_splits_then_removes_blackout_periods(check):
    fares = [
        make_fare(n, price)
        for n, price in [(1, 150), (5, 120), (6, 130), (7, 50), (8, 50)]
    ]
    expected = [
        (150, 10, 3, 1, 1, 50.0),
        (150, 20, 2, 2, 1, 220 / 3),
        (150, 30, 1, 1, 1, 87.5),
        (150, 50, 0, 0, 0, 100.0),
    ]
    check("blackout_threshold_sweep", expected, fares)


def test_new_prices_confirm_blackout_within_inclusive_date_range(check):
    stored_prices = [(1, 10), (2, 160), (5, 160), (6, 10), (9, 160)]
    new_prices = [(6, 900), (5, 121), (None, 900), (3, 120), (2, 60), (1, 900)]
    readings = [
        reading(1, step, *day_and_price)
        for step, day_and_price in enumerate(new_prices, 1)
    ]
    expected = [
        (*SERIES_KEY, day(2), day(5), 3, 1, 121),
        (*SERIES_KEY, day(9), day(9), 0, 0, None),
    ]
    fares = [make_fare(*day_and_price) for day_and_price in stored_prices]
    check("confirm_blackouts", expected, fares, searches=[search(1)], readings=readings)


def test_price_drift_uses_seven_day_lookback_as_of_run_date(check):
    samples = [(0, 70), (0, 80), (-1, 90), (1, 60)]
    fares = [make_fare(10, price, sample_datetime=day(n)) for n, price in samples] + [
        make_fare(17, 0),
        make_fare(19, 5),
    ]
    readings = [reading(1, 1, 18), reading(1, 2, 17), reading(1, 3, 10)]
    expected = [(1, day(18), 100, None, None, None, None)]
    expected += [(1, day(dept_day), 100, 2, day(10), 80, 20) for dept_day in (17, 10)]
    check("price_drift", expected, fares, searches=[search(1)], readings=readings)


def test_catalogue_audit_reports_each_problem_type(check):
    routes = [zone_route(zone, "BBB", "CCC") for zone in (1, 2, 3, 4)]
    routes += [zone_route(5, "BBB", "CCC", min_stops=None)] * 2
    routes += [
        zone_route(6, "BBB", "CCC", airline_id=None),
        zone_route(7, "bbb"),
        zone_route(8),
    ]
    tables = rows.build_catalogue_tables(routes)
    del tables["zones"][1]
    tables["zone_cabin"][2]["is_valid"] = 0
    tables["zone_cabin"].append(tables["zone_cabin"][3])
    problems = [
        "no_zone",
        "no_valid_cabin",
        "repeated_cabin",
        "repeated_route",
        "unknown_airline",
    ]
    expected = list(
        enumerate([*problems, "unknown_airport", "ambiguous_airport"], start=2)
    )
    check("audit_zone_catalogue", expected, **tables)


def test_duplicate_keys_report_first_fare_even_if_invalid(check):
    fares = [
        make_fare(1, 0),
        make_fare(1, 300, airline_id=None),
        make_fare(1, 200, airline_id=7, sample_datetime=None),
    ]
    fares += [
        make_fare(2, None),
        make_fare(2, -1),
        make_fare(3, 100),
        make_fare(None, 100),
        make_fare(None, 100),
    ]
    expected = [
        (day(1), 1, 2, 1, 3, 2, 1, 1, 0, 200, 300),
        (day(2), 1, 2, 1, 2, 1, 1, 4, None, None, None),
    ]
    check("duplicate_fare_keys", expected, fares)


def test_busiest_routes_include_route_with_exactly_one_in_500_rows(check):
    row_counts = {2: 1995, 3: 4, 4: 1, None: 50}
    fares = [
        make_fare(1, 0, arrv_arpt_id=airport)
        for airport, num_rows in row_counts.items()
        for _ in range(num_rows)
    ]
    check("approx_busiest_routes", [(1, 2, 1995, 2000), (1, 3, 4, 2000)], fares)
