"""Tests for route selection and for writing route and search lists."""

from pathlib import Path

import pytest

from farelake.operators.catalogue import each_listing
from farelake.plans import planning
from tests import brute_force, rows
from tests.comparing import assert_same_rows, sorted_rows
from tests.rows import (
    RUN_START,
    build_catalogue_tables,
    day,
    fare,
    read_csv_folder,
    zone_route,
)

URL = "https://example.com/?tfs=xSAFw&q=SAF,1"


def make_page_visit(page_id: int, destination: str = "BBB", **overrides) -> dict:
    route = {"page_id": page_id, "origin": "AAA", "destination": destination}
    return (
        route
        | {"opened_at": RUN_START, "airline_options": ["Blue"], "url": URL}
        | overrides
    )


def test_zone_is_excluded_only_above_capacity(spark, folder_with):
    sizes = {2: 1000, 3: 1001, None: 1001}
    fares = rows.assign_ids(
        [fare(0, 1, 0, zone_id=z) for z, n in sizes.items() for _ in range(n)]
    )
    catalogue = build_catalogue_tables([zone_route(zone_id) for zone_id in (1, 2, 3)])
    plan = planning.plan_searches(
        spark, folder_with(flight_availability=fares, **catalogue)
    )
    assert sorted_rows(plan.select("zone_id")) == [(1,), (2,)]


def test_lists_are_written_and_overwritten_on_rerun(spark, folder_with, output):
    routes = [zone_route(1), zone_route(2, "AAA", "B,C"), zone_route(3, max_stops=1)]
    data_dir = folder_with(
        route_pages=[make_page_visit(1, url=None), make_page_visit(2)],
        **build_catalogue_tables(routes),
    )

    planning.plan_searches(spark, data_dir, output)
    header, records = read_csv_folder(f"{output}/routes")
    assert (header, sorted(records)) == (
        ["origin", "destination"],
        [["AAA", "B,C"], ["AAA", "BBB"]],
    )
    assert read_csv_folder(f"{output}/failed_routes") == (header, [["AAA", "B,C"]])
    assert read_csv_folder(f"{output}/search_list") == (
        ["url", "depart", "arrive", "cabin"],
        [["https://example.com/?tfs=xSANw&q=SAF,1", "AAA", "BBB", "Business"]],
    )

    plan = planning.plan_searches(spark, data_dir, output, max_stops=1, cabin="Economy")
    assert sorted_rows(plan.select("zone_id")) == [(3,)]
    assert read_csv_folder(f"{output}/search_list")[1] == [
        [URL, "AAA", "BBB", "Economy"]
    ]
    assert read_csv_folder(f"{output}/failed_routes") == (header, [])


@pytest.mark.parametrize("airline", [[], [{"id": 148}], [{"id": 148, "name": ""}]])
def test_writes_nothing_when_airline_name_is_missing(
    spark, folder_with, output, airline
):
    data_dir = folder_with(
        airline=airline,
        route_pages=[make_page_visit(1)],
        **build_catalogue_tables([zone_route(1)]),
    )
    assert planning.plan_searches(spark, data_dir, output).isEmpty()
    assert not Path(output).exists()


def test_listings_explode_to_exact_count_across_chunks(spark):
    counts = [(f"route {count}", count) for count in (1, 3, 4, 5, 9)]
    exploded = each_listing(
        spark.createDataFrame(counts, "route string, listings long"), chunk=4
    )
    assert sorted_rows(exploded.groupBy("route").count()) == counts


def test_first_substring_match_takes_precedence_over_later_exact_match(
    spark, folder_with
):
    page = make_page_visit(
        1, airline_options=["Red", None, "BLUE", "Blue Express", "Blue"]
    )
    matches = planning.match_airline_options(spark, folder_with(route_pages=[page]))
    assert sorted_rows(matches) == [(1, 148, 4, "Blue Express", False)]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_only_business_cabin_urls_are_rewritten(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for search in rows.read_table(data_dir, "searches"):
        raw_url = search["url"]
        url = (
            brute_force.business_url(raw_url)
            if raw_url and search["cabin"] == "Business"
            else raw_url
        )
        expected.append((search["search_id"], url, url != raw_url))
    assert_same_rows(planning.rewrite_cabin_urls(spark, data_dir), expected)


def test_date_sweep_excludes_start_date_and_includes_run_date(spark, folder_with):
    searches = [rows.search(1, outbound_date=day(3), return_date=day(10))]
    sweep = planning.date_sweep(spark, folder_with(searches=searches))
    assert sorted_rows(sweep) == [
        (1, step, day(3 - step), day(10 - step)) for step in (1, 2, 3)
    ]


def test_retry_routes_are_written_in_route_list_format(spark, folder_with, output):
    failures = rows.saved_file(
        1, "failed_routes", 'origin,destination\r\nAAA,BBB\r\n"A,B", C'
    )
    data_dir = folder_with(saved_files=[failures], searches=[rows.search(1)])
    planning.retry_failed_routes(spark, data_dir, output)
    header, records = read_csv_folder(f"{output}/retry_routes")
    assert (header, sorted(records)) == (
        ["origin", "destination"],
        [["A,B", " C"], ["AAA", "BBB"]],
    )
