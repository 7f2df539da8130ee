"""Tests for parsing saved pages. The HTML is synthetic and often deliberately malformed."""

from pathlib import Path
from random import Random

import pytest

from farelake.plans import collection, exchange, ingest, loading_steps
from farelake.plans.shared_sql import ACCEPTED_SEARCHES, FARE_KEY, SERIES_KEY
from tests import brute_force, rows
from tests.brute_force import ReferencePageParser
from tests.comparing import assert_same_rows, connect_duckdb, sorted_rows

FRAGMENTS = [
    '<span class="price" aria-label="412 US dollars">',
    "<SPAN\n ARIA-LABEL = '99.9&nbsp;US dollars'\tCLASS='big\tprice'/>",
    '<b title="a > b" class=price aria-label=300>',
    '<b class="price" data-aria-label="1" aria-label="Call &amp;nbsp; it\'s free">',
    """<b title=' class="price" aria-label="2" '>""",
    """<b title="<i class='price' aria-label='3'>">""",
    '<b class="price">',
    '<b class="price" aria-label>',
    '<b class="x" class="price" aria-label="4">',
    '<b data-class="price" aria-label="5">',
    '<b class="price-note Price myprice" aria-label="6">',
    '<b class="date price" aria-label="412" data-value=" 2024-03-09 " aria-label="7">',
    "<input data-value='' class='date'>",
    '<!-- - -> <b class="price" aria-label="8"> -->',
    """<SCRIPT a=">">'<!-- <b class="price" aria-label="9"></scripts>'</script >""",
    "<!-- <script> -->",
    '<scripture class="date" data-value="1-2-2024">',
    '</b class="price" aria-label="10">',
    '1 < 2 class="price" aria-label="11" >',
    "<!DOCTYPE html>it's",
]
TRUNCATED_TAGS = [
    "",
    "",
    '<b class="price" aria-label="1',
    '<b class="price" aria-label="1"',
    "<",
]
TRUNCATED_TAGS += [
    '<!-- <b class="price" aria-label="1">',
    '<script><b class="price" aria-label="1">',
]


def make_saved_pages(bodies: list) -> list[dict]:
    return [
        rows.saved_file(file_id, "page", body) for file_id, body in enumerate(bodies)
    ]


def assert_matches_reference_parser(spark, data_dir: str) -> None:
    files = rows.read_table(data_dir, "saved_files")
    pages = {
        f["file_id"]: ReferencePageParser(f["body"])
        for f in files
        if f["kind"] == "page"
    }
    expected_fields = [(file_id, *page.fields()) for file_id, page in pages.items()]
    expected_offers = [(file_id, *page.cheapest()) for file_id, page in pages.items()]
    assert_same_rows(collection.extract_page_fields(spark, data_dir), expected_fields)
    assert_same_rows(collection.cheapest_offers(spark, data_dir), expected_offers)


def test_sample_pages_match_reference_parser(spark, medium_dir):
    assert_matches_reference_parser(spark, medium_dir)


def test_fuzzed_markup_matches_reference_parser(spark, folder_with):
    rng = Random(3)
    bodies = [
        "".join(rng.choices(FRAGMENTS, k=5)) + rng.choice(TRUNCATED_TAGS)
        for _ in range(800)
    ]
    data_dir = folder_with(
        saved_files=make_saved_pages([None, *FRAGMENTS, *TRUNCATED_TAGS, *bodies])
    )
    assert_matches_reference_parser(spark, data_dir)


def test_finds_offer_at_end_of_large_page(spark, folder_with):
    fillers = [
        "<p>x</p>" * 200_000,
        "<!--" + "- " * 500_000 + "-->",
        "<script>" + "a<b;" * 300_000 + "</script>",
        "<p " + "a='b' " * 200_000 + ">",
        '<p class="' + "pric " * 200_000 + '">',
        "< " * 500_000,
    ]
    offer = '<b class="price" aria-label="77">'
    bodies = [filler + offer + "<a " * 100_000 for filler in fillers]
    offers = collection.cheapest_offers(
        spark, folder_with(saved_files=make_saved_pages(bodies))
    )
    assert sorted_rows(offers) == [
        (file_id, 1, 1, 77, 1) for file_id in range(len(fillers))
    ]


def test_css_class_names_are_configurable(spark, folder_with):
    body = '<b class="aXb" aria-label="1"><b class="a.b" aria-label="2"><i class=d data-value=3>'
    data_dir = folder_with(saved_files=make_saved_pages([body]))
    fields = collection.extract_page_fields(
        spark, data_dir, price_class="a.b", date_class="d"
    )
    assert sorted_rows(fields) == [(0, "2", "3", None)]


def test_page_loading_steps_match_reference(spark, awkward_dir):
    latest = brute_force.get_latest_pages(awkward_dir).items()
    offers = [
        (*key, f["file_id"], *ReferencePageParser(f["body"]).cheapest()[2:])
        for key, f in latest
    ]
    assert_same_rows(loading_steps.cheapest_offer(spark, awkward_dir), offers)

    unioned = loading_steps.union_batches(spark, awkward_dir)
    readings = (
        collection.collect_observations(spark, awkward_dir)
        .select(unioned.columns[1:])
        .collect()
    )
    page_prices = brute_force.extract_page_prices(awkward_dir)
    assert_same_rows(
        unioned,
        [("reading", *row) for row in readings]
        + [("page", *row) for row in page_prices],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_page_ingest_inserts_each_new_departure_once(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as conn:
        query = f"""SELECT search_id, {SERIES_KEY}, zone_id, currency_id, sample_datetime
                      FROM {ACCEPTED_SEARCHES}"""
        searches = {row[0]: row[1:] for row in conn.sql(query).fetchall()}
        existing = conn.sql(
            f"SELECT id, {FARE_KEY} FROM flight_availability"
        ).fetchall()
    seen_keys = {row[1:] for row in existing}
    first_id = max(existing)[0] + 1
    expected = []
    for search_id, step, dept_date, return_date, _, fare in sorted(
        brute_force.extract_page_prices(data_dir)
    ):
        if (
            search_id in searches
            and (key := (dept_date, *searches[search_id][1:4])) not in seen_keys
        ):
            seen_keys.add(key)
            fare_id = first_id + len(expected)
            values = (*searches[search_id], dept_date, return_date, fare)
            expected.append((fare_id, search_id, step, *values))

    assert expected
    assert_same_rows(ingest.ingest_saved_pages(spark, data_dir, output), expected)
    assert ingest.ingest_saved_pages(spark, data_dir, output).isEmpty()
    assert spark.read.parquet(f"{output}/fares").count() == len(expected)


def test_invalid_pages_are_rejected_with_reason(spark, folder_with, output):
    page_keys = [(1, 1), (1, None), (None, 1), (5, 1), (2, 1)]
    files = [
        rows.saved_file(file_id, "page", "<", search_id=search_id, step=step)
        for file_id, (search_id, step) in enumerate(page_keys)
    ]
    searches = [rows.search(1), rows.search(2, cabin="Suite")]
    ingest.ingest_saved_pages(
        spark, folder_with(saved_files=files, searches=searches), output
    )
    rejected = spark.read.parquet(f"{output}/rejected_pages").select(
        "file_id", "reason"
    )
    reasons = ["no_step", "unknown_search", "unknown_search", "cabin"]
    assert sorted_rows(rejected) == list(enumerate(reasons, start=1))


def test_raw_collector_files_are_packed_for_downstream_jobs(spark, tmp_path, output):
    folder = Path(tmp_path, "collector", "monday")
    folder.mkdir(parents=True)
    (folder / "page_12_3.html").write_text("<html>\n" + FRAGMENTS[0])
    (folder / "search_list_1.csv").write_text(
        "url,depart,arrive,cabin\nu,AAA,BBB,Economy\n"
    )
    (folder / "notes.txt").write_text("anything")

    packed = exchange.pack_collector_folder(spark, str(folder.parent), output)
    expected = [("other", None, None), ("page", 12, 3), ("search_list", None, None)]
    assert sorted_rows(packed.select("kind", "search_id", "step")) == expected
    assert collection.cheapest_offers(spark, output).first()["price"] == 412
    assert exchange.load_search_lists(spark, output).first()["status"] == "ok"
