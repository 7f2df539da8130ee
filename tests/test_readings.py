"""Tests for the failure cutoff, date imputation and deduplication of a search's readings."""

from random import Random

from farelake.operators.ordering import BLOCK_SIZE
from farelake.operators.readings import search_status, build_step_walk
from farelake.plans import collection, collection_sql, loading_steps, streams_sql
from farelake.sources.tables import open_tables
from tests import rows
from tests.comparing import assert_matches_sql, sorted_rows
from tests.rows import day, reading, search


def test_missing_and_repeated_dates_are_imputed_as_previous_date_minus_one(
    spark, folder_with
):
    raw_days = [None, 18, None, None, 15, 15, None, 15]
    readings = [
        reading(1, 10 * step, dept_day) for step, dept_day in enumerate(raw_days)
    ]
    imputed_df = loading_steps.impute_dates(
        spark, folder_with(searches=[search(1)], readings=readings)
    )
    expected_days = [
        (0, 0),
        (18, 25),
        (17, 17),
        (16, 16),
        (15, 22),
        (14, 14),
        (13, 13),
        (12, 12),
    ]
    expected = [
        (day(dept_day), day(return_day), dept_day == return_day)
        for dept_day, return_day in expected_days
    ]
    assert [row[2:5] for row in sorted_rows(imputed_df)] == expected


def test_consecutive_failures_end_search_and_success_resets_count(spark, folder_with):
    readings = [
        reading(1, step, 50 - step, nav_ok=c == "+")
        for step, c in enumerate("+--+---+")
    ]
    data_dir = folder_with(searches=[search(1)], readings=readings * 2)
    for limit, expected_steps in {2: [0], 3: [0, 3], 4: [0, 3, 7]}.items():
        observations_df = collection.collect_observations(
            spark, data_dir, failure_limit=limit
        )
        assert (
            sorted(row["step"] for row in observations_df.collect()) == expected_steps
        )


def test_past_date_is_dropped_but_still_used_for_imputation(spark, folder_with):
    readings = [
        reading(1, step, dept_day) for step, dept_day in enumerate([5, -1, None, 4, 5])
    ]
    data_dir = folder_with(searches=[search(1)], readings=[*readings, reading(2, 1, 9)])
    observations_df = collection.collect_observations(spark, data_dir)
    assert sorted_rows(observations_df.select("step", "dept_datetime")) == [
        (0, day(5)),
        (3, day(4)),
    ]


def test_searches_spanning_multiple_blocks_match_reference_sql(
    spark, folder_with, awkward_dir
):
    rng = Random(5)
    step_mapping = {
        step: (step - 9) * BLOCK_SIZE // 2 + rng.randrange(9) for step in range(40)
    }
    source_readings = rows.read_table(awkward_dir, "readings")
    readings = [row | {"step": step_mapping[row["step"]]} for row in source_readings]
    data_dir = folder_with(
        searches=rows.read_table(awkward_dir, "searches"), readings=readings
    )
    readings_df = open_tables(spark, data_dir).readings
    step_walk = build_step_walk(readings_df)

    assert step_walk.block_size == BLOCK_SIZE
    observations_df = collection.collect_observations(spark, data_dir)
    assert_matches_sql(observations_df, collection_sql.COLLECT_OBSERVATIONS, data_dir)
    assert_matches_sql(
        search_status(readings_df.distinct(), step_walk),
        streams_sql.SEARCH_STATUS,
        data_dir,
    )


def test_rejection_reason_is_first_failed_lookup(spark, folder_with, output):
    searches = [
        search(1),
        search(2, airline_id=7, depart="ZZZ"),
        search(3, arrive="bbb", cabin="Suite"),
        search(4, cabin=None),
    ]
    resolved_df = collection.resolve_searches(
        spark, folder_with(searches=searches), output
    )
    expected = [(1, 1, None), (2, None, "airline"), (3, 1, "airport"), (4, 1, "cabin")]
    assert (
        sorted_rows(resolved_df.select("search_id", "dept_arpt_id", "reason"))
        == expected
    )
    for table_name, expected_ids in {
        "accepted_searches": [1],
        "rejected_searches": [2, 3, 4],
    }.items():
        written_rows = spark.read.parquet(f"{output}/{table_name}").collect()
        assert sorted(row["search_id"] for row in written_rows) == expected_ids

    missing_usd_dir = folder_with(
        searches=[search(1)], currency=[{"id": 1, "code": "usd"}]
    )
    assert (
        collection.resolve_searches(spark, missing_usd_dir).first()["reason"]
        == "currency"
    )
