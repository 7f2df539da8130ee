"""Tests for physical query plans: column pruning, predicate pushdown, shuffles and broadcasts."""

import re

import pytest

from farelake.cli import JOBS
from farelake.operators import averages, skew
from farelake.sources.tables import open_tables
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.rows import day
from tests.statements import get_reference_sql

EXPECTED_SHUFFLES = {
    "cheapest_offers": 0,
    "date_sweep": 0,
    "extract_page_fields": 0,
    "key_counts": 1,
    "monthly_fare_calendar": 1,
    "settle_prices": 1,
    "airline_price_ranking": 2,
    "average_fare_rollup": 2,
    "blackout_periods": 2,
    "collect_observations": 2,
    "fare_history": 2,
    "missing_date_ranges": 2,
    "peak_price": 2,
    "rolling_fare_trend": 2,
    "settled_off_peak_price": 2,
}


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plans_have_expected_shuffles_and_no_slow_operators(
    spark, small_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_average_report_prunes_columns_and_pushes_down_filters(spark, small_dir):
    fares_df = open_tables(spark, small_dir).fares.filter("airline_id = 150")
    plan = get_physical_plan(
        averages.series_averages(averages.filter_plausible(fares_df))
    )
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 5
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    for predicate in (
        "EqualTo(airline_id,150)",
        "GreaterThan(fare,50)",
        "LessThan(fare,18000)",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    "name",
    [
        "compact_fare_table",
        "ingest_fares",
        "match_airline_options",
        "price_drift",
        "repair_fare_references",
        "route_price_series",
        "run_summary",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, configure, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["inserted_counts", "new_fares", "collect_observations"]
)
def test_small_files_do_not_trigger_broadcast_of_searches_or_their_dates(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    result_df = JOBS[name](spark, small_dir)
    assert not re.search(
        r"BroadcastExchange\nInput.*(dept_datetime|run_day)",
        get_physical_plan(result_df),
    )
    assert_matches_sql(result_df, get_reference_sql(name), small_dir)
