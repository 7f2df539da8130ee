"""Tests for file-source streams with out-of-order, late and duplicate data, restarts and failures."""

from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from farelake.plans import streams, streams_sql
from farelake.plans.shared_sql import PARSED_READINGS
from farelake.schemas import READINGS
from farelake.session import get_target_parallelism
from farelake.sources.keyed_table import KeyedTable
from farelake.streaming import intake
from farelake.streaming.jobs import StreamJob, read_inbox
from farelake.streaming.prices import distinct_dates
from tests import rows
from tests.comparing import assert_matches_sql, connect_duckdb, sorted_rows
from tests.rows import RUN_START, reading, search


class FileStreamHarness:
    """Writes rows as new input files and runs a streaming job over the available data."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.numbers = count()
        self.path = str(base_dir / "inbox")
        self.output = str(base_dir / "output")

    def deliver(self, table: str, records: list[dict]) -> None:
        rows.write_parquet_file(
            Path(self.path, table, f"{next(self.numbers)}.parquet"), table, records
        )

    def run(self, job, data_dir: str, **options):
        return job(self.spark, data_dir, self.output, inbox=self.path, **options)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)


def split_into_overlapping_batches(records: list[dict]) -> list[list[dict]]:
    """Shuffle the records and split them into two batches that share 10% of the records."""
    shuffled = Random(1).sample(records, len(records))
    midpoint = len(records) // 2
    return [shuffled[: midpoint + midpoint // 5], shuffled[midpoint:]]


def make_reading_at_minute(
    search_id: int, step: int, minute: float, **overrides
) -> dict:
    return reading(
        search_id,
        step,
        9,
        captured_at=RUN_START + timedelta(minutes=minute),
        **overrides,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            streams.stream_failure_cutoff, streams_sql.SEARCH_STATUS, id="cutoff"
        ),
        pytest.param(
            streams.stream_collector_health, streams_sql.COLLECTOR_HEALTH, id="health"
        ),
        pytest.param(
            streams.stream_latest_prices, streams_sql.LATEST_PRICES, id="prices"
        ),
        pytest.param(
            streams.stream_blackout_alerts, streams_sql.BLACKOUT_ALERTS, id="alerts"
        ),
        pytest.param(
            streams.stream_route_sessions, streams_sql.ROUTE_SESSIONS, id="sessions"
        ),
    ],
)
def test_results_are_independent_of_order_duplicates_and_time_zone(
    inbox, awkward_dir, configure, job, statement
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    for batch in split_into_overlapping_batches(
        rows.read_table(awkward_dir, "readings")
    ):
        inbox.deliver("readings", batch)
        result_df = inbox.run(job, awkward_dir)
    assert_matches_sql(result_df, statement, awkward_dir)


def test_distinct_dates_emits_each_date_once_per_search(inbox, awkward_dir):
    for batch in split_into_overlapping_batches(
        rows.read_table(awkward_dir, "readings")
    ):
        inbox.deliver("readings", batch)
        result_df = inbox.run(streams.stream_distinct_dates, awkward_dir)
    with connect_duckdb(awkward_dir) as conn:
        query = f"""SELECT search_id, dept_date, step FROM {PARSED_READINGS}
                    WHERE nav_ok AND dept_date IS NOT NULL"""
        candidate_rows = set(conn.sql(query).fetchall())
    emitted_rows = sorted_rows(result_df)
    assert set(emitted_rows) <= candidate_rows
    assert [row[:2] for row in emitted_rows] == sorted(
        {row[:2] for row in candidate_rows}
    )


def test_late_success_reverts_failure_cutoff(inbox, folder_with):
    data_dir = folder_with()
    inbox.deliver(
        "readings", [reading(1, step, 9, nav_ok=step == 5) for step in (1, 2, 4, 5)]
    )
    assert sorted_rows(inbox.run(streams.stream_failure_cutoff, data_dir)) == [
        (1, 4, 0, 3, 1)
    ]
    inbox.deliver("readings", [reading(1, 3, 9)])
    assert sorted_rows(inbox.run(streams.stream_failure_cutoff, data_dir)) == [
        (1, None, 2, 3, 0)
    ]


def test_late_reading_merges_two_sessions_after_batch_retry(
    inbox, folder_with, monkeypatch
):
    data_dir = folder_with(searches=[search(1), search(2)])
    original_merge = KeyedTable.merge

    def run_sessions_job() -> list[tuple]:
        result = sorted_rows(inbox.run(streams.stream_route_sessions, data_dir))
        return [((row[2] - RUN_START).seconds // 60, *row[4:]) for row in result]

    def merge_and_fail(table, *args):
        original_merge(table, *args)
        raise OSError("made-up failure")

    minutes = [0, 30, 38, 40, 60, 70.01]
    inbox.deliver(
        "readings",
        [
            make_reading_at_minute(1, step, minute)
            for step, minute in enumerate(minutes)
        ],
    )
    assert run_sessions_job() == [(0, 1, 1), (30, 3, 1), (60, 1, 1), (70, 1, 1)]

    inbox.deliver("readings", [make_reading_at_minute(2, 1, 50)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_and_fail)
        run_sessions_job()
    assert run_sessions_job() == [(0, 1, 1), (30, 5, 2), (70, 1, 1)]


def test_long_session_spanning_midnight_is_extended_without_splitting(
    inbox, folder_with
):
    data_dir = folder_with(searches=[search(1)])
    for steps in (range(200), range(200, 300)):
        inbox.deliver(
            "readings", [make_reading_at_minute(1, step, 8 * step) for step in steps]
        )
        result_df = inbox.run(streams.stream_route_sessions, data_dir)
    session_end = RUN_START + timedelta(minutes=8 * 299)
    assert sorted_rows(result_df) == [("AAA", "BBB", RUN_START, session_end, 300, 1)]


def test_results_join_to_searches_regardless_of_arrival_order(inbox, folder_with):
    def get_silent_search_ids() -> list[int]:
        return [
            row[0]
            for row in sorted_rows(
                inbox.run(streams.stream_silent_searches, folder_with())
            )
        ]

    early_readings = [
        make_reading_at_minute(1, step, minute)
        for step, minute in enumerate([-20, -1, 95, 125, 200])
    ]
    unmatched_readings = [
        make_reading_at_minute(2, 1, -0.01),
        make_reading_at_minute(2, 2, 120.01),
        make_reading_at_minute(2, 3, 5, nav_ok=False),
    ]
    inbox.deliver("readings", early_readings + unmatched_readings)
    assert get_silent_search_ids() == []
    inbox.deliver("searches", [search(search_id) for search_id in (1, 2, 3, 4)])
    assert get_silent_search_ids() == [2, 3, 4]
    inbox.deliver("readings", [make_reading_at_minute(3, 1, 120)])
    inbox.deliver("saved_files", [rows.saved_file(1, "page", None, search_id=4)])
    inbox.deliver("saved_files", [rows.saved_file(2, "export", None, search_id=2)])
    assert get_silent_search_ids() == [2]


def test_replay_to_same_output_is_idempotent(spark, awkward_dir, output):
    for _ in range(2):
        result_df = streams.stream_average_fares(spark, awkward_dir, output)
    assert_matches_sql(result_df, streams_sql.CURRENT_AVERAGES, awkward_dir)


def test_interrupted_replay_resumes_without_data_loss(
    spark, awkward_dir, output, monkeypatch
):
    original_catch_up = StreamJob.catch_up
    call_counter = count(1)

    def fail_on_third_call(job):
        if next(call_counter) == 3:
            raise OSError("made-up failure")
        original_catch_up(job)

    num_cores = get_target_parallelism(spark)
    monkeypatch.setattr(intake, "DELIVERY_ROWS_PER_CORE", max(200 // num_cores, 1))
    monkeypatch.setattr(StreamJob, "catch_up", fail_on_third_call)
    with pytest.raises(OSError):
        streams.stream_collector_health(spark, awkward_dir, output)
    result_df = streams.stream_collector_health(spark, awkward_dir, output)
    assert_matches_sql(result_df, streams_sql.COLLECTOR_HEALTH, awkward_dir)
    assert (
        len(list(Path(output).glob("*_replay/released/readings/*")))
        > intake.MIN_DELIVERIES
    )


def test_empty_inbox_returns_empty_result(inbox, folder_with):
    for job in (streams.stream_collector_health, streams.stream_route_sessions):
        assert inbox.run(job, folder_with()).collect() == []


def test_running_stream_emits_arbitrarily_late_dates(spark, inbox):
    job = distinct_dates(
        read_inbox(spark, f"{inbox.path}/readings", READINGS), inbox.output
    )
    query = job.start("50 milliseconds")
    try:
        for file_index, search_id in enumerate([3, 2, 1, 3]):
            received_at = RUN_START + timedelta(days=400 * search_id)
            same_date_readings = [
                reading(search_id, step, 9, received_at=received_at) for step in (1, 2)
            ]
            staging_path = inbox.folder / f"{file_index}.parquet"
            rows.write_parquet_file(staging_path, "readings", same_date_readings)
            staging_path.rename(Path(inbox.path, "readings", staging_path.name))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result().select("search_id")) == [(1,), (2,), (3,)]


def test_price_batch_skips_other_departure_month_partitions(inbox, folder_with):
    data_dir = folder_with(searches=[search(1), search(2)])
    inbox.deliver("readings", [reading(1, 1, 40, 100), reading(1, 2, 9, 200)])
    inbox.run(streams.stream_latest_prices, data_dir)
    inbox.deliver("readings", [reading(2, 3, 9, 300)])
    with rows.untouchable(inbox.output, "latest_prices/*/part=2024-03-01"):
        latest_prices_df = inbox.run(streams.stream_latest_prices, data_dir)
    assert sorted_rows(latest_prices_df.select("fare")) == [(100,), (300,)]


def test_session_batch_skips_earlier_day_partitions(inbox, folder_with):
    data_dir = folder_with(searches=[search(1)])
    three_days_in_minutes = 3 * 24 * 60
    inbox.deliver(
        "readings",
        [
            make_reading_at_minute(1, 1, 0),
            make_reading_at_minute(1, 2, three_days_in_minutes),
        ],
    )
    inbox.run(streams.stream_route_sessions, data_dir)
    inbox.deliver(
        "readings", [make_reading_at_minute(1, 3, three_days_in_minutes + 10)]
    )
    with rows.untouchable(inbox.output, "*/*/part=2024-01-31"):
        sessions_df = inbox.run(streams.stream_route_sessions, data_dir)
    assert sorted_rows(sessions_df.select("reading_count")) == [(1,), (2,)]


def test_dates_from_failed_batch_are_emitted_after_restart(
    inbox, folder_with, monkeypatch
):
    data_dir = folder_with()
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer, path):
        original_write(writer, path)
        raise OSError("made-up failure")

    inbox.deliver("readings", [reading(1, 1, 9)])
    inbox.run(streams.stream_distinct_dates, data_dir)
    inbox.deliver("readings", [reading(1, 2, 9), reading(1, 3, 8)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        inbox.run(streams.stream_distinct_dates, data_dir)
    inbox.deliver("readings", [reading(1, 0, 8), reading(1, 4, 7)])
    emitted_df = inbox.run(streams.stream_distinct_dates, data_dir)
    assert sorted_rows(emitted_df.select("step")) == [(1,), (3,), (4,)]
