"""Tests for fare ingestion: written output, idempotency and recovery from interrupted loads."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from farelake.operators import readings, skew
from farelake.plans import cycle, exchange, ingest, reports, resumable
from farelake.schemas import FARES
from farelake.sources.files import read_exports
from tests import rows
from tests.comparing import assert_same_rows, sorted_rows
from tests.rows import day, fare, read_csv_folder, reading, search


@pytest.fixture
def collected() -> dict:
    """Return input tables where another airline has day 9 stored and two searches read day 8."""
    return {
        "flight_availability": [fare(40, 9, 500, airline_id=148, zone_id=7)],
        "searches": [search(1), search(2), search(3, cabin="Suite")],
        "readings": [
            reading(1, 1, 9),
            reading(1, 2, 8, 300),
            reading(2, 1, 8),
            reading(3, 1, 7),
        ],
        **rows.build_catalogue_tables(
            [rows.zone_route(7), rows.zone_route(8, "BBB", "AAA")]
        ),
    }


def test_new_ids_start_after_table_wide_max_id(spark, folder_with, collected):
    collected["flight_availability"] += [fare(90, -400, 100), fare(99, None, 100)]
    inserted = ingest.ingest_fares(spark, folder_with(**collected))
    assert sorted_rows(inserted.select("id")) == [(100,)]


def test_per_airline_option_deduplicates_within_airline(spark, folder_with, collected):
    inserted = ingest.ingest_fares(spark, folder_with(**collected), per_airline=True)
    assert sorted_rows(inserted.select("id", "dept_datetime")) == [
        (41, day(9)),
        (42, day(8)),
    ]


@pytest.mark.parametrize("subfolder", ["", "dept_month=2024-02"])
def test_ingest_can_append_to_input_table(spark, tmp_path, collected, subfolder):
    table = tmp_path / "flight_availability.parquet"
    for name, records in (rows.LOOKUPS | collected).items():
        is_target = name == "flight_availability"
        path = (
            table / subfolder / "old.parquet"
            if is_target
            else tmp_path / f"{name}.parquet"
        )
        rows.write_parquet_file(path, name, records)

    assert ingest.ingest_fares(spark, str(tmp_path), fare_table=str(table)).count() == 1
    assert sorted_rows(reports.average_fare_report(spark, str(tmp_path))) == [
        (150, 1, 2, 1, 300.0)
    ]


def test_interrupted_batch_is_written_but_not_marked_done(
    spark, folder_with, collected, output
):
    data_dir = folder_with(**collected)
    assert resumable.load_runs(spark, data_dir, output, stop_after=1).isEmpty()
    assert spark.read.parquet(f"{output}/fares").count() == 1
    assert sorted_rows(resumable.load_runs(spark, data_dir, output)) == [
        (1, 3, 1, 1, 300)
    ]


def test_batch_too_large_to_broadcast_computes_observations_once(
    spark, folder_with, collected, output, monkeypatch
):
    original_observations = readings.observations
    row_counter = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda step: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()

    def spy_observations(*tables):
        return original_observations(*tables).filter(counting_udf("step"))

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(readings, "observations", spy_observations)
    completed_runs = resumable.load_runs(spark, folder_with(**collected), output)
    assert sorted_rows(completed_runs) == [(1, 3, 1, 1, 300)]
    assert row_counter.value == 3


def test_cycle_plans_and_reports_from_updated_table(
    spark, folder_with, collected, output
):
    changes = cycle.collection_cycle(
        spark, folder_with(**collected), output, capacity=1
    )
    assert sorted_rows(changes) == [
        (148, 0, 2, 1, 500.0, 500.0),
        (150, 1, 0, 0, None, 300.0),
    ]
    routes = read_csv_folder(f"{output}/next_routes/airline=148")
    assert routes == (["origin", "destination"], [["BBB", "AAA"]])
    _, averages = read_csv_folder(f"{output}/average_fares/airline=150")
    assert averages == [["150", "1", "2", "1", "300.0"]]


@pytest.mark.parametrize("own_table", [False, True])
def test_cycle_retry_after_report_failure_matches_uninterrupted_run(
    spark, folder_with, collected, output, monkeypatch, own_table
):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    data_dir = folder_with(**collected)
    options = {"capacity": 1}
    if own_table:
        options["fare_table"] = f"{output}/real_fares"
        seed_path = Path(options["fare_table"], "first.parquet")
        rows.write_parquet_file(
            seed_path, "flight_availability", collected["flight_availability"]
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(cycle, "write_csv_per_airline", raise_os_error)
        cycle.collection_cycle(spark, data_dir, output, **options)
    changes = cycle.collection_cycle(spark, data_dir, output, **options)
    assert sorted_rows(changes) == [
        (148, 0, 2, 1, 500.0, 500.0),
        (150, 1, 0, 0, None, 300.0),
    ]


def test_load_failure_aborts_cycle(spark, folder_with, collected, output):
    data_dir = folder_with(**collected)
    Path(data_dir, "readings.parquet").write_text(
        "made-up damage: this isn't a Parquet file"
    )
    with pytest.raises(Exception, match="readings.parquet"):
        cycle.collection_cycle(spark, data_dir, output)
    for name in ("fares", "next_routes", "average_fares"):
        assert not Path(output, name).exists()


def test_exports_are_partitioned_by_run_and_round_trip(
    spark, folder_with, collected, output
):
    first = exchange.export_observations(
        spark, folder_with(**collected), output
    ).collect()
    later_searches = [search(1, run_started_at=rows.RUN_START + timedelta(seconds=1))]
    later_dir = folder_with(**collected | {"searches": later_searches})
    second = exchange.export_observations(spark, later_dir, output)

    header, lines = read_csv_folder(f"{output}/exports/run_stamp=20240131_083000")
    assert header == ["price" if name == "fare" else name for name in FARES.names]
    assert [line[header.index("airline_name")] for line in lines] == [
        ' Rouge, "Aérea"\\ '
    ] * 3
    expected = [(*row[2:], row["run_stamp"]) for row in first + second.collect()]
    assert_same_rows(read_exports(spark, f"{output}/exports"), expected)


def test_backfill_from_exports_matches_direct_ingest(
    spark, folder_with, collected, tmp_path
):
    data_dir = folder_with(**collected)
    ingest.ingest_fares(spark, data_dir, f"{tmp_path}/direct")
    exchange.export_observations(spark, data_dir, f"{tmp_path}/direct")
    bodies = [
        path.read_text() for path in sorted(tmp_path.glob("direct/exports/*/*.csv"))
    ]
    # Synthetic bad records: a truncated line, a placeholder date and a line of empty fields.
    bodies += [
        "header\n1,2,3",
        bodies[0].replace(str(day(9)), "1900-01-01"),
        "header\n" + "," * 42,
    ]
    files = [
        rows.saved_file(file_id, "export", body) for file_id, body in enumerate(bodies)
    ]
    data_dir = folder_with(saved_files=files, **collected)
    output = f"{tmp_path}/restored"

    assert ingest.backfill_from_exports(spark, data_dir, output).count() == 1
    assert ingest.backfill_from_exports(spark, data_dir, output).isEmpty()
    ingested = spark.read.parquet(f"{tmp_path}/direct/fares")
    assert_same_rows(spark.read.parquet(f"{output}/fares"), ingested)
    rejected = spark.read.parquet(f"{output}/refused_lines").select("reason")
    assert sorted_rows(rejected) == [
        ("field_count",),
        ("missing_key",),
        ("placeholder_date",),
    ]


def test_invalid_lines_are_quarantined_with_raw_text(spark, folder_with, output):
    # Synthetic CSV files with deliberately invalid lines.
    files = [
        rows.saved_file(
            1, "search_list", '\ufeffh\r\n"u,1",A,B,C\r\n\r\nu,"",B,C\r\nu,A,B'
        ),
        rows.saved_file(
            2, "export", "h\n" + "," * 42 + "\n" + "," * 43 + "\n" + "," * 45
        ),
    ]
    data_dir = folder_with(saved_files=files)
    exchange.load_search_lists(spark, data_dir, output)
    exchange.load_exports(spark, data_dir, output)

    def read_output(name: str):
        return spark.read.parquet(f"{output}/{name}")

    assert sorted_rows(read_output("usable_searches")) == [(1, 2, "u,1", "A", "B", "C")]
    invalid_lines = [(1, 4, 'u,"",B,C', "incomplete"), (1, 5, "u,A,B", "malformed")]
    assert sorted_rows(read_output("quarantined_search_lines")) == invalid_lines
    assert sorted_rows(read_output("quarantined_export_lines")) == [(2, 3, "," * 43)]
    assert read_output("exported_fares").columns == [
        "file_id",
        "line_no",
        "layout",
        *FARES.names,
    ]
    assert sorted_rows(read_output("exported_fares").select("layout")) == [(43,), (46,)]
