"""Tests for the command-line interface."""

from datetime import date

import pytest

from farelake.cli import build_parser, main
from tests.comparing import sorted_rows
from tests.rows import fare, read_csv_folder


def test_options_are_parsed_to_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["stale_zones", "data", "--today", "2024-05-06"]).today == date(
        2024, 5, 6
    )
    assert parse(
        ["blackout_threshold_sweep", "data", "--markups", "5", "15"]
    ).markups == [5, 15]
    assert parse(["route_slice", "data", "--airport-ids", "3", "4"]).airport_ids == [
        3,
        4,
    ]
    assert parse(["ingest_fares", "data", "--per-airline"]).per_airline is True
    assert parse(["blackout_report", "data"]).factor == 1.2


def test_help_lists_jobs():
    assert "blackout_report" in build_parser().format_help()


def test_runs_job_and_writes_or_prints_result(spark, folder_with, output, capsys):
    data_dir = folder_with(flight_availability=[fare(1, 1, 321, airline_id=7)])
    command = [
        "average_fare_report",
        data_dir,
        "--airline-id",
        "7",
        "--output-dir",
        output,
    ]

    main([*command, "--result", f"{output}/result"])
    assert sorted_rows(spark.read.parquet(f"{output}/result")) == [(7, 1, 2, 1, 321.0)]
    assert read_csv_folder(f"{output}/average_fare_report")[1] == [
        ["7", "1", "2", "1", "321.0"]
    ]
    main(command)
    assert "321.0" in capsys.readouterr().out
