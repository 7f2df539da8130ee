"""Tests for reading search lists by header and starting runs from them. All lists are synthetic."""

from datetime import date, datetime

import pytest

from farelake.plans.collection import resolve_searches
from farelake.plans.runs import start_search_runs
from farelake.schemas import SEARCH_LIST
from farelake.sources.files import read_csv
from farelake.sources.keyed_table import KeyedTable
from tests.comparing import sorted_rows
from tests.rows import saved_file, search

HEADER = "url,depart,arrive,cabin"


def test_maps_columns_using_each_files_header(spark, tmp_path):
    reordered_csv = "\ufeffdepart,arrive,cabin,url\r\nAAA,BBB,Economy,u1\r\n"
    (tmp_path / "list one.csv").write_text(reordered_csv)
    (tmp_path / "two.csv").write_text(f'note,{HEADER}\nx,"u,2",CCC,AAA,\n')
    assert sorted_rows(read_csv(spark, str(tmp_path), SEARCH_LIST)) == [
        ("u,2", "CCC", "AAA", None),
        ("u1", "AAA", "BBB", "Economy"),
    ]


@pytest.mark.parametrize("header", ["url,depart,arrive", f"{HEADER},cabin"])
def test_rejects_missing_or_duplicate_column(spark, tmp_path, header):
    (tmp_path / "list.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match="cabin exactly once"):
        read_csv(spark, str(tmp_path), SEARCH_LIST)


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    lines = "".join(f"Economy,AAA,BBB,u{n}\n" for n in range(20_000))
    (tmp_path / "list.csv").write_text("cabin,depart,arrive,url\n" + lines)
    list_df = read_csv(spark, str(tmp_path / "list.csv"), SEARCH_LIST)
    assert list_df.rdd.getNumPartitions() > 4
    assert sorted_rows(list_df) == sorted(
        (f"u{n}", "AAA", "BBB", "Economy") for n in range(20_000)
    )


@pytest.fixture
def lists() -> list[dict]:
    reordered_csv = '\ufeff"cabin",note,arrive,depart,url\r\n'
    reordered_csv += "Economy,,BBB,AAA,u1\r\n\r\nshort\r\n,x, b,CCC,"
    return [
        saved_file(4, "search_list", reordered_csv, file_name="same"),
        saved_file(2, "search_list", reordered_csv, file_name="same"),
        saved_file(3, "search_list", f"{HEADER}\nu2,BBB,AAA,Business\n"),
        saved_file(5, "search_list", "url,depart,arrive,Cabin\nu3,AAA,BBB,Economy"),
        saved_file(6, "search_list", f"{HEADER},url\nu4,AAA,BBB,Economy,u5"),
        saved_file(7, "search_list", None),
        saved_file(8, "failed_routes", f"{HEADER}\nu6,AAA,BBB,Economy"),
    ]


def test_starts_resolvable_runs_and_quarantines_invalid_input(
    spark, folder_with, lists, output
):
    data_dir = folder_with(saved_files=lists, searches=[search(40, run_id=9)])
    started_df = start_search_runs(spark, data_dir, output, airline_id=150)
    run_fields = (datetime(2024, 2, 14), 150)
    dates = (date(2024, 11, 6), date(2024, 11, 23))
    assert sorted_rows(started_df) == [
        (2, 2, 41, 10, *run_fields, "u1", "AAA", "BBB", "Economy", *dates),
        (2, 5, 42, 10, *run_fields, None, "CCC", " b", None, *dates),
        (3, 2, 43, 11, *run_fields, "u2", "BBB", "AAA", "Business", *dates),
    ]
    assert sorted_rows(spark.read.parquet(f"{output}/quarantined_list_parts")) == [
        (2, 4, "short", "field_count"),
        (5, None, None, "bad_header"),
        (6, None, None, "bad_header"),
        (7, None, None, "empty_file"),
    ]
    resolved_df = resolve_searches(
        spark, data_dir, search_table=f"{output}/searches.parquet"
    )
    reasons = sorted_rows(resolved_df.select("search_id", "reason"))
    assert reasons == [(40, None), (41, None), (42, "airport"), (43, None)]


def test_start_search_runs_is_idempotent_after_failure(
    spark, folder_with, lists, output, monkeypatch
):
    target_path = f"{output}/real_searches"
    original_merge = KeyedTable.merge

    def merge_and_fail(table, updates_df):
        original_merge(table, updates_df)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(KeyedTable, "merge", merge_and_fail)
        start_search_runs(
            spark, folder_with(saved_files=lists[:1]), search_table=target_path
        )
    for _ in range(2):
        start_search_runs(
            spark, folder_with(saved_files=lists), search_table=target_path
        )
        stored_df = spark.read.parquet(target_path).select("search_id", "run_id", "url")
        assert sorted_rows(stored_df) == [(1, 1, "u1"), (2, 1, None), (3, 2, "u2")]
