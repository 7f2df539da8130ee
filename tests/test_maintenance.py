"""Tests for the output and idempotency of audits, repairs and incremental refreshes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from farelake.operators import repairs, skew
from farelake.operators.blackouts import PERIOD_KEYS
from farelake.plans import insights, maintenance, refresh, report_steps
from farelake.rules import DEPARTURE_KEY, SERIES_KEY
from farelake.schemas import FARES
from farelake.sources.keyed_table import KeyedTable
from tests import rows
from tests.comparing import assert_same_rows, sorted_rows
from tests.rows import day, fare


def test_audit_lists_failed_checks_per_fare(spark, folder_with, output):
    fares = [
        fare(1, 1, 100),
        fare(2, None, 0, dept_arpt_id=55, arrv_arpt_id=56),
        fare(3, -200, 50),
    ]
    maintenance.audit_fares(spark, folder_with(flight_availability=fares), output)
    assert sorted_rows(spark.read.parquet(f"{output}/failing_fares")) == [
        (2, ("missing_key", "unknown_airport", "unreadable_fare")),
        (3, ("implausible_fare", "departure_before_sample")),
    ]


def test_compaction_removes_only_exact_duplicates(spark, folder_with, output):
    # Rows 4 to 6 match the first three on departure and price, but differ in other columns.
    fares = [
        *(fare(fare_id, 1, 100) for fare_id in (3, 1, 2)),
        fare(4, 1, 100, stops1=1),
        fare(5, 1, 100, stops2=1),
        fare(6, 1, 100, aircraft=""),
        *(fare(fare_id, None, None) for fare_id in (7, 8)),
    ]
    summary = maintenance.compact_fare_table(
        spark, folder_with(flight_availability=fares), output
    )
    assert sorted_rows(summary) == [
        ("2024-02", 6, 4, 1, 6, 400),
        ("unknown", 2, 1, 7, 7, 0),
    ]
    removed = spark.read.parquet(f"{output}/removed_copies").select("id", "kept_id")
    assert sorted_rows(removed) == [(2, 1), (3, 1), (8, 7)]
    february = spark.read.parquet(f"{output}/compacted_fares/dept_month=2024-02")
    assert february.schema == FARES and february.count() == 4

    compacted_rows = pq.read_table(f"{output}/compacted_fares").to_pylist()
    compacted_dir = folder_with(flight_availability=compacted_rows)
    rerun = maintenance.compact_fare_table(spark, compacted_dir).select(
        "rows_before", "rows_after"
    )
    assert sorted_rows(rerun) == [(1, 1), (4, 4)]


@pytest.mark.parametrize(("filter_bytes", "most_compared"), [(2**13, 220), (0, 2100)])
def test_compaction_compares_only_candidates_and_is_exact_with_saturated_filter(
    spark, folder_with, monkeypatch, filter_bytes, most_compared
):
    deduplicate = repairs.without_copies
    candidate_counts = []

    def count_and_deduplicate(fares):
        candidate_counts.append(fares.count())
        return deduplicate(fares)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", filter_bytes)
    monkeypatch.setattr(repairs, "without_copies", count_and_deduplicate)
    fares = rows.assign_ids([fare(0, 1, i % 2000) for i in range(2100)])
    summary = maintenance.compact_fare_table(
        spark, folder_with(flight_availability=fares)
    )
    assert sorted_rows(summary) == [("2024-02", 2100, 2000, 1, 2000, sum(range(2000)))]
    assert 200 <= sum(candidate_counts) <= most_compared


def test_compaction_fails_on_row_count_mismatch(spark, folder_with, monkeypatch):
    original = repairs.surplus_copies
    monkeypatch.setattr(
        repairs, "surplus_copies", lambda fares: (df := original(fares)).union(df)
    )
    data_dir = folder_with(flight_availability=[fare(1, 1, 100), fare(2, 1, 100)])
    with pytest.raises(RuntimeError, match="lost or gained"):
        maintenance.compact_fare_table(spark, data_dir)


def test_reference_repair_writes_a_copy_and_is_idempotent(
    spark, awkward_dir, folder_with, output
):
    changes = maintenance.repair_fare_references(spark, awkward_dir, output)
    new_ids = changes.select("id", *repairs.REPAIRED_IDS).collect()
    updates_by_id = {row["id"]: row.asDict() for row in new_ids}
    source_rows = rows.read_table(awkward_dir, "flight_availability")
    repaired_rows = pq.read_table(f"{output}/repaired_fares").to_pylist()
    assert_same_rows(
        repaired_rows, [row | updates_by_id.get(row["id"], {}) for row in source_rows]
    )

    lookups = {
        name: rows.read_table(awkward_dir, name) for name in ("airport", "zone_airport")
    }
    repaired_dir = folder_with(flight_availability=repaired_rows, **lookups)
    assert maintenance.repair_fare_references(spark, repaired_dir).isEmpty()


def test_current_fares_upsert_is_idempotent(spark, awkward_dir, output):
    table = KeyedTable(spark, f"{output}/current_fares", DEPARTURE_KEY)
    outcomes = refresh.upsert_current_fares(spark, awkward_dir, output)
    merged = outcomes.drop("outcome", "previous_fare")
    assert_same_rows(table.read(), merged)
    rerun = refresh.upsert_current_fares(spark, awkward_dir, output)
    assert rerun.filter("outcome = 'inserted'").isEmpty()
    assert_same_rows(table.read(), merged)


def test_averages_refresh_incrementally_without_double_counting(
    spark, awkward_dir, folder_with, output
):
    fares = rows.read_table(awkward_dir, "flight_availability")

    def write_fares_sampled_between(start: date, end: date) -> str:
        in_range = [
            row for row in fares if start <= (row["sample_datetime"] or date.min) <= end
        ]
        return folder_with(flight_availability=in_range)

    refresh.refresh_average_fares(
        spark, write_fares_sampled_between(date.min, day(0)), output
    )
    expected = report_steps.average_fare(spark, awkward_dir).collect()
    for _ in range(2):
        increment_dir = write_fares_sampled_between(day(0), date.max)
        refreshed = refresh.refresh_average_fares(
            spark, increment_dir, output, since=day(0)
        )
        assert_same_rows(refreshed.select(*SERIES_KEY, "avg_fare"), expected)


def test_blackout_refresh_matches_full_recompute(spark, awkward_dir, output):
    changes = refresh.refresh_blackout_report(spark, awkward_dir, output)
    assert sorted_rows(changes.select("outcome").distinct()) == [
        ("added",),
        ("removed",),
    ]
    assert len(list(Path(output, "blackout_periods").iterdir())) == 2

    stored = KeyedTable(spark, f"{output}/blackout_periods", PERIOD_KEYS).read()
    assert_same_rows(
        stored, insights.blackout_periods(spark, awkward_dir).select(PERIOD_KEYS)
    )
    assert refresh.refresh_blackout_report(spark, awkward_dir, output).isEmpty()


def test_blackout_refresh_needs_only_new_rows_and_affected_partitions(
    spark, folder_with, output
):
    old = [
        fare(0, offset, 100, airline_id=airline)
        for airline in (148, 150)
        for offset in (1, 2, 3)
    ]
    old_dir = folder_with(flight_availability=rows.assign_ids(old))
    refresh.refresh_blackout_report(spark, old_dir, output)
    # The second new fare is ignored because its departure date already has a fare.
    new = [
        fare(7, 4, 300, sample_datetime=day(0)),
        fare(8, 1, 900, sample_datetime=day(0)),
    ]
    with rows.untouchable(output, "*/*/part=148"):
        new_dir = folder_with(flight_availability=new)
        changes = refresh.refresh_blackout_report(spark, new_dir, output)
    assert sorted_rows(changes) == [(150, 1, 2, 1, day(4), day(4), "added")]


def test_compaction_deduplicates_table_loaded_twice(spark, awkward_dir, folder_with):
    fares = rows.read_table(awkward_dir, "flight_availability")
    doubled = folder_with(
        flight_availability=fares + [r | {"id": r["id"] + 10**9} for r in fares]
    )
    once, twice = (
        maintenance.compact_fare_table(spark, path) for path in (awkward_dir, doubled)
    )
    assert_same_rows(twice, once.withColumn("rows_before", 2 * once["rows_before"]))
