"""Tests for keyed tables and the shared scratch directory."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from farelake.scratch import materialize, scratch_scope, get_shared_dir
from farelake.sources.keyed_table import KeyedTable
from tests.comparing import sorted_rows
from tests.rows import untouchable


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, output):
    table, rng, expected = (
        KeyedTable(spark, output, ["key"], max_change_sets=2),
        Random(8),
        {},
    )
    for version in range(6):
        keys = rng.sample([None, *range(6)], 5)
        upserts_df = spark.createDataFrame(
            [(key, version) for key in keys[:3]], "key long, value long"
        )
        table.merge(
            upserts_df,
            deletes=spark.createDataFrame([(k,) for k in keys[3:]], "key long"),
        )
        expected = {key: value for key, value in expected.items() if key not in keys}
        expected |= dict.fromkeys(keys[:3], version)
        assert sorted_rows(table.read()) == sorted_rows(expected.items())
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_merge_compacts_only_affected_partitions(spark, output):
    table = KeyedTable(spark, output, ["id"], part="id div 10", max_change_sets=2)
    table.merge(spark.range(8, 12).withColumn("value", lit(0)))
    with untouchable(output, "*/part=0"):
        for version in (1, 2):
            table.merge(spark.range(10, 11).withColumn("value", lit(version)))
        assert len(table.read(["1"]).inputFiles()) == 1
        assert table.read(["7"]).isEmpty()
    assert sorted_rows(table.read()) == [(8, 0), (9, 0), (10, 2), (11, 0)]


def test_merge_is_atomic_and_reads_are_snapshot_isolated(spark, output):
    table = KeyedTable(spark, output, ["id"])
    assert not table.exists()
    table.merge(spark.range(2).withColumn("value", lit("old")))
    snapshot_df = table.read()

    failing_expr = when(col("id") == 1, raise_error("made-up failure")).otherwise(
        "half"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(spark.range(2).withColumn("value", failing_expr))
    assert sorted_rows(table.read()) == [(0, "old"), (1, "old")]

    table.merge(spark.range(1).withColumn("value", lit("new")))
    assert sorted_rows(table.read()) == [(0, "new"), (1, "old")]
    assert sorted_rows(snapshot_df) == [(0, "old"), (1, "old")]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(spark.range(1)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(urlparse(get_shared_dir(spark)).path)


def test_shared_dir_must_be_configured_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
