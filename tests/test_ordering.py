"""Tests for partition-independent row numbering, running aggregates and skew handling."""

from random import Random

import pytest
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from farelake.operators import skew
from farelake.operators.ordering import Walk, add_row_numbers, add_group_row_numbers
from farelake.operators.slicing import split_by_range
from tests.comparing import sorted_rows, get_physical_plan


@pytest.fixture(params=[1, 7])
def partitions(request, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": str(request.param),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_row_numbers_are_ordered_and_consecutive(spark, partitions):
    df = spark.range(1000, numPartitions=3).select(
        (col("id") * 37 % 1000).alias("value")
    )
    numbered = add_row_numbers(df, ["value"], "number", after=2**40)
    assert sorted_rows(numbered) == [
        (value, 2**40 + value + 1) for value in range(1000)
    ]
    assert add_row_numbers(df.limit(0), ["value"], "number").dtypes == numbered.dtypes


def test_skewed_group_is_numbered_across_partitions(spark, partitions):
    df = spark.range(1000).withColumn("group", greatest(col("id") % 10, lit(7)))
    numbered = add_group_row_numbers(df, ["group"], ["id"], "number").select(
        "id", "number"
    )
    group_counts = dict.fromkeys((7, 8, 9), 0)
    for row_id, row_number in sorted_rows(numbered):
        group_counts[max(row_id % 10, 7)] += 1
        assert row_number == group_counts[max(row_id % 10, 7)]
    assert group_counts == {7: 800, 8: 100, 9: 100}


@pytest.mark.parametrize("block_size", [None, 1, 10])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng, rows, expected = Random(6), [], []
    for group in range(3):
        null_count, latest = 0, None
        for position in sorted(rng.sample(range(-60, 60), 50)):
            value = rng.choice([None] * 8 + [position])
            rows.append((group, position, value))
            expected.append((group, position, null_count, latest))
            null_count = null_count + (value is None)
            latest = latest if value is None else value

    result = Walk("group", "position", block_size).look_back(
        spark.createDataFrame(rows, "group long, position int, value long"),
        counts={"gaps": isnull("value")},
        latest={"last_value": col("value")},
    )
    assert (
        sorted_rows(result.select("group", "position", "gaps", "last_value"))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, configure, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    join_key = when(col("id") % 2 == 0, 7).when(col("id") > 99, col("id") % 3001)
    left_df = spark.range(20_000).withColumn("key", join_key)
    right_df = spark.range(2900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )

    joined = skew.join_skewed(left_df, right_df, ["key"], "id", how)
    assert sorted_rows(joined) == sorted_rows(left_df.join(right_df, "key", how))
    partition_sizes = (
        joined.filter("key = 7").groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_sizes) < 5000


def test_range_splits_are_ordered_disjoint_and_complete(spark):
    df = spark.range(90).select(floor(col("id") / 20).alias("value"))
    splits = [
        [row[0] for row in sorted_rows(split)]
        for split in split_by_range(df, "value", 3)
    ]
    assert len(splits) == 3 and all(a[-1] < b[0] for a, b in zip(splits, splits[1:]))
    assert sum(splits, []) == [i // 20 for i in range(90)]
    assert len(split_by_range(df, "value", 50)) == 5
    assert split_by_range(df.limit(0), "value", 3) == []


def test_wide_compressible_table_is_not_broadcast(spark):
    def get_join_plan(width: int) -> str:
        right_df = spark.range(20_000).withColumn(
            "notes", array(struct(lit("x" * width)))
        )
        return get_physical_plan(
            skew.join_skewed(spark.range(30_000), right_df, ["id"], "id")
        )

    assert "SortMergeJoin" in get_join_plan(5000)
    assert "SortMergeJoin" not in get_join_plan(5)


def test_hot_key_is_salted_into_buckets_of_requested_size(spark):
    df = spark.range(3000).withColumn("key", greatest("id", lit(1999)))
    salted = skew.with_salt(df, "key", "id", lit(1 / 128))
    bucket_sizes = salted.groupBy("key", "part").count().collect()
    assert (
        len(bucket_sizes) == 1000 + 16
        and max(row["count"] for row in bucket_sizes) < 200
    )
