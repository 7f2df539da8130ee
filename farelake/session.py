"""SparkSession creation and configuration helpers."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Split join partitions skewed by busy routes, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fare rows compress to a few bytes, so even a small partition can justify its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep a sketch per airline and month in memory; by default Spark falls back to sort-based
    # aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the defaults not already set by the cluster or caller, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of cores to size work for.

    An autoscaling cluster starts with fewer cores than shuffle partitions, so the larger is used.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = (
        SparkSession.builder.appName("farelake")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(conf or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, DEFAULT_SPARK_CONF)
    return spark
