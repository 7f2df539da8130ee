"""Sources, sinks and checkpointing shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake import folders
from farelake.scratch import materialize, scratch_scope
from farelake.session import apply_defaults, get_target_parallelism
from farelake.sources.keyed_table import KeyedTable

STREAMING_SPARK_CONF = {
    # State grows with the collected data, so keep it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job buffers rows for a watermark, so a no-data micro-batch has nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_BATCH_BYTES_PER_CORE = 32 * 2**20

_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. Each start resumes from the checkpoint in its output directory."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger of `interval`, such as "1 minute"."""
        return self._start(processingTime=interval)

    def _start(self, **trigger) -> StreamingQuery:
        """Start the query. It copies the session config at startup, so overrides are temporary."""
        conf = dict(STREAMING_SPARK_CONF)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # State partitions are never coalesced, and Spark's default of 200 suits a cluster.
            conf["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _start_lock:
            applied_keys = apply_defaults(self.spark, conf)
            try:
                return self.writer.trigger(**trigger).start()
            finally:
                for key in applied_keys:
                    self.spark.conf.unset(key)


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, split_backlog: bool = True
) -> DataFrame:
    """Stream Parquet files recursively from `path`, regardless of file age.

    With `split_backlog`, a backlog is processed in micro-batches sized for the cluster.
    """
    folders.create(spark, path)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if split_backlog:
        reader = reader.option(
            "maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * get_target_parallelism(spark)
        )
    return reader.parquet(path, recursiveFileLookup=True)


def _create_stream_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}_progress"
    )


def merge_into(agg_df: DataFrame, path: str, key_cols: list[str]) -> StreamJob:
    """Upsert a streaming aggregate into a keyed table; each batch writes only its changed keys."""
    table = KeyedTable(agg_df.sparkSession, path, key_cols, agg_df.schema)
    writer = _create_stream_writer(agg_df, path).foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return StreamJob(table.spark, writer, table.read)


def for_each_batch(
    df: DataFrame,
    path: str,
    batch_fn: Callable[[DataFrame], None],
    result_fn: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch's new or updated rows to `batch_fn`, which must be idempotent.

    The batch is materialized first, so it is computed only once. It is read back in the caller's
    session, where adaptive query execution can optimize joins for its size.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            batch_fn(materialize(batch_df, spark))

    return StreamJob(
        spark, _create_stream_writer(df, path).foreachBatch(process_batch), result_fn
    )
