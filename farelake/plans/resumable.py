"""Checkpointed batch loading of collection runs, so that an interrupted load can resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from farelake import folders
from farelake.loading import insert_new, journaled, reading_candidates, target_table
from farelake.operators import lookups
from farelake.operators.readings import STEP, build_step_walk
from farelake.operators.slicing import split_by_range, filter_to_batch_searches
from farelake.schemas import LONG, schema
from farelake.scratch import resolve_output_dir, scratch_scope
from farelake.sources.tables import open_tables

LEDGER = schema(
    run_id=LONG, search_count=LONG, rejected=LONG, inserted=LONG, fare_total=LONG
)


class RunLoader:
    """Loads runs in ascending `run_id` order, persisting all progress in the output directory.

    Each batch is written first and then checkpointed in the `finished_runs` ledger. If the job
    stops between the two, the batch is retried. The write is idempotent, and the journal still
    maps the inserted rows to their searches.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str, fare_table: str | None
    ):
        self.spark = spark
        self.tables = open_tables(spark, data_dir)
        self.table = target_table(spark, self.tables, output, fare_table)
        self.journal = f"{output}/journal"
        self.ledger = f"{output}/finished_runs"
        folders.create(spark, self.ledger)

    def finished_runs(self) -> DataFrame:
        """Return one row per fully loaded run."""
        return self.spark.read.schema(LEDGER).parquet(self.ledger)

    def pending_batches(self, count: int) -> list[DataFrame]:
        """Split the resolved searches of pending runs by `run_id` into at most `count` batches."""
        pending_df = self.tables.searches.join(
            self.finished_runs(), "run_id", "left_anti"
        )
        return split_by_range(
            lookups.resolve_ids_for_loading(pending_df, self.tables), "run_id", count
        )

    def write(self, batch_df: DataFrame) -> None:
        """Append a batch's new fares."""
        with scratch_scope(self.spark):
            readings_df = filter_to_batch_searches(
                self.tables.readings, batch_df, spread_by="step"
            )
            # Repartition: a batch spans only a few files, so a few tasks would do all the parsing.
            repartitioned_df = build_step_walk(self.tables.readings).deal(readings_df)
            candidates_df = reading_candidates(repartitioned_df, batch_df, "run_id")
            insert_new(
                self.table, candidates_df, ["run_id", *STEP], journal=self.journal
            )

    def record(self, batch_df: DataFrame) -> None:
        """Checkpoint a batch's runs in the ledger, with load statistics for each run."""
        inserted_df = journaled(self.table, self.journal).join(
            batch_df, "search_id", "left_semi"
        )
        search_stats_df = inserted_df.groupBy("search_id").agg(
            F.count("*").alias("inserted"), F.sum("fare").alias("fare_total")
        )
        run_stats_df = (
            batch_df.join(search_stats_df, "search_id", "left")
            .groupBy("run_id")
            .agg(
                F.count("*").alias("search_count"),
                F.count("reason").alias("rejected"),
                zeroifnull(F.sum("inserted")).alias("inserted"),
                zeroifnull(F.sum("fare_total")).alias("fare_total"),
            )
        )
        run_stats_df.write.mode("append").parquet(self.ledger)


def load_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fare_table: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the runs not yet in the `finished_runs` ledger and return the updated ledger.

    If `stop_after` is set, stop after writing that many batches without checkpointing the last one.
    """
    loader = RunLoader(
        spark, data_dir, resolve_output_dir(spark, output_dir), fare_table
    )
    for batch_number, batch_df in enumerate(loader.pending_batches(batches), start=1):
        loader.write(batch_df)
        if batch_number == stop_after:
            break
        loader.record(batch_df)
    return loader.finished_runs()


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
    stop_after: int = 2,
) -> DataFrame:
    """Simulate crash recovery on a copy of the fares by interrupting and restarting `load_runs`.

    The interruption is the worst case: after a batch is written but before it is checkpointed.
    Returns per-run statistics on searches, rejected searches and inserted fares, which must match
    those of an uninterrupted load.
    """
    output = resolve_output_dir(spark, output_dir)
    load_runs(spark, data_dir, output, batches=batches, stop_after=stop_after)
    return load_runs(spark, data_dir, output, batches=max(batches - stop_after, 1))
