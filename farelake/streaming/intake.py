"""Input sources for streaming jobs: a live inbox directory or a replay of the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake import folders, schemas
from farelake.operators.readings import STEP
from farelake.operators.slicing import build_range_bucket_expr
from farelake.scratch import resolve_output_dir
from farelake.session import get_target_parallelism
from farelake.sources.tables import open_tables
from farelake.streaming.jobs import StreamJob, read_inbox

# Minimum deliveries (micro-batches) per replay; more are used if rows per core exceed the limit.
MIN_DELIVERIES = 3
DELIVERY_ROWS_PER_CORE = 1_000_000


class StreamSource:
    """Provides the input streams for one streaming job.

    With an `inbox`, the job reads new files from each table's subdirectory. Without one, the stored
    tables are split into deliveries, which are replayed one at a time as one micro-batch each.
    The job stops after every delivery and resumes from its checkpoint, so a long replay can be
    interrupted and restarted.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        data_dir: str,
        output_dir: str | None,
        inbox: str | None,
    ):
        self.spark = spark
        self.tables = open_tables(spark, data_dir)
        self.output = resolve_output_dir(spark, output_dir)
        self.is_replay = inbox is None
        self.inbox = inbox or f"{self.output}/{job_name}_replay/released"
        self._waiting = f"{self.output}/{job_name}_replay/waiting"

    def stream(
        self,
        table: str,
        order_col: str,
        columns: Sequence[str] = ("*",),
        split_backlog: bool = True,
    ) -> DataFrame:
        """Stream a table's `columns`. A replay delivers rows in ascending ranges of `order_col`."""
        if self.is_replay:
            self._cut_into_deliveries(table, order_col, columns)
            # A delivery is already sized as one micro-batch, and its files are unordered.
            split_backlog = False
        df = read_inbox(
            self.spark,
            f"{self.inbox}/{table}",
            schemas.TABLE_SCHEMAS[table],
            split_backlog,
        )
        return df.select(*columns)

    def readings(self) -> DataFrame:
        """Stream the readings, replayed in `received_at` order."""
        return self.stream("readings", "received_at")

    def clicks(self) -> DataFrame:
        """Stream only the key, capture time and navigation outcome of each reading."""
        return self.stream("readings", "received_at", [*STEP, "captured_at", "nav_ok"])

    def whole_searches(self) -> DataFrame:
        """Stream the readings, replayed in `search_id` order. All pending files form one batch."""
        return self.stream("readings", "search_id", split_backlog=False)

    def run(self, job: StreamJob, interval: str | None) -> DataFrame:
        """Process all available input and return the result, or poll an inbox every `interval`."""
        if interval and not self.is_replay:
            job.start(interval).awaitTermination()
            return job.result()
        while True:
            has_pending = self.is_replay and self._release_next()
            job.catch_up()
            if not has_pending:
                return job.result()

    def _cut_into_deliveries(
        self, table: str, order_col: str, columns: Sequence[str]
    ) -> None:
        path = f"{self._waiting}/{table}"
        if folders.is_complete(self.spark, path):
            return
        source_df = self.tables.read(table)
        max_rows = DELIVERY_ROWS_PER_CORE * get_target_parallelism(self.spark)
        num_deliveries = max(MIN_DELIVERIES, source_df.count() // max_rows + 1)
        bucket, _ = build_range_bucket_expr(source_df, order_col, num_deliveries)
        writer = source_df.select(*columns, bucket.alias("delivery")).write.partitionBy(
            "delivery"
        )
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(path)

    def _release_next(self) -> bool:
        """Move each table's next delivery into the inbox and return whether any remain."""
        has_pending = False
        for table in folders.list_dir(self.spark, self._waiting):
            path = f"{self._waiting}/{table}"
            delivery_dirs = [
                name for name in folders.list_dir(self.spark, path) if "=" in name
            ]
            if delivery_dirs:
                next_dir = min(
                    delivery_dirs, key=lambda name: int(name.partition("=")[2])
                )
                folders.rename_dir(
                    self.spark, f"{path}/{next_dir}", f"{self.inbox}/{table}/{next_dir}"
                )
            has_pending |= len(delivery_dirs) > 1
        return has_pending
