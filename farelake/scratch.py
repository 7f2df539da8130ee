"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table survives the loss of any executor, and its file sizes let Spark choose joins well.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.folders import get_filesystem_and_path

_SMALL_JOB_BYTES = 256 * 2**20
_TASK_BYTES = 4 * 2**20

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/farelake/{prefix}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path that is not cleaned up."""
    return output_dir or new_scratch_path(spark, "output")


def _coalesce_small_job(df: DataFrame) -> DataFrame:
    """Coalesce the output of a job with small inputs, where per-file overhead would dominate.

    Every core still gets a task, and jobs with large inputs are left unchanged.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if input_bytes > _SMALL_JOB_BYTES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(num_cores, input_bytes // _TASK_BYTES))


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, in `spark` if given, to truncate its lineage.

    The files are deleted when the enclosing `scratch_scope` exits, or else on application exit.
    """
    spark = spark or df.sparkSession
    scope_dir = _current_scope.get()
    path = (
        f"{scope_dir}/{uuid4().hex}" if scope_dir else new_scratch_path(spark, "table")
    )
    _coalesce_small_job(df).write.parquet(path)
    if not scope_dir:
        fs, hadoop_path = get_filesystem_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect aggregate metrics during the write, avoiding an extra job."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_cols))
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit, so long-running jobs don't leak storage."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = get_filesystem_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)
