"""Run vectorized code in Spark tasks with bounded memory, and stage results between jobs."""

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from farelake.llm.arrays import counts_to_offsets, run_offsets
from farelake.session import apply_defaults

# Vectorized code uses tens of bytes of memory per byte of text, so input is processed in chunks.
CHUNK_BYTES = 2 * 2**20

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def chunks(texts: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of texts or token lists.

    Each slice holds at most `chunk_size` bytes, excluding its last row.
    """
    if pa.types.is_list(texts.type):
        lengths, chunk_size = (
            texts.value_lengths(),
            chunk_size // texts.type.value_type.byte_width,
        )
    else:
        lengths = pc.binary_length(texts)
    starts = counts_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    return [slice(*bounds) for bounds in pairwise(run_offsets(starts // chunk_size))]


def _arrow_type(ddl: str) -> pa.DataType:
    apply_defaults(SparkSession.active(), _SMALL_BATCH_CONF)
    return to_arrow_type(DataType.fromDDL(ddl))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return pa.schema(_arrow_type(ddl))


def _release_memory() -> None:
    """Return unused memory to the OS so a long-lived process doesn't stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in chunks. The first input array holds the texts."""
    arrow_type = _arrow_type(return_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunks(columns[0], chunk_size):
                yield func(*(column[row_slice] for column in columns)).cast(arrow_type)
        _release_memory()

    return arrow_udf(apply_in_chunks, return_type)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map `func` over chunks of rows, sized by `text`. `func` yields dicts of columns."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_slice in chunks(batch["text"], chunk_size):
                yield from func(batch[row_slice])

    return map_batches(df, apply_in_chunks, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns."""
    pa_schema = arrow_schema(schema)

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, pa_schema)
        _release_memory()

    return df.mapInArrow(to_record_batches, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


class _DeferredCall:
    """Placeholder that evaluates to `function(argument)` when unpickled."""

    def __init__(self, function: Callable, argument):
        self.function, self.argument = function, argument

    def __reduce__(self):
        return self.function, (self.argument,)


def broadcast(value, factory: Callable | None = None) -> Broadcast:
    """Broadcast a bounded-size model or lookup table, along with the classes it needs.

    If `factory` is given, workers get `factory(value)` and the driver never holds the result.
    Memory used to prepare the value is released.
    """
    pickled = cloudpickle.dumps(_DeferredCall(factory, value) if factory else value)
    payload = _DeferredCall(zlib.decompress, zlib.compress(pickled, level=1))
    del pickled
    _release_memory()
    return SparkSession.active().sparkContext.broadcast(
        _DeferredCall(pickle.loads, payload)
    )


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files as each job ends; tables written inside don't need them."""
    changed_keys = apply_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn(
        "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
    )
