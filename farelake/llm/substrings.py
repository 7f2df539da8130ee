"""Remove passages that a document shares with earlier documents, using suffix automata.

Candidate source passages are hash-partitioned into reference shards, and a task builds each
shard's suffix automaton. Documents are streamed through the automata of the shards their leads
(candidate matches) point to, producing matching statistics and hence the maximal repeated spans.
The automata are broadcast if their measured size allows; otherwise each is shuffled only to the
tasks that need it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from farelake.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_offsets,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    struct_array,
)
from farelake.llm.repeat_leads import find_leads
from farelake.llm.suffix_automaton import SCHEMA, Matcher, build_automaton
from farelake.llm.tasks import (
    arrow_schema,
    chunked_udf,
    early_shuffle_cleanup,
    map_batches,
    map_chunks,
)
from farelake.llm.words import (
    SPANS_SCHEMA,
    mask_from_spans,
    mask_to_spans,
    split_words,
    remove_words,
)
from farelake.operators.skew import size_aware_join, join_skewed, with_salt
from farelake.scratch import materialize, materialize_with_metrics
from farelake.session import get_target_parallelism

MIN_WORDS = 13

_BUNDLE_BYTES = 2 * 2**20
_PASSAGES_PER_BATCH = 1024


def _with_version(documents: DataFrame) -> DataFrame:
    """Add a `version` hash that distinguishes different texts with the same id."""
    return documents.withColumn("version", xxhash64("text"))


def _build_passage_requests(leads: DataFrame, num_shards: int) -> DataFrame:
    """Collect, per document, the window ranges to index in a shard or to match against one."""
    shard = pmod(xxhash64("source_id", "source_block"), lit(num_shards))
    leads = leads.withColumn("shard", shard)

    def merge_ranges(is_reference: bool, *columns: str) -> DataFrame:
        ranges = leads.select("shard", *columns).toDF(
            "shard", "doc_id", "block", "first", "last"
        )
        merged = ranges.groupBy("doc_id", "block", "shard")
        merged = merged.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        return merged.withColumn("is_reference", lit(is_reference))

    references = merge_ranges(
        True, "source_id", "source_block", "source_first", "source_last"
    )
    all_ranges = references.unionByName(
        merge_ranges(False, "doc_id", "block", "first", "last")
    )
    request = struct("shard", "is_reference", "first", "last")
    return all_ranges.groupBy("doc_id").agg(collect_list(request).alias("requests"))


def _extract_passages(
    documents: DataFrame, requests: DataFrame, window_size: int
) -> DataFrame:
    """Extract the requested passages from the documents."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        data = to_byte_buffers(chunk["text"])[0]
        words = split_words(chunk["text"])
        row_indices = offsets_to_row_indices(list_offsets(chunk["requests"]))
        all_requests = chunk["requests"].flatten()
        for batch_start in range(0, len(row_indices), _PASSAGES_PER_BATCH):
            batch = slice(batch_start, batch_start + _PASSAGES_PER_BATCH)
            rows, (shard, is_reference, first, last) = (
                row_indices[batch],
                all_requests[batch].flatten(),
            )
            # Clamp the range, since it may refer to a longer text with the same id.
            text_start = words.offsets[rows]
            text_end = words.offsets[rows + 1]
            stop = np.minimum(text_start + last.to_numpy() + window_size, text_end)
            start = np.minimum(text_start + first.to_numpy(), stop)
            byte_starts = np.append(words.starts, 0)[start]
            byte_ends = np.append(0, words.ends)[stop]
            sizes = np.where(start < stop, byte_ends - byte_starts, 0)
            yield {
                "shard": shard,
                "is_reference": is_reference,
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "first": first,
                "text": binary_array(
                    data[concat_ranges(byte_starts, sizes)], counts_to_offsets(sizes)
                ),
            }

    schema = "shard long, is_reference boolean, doc_id long, version long, first long, text binary"
    return map_chunks(
        _with_version(size_aware_join(documents, requests, ["doc_id"])),
        extract_from_chunk,
        schema,
    )


def _build_automata(references: DataFrame) -> DataFrame:
    """Return one row per `shard` with its suffix `automaton`."""

    def build_shard(passages: pa.Table) -> pa.Table:
        columns = build_automaton(
            zip(passages["doc_id"].to_pylist(), passages["text"].to_pylist())
        )
        return pa.Table.from_pylist(
            [columns | {"shard": passages["shard"][0].as_py()}], pa_schema
        )

    schema = f"shard long, {SCHEMA}"
    pa_schema = arrow_schema(schema)
    # Repartition explicitly: building costs far more per byte than Spark assumes when sizing tasks.
    repartitioned = references.repartition(
        get_target_parallelism(references.sparkSession), "shard"
    )
    automata = repartitioned.groupBy("shard").applyInArrow(build_shard, schema)
    return automata.select("shard", struct(*automata.columns[1:]).alias("automaton"))


def _match_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[dict]:
    for batch in batches:
        for automaton, bundle in zip(batch["automaton"], batch["bundle"]):
            words, *tables = automaton.values()
            matcher = Matcher(
                words.as_py(), *(table.values.to_numpy().tolist() for table in tables)
            )
            passages = zip(*(field.to_pylist() for field in bundle.values.flatten()))
            rows = [
                (doc_id, version, first + start, first + end)
                for doc_id, version, first, text in passages
                for start, end in matcher.spans(doc_id, text, min_words)
            ]
            if rows:
                yield dict(zip(["doc_id", "version", "start", "end"], zip(*rows)))


def _matches(passages: DataFrame, min_words: int) -> DataFrame:
    """Return each text's repeated `spans`. Hot shards are salted across several tasks."""
    queries = passages.filter(~col("is_reference"))
    bundles = (
        with_salt(queries, "shard", "doc_id", octet_length("text") / _BUNDLE_BYTES)
        .repartition("shard", "part")
        .groupBy("shard", "part")
        .agg(collect_list(struct("doc_id", "version", "first", "text")).alias("bundle"))
    )
    joined = join_skewed(
        bundles, _build_automata(passages.filter("is_reference")), ["shard"], "part"
    )
    schema = "doc_id long, version long, start long, end long"
    spans = map_batches(
        joined, lambda batches: _match_passages(batches, min_words), schema
    )
    return spans.groupBy("doc_id", "version").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    is_removed = mask_from_spans(words, spans)
    return struct_array(
        n_words=np.diff(words.offsets),
        n_removed=row_sums(is_removed, words.offsets),
        spans=mask_to_spans(words, is_removed),
        text=remove_words(texts, words, is_removed),
    )


def remove_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, shard_passages: int = 64
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` and the remaining `text` per row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a run of at least `min_words` words that also occurs in the original text of a document
    with a smaller id. Repeats within one text, or between rows with the same id, are kept. Rows
    with a null id are excluded from matching on both sides. A null text has no words and stays
    null. `shard_passages` controls the size of the automata and does not affect the result.
    """
    documents = documents.select(col("doc_id").cast("long"), "text")
    with early_shuffle_cleanup(documents.sparkSession):
        reference_count = approx_count_distinct(xxhash64("source_id", "source_block"))
        leads = find_leads(documents.dropna(), min_words)
        leads, metrics = materialize_with_metrics(leads, references=reference_count)
        requests = _build_passage_requests(
            leads, metrics["references"] // shard_passages + 1
        )
        passages = materialize(_extract_passages(documents, requests, min_words))
        matches = _matches(passages, min_words)
        matched = size_aware_join(
            _with_version(documents), matches, ["doc_id", "version"], "left"
        )
    remove_udf = chunked_udf(
        _remove_spans,
        f"n_words long, n_removed long, spans {SPANS_SCHEMA}, text string",
    )
    return matched.select("doc_id", remove_udf("text", "spans").alias("cut")).select(
        "doc_id", "cut.*"
    )
