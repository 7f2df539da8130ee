"""Write web pages as WARC archives and read archives that may contain segmented records.

A large record is stored as a first segment plus continuation records, which may span files.
The reader groups segments by origin ID, sorts them by segment number, validates completeness and
total length, and then decodes the HTTP transfer encoding. Unsegmented records are decoded in the
task that parses them, which avoids a shuffle.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    min_by,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from farelake import folders
from farelake.llm.tasks import map_batches
from farelake.llm.warc_records import (
    format_record,
    format_response,
    gzip_member,
    parse_records,
    payload_digest,
    iter_record_streams,
    extract_response_payload,
)
from farelake.operators.skew import join_skewed
from farelake.scratch import materialize

# WARC 1.1 profile URI for a revisit record whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_DIGEST_PATTERN = re.compile("SHA1:([A-Z2-7]{32})")
_FILE_BYTES = 128 * 2**20
_RECORDS_PER_BATCH = 256

_SEGMENT_SCHEMA = "fields map<string, string>, block binary"
_DECODED_SCHEMA = (
    "fields map<string, string>, payload binary, payload_digest string, problem string"
)


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(key_parts)).urn}>"


def _build_page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response and continuation records, as gzip members."""
    page_id = page["page_id"]
    content_hash = page["content"]
    payload = page["payload"]
    record_id = _record_id(page_id, content_hash)
    target_uri = _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": target_uri}
    fields = common_fields | {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    header, body = format_response(payload, chunk_bytes)
    if page["original_id"] not in (None, page_id):
        original_record_id = _record_id(page["original_id"], content_hash)
        revisit_fields = {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        record = format_record(
            fields | revisit_fields | {"WARC-Refers-To": original_record_id}, header
        )
        yield gzip_member(record, is_segment=False)
        return

    block = header + body
    starts = range(0, len(block), segment_bytes)
    for segment_no, start in enumerate(starts, 1):
        if segment_no > 1:
            fields = common_fields | {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, content_hash, segment_no),
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_no == len(starts) else None
                ),
            }
        segment_fields = fields | {
            "WARC-Segment-Number": segment_no if len(starts) > 1 else None
        }
        record = format_record(segment_fields, block[start : start + segment_bytes])
        yield gzip_member(record, is_segment=len(starts) > 1)


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Drop the trailing zero byte, which the text writer restores as the line separator.

    If the gzip member doesn't end in a zero byte, an empty member is appended first.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    captured_at: datetime | None = None,
) -> None:
    """Write `page_id`, `url` and `html` to a new folder as `.warc.gz` files, compressed per record.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID gets
    the response record and the others get revisit records, with null IDs ranked lowest. Null HTML
    becomes an empty payload and a null URL becomes `about:blank`. Rows with the same ID and HTML
    produce copies of one record. Files are written by Spark's built-in writer, so task retries
    leave no partial or duplicate archives.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        pages.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(when(count("*") > 1, F.max("page_id")).alias("original_id"))
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = batch.to_pylist()
            page_members = (
                _build_page_records(page, warc_date, segment_bytes, chunk_bytes)
                for page in rows
            )
            yield {
                "line": [
                    _strip_trailing_zero_byte(member)
                    for members in page_members
                    for member in members
                ]
            }

    joined = join_skewed(pages, originals.dropna(), ["content"], "page_id", "left")
    lines = map_batches(joined, serialize, "line binary").select(
        col("line").cast("string")
    )
    writer = lines.write.option(
        "maxRecordsPerFile", max(_FILE_BYTES // segment_bytes, 1)
    )
    writer.text(folder, compression="none", lineSep="\0")
    for name in folders.list_dir(pages.sparkSession, folder):
        if name.endswith(".txt"):
            archive_path = f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            folders.rename_dir(pages.sparkSession, f"{folder}/{name}", archive_path)


def _read_file_records(
    path: str, content: pa.Buffer, segmented: bool
) -> Iterator[tuple]:
    """Yield (fields, block, problem) for either the segmented or unsegmented records of a file.

    Reading stops at corrupt data. Only the unsegmented pass reports it, as it checks every byte.
    """
    try:
        for stream in iter_record_streams(memoryview(content), skip_whole=segmented):
            for fields, block in parse_records(stream):
                if ("warc-segment-number" in fields) == segmented:
                    yield fields, block, None
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error):
        if not segmented:
            yield {"warc-filename": path}, None, "damaged file"


def _iter_raw_records(
    files: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[tuple]:
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _read_file_records(path.as_py(), content.as_buffer(), segmented)


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for rows in batched(_iter_raw_records(files, segmented=True), _RECORDS_PER_BATCH):
        yield dict(zip(["fields", "block"], zip(*rows)))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one record per origin ID with its `blocks` in order, dropping duplicate segments."""
    fields = col("fields")
    origin_id = coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"])
    segment_no = fields["warc-segment-number"].try_cast("int")
    # Segments without an ID belong to no record. Salt them so they don't collapse into one group.
    orphan_salt = when(origin_id.isNull(), xxhash64("block"))
    records = segments.groupBy(origin_id, orphan_salt).agg(
        min_by(fields, coalesce(segment_no, lit(0))).alias("fields"),
        sort_array(collect_set(struct(segment_no.alias("number"), "block"))).alias(
            "parts"
        ),
        F.max(fields["warc-segment-total-length"].try_cast("long")).alias("total"),
    )
    is_consecutive = col("parts.number") == sequence(lit(1), array_size("parts"))
    zero = lit(0).cast("long")
    length = aggregate(
        "parts.block", zero, lambda acc, block: acc + octet_length(block)
    )
    problem = when(~is_consecutive | col("total").isNull(), "incomplete segments").when(
        length != col("total"), "wrong total length"
    )
    return records.select(
        "fields", col("parts.block").alias("blocks"), problem.alias("problem")
    )


def _decode_record(
    fields: dict[str, str], block: bytes | None, problem: str | None
) -> tuple:
    """Decode and validate a record, returning (fields, payload, payload digest, problem)."""
    match = _DIGEST_PATTERN.fullmatch(fields.get("warc-payload-digest", "").upper())
    declared_digest = match[1] if match else None
    if problem or fields.get("warc-type") == "revisit":
        return fields, None, declared_digest, problem
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = extract_response_payload(block) if is_http else block
    if payload is None:
        return fields, None, None, "broken chunks"
    digest = payload_digest(payload)
    return (
        fields,
        payload,
        digest,
        None if declared_digest in (None, digest) else "wrong digest",
    )


def _decode_records(records: Iterable[tuple]) -> Iterator[dict]:
    for rows in batched(
        (_decode_record(*record) for record in records), _RECORDS_PER_BATCH
    ):
        yield dict(zip(["fields", "payload", "payload_digest", "problem"], zip(*rows)))


def _read_unsegmented(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return _decode_records(_iter_raw_records(files, segmented=False))


def _decode_reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in ("fields", "blocks", "problem"))
        )
        records = (
            (dict(fields), b"".join(blocks), problem)
            for fields, blocks, problem in rows
        )
        yield from _decode_records(records)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logical records from a folder's `.warc` and `.warc.gz` files (at most 2 GB each).

    The columns are `record_id`, `record_type`, `target_uri`, `refers_to`, all header `fields`,
    `payload` and `payload_digest`. Revisit records have a null payload and their declared digest.
    Invalid records and corrupt files are reported in the `problem` column rather than dropped.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    files = files.select("path", "content")
    unsegmented = map_batches(files, _read_unsegmented, _DECODED_SCHEMA)
    reassembled = _reassemble_segments(
        map_batches(files, _read_segments, _SEGMENT_SCHEMA)
    )

    fields = col("fields")
    return unsegmented.unionByName(
        map_batches(reassembled, _decode_reassembled, _DECODED_SCHEMA)
    ).select(
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("target_uri"),
        fields["warc-refers-to"].alias("refers_to"),
        "*",
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per record written by `write_archives`, with revisits resolved.

    The columns are `page_id`, `payload_bytes` and `payload_digest` (both of the full payload),
    `record_type`, `refers_to` (the `page_id` of a revisit's original) and `problem`.
    """
    entries = records.select(
        "record_id",
        col("fields")["page-id"].try_cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )
    entries = materialize(entries.distinct())
    is_revisit = col("refers_to").isNotNull()
    responses = entries.filter(~is_revisit)
    revisits = entries.filter(is_revisit)
    original = struct("page_id", "payload_bytes").alias("original")
    originals = responses.select(col("record_id").alias("refers_to"), original)
    referenced_originals = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    )
    resolved = join_skewed(
        revisits, referenced_originals, ["refers_to"], "page_id", "left"
    )
    orphan_problem = when(is_revisit & col("original").isNull(), "missing original")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
        coalesce("problem", orphan_problem).alias("problem"),
    )
