"""Tests for WARC round trips and hand-written records. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

from farelake.llm import warc, warc_records
from tests.comparing import sorted_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, table


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(block: bytes, **fields) -> bytes:
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http;\r\n msgtype=response\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_and_duplicate_payloads_refer_to_last_page(spark, output):
    warc_like_body = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "é" * 300
    bodies = [*EDGE_CASE_TEXTS, warc_like_body, warc_like_body, warc_like_body]
    urls = [None, "http://example.org/a b\r\nX: y"]
    rows = [(n, urls[n % 2], body) for n, body in enumerate(bodies)]
    rows += [(None, None, "x"), (None, None, "alone")]
    warc.write_archives(
        pages(spark, rows + rows[6:10]), output, segment_bytes=101, chunk_bytes=17
    )
    records_df = warc.read_archives(spark, output)

    revisit_targets = {
        (0, None): 1,
        (7, warc_like_body): 9,
        (8, warc_like_body): 9,
        (None, "x"): 3,
    }
    expected = [
        (
            n,
            len((html or "").encode()),
            digest(html),
            "revisit" if refers_to else "response",
            refers_to,
            None,
        )
        for n, _, html in rows
        for refers_to in [revisit_targets.get((n, html))]
    ]
    assert sorted_rows(warc.build_page_index(records_df)) == sorted_rows(expected)
    payloads = {
        bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for _, _, html in rows}

    members = []
    for remaining in (path.read_bytes() for path in Path(output).glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum(b"WARC-Type: continuation" in member for member in members) > 300


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_archives(pages(spark, rows), output, min_revisit_bytes=3)
    index_df = warc.build_page_index(warc.read_archives(spark, output)).select(
        "page_id", "refers_to"
    )
    assert sorted_rows(index_df) == [(1, None), (2, None), (3, 4), (4, None)]


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    message = (
        http_header + b"2;note=x\r\nhe\r\nA\r\nllo\r\nworld\r\n0\r\nTrailer: 1\r\n\r\n"
    )

    def build_segments(record_id: str, total: int = len(message)) -> list[bytes]:
        continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
        return [
            record(
                message[:50], Type="response", Record_ID=record_id, Segment_Number=1
            ),
            record(message[50:63], **continuation_fields, Segment_Number=2),
            record(
                message[63:],
                **continuation_fields,
                Segment_Number=3,
                Segment_Total_Length=total,
            ),
        ]

    valid = build_segments("good")
    invalid = [
        *build_segments("gap")[::2],
        *build_segments("open")[:2],
        *build_segments("long", total=5),
    ]
    invalid.append(record(http_header + b"9\r\nshort\r\n0\r\n\r\n", Record_ID="chunks"))
    invalid.append(
        record(message, Record_ID="digest", Payload_Digest=f"sha1:{digest('other')}")
    )
    (tmp_path / "a.warc").write_bytes(b"".join([valid[2], *invalid, valid[1]]))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid[1] + valid[0] + valid[2][:-20])
    )

    records_df = warc.read_archives(spark, str(tmp_path))
    assert sorted_rows(records_df.select("record_id", "payload", "problem")) == [
        ("chunks", None, "broken chunks"),
        ("digest", b"hello\r\nworld", "wrong digest"),
        ("gap", None, "incomplete segments"),
        ("good", b"hello\r\nworld", None),
        ("long", None, "wrong total length"),
        ("open", None, "incomplete segments"),
        (None, None, "damaged file"),
    ]


def test_unsegmented_records_are_decompressed_and_sent_to_python_only_once(
    spark, output
):
    rows = [(n, "u", f"page {n}") for n in range(20)] + [(20, "u", "long" * 100)]
    warc.write_archives(pages(spark, rows), output, segment_bytes=200)
    plan = get_physical_plan(warc.read_archives(spark, output))
    assert plan.index("Union") < plan.index("MapInArrow")

    segment_numbers = [
        fields.get("warc-segment-number")
        for path in Path(output).glob("*.warc.gz")
        for stream in warc_records.iter_record_streams(
            memoryview(path.read_bytes()), skip_whole=True
        )
        for fields, _ in warc_records.parse_records(stream)
    ]
    assert segment_numbers == ["1", "2", "3"]


def test_reads_mixed_tagged_and_plain_gzip_members_and_reports_corruption(
    spark, tmp_path
):
    def build_member(record_id: str) -> bytes:
        return warc_records.gzip_member(
            record(b"", Record_ID=record_id), is_segment=False
        )

    bad_length_member = (
        build_member("lost")[:16] + b"\xff" * 4 + build_member("lost")[20:]
    )
    plain_member = gzip.compress(record(b"", Record_ID="b"))
    (tmp_path / "mixed.warc.gz").write_bytes(
        build_member("a") + plain_member + build_member("c")
    )
    (tmp_path / "length.warc.gz").write_bytes(
        build_member("d") + bad_length_member + build_member("lost")
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        build_member("e") + build_member("lost")[:-9]
    )
    records_df = warc.read_archives(spark, str(tmp_path)).select("record_id", "problem")
    assert (
        sorted_rows(records_df)
        == [(record_id, None) for record_id in "abcde"] + [(None, "damaged file")] * 2
    )
