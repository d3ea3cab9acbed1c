"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import io
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from edgeloom.llm.tasks import resolve_filesystem
from edgeloom.llm.warc import read_archives, resolve_revisits, write_archives
from edgeloom.llm.warc_records import format_record, parse_records, extract_payload
from edgeloom.workspace import new_shared_path
from tests.llm.corpus import collect_row_counts, with_conflicting_columns
from tests.support import table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HTML_WITH_WARC_HEADERS = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5

# Each case is a page row and the ID of the page it revisits, or None for a response record.
CASES = [
    ((3, "http://a.example/3", HTML_WITH_WARC_HEADERS), None),
    ((3, "http://a.example/3", HTML_WITH_WARC_HEADERS), None),
    ((3, "http://a.example/other", HTML_WITH_WARC_HEADERS), 3),
    ((7, "http://a.example/\r\nWARC-Type: metadata", HTML_WITH_WARC_HEADERS), 3),
    ((None, None, HTML_WITH_WARC_HEADERS), 3),
    ((8, "http://a.example/ü", "x" * 99), None),
    ((9, "", "x" * 99), None),
    ((11, None, "é" * 50), 10),
    ((10, None, "é" * 50), None),
    ((12, None, None), None),
    ((13, None, ""), None),
    ((14, None, "long " * 600_000), None),
]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark):
    path = new_shared_path(spark, "with space")
    pages_df = table(spark, [page for page, _ in CASES], PAGES_SCHEMA)
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    manifest_df = write_archives(
        with_conflicting_columns(pages_df), path, captured_at=captured_at
    )
    resolved_df = resolve_revisits(read_archives(spark, path))
    assert collect_row_counts(
        resolved_df, "page_id", "payload", "record_type", "refers_to"
    ) == Counter(
        (
            page_id,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in CASES
    )

    archives = [
        Path(resolve_filesystem(path)[1], row.name).read_bytes()
        for row in manifest_df.collect()
    ]
    records = list(parse_records(io.BytesIO(gzip.decompress(b"".join(archives)))))
    type_counts = Counter(fields["warc-type"] for fields, _ in records)
    assert type_counts == {"warcinfo": len(archives), "response": 8, "revisit": 4}
    fields_by_record_id = {fields["warc-record-id"]: fields for fields, _ in records}
    for fields, block in records:
        assert fields["warc-date"] == "2024-05-06T00:00:00Z"
        if fields["warc-type"] == "revisit":
            response = fields_by_record_id[fields["warc-refers-to"]]
            assert response["warc-type"] == "response" and len(block) < 100
            assert response["warc-payload-digest"] == fields["warc-payload-digest"]


def test_revisit_without_matching_response_stays_unresolved(spark):
    rows = [
        (1, "revisit", "lost", None),
        (2, "revisit", None, None),
        (3, None, None, None),
    ]
    schema = "page_id BIGINT, record_type STRING, payload_digest STRING, payload BINARY"
    resolved_df = resolve_revisits(table(spark, rows, schema))
    assert collect_row_counts(resolved_df, "*") == Counter((*row, None) for row in rows)


def test_empty_input_creates_directory_and_rejects_overwrite(spark):
    path = new_shared_path(spark, "archives")
    assert write_archives(table(spark, [], PAGES_SCHEMA), path).collect() == []
    assert resolve_revisits(read_archives(spark, path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), path)


def test_parses_folded_headers_and_rejects_malformed_records():
    record = format_record({"Note": "one\r\n\ttwo"}, b"block")
    assert list(parse_records(io.BytesIO(record))) == [
        ({"note": "one two", "content-length": "5"}, b"block")
    ]
    # These records are intentionally malformed.
    for malformed_record in (record[:-6], record[:20], b"junk\r\n" + record):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(malformed_record)))


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"3\r\n<p>\r\nA;note=1\r\n1\r\n\r\n2</p>\r\n0\r\nTag: x\r\n\r\n",
            b"<p>1\r\n\r\n2</p>",
        ),
        (b"3\n<p>\n0\n\n", b"<p>"),
        (b"0\r\n\r\n", b""),
        (b"3\r\n<p>\r\nffffffffffffffffff\r\ncut o", b"<p>cut o"),
        (b"<p>joined by the crawler</p>", b"<p>joined by the crawler</p>"),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    fields = {"content-type": "application/http; msgtype=response"}
    status = b"HTTP/1.1 200 OK"
    assert (
        extract_payload(
            fields, status + b"\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
        )
        == payload
    )
    assert (
        extract_payload(
            fields, status + b"\ntransfer-encoding: chunked\nA: b\n\n" + body
        )
        == payload
    )
    body_with_header_text = b"\nTransfer-Encoding: chunked\r\n\r\n" + body
    assert (
        extract_payload(fields, status + b"\r\n\r\n" + body_with_header_text)
        == body_with_header_text
    )
