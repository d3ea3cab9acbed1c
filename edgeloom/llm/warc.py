"""Read and write WARC archives that deduplicate payloads using revisit records."""

from __future__ import annotations

import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.llm.columns import join_results, text_bytes, unused_column_name
from edgeloom.llm.scratch import Scratch, freeing_shuffles
from edgeloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    resolve_filesystem,
    map_batches,
    published_file,
)
from edgeloom.llm.warc_records import (
    format_record,
    format_http_head,
    parse_records,
    extract_payload,
)
from edgeloom.operators.joins import lookup
from edgeloom.sources.files import Folder
from edgeloom.workspace import write_table

RECORD_SCHEMA = """
    page_id LONG, url STRING, record_id STRING, record_type STRING, captured_at STRING,
    payload_digest STRING, payload BINARY
"""

# The standard WARC profile URI for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = "name STRING, n_responses LONG, n_revisits LONG"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder of ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    the response and the rest become revisits. This shuffles only headers, by digest. All headers
    are newly generated and dated ``captured_at`` (default: now), and each record is a separate gzip
    member. Returns the ``manifest`` table, which lists the files once all have been written.

    A null ``html`` is written as an empty payload, a null ``url`` is omitted, and invalid URI
    characters are percent-encoded. Null ids sort last, and the url breaks ties between equal ids.
    Duplicate rows produce duplicate records, empty input produces no archives, and extra columns
    are ignored. Raises ``FileExistsError`` if the folder is not empty.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, path)
    if folder.names("."):
        raise FileExistsError(f"{path} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = folder.uri

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in _iter_rows(batch))
        if first_row := next(rows, None):
            summary = _write_archive(
                uri, chain([first_row], rows), date, compression_level
            )
            yield pa.RecordBatch.from_pylist([summary])

    payload = text_bytes("html")
    key = F.struct(
        F.col("page_id").cast("long").alias("page_id"), "url", _digest(payload)
    )
    keyed_pages = pages.select(key.alias("key"), payload.alias("payload"))
    with Scratch(spark) as scratch, freeing_shuffles(spark):
        dedup_candidates = keyed_pages.where(F.length("payload") >= min_revisit_bytes)
        revisits = scratch.table(
            _find_revisits(scratch.table(dedup_candidates.select("key")))
        )
        manifest = map_batches(
            lookup(keyed_pages, revisits, "key", "left"),
            write_partition,
            _MANIFEST_SCHEMA,
        )
        return write_table(manifest, f"{folder.path}/manifest")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    The result follows ``RECORD_SCHEMA``. Each file is streamed by one task. Revisit payloads and
    missing headers are null, and other record types are skipped. A corrupt file fails the job.
    """
    folder = Folder(spark, path)
    names = [name for name in folder.names(".") if name.endswith((".warc", ".warc.gz"))]
    broadcast_names = spark.sparkContext.broadcast(names)
    uri = folder.uri
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        for file_index in (
            index for batch in batches for index in batch[0].to_pylist()
        ):
            for rows in _read_archive(
                f"{uri}/{quote(broadcast_names.value[file_index])}"
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        spark.range(0, len(names), 1, max(1, len(names))), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, content: str = "payload") -> DataFrame:
    """Fill in each revisit's ``content`` from the response with the same digest, and add that
    response's ``page_id`` as ``refers_to``. If several responses match, the lowest id is used.

    Both columns are null if no response matches. Responses keep their content and get a null
    ``refers_to``.
    """
    is_revisit = F.col("record_type") == "revisit"
    original_col = unused_column_name(records)
    revisit_digests = records.where(is_revisit).select("payload_digest").distinct()
    responses = records.where(F.col("record_type") == "response")
    candidate_struct = F.struct(
        F.isnull("page_id"), "page_id", F.col(content).alias("content")
    )
    candidates = responses.select(
        "payload_digest", candidate_struct.alias(original_col)
    )
    originals = (
        lookup(candidates, revisit_digests, "payload_digest", "left_semi")
        .groupBy(F.col("payload_digest").alias("key"))
        .agg(F.min(original_col).alias(original_col))
    )
    revisits = join_results(
        records.where(is_revisit), F.col("payload_digest"), originals
    )
    resolved_cols = {
        content: F.col(original_col)["content"],
        "refers_to": F.col(original_col)["page_id"],
    }
    non_revisits = records.where(~is_revisit.eqNullSafe(True)).withColumn(
        "refers_to", F.lit(None)
    )
    return revisits.withColumns(resolved_cols).drop(original_col).union(non_revisits)


def _digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256)).alias("digest")


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return ``(key, original)`` for each page that duplicates an earlier page's payload."""
    by_digest = headers.select("key", "key.digest")
    first_key = F.min(F.struct(F.isnull("key.page_id"), "key"))["key"].alias("original")
    duplicates = (
        by_digest.groupBy("digest")
        .agg(first_key, F.count("*").alias("n"))
        .where("n > 1")
    )
    pairs = lookup(by_digest, duplicates, "digest").select("key", "original")
    return pairs.where(F.col("key") != F.col("original")).distinct()


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference its response."""
    digest = hashlib.sha256(repr(key_parts).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=4)}>"


def _target(page: dict) -> str | None:
    return page["url"] and quote(page["url"], safe=string.punctuation)


def _format_page_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, *page.values()),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return format_record(fields, format_http_head(len(payload)) + payload)
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(date, *original.values())
    fields["WARC-Refers-To-Target-URI"] = _target(original)
    fields["WARC-Refers-To-Date"] = date
    return format_record(fields, format_http_head(len(payload)))


def _write_archive(
    uri: str, rows: Iterator[dict], date: str, compression_level: int
) -> dict:
    filename = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
    summary = {"name": filename, "n_responses": 0, "n_revisits": 0}
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, uri, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with published_file(uri, filename) as archive:

        def write_record(record: bytes) -> None:
            archive.write(
                zlib.compress(record, compression_level, wbits=16 + zlib.MAX_WBITS)
            )

        write_record(
            format_record(
                warcinfo, b"software: edgeloom\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        for row in rows:
            write_record(
                _format_page_record(row["key"], row["payload"], row["original"], date)
            )
            summary["n_revisits" if row["original"] else "n_responses"] += 1
    return summary


def _read_archive(uri: str) -> Iterator[list[dict]]:
    filesystem, path = resolve_filesystem(uri)
    rows, batch_bytes = [], 0
    with io.BufferedReader(filesystem.open_input_stream(path), SLICE_BYTES) as stream:
        for fields, block in parse_records(stream):
            record_type = fields.get("warc-type")
            if record_type not in ("response", "revisit"):
                continue
            row = {
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields.get("warc-target-uri"),
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "captured_at": fields.get("warc-date"),
                "payload_digest": fields.get("warc-payload-digest"),
                "payload": (
                    extract_payload(fields, block)
                    if record_type == "response"
                    else None
                ),
            }
            rows.append(row)
            batch_bytes += len(block) + len(fields)
            if batch_bytes >= SLICE_BYTES:
                yield rows
                rows, batch_bytes = [], 0
    yield rows
