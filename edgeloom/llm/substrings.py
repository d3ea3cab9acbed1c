"""Exact substring deduplication across documents (Lee et al., 2022)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    sizes_to_offsets,
    texts_to_buffers,
    to_list_array,
    merge_spans,
    offsets_to_segment_ids,
    segment_sums,
    to_struct_array,
    texts_from_buffers,
)
from edgeloom.llm.columns import (
    join_results,
    text_bytes,
    text_digest,
    unused_column_name,
)
from edgeloom.llm.prefix_doubling import BLOCK_BYTES, find_repeated_spans
from edgeloom.llm.scratch import Scratch, settle
from edgeloom.llm.shared_passages import find_shared_passages
from edgeloom.llm.tasks import annotate

_SPAN_LIST_TYPE = "ARRAY<STRUCT<start: LONG, end: LONG>>"
_RESULT_SCHEMA = (
    f"n_bytes LONG, n_removed LONG, removed_spans {_SPAN_LIST_TYPE}, kept_bytes BINARY"
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Matches are computed on the original input, may overlap, and never cross document boundaries.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans`` (zero-based, exclusive ``end``)
    and ``kept_bytes``, which is binary because a span may split a multibyte character. Hashes only
    prefilter unique content: removed text is either compared byte for byte or is a whole-text
    duplicate by SHA-256. ``block_bytes`` is roughly how much text a task ranks at once.

    Null texts are treated as empty. Documents with a null id are excluded from matching. Rows with
    the same id are never matched against each other, and repeats within a text are ignored. Empty
    input gives an empty result. Existing columns with the same name as an output column are
    replaced.
    """
    if not 0 < length <= block_bytes <= 16 * BLOCK_BYTES:
        raise ValueError(f"expected 0 < length <= block_bytes <= {16 * BLOCK_BYTES}")
    doc_id = F.col("doc_id").cast("long")
    match_col = unused_column_name(docs)
    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as prefilter_scratch:
            texts_df = prefilter_scratch.table(_deduplicate_texts(docs, length))
            passages_df = scratch.table(
                find_shared_passages(texts_df, length, prefilter_scratch)
            )
            keys_df = scratch.table(texts_df.select("key", "text_id", "doc_id"))
        grouped_spans = find_repeated_spans(
            passages_df, length, scratch, block_bytes
        ).groupBy("text_id")
        spans_df = grouped_spans.agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
        match_struct = F.struct("doc_id", "spans").alias(match_col)
        matches_df = settle(
            keys_df.join(spans_df, "text_id", "left").select("key", match_struct)
        )

    full_span = F.array(F.struct(F.lit(0), F.octet_length("text"))).cast(
        _SPAN_LIST_TYPE
    )
    min_doc_id = F.col(match_col)["doc_id"]
    matched_spans = F.col(match_col)["spans"]
    removed_spans = F.when(doc_id > min_doc_id, full_span).when(
        doc_id == min_doc_id, matched_spans
    )
    inputs = [text_bytes(), F.coalesce(removed_spans, F.array().cast(_SPAN_LIST_TYPE))]
    return annotate(
        join_results(docs, text_digest(), matches_df),
        _remove_spans,
        _RESULT_SCHEMA,
        inputs,
    ).drop(match_col)


def _deduplicate_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate texts of at least ``min_bytes``, keeping the smallest ``doc_id`` of each.

    Each distinct text is assigned a unique ``text_id``.
    """
    eligible_df = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    grouped_by_digest = eligible_df.groupBy(text_digest().alias("key"))
    min_doc_id = F.min(F.col("doc_id").cast("long")).alias("doc_id")
    texts_df = grouped_by_digest.agg(min_doc_id, F.first(text_bytes()).alias("content"))
    return texts_df.withColumns(
        {"text_id": F.monotonically_increasing_id(), "n_bytes": F.length("content")}
    )


def _remove_spans(texts: pa.LargeBinaryArray, spans: pa.ListArray) -> pa.StructArray:
    data, offsets = texts_to_buffers(texts)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    text_indices, starts, ends = merge_spans(
        offsets_to_segment_ids(spans.offsets.to_numpy()), starts, ends
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    n_removed = segment_sums(ends - starts, span_offsets)
    boundaries = np.stack([starts, ends], axis=1) + offsets[text_indices, None]
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return to_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=n_removed,
        removed_spans=to_list_array(
            to_struct_array(start=starts, end=ends), span_offsets
        ),
        kept_bytes=texts_from_buffers(
            kept_bytes, sizes_to_offsets(np.diff(offsets) - n_removed)
        ),
    )
