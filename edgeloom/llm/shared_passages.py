"""A cheap prefilter, with no false negatives, for passages duplicated across texts.

The *anchor* (minimizer) of a byte window is the minimum hash of its k-grams, where k is somewhat
shorter than the window. Equal windows have equal anchors, so a window is unique if its anchor occurs
in no other text. Adjacent windows usually share an anchor, giving about one record per ten bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    sizes_to_offsets,
    hash_to_bucket,
    texts_to_buffers,
    concatenate,
    first_occurrence_indices,
    group_rows,
    hash_rows,
    coalesce_tables,
    merge_spans,
    offsets_to_segment_ids,
    concat_ranges,
    texts_from_buffers,
)
from edgeloom.llm.exchange import BUFFER_RECORDS, PACKET_SCHEMA, Exchange, Tables
from edgeloom.llm.scratch import Scratch
from edgeloom.llm.tasks import Batches, slice_batches, map_batches

PASSAGE_SCHEMA = "text_id LONG, doc_id LONG, start LONG, content BINARY, likeness LONG"

# Longer runs of windows are split into multiple passages.
MAX_PASSAGE_WINDOWS = 1 << 14

# An anchor that one task sees this often is a hot key and is treated as shared. To avoid skew, only
# its first record goes to the anchor's shard, for other tasks to match; the rest are spread evenly.
_DENSITY_THRESHOLD = 4
_SLICE_BYTES = 1 << 17
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_passages(texts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Find candidate duplicate passages in ``(content, text_id, doc_id, n_bytes)`` rows.

    The result follows ``PASSAGE_SCHEMA`` and covers every ``length``-byte window that occurs in
    multiple texts, plus a few false positives. Heavily overlapping passages usually have the same
    ``likeness`` hash.
    """
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    estimated_anchors = 2 * total_bytes / (length - _anchor_length(length) + 2)
    exchange = Exchange.sized(texts.sparkSession, estimated_anchors)
    # Keep enough hash bits to limit false positives from collisions to one anchor in a thousand.
    hash_mask = (
        1 << min(63, 8 * math.ceil(math.log2(1000 * (estimated_anchors + 1)) / 8))
    ) - 1

    def partition_anchors(batches: Batches) -> Batches:
        anchor_runs = (
            _anchor_runs(content, ids.to_numpy(), length)
            for content, ids in slice_batches(batches, _SLICE_BYTES)
        )
        for ids, starts, sizes, hashes in coalesce_tables(anchor_runs, BUFFER_RECORDS):
            first_indices = first_occurrence_indices(hashes)
            is_hot = np.bincount(first_indices)[first_indices] >= _DENSITY_THRESHOLD
            rerouted = np.flatnonzero(
                is_hot & (first_indices < np.arange(len(first_indices)))
            )
            shards = hash_to_bucket(hashes, exchange.shards)
            shards[rerouted] = hash_to_bucket(
                hash_rows(ids[rerouted], starts[rerouted]), exchange.shards
            )
            yield exchange.deal(shards, ids, starts, sizes, hashes & hash_mask, is_hot)

    def filter_shared_anchors(_: int, tables: Tables) -> Batches:
        ids, starts, sizes, hashes, is_hot = concatenate(tables)
        order, offsets = group_rows(hashes)
        grouped_ids = ids[order]
        group_starts = offsets[:-1]
        in_multiple_texts = np.minimum.reduceat(
            grouped_ids, group_starts
        ) < np.maximum.reduceat(grouped_ids, group_starts)
        is_shared = is_hot > 0
        is_shared[order[np.repeat(in_multiple_texts, np.diff(offsets))]] = True
        ids = ids[is_shared]
        shards = hash_to_bucket(hash_rows(ids), exchange.shards)
        yield exchange.deal(shards, ids, starts[is_shared], sizes[is_shared])

    def merge_runs(_: int, tables: Tables) -> Batches:
        ids, starts, sizes = concatenate(tables)
        order = np.lexsort([starts, ids])
        runs = merge_spans(ids[order], starts[order], (starts + sizes)[order])
        yield pa.record_batch(runs, ["text_id", "start", "end"])

    def emit_passages(batches: Batches) -> Batches:
        for columns in slice_batches(batches):
            yield _extract_passages(*columns, length)

    anchors_df = map_batches(
        texts.select("content", "text_id"), partition_anchors, PACKET_SCHEMA
    )
    shared_df = exchange.gather(anchors_df, filter_shared_anchors, PACKET_SCHEMA)
    runs_df = exchange.gather(
        shared_df, merge_runs, "text_id LONG, start LONG, end LONG"
    )
    runs_by_text_df = runs_df.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "end")).alias("runs")
    )
    candidates_df = texts.join(scratch.table(runs_by_text_df), "text_id")
    return map_batches(
        candidates_df.select("content", "text_id", "doc_id", "runs"),
        emit_passages,
        PASSAGE_SCHEMA,
    )


def leading_bytes(data: np.ndarray, count: int) -> np.ndarray:
    """Pack the ``count`` bytes (at most 8) starting at each position into one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1)
    return words & np.uint64((1 << 8 * count) - 1)


def doubling_offsets(depth: int, length: int) -> Iterator[int]:
    """Yield the steps that grow a prefix from ``depth`` to ``length``, each at most doubling it."""
    while depth < length:
        yield (offset := min(depth, length - depth))
        depth += offset


def _anchor_length(length: int) -> int:
    return max(1, length * 16 // 25)


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of every complete ``length``-byte window in ``data``."""
    kgram_length = _anchor_length(length)
    hashes = leading_bytes(data, min(8, kgram_length)) * _ODD_MULTIPLIER
    for offset in doubling_offsets(min(8, kgram_length), kgram_length):
        hashes = (hashes[:-offset] ^ hashes[:-offset] >> 32) + hashes[offset:]
        hashes *= _ODD_MULTIPLIER
    for offset in doubling_offsets(1, length - kgram_length + 1):
        hashes = np.minimum(hashes[:-offset], hashes[offset:])
    return hashes[: len(data) - length + 1].view(np.int64)


def _anchor_runs(
    texts: pa.LargeBinaryArray, ids: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return ``(text id, start, window count, anchor hash)`` for each run of equal anchors.

    Every text must be at least ``length`` bytes long.
    """
    data, offsets = texts_to_buffers(texts)
    anchors = _compute_anchors(data, length)
    start_limits = offsets[1:] - length + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = offsets_to_segment_ids(np.searchsorted(boundaries[:-1], offsets))
    valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[text_indices])
    starts = boundaries[valid_runs]
    text_indices = text_indices[valid_runs]
    sizes = boundaries[valid_runs + 1] - starts
    return [
        ids[text_indices],
        starts - offsets[text_indices],
        sizes,
        hash_rows(anchors[starts]),
    ]


def _extract_passages(
    texts: pa.LargeBinaryArray,
    text_ids: pa.Array,
    doc_ids: pa.Array,
    runs: pa.ListArray,
    length: int,
) -> pa.RecordBatch:
    data, offsets = texts_to_buffers(texts)
    run_starts, run_ends = (field.to_numpy() for field in runs.flatten().flatten())
    n_passages = -((run_starts - run_ends) // MAX_PASSAGE_WINDOWS)
    text_indices = np.repeat(
        offsets_to_segment_ids(runs.offsets.to_numpy()), n_passages
    )
    starts = np.repeat(run_starts, n_passages) + MAX_PASSAGE_WINDOWS * concat_ranges(
        np.zeros_like(run_starts), n_passages
    )
    n_windows = np.minimum(
        np.repeat(run_ends, n_passages) - starts, MAX_PASSAGE_WINDOWS
    )
    sizes = n_windows + length - 1
    content = data[concat_ranges(offsets[text_indices] + starts, sizes)]
    content_offsets = sizes_to_offsets(sizes)
    passage_anchors = _compute_anchors(content, length)[
        concat_ranges(content_offsets[:-1], n_windows)
    ].view(np.uint64)
    columns = {
        "text_id": text_ids.take(text_indices),
        "doc_id": doc_ids.take(text_indices),
        "start": starts,
        "content": texts_from_buffers(content, content_offsets).cast(pa.binary()),
        "likeness": hash_rows(
            np.minimum.reduceat(passage_anchors, sizes_to_offsets(n_windows)[:-1])
        ),
    }
    return pa.record_batch(columns)
