"""Rank passage suffixes by their leading bytes using distributed prefix doubling.

A suffix's initial rank is its first eight bytes. Each step pairs a position's rank with the rank
at a growing offset, sorts the pairs across the cluster, and assigns equal pairs the same new rank:
the minimum position with that pair. Suffixes with a unique rank are excluded from later steps, and
the last step ends exactly at the target length.

Passages are packed into blocks, with similar passages co-located. Each block deduplicates its pairs
before the shuffle, so even a string shared by a third of all documents costs one record per block.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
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
    run_offsets,
)
from edgeloom.llm.exchange import (
    BUFFER_RECORDS,
    PACKET_SCHEMA,
    Exchange,
    Tables,
    pack_shard,
    unpack_batches,
)
from edgeloom.llm.scratch import Scratch
from edgeloom.llm.shared_passages import leading_bytes
from edgeloom.llm.tasks import Batches, slice_batches, map_batches

BLOCK_BYTES = 1 << 19

# A global position is a block id followed by this many bits for the index within the block.
_POSITION_BITS = 24
_INITIAL_DEPTH = 8

SPAN_SCHEMA = "text_id LONG, start LONG, end LONG"


def find_repeated_spans(
    passages: DataFrame, length: int, scratch: Scratch, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return spans covering every ``length``-byte window that also occurs in a lower ``doc_id``.

    The result has schema ``SPAN_SCHEMA``. Spans within a passage are disjoint; spans from adjacent
    passages may overlap.
    """
    spark = passages.sparkSession
    exchange = Exchange.sized(
        spark, passages.agg(F.sum(F.length("content"))).first()[0] or 0
    )
    step = _DoublingStep(min(_INITIAL_DEPTH, length), length, exchange, exchange)
    blocks = scratch.table(
        step.first_blocks(passages, exchange.tasks(spark), block_bytes)
    )
    step = replace(
        step, returning=Exchange(1 + (blocks.agg(F.max("shard")).first()[0] or 0))
    )
    while not step.is_last:
        blocks = scratch.table(step.run(blocks))
        step = step.following
    return step.run(blocks)


class _Block(NamedTuple):
    """Passages, each followed by a separator byte, with two run-length encoded columns.

    ``values`` initially holds the raw bytes, and later each position minus its rank. ``twins``
    holds the distance back to the first occurrence of the position's rank pair in the block, or -1
    for a suffix that is no longer active.
    """

    sizes: np.ndarray
    text_ids: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    values: np.ndarray
    twins: np.ndarray

    @classmethod
    def of(cls, columns: list[np.ndarray]) -> _Block:
        *metadata, values, value_runs, backrefs, backref_runs = columns
        if len(value_runs):
            values = np.repeat(values, value_runs)
        return cls(*metadata, values, np.repeat(backrefs - 1, backref_runs))

    def packet(self, block_id: int) -> pa.RecordBatch:
        is_text = self.values.dtype == np.uint8
        values = (
            (self.values, self.sizes[:0])
            if is_text
            else _run_length_encode(self.values)
        )
        return pack_shard(
            block_id, *self[:4], *values, *_run_length_encode(self.twins + 1)
        )


@dataclass(frozen=True)
class _DoublingStep:
    """Extends the ranked prefix from ``depth`` bytes to ``min(2 * depth, length)`` bytes."""

    depth: int
    length: int
    sorting: Exchange
    returning: Exchange

    @property
    def offset(self) -> int:
        return min(self.depth, self.length - self.depth)

    @property
    def is_last(self) -> bool:
        """True for the final step, which finds each pair's minimum ``doc_id``, not position."""
        return self.depth + self.offset == self.length

    @property
    def following(self) -> _DoublingStep:
        return replace(self, depth=self.depth + self.offset)

    def first_blocks(
        self, passages: DataFrame, n_partitions: int, block_bytes: int
    ) -> DataFrame:
        """Sort passages by their similarity key (``likeness``) and pack them into blocks."""

        def pack_blocks(batches: Batches) -> Batches:
            for slice_index, (content, *columns) in enumerate(
                slice_batches(batches, block_bytes)
            ):
                data, offsets = texts_to_buffers(content)
                sizes = np.diff(offsets)
                active = np.arange(len(data)) + self.depth < np.repeat(
                    offsets[1:], sizes
                )
                backrefs = self._twins(
                    leading_bytes(data, self.depth).view(np.int64), active
                )
                block = _Block(
                    sizes, *(column.to_numpy() for column in columns), data, backrefs
                )
                yield block.packet(
                    slice_index * n_partitions + TaskContext.get().partitionId()
                )

        sort_keys = ["likeness", "text_id", "start"]
        ordered = passages.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        delimited = ordered.select(
            F.concat("content", F.lit(b"\0")), "text_id", "doc_id", "start"
        )
        return map_batches(delimited, pack_blocks, PACKET_SCHEMA)

    def run(self, blocks: DataFrame) -> DataFrame:
        """Return the blocks for the next step, or the repeated spans if this is the last step."""
        pairs = map_batches(blocks, self._send, PACKET_SCHEMA)
        updates = self.sorting.gather(pairs, self._rerank, PACKET_SCHEMA)
        schema = SPAN_SCHEMA if self.is_last else PACKET_SCHEMA
        return self.returning.gather(updates, self._receive, schema, [blocks])

    def _twins(self, ranks: np.ndarray, active: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(
            active[: len(active) - self.offset] & active[self.offset :]
        )
        backrefs = np.full(len(active), -1, np.int32)
        first_indices = first_occurrence_indices(
            ranks[indices], ranks[indices + self.offset]
        )
        backrefs[indices] = indices - indices[first_indices]
        return backrefs

    def _pairs(self, block_id: int, block: _Block) -> list[np.ndarray]:
        """Return the position and both ranks of each distinct pair in a block."""
        first_indices = np.flatnonzero(block.twins == 0)
        base = block_id << _POSITION_BITS
        pair_indices = first_indices, first_indices + self.offset
        if self.depth <= _INITIAL_DEPTH:
            prefixes = leading_bytes(block.values.astype(np.uint8), self.depth).view(
                np.int64
            )
            columns = [
                base + first_indices,
                *(prefixes[indices] for indices in pair_indices),
            ]
        else:
            columns = [
                base + first_indices,
                *(base + indices - block.values[indices] for indices in pair_indices),
            ]
        return (
            [*columns, _min_doc_ids(block)[first_indices]] if self.is_last else columns
        )

    def _send(self, batches: Batches) -> Batches:
        pairs = (
            self._pairs(block_id, _Block.of(block))
            for block_id, block in unpack_batches(batches)
        )
        for positions, left, right, *doc_ids in coalesce_tables(
            pairs, BUFFER_RECORDS // 2
        ):
            shards = hash_to_bucket(hash_rows(right, left), self.sorting.shards)
            yield self.sorting.deal(shards, positions, left, right, *doc_ids)

    def _rerank(self, _: int, tables: Tables) -> Batches:
        """For pairs shared across blocks, send each block the minimum position or ``doc_id``."""
        positions, left, right, *doc_ids = concatenate(tables)
        order, offsets = group_rows(left, right)
        sizes = np.diff(offsets)
        tied = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        labels = (doc_ids[0] if self.is_last else positions).copy()
        labels[tied] = np.repeat(
            np.minimum.reduceat(labels[tied], sizes_to_offsets(sizes)[:-1]), sizes
        )
        tied.sort()
        yield self.returning.deal(
            positions[tied] >> _POSITION_BITS, positions[tied], labels[tied]
        )

    def _receive(self, block_id: int, tables: Tables) -> Batches:
        block = _Block.of(next(tables))
        base = block_id << _POSITION_BITS
        indices = np.arange(len(block.twins))
        first_indices = indices - np.maximum(block.twins, 0)
        labels = _min_doc_ids(block) if self.is_last else base + indices
        tied = np.zeros(len(indices), bool)
        for positions, min_labels in coalesce_tables(tables, BUFFER_RECORDS):
            labels[positions - base], tied[positions - base] = min_labels, True
        labels = labels[first_indices]
        if self.is_last:
            yield self._spans(
                block, np.flatnonzero(labels < np.repeat(block.doc_ids, block.sizes))
            )
        else:
            tied[first_indices[block.twins > 0]] = True
            backrefs = self.following._twins(labels, tied[first_indices])
            yield block._replace(values=base + indices - labels, twins=backrefs).packet(
                block_id
            )

    def _spans(self, block: _Block, windows: np.ndarray) -> pa.RecordBatch:
        offsets = sizes_to_offsets(block.sizes)
        runs = run_offsets(windows - np.arange(len(windows)))
        starts = windows[runs[:-1]]
        ends = windows[runs[1:] - 1] + self.length
        passages, starts, ends = merge_spans(
            np.searchsorted(offsets, starts, "right") - 1, starts, ends
        )
        shift = block.starts[passages] - offsets[passages]
        spans = [block.text_ids[passages], starts + shift, ends + shift]
        return pa.record_batch(spans, ["text_id", "start", "end"])


def _min_doc_ids(block: _Block) -> np.ndarray:
    """Return each position's ``doc_id``, with each pair's minimum at its first occurrence."""
    doc_ids = np.repeat(block.doc_ids, block.sizes)
    duplicates = np.flatnonzero(block.twins > 0)
    np.minimum.at(doc_ids, duplicates - block.twins[duplicates], doc_ids[duplicates])
    return doc_ids


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)
