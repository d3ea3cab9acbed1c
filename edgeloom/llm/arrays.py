"""NumPy and Arrow utilities for vectorized processing within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Columns = Sequence[np.ndarray]

# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash for each row of the integer columns."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.int64, copy=False).view(np.uint64)
        state *= _MIX_FIRST
        state ^= state >> 32
    state *= _MIX_SECOND
    state ^= state >> 31
    return state.view(np.int64)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``[0, num_buckets)`` without a division."""
    return (hashes.view(np.uint64) >> 33).view(np.int64) * num_buckets >> 31


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Uses a plain sort when each key and its index can be packed into one int64.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable permutation that groups equal rows, and the group offsets within it.

    Rows are sorted by hash, falling back to their values only on hash collisions.
    """
    hashes = hash_rows(*columns) & ((1 << (63 - len(columns[0]).bit_length())) - 1)
    order = stable_argsort(hashes)
    hashes = hashes[order]
    offsets = run_offsets(*(column[order] for column in columns))
    inner_offsets = offsets[1:-1]
    collisions = hashes[inner_offsets][
        hashes[inner_offsets] == hashes[inner_offsets - 1]
    ]
    if len(collisions):
        slots = np.flatnonzero(np.isin(hashes, collisions))
        rows = order[slots]
        order[slots] = rows[
            np.lexsort([*(column[rows] for column in columns), hashes[slots]])
        ]
        offsets = run_offsets(*(column[order] for column in columns))
    return order, offsets


def first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the index of each row's first occurrence.

    A hash table resolves most rows; those that collide are rehashed and retried in a new table.
    """
    rows = np.arange(len(columns[0]))
    hashes = hash_rows(*columns)
    first_indices = rows.copy()
    while len(rows):
        slots = hash_to_bucket(hashes, 2 * len(rows))
        table = np.full(2 * len(rows), len(rows), np.int32)
        np.minimum.at(table, slots, np.arange(len(rows), dtype=np.int32))
        entries = table[slots].astype(np.int64)
        first_indices[rows] = rows[entries]
        misses = np.flatnonzero(
            np.any([column[entries] != column for column in columns], axis=0)
        )
        rows = rows[misses]
        hashes = hash_rows(hashes[misses])
        columns = [column[misses] for column in columns]
    return first_indices


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order and the per-key sums of each of ``values``."""
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in values),
    ]


def merge_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans per key. Input must be sorted by key and start."""
    key_shift = offsets_to_segment_ids(run_offsets(keys)) * (
        int(ends.max(initial=0)) + 1
    )
    max_ends = np.maximum.accumulate(ends + key_shift)
    first_indices = np.flatnonzero(
        starts + key_shift > np.concatenate([[-1], max_ends[:-1]])
    )
    return [
        keys[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    ]


def concatenate(tables: Iterable[Columns]) -> list[np.ndarray]:
    """Concatenate the rows of tables that have the same columns."""
    return [np.concatenate(parts) for parts in zip(*tables)]


def coalesce_tables(tables: Iterable[Columns], rows: int) -> Iterator[list[np.ndarray]]:
    """Combine small tables into batches of at least ``rows`` rows; the last may be smaller."""
    pending, size = [], 0
    for table in tables:
        pending.append(table)
        size += len(table[0])
        if size >= rows:
            batch, pending, size = concatenate(pending), [], 0
            yield batch
    if size:
        yield concatenate(pending)


def texts_to_buffers(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and the offsets of each text within it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``texts_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
