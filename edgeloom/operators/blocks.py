"""NumPy and Arrow operations that a task runs on one block of an ``EdgeMatrix``.

An edge is stored in the block of its ``near`` endpoint; its ``far`` endpoint belongs to a ``peer``
block. Blocks exchange the far endpoint ids once, so later messages carry only values. All id lists
are sorted, which keeps a block's layout deterministic when it is recomputed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from types import SimpleNamespace as Parts

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

CHUNK_ROWS = 500_000

_EDGE_KEYS = ["from_hub", "peer", "near", "far"]

Batches = Iterator[pa.RecordBatch]


def cut_by_block(merge: str | None, batches: Batches) -> Batches:
    """Partition rows into ``(block, rows)`` records, each holding a Parquet chunk of one block.

    ``merge`` names the aggregate function used to combine parallel edges within a chunk.
    """
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= CHUNK_ROWS:
            yield _split_by_block(buffered, merge)
            buffered, row_count = [], 0
    if row_count:
        yield _split_by_block(buffered, merge)


def as_streams(table: pa.Table) -> list[tuple[bytes]]:
    """Serialize ``table`` to one Arrow IPC stream row per chunk, readable by ``read_streams``."""
    return [
        (_written(table.slice(offset, CHUNK_ROWS)),)
        for offset in range(0, len(table), CHUNK_ROWS)
    ]


def read_streams(batches: Batches) -> Batches:
    """Deserialize a column of Arrow IPC streams into record batches."""
    for batch in batches:
        for stream in batch.column(0):
            yield from pa.ipc.open_stream(stream.as_py())


def each_block(work: Callable, items: Iterable[tuple]) -> Iterator:
    """Group ``(block, (role, part))`` items by block and role, and call ``work`` on each block."""
    parts_by_block = defaultdict(lambda: defaultdict(list))
    for block, (role, part) in items:
        parts_by_block[block][role].append(part)
    for block, parts in parts_by_block.items():
        yield from work(block, parts)


def name_far_ends(no_edges: pa.Table, block: int, parts: dict) -> Iterator[tuple]:
    """Send each peer the ids of its vertices that are targets or hub sources of these edges."""
    for from_hub in (False, True):
        _, far_ids, edges = _edges(parts["edges"], no_edges, from_hub)
        totals = np.bincount(edges.far, edges.values[0], edges.far_count)
        for peer, span in edges.spans.items():
            ids = pa.concat_arrays([far_ids[span]])
            message = (
                ("hubs", (block, ids, totals[span]))
                if from_hub
                else ("targets", (block, ids))
            )
            yield peer, message


def receiving_half(no_edges: pa.Table, block: int, parts: dict) -> Iterator[tuple]:
    """Build the block's receive-side layout: ``ids``, ``targets`` per peer and edges from hubs."""
    near_ids, _, edges = _edges(parts["edges"], no_edges, True)
    id_chunks = [message[1] for message in parts["targets"] + parts["hubs"]]
    for role, column in (("edges", "near"), ("rows", "id")):
        id_chunks += (
            _deserialize_tables(parts[role], [column])[column].chunks
            if parts[role]
            else []
        )
    ids = pc.unique(pa.chunked_array(id_chunks)).sort()
    edges.near, *target_indices = _lookup_indices(
        ids, near_ids, *(target_ids for _, target_ids in parts["targets"])
    )
    targets = {
        peer: indices for (peer, _), indices in zip(parts["targets"], target_indices)
    }
    yield block, ("receiving", Parts(ids=ids, edges=edges, targets=targets))


def sending_half(no_edges: pa.Table, block: int, parts: dict) -> Iterator[tuple]:
    """Build the block's send-side layout: outgoing edges, ``hubs`` per peer and ``out_totals``."""
    ids = parts["receiving"][0].ids
    near_ids, _, edges = _edges(parts["edges"], no_edges, False)
    edges.near, *hub_indices = _lookup_indices(
        ids, near_ids, *(hub_ids for _, hub_ids, _ in parts["hubs"])
    )
    out_totals = np.bincount(edges.near, edges.values[0], len(ids)).astype(float)
    hubs = {}
    for (peer, _, totals), indices in zip(parts["hubs"], hub_indices):
        hubs[peer] = indices
        out_totals[indices] += totals
    yield block, ("sending", Parts(edges=edges, hubs=hubs, out_totals=out_totals))


def in_order_of(ids: pa.Array, streams: Sequence[bytes], no_rows: pa.Table) -> pa.Table:
    """Return the rows of ``streams`` aligned to ``ids``, with all-null rows for missing ids."""
    rows = _deserialize_tables(streams) if streams else no_rows
    return rows.take(pc.index_in(ids, rows["id"].combine_chunks()))


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """Convert ``column`` to a NumPy array, filling nulls with zero or false."""
    return column.fill_null(pa.scalar(0).cast(column.type)).to_numpy().copy()


def send_contributions(
    send_layout: Parts, vectors: np.ndarray, dtype: type
) -> Iterator[tuple]:
    """Distribute each vertex's values over its outgoing edges, pre-aggregating by target."""
    edges = send_layout.edges
    contributions = vectors / np.where(
        send_layout.out_totals == 0, 1, send_layout.out_totals
    )
    sums = _sparse_matmul(
        contributions, edges.near, edges.values[0], edges.far, edges.far_count
    )
    for peer, span in edges.spans.items():
        yield peer, (
            False,
            _serialize_table(pa.table({"sum": sums[:, span].astype(dtype).ravel()})),
        )
    for peer, indices in send_layout.hubs.items():
        yield peer, (True, contributions[:, indices])


def sum_contributions(
    receive_layout: Parts, messages: Sequence[tuple], width: int
) -> np.ndarray:
    """Sum the ``send_contributions`` messages from all blocks for each vertex."""
    edges = receive_layout.edges
    size = len(receive_layout.ids)
    sums = np.zeros((width, size))
    hub_contributions = np.zeros((width, edges.far_count))
    for peer, (from_hub, values) in messages:
        if from_hub:
            hub_contributions[:, edges.spans[peer]] = values
        else:
            partial_sums = _deserialize_tables([values])["sum"].to_numpy()
            sums[:, receive_layout.targets[peer]] += partial_sums.reshape(width, -1)
    return sums + _sparse_matmul(
        hub_contributions, edges.far, edges.values[0], edges.near, size
    )


def send_candidate_labels(send_layout: Parts, label: Parts) -> Iterator[tuple]:
    """Send candidates from ``fresh`` labels: each of their ``fields`` plus one edge value."""
    if not label.fresh.any():
        return
    edges = send_layout.edges
    has_candidate, best = _min_by_index(
        *_compute_candidate_labels(edges, edges.near, edges.far, label), edges.far_count
    )
    message_kinds = (False, edges.spans, has_candidate, best), (
        True,
        send_layout.hubs,
        label.fresh,
        label.fields,
    )
    for from_hub, peers, present, fields in message_kinds:
        for peer, indices in peers.items():
            if (mask := present[indices]).any():
                yield peer, (
                    from_hub,
                    np.packbits(mask),
                    fields[:, indices].compress(mask, 1),
                )


def relax_labels(
    receive_layout: Parts, label: Parts, messages: Sequence[tuple], step: int
) -> None:
    """Relax ``label`` in place with the minimum received candidates. ``hops`` of -1 means null."""
    edges = receive_layout.edges
    size = len(receive_layout.ids)
    label.fresh = np.zeros(size, bool)
    if not messages:
        return
    hub_label = Parts(fresh=np.zeros(edges.far_count, bool), addends=label.addends)
    hub_label.fields, candidates = (
        np.zeros((len(label.fields), edges.far_count), np.int64),
        [],
    )
    for peer, (from_hub, packed_mask, fields) in messages:
        indices = np.flatnonzero(np.unpackbits(packed_mask).view(bool))
        if from_hub:
            indices += edges.spans[peer].start
            hub_label.fresh[indices], hub_label.fields[:, indices] = True, fields
        else:
            candidates.append((receive_layout.targets[peer][indices], fields))
    candidates.append(
        _compute_candidate_labels(edges, edges.far, edges.near, hub_label)
    )
    has_candidate, best = _min_by_index(*map(np.hstack, zip(*candidates)), size)
    is_lower = False
    for new, current in zip(best[::-1], label.fields[::-1]):
        is_lower = (new < current) | ((new == current) & is_lower)
    label.fresh = has_candidate & (is_lower | (label.hops < 0))
    label.fields = np.where(label.fresh, best, label.fields)
    label.hops = np.where(label.fresh, step, label.hops)


def send_predecessors(
    send_layout: Parts, label: Parts, ids: np.ndarray
) -> Iterator[tuple]:
    """Resend the converged costs as candidates, with their hop counts and sender ids."""
    fields = np.stack([label.fields[0], label.hops + 1, ids])
    return send_candidate_labels(
        send_layout, Parts(fields=fields, fresh=label.hops >= 0, addends=label.addends)
    )


def select_predecessors(
    receive_layout: Parts, label: Parts, messages: Sequence[tuple]
) -> pa.Array:
    """Return the smallest id from ``send_predecessors`` matching each vertex's cost and hops."""
    size = len(receive_layout.ids)
    best = Parts(fields=np.zeros((3, size), np.int64), hops=np.full(size, -1))
    best.addends = label.addends
    relax_labels(receive_layout, best, messages, 0)
    cost, hops, sender = best.fields
    return pa.array(
        sender, mask=~best.fresh | (cost != label.fields[0]) | (hops != label.hops)
    )


def _sparse_matmul(
    vectors: np.ndarray,
    src_indices: np.ndarray,
    values: np.ndarray,
    dst_indices: np.ndarray,
    size: int,
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(dst_indices, vector[src_indices] * values, size)
            for vector in vectors
        ]
    )


def _compute_candidate_labels(
    edges: Parts, src_indices: np.ndarray, dst_indices: np.ndarray, label: Parts
) -> tuple[np.ndarray, np.ndarray]:
    active_edges = np.flatnonzero(label.fresh[src_indices])
    for addend in edges.usable.keys() & label.addends:
        active_edges = active_edges[edges.usable[addend][active_edges]]
    candidates = label.fields.take(src_indices[active_edges], 1)
    for field_values, addend in zip(candidates, label.addends):
        edge_values = edges.values[addend][active_edges]
        sums = field_values + edge_values
        if ((sums < field_values) != (edge_values < 0)).any():
            raise OverflowError("a sum along a path does not fit in 64 bits")
        field_values[:] = sums
    return dst_indices[active_edges], candidates


def _min_by_index(
    indices: np.ndarray, candidates: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the indices that have a candidate, and the lexicographic minimum of each."""
    has_candidate = np.zeros(size, bool)
    has_candidate[indices] = True
    best = np.full((len(candidates), size), np.iinfo(np.int64).max)
    for field in range(len(candidates)):
        if field:
            tied = candidates[field - 1] == best[field - 1][indices]
            indices = indices[tied]
            candidates = candidates.compress(tied, 1)
        np.minimum.at(best[field], indices, candidates[field])
    return has_candidate, best


def _edges(
    streams: Sequence[bytes], no_edges: pa.Table, from_hub: bool
) -> tuple[pa.Array, pa.Array, Parts]:
    """Load hub or non-hub edges as (near id per edge, distinct far ids by peer, edge arrays)."""
    rows = _deserialize_tables(streams) if streams else no_edges
    rows = rows.filter(pc.equal(rows["from_hub"], from_hub))
    encoded = rows["far"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    far_count = len(encoded.dictionary)
    peers = np.empty(far_count, np.int32)
    code_to_index = np.empty(far_count, np.int32)
    peers[codes] = rows["peer"].to_numpy()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    order = order[np.argsort(peers[order], kind="stable")]
    code_to_index[order] = np.arange(far_count)
    value_cols = rows.drop_columns(_EDGE_KEYS).columns
    edges = Parts(
        far=code_to_index[codes],
        far_count=far_count,
        spans=_spans(peers[order]),
        values=[numbers(column) for column in value_cols],
        usable={
            i: numbers(column.is_valid())
            for i, column in enumerate(value_cols)
            if column.null_count
        },
    )
    return rows["near"].combine_chunks(), encoded.dictionary.take(order), edges


def _lookup_indices(ids: pa.Array, *key_arrays: pa.Array) -> list[np.ndarray]:
    indices = pc.index_in(
        pa.concat_arrays([keys.cast(ids.type) for keys in key_arrays]), ids
    )
    return np.split(
        indices.to_numpy(), np.cumsum([len(keys) for keys in key_arrays])[:-1]
    )


def _spans(blocks: np.ndarray) -> dict[int, slice]:
    runs = (
        part.tolist()
        for part in np.unique(blocks, return_index=True, return_counts=True)
    )
    return {block: slice(start, start + count) for block, start, count in zip(*runs)}


def _split_by_block(
    batches: Sequence[pa.RecordBatch], merge: str | None
) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches)
    if merge:
        keys = ["block", *_EDGE_KEYS]
        aggregations = [(name, merge) for name in rows.column_names if name not in keys]
        rows = rows.group_by(keys, use_threads=False).aggregate(aggregations)
    rows = rows.combine_chunks().sort_by("block")
    spans, rows = _spans(rows["block"].to_numpy()), rows.drop_columns("block")
    streams = [_serialize_table(rows[span]) for span in spans.values()]
    return pa.record_batch(
        {"block": pa.array(list(spans), pa.int32()), "rows": streams}
    )


def _written(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _serialize_table(table: pa.Table) -> bytes:
    """Serialize ``table`` to Parquet, which shrinks numeric data that shuffle compression can't."""
    sink, encodings = pa.BufferOutputStream(), {}
    for field in table.schema:
        if pa.types.is_integer(field.type) or pa.types.is_floating(field.type):
            encodings[field.name] = "BYTE_STREAM_SPLIT"
        elif pa.types.is_string(field.type):
            encodings[field.name] = "DELTA_LENGTH_BYTE_ARRAY"
    options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": False,
    }
    pq.write_table(table, sink, column_encoding=encodings, **options)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(
    streams: Sequence[bytes], columns: Sequence[str] | None = None
) -> pa.Table:
    files = (pq.ParquetFile(pa.BufferReader(stream)) for stream in streams)
    return pa.concat_tables(file.read(columns, use_threads=False) for file in files)
