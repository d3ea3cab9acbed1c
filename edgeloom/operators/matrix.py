"""Block-partitioned sparse edge matrix for iterative numeric algorithms on large graphs.

A row-based superstep joins, hashes and shuffles an id with every message. Here ids are resolved
once, and each superstep is a matrix-vector product: Spark shuffles one array per pair of blocks,
while the edges and the state stay in their cached partitions.

Vertices are hash-partitioned into blocks. Edges are partitioned by source, so a block's messages to
the same target are combined before the shuffle. The edges of a hub (a high-degree source) are
partitioned by target instead, and the hub's value is sent to those blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType

from edgeloom.operators import blocks
from edgeloom.operators.adjacency import (
    BURST_FACTOR,
    MIN_HUB_DEGREE,
    TARGET_PARTITION_ROWS,
    partition_count,
)
from edgeloom.workspace import get_shared_dir

# Below this many edges, starting Python tasks in every superstep costs more than it saves.
MIN_MATRIX_EDGES = 1_000_000

# The hub degree threshold as a fraction of the average edges per block, and the expected number of
# sampled edges for a vertex at that threshold.
_HUB_FRACTION = 0.1
_COUNTED_HUB_EDGES = 100

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(blocks)


def should_use_matrix(edges: DataFrame, edge_count: int, vertices: DataFrame) -> bool:
    """Return whether the graph is large and all ids share one integral or plain string type."""
    id_type = vertices.schema["id"].dataType
    types_match = all(
        edges.schema[endpoint].dataType == id_type for endpoint in ("src", "dst")
    )
    is_supported = isinstance(id_type, IntegralType) or id_type == StringType()
    return edge_count >= MIN_MATRIX_EDGES and types_match and is_supported


class EdgeMatrix:
    """Cached blocks of materialised ``(src, dst, value, ...)`` edges, with per-block state.

    Covers all edge endpoints and every ``id`` in ``vertices``. The state is checkpointed after each
    burst. Use it as a context manager to release the cache. If ``merge`` is 'sum' or 'min',
    parallel edges that are processed together before the shuffle are combined map-side.
    """

    def __init__(
        self,
        edges: DataFrame,
        edge_count: int,
        vertices: DataFrame,
        merge: str | None = None,
    ) -> None:
        self._spark = edges.sparkSession
        self._id_type = vertices.schema["id"].dataType
        self._state, self._steps = None, 0
        get_shared_dir(self._spark)
        row_count = edge_count + vertices.count()
        parallelism = self._spark.sparkContext.defaultParallelism
        min_blocks = max(
            partition_count(self._spark, row_count),
            math.ceil(row_count / TARGET_PARTITION_ROWS),
        )
        self.block_count = (
            min_blocks
            if min_blocks <= parallelism
            else math.ceil(min_blocks / parallelism) * parallelism
        )

        hub_degree = max(_HUB_FRACTION * edge_count / self.block_count, MIN_HUB_DEGREE)
        from_hub = F.col("src").isin(_hubs(edges, hub_degree))
        local_id = F.when(from_hub, F.col("dst")).otherwise(F.col("src"))
        remote_id = F.when(from_hub, F.col("src")).otherwise(F.col("dst"))
        routing_columns = {
            "from_hub": from_hub,
            "peer": self._block_of(remote_id),
            "near": local_id,
            "far": remote_id,
        }
        edges = edges.withColumns(routing_columns).drop("src", "dst")
        edge_blocks = self._dealt(edges, "near", "edges", merge)
        empty_edges = _empty_arrow_table(edges)
        remote_endpoints = self._shuffled(
            self._each(partial(blocks.name_far_ends, empty_edges), edge_blocks)
        )
        vertex_blocks = self._dealt(vertices.select("id"), "id", "rows")
        receiving = self._kept(
            partial(blocks.receiving_half, empty_edges),
            edge_blocks,
            remote_endpoints,
            vertex_blocks,
        )
        sending = self._kept(
            partial(blocks.sending_half, empty_edges),
            edge_blocks,
            remote_endpoints,
            receiving,
        )
        self.receiving, self.sending = receiving, sending

    def __enter__(self) -> EdgeMatrix:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._replace_state(None)
        self.receiving.unpersist()
        self.sending.unpersist()

    def load(
        self, rows: DataFrame, init_state: Callable[[pa.Table], blocks.Parts]
    ) -> None:
        """Initialise each block's state from ``rows``, which must have one row per ``id``.

        ``init_state`` receives one row per vertex in the block; ``listed`` flags those in ``rows``.
        """
        rows = rows.withColumn("listed", F.lit(True))
        empty_table = _empty_arrow_table(rows)
        in_order_of = blocks.in_order_of

        def load_block(block: int, parts: dict) -> Iterator[tuple]:
            ordered = in_order_of(parts["receiving"][0].ids, parts["rows"], empty_table)
            yield block, ("state", init_state(ordered))

        self._replace_state(
            self._kept(load_block, self.receiving, self._dealt(rows, "id", "rows"))
        )
        self._steps = 0

    def update(self, change: Callable[[pa.Array, blocks.Parts], blocks.Parts]) -> None:
        """Replace each block's state with ``change(ids, state)``, without exchanging messages."""

        def update_block(block: int, parts: dict) -> Iterator[tuple]:
            yield block, ("state", change(parts["receiving"][0].ids, parts["state"][0]))

        state = self._kept(update_block, self.receiving, self._state)
        state.count()
        self._replace_state(state)

    def superstep(self, send: Callable, receive: Callable) -> list[int]:
        """Exchange messages once and return the new states' ``counts``, summed across blocks.

        ``send(sending half, state)`` yields ``(peer, message)``. ``receive(receiving half, state,
        messages)`` gets them as ``(sender, message)`` and returns the new state.
        """

        def send_messages(block: int, parts: dict) -> Iterator[tuple]:
            for peer, message in send(parts["sending"][0], parts["state"][0]):
                yield peer, ("mail", (block, message))

        def apply_messages(block: int, parts: dict) -> Iterator[tuple]:
            messages = sorted(parts["mail"], key=lambda item: item[0])
            yield block, (
                "state",
                receive(parts["receiving"][0], parts["state"][0], messages),
            )

        messages = self._shuffled(self._each(send_messages, self.sending, self._state))
        state = self._kept(apply_messages, self.receiving, self._state, messages)
        self._steps += 1
        if self._steps % BURST_FACTOR == 0:
            state.checkpoint()
        counts = state.map(lambda item: item[1][1].counts).collect()
        self._replace_state(state)
        return [int(sum(column)) for column in zip(*counts)]

    def unload(
        self, to_table: Callable[[pa.Array, blocks.Parts], pa.Table], ddl: str
    ) -> DataFrame:
        """Return ``to_table(ids, state)`` rows as a DataFrame: ``id``, then the ``ddl`` columns."""
        as_streams = blocks.as_streams

        def serialise_block(_block: int, parts: dict) -> list[tuple[bytes]]:
            return as_streams(to_table(parts["receiving"][0].ids, parts["state"][0]))

        streams = self._each(serialise_block, self.receiving, self._state)
        rows = self._spark.createDataFrame(streams, "rows BINARY")
        return rows.mapInArrow(
            blocks.read_streams, f"id {self._id_type.simpleString()}, {ddl}"
        )

    def _replace_state(self, state: RDD | None) -> None:
        if self._state is not None:
            self._state.unpersist()
        self._state = state

    def _block_of(self, vertex: Column | str) -> Column:
        return F.pmod(F.hash(vertex), F.lit(self.block_count))

    def _dealt(
        self, rows: DataFrame, key: str, tag: str, merge: str | None = None
    ) -> RDD:
        with_block = rows.withColumn("block", self._block_of(key))
        chunks = with_block.mapInArrow(
            partial(blocks.cut_by_block, merge), "block INT, rows BINARY"
        )
        return self._shuffled(
            chunks.rdd.map(lambda chunk: (chunk.block, (tag, chunk.rows)))
        )

    def _shuffled(self, rdd: RDD) -> RDD:
        return rdd.partitionBy(self.block_count)

    def _each(self, block_fn: Callable, *inputs: RDD, in_place: bool = False) -> RDD:
        # The inputs are co-partitioned and their union keeps the partitioner, so no shuffle occurs.
        combined = self._shuffled(reduce(RDD.union, inputs))
        return combined.mapPartitions(partial(blocks.each_block, block_fn), in_place)

    def _kept(self, block_fn: Callable, *inputs: RDD) -> RDD:
        return self._each(block_fn, *inputs, in_place=True).persist(
            StorageLevel.MEMORY_AND_DISK
        )


def _hubs(edges: DataFrame, min_degree: float) -> list[int | str]:
    """Return sources with roughly ``min_degree`` or more edges. Sampling only affects placement."""
    sample = edges.select("src").sample(
        min(1.0, _COUNTED_HUB_EDGES / min_degree), seed=0
    )
    hubs = (
        sample.groupBy("src")
        .count()
        .where(F.col("count") >= min(_COUNTED_HUB_EDGES, min_degree))
    )
    return [row.src for row in hubs.collect()]


def _empty_arrow_table(rows: DataFrame) -> pa.Table:
    return to_arrow_schema(rows.schema).empty_table()
