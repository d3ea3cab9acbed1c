"""Shuffle utilities for small records, one per word or byte of a corpus.

As Spark rows, these records would be many times the size of the text. Instead, all records that a
task sends to one shard are serialized into a single compressed row, called a *packet*.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    Columns,
    sizes_to_offsets,
    coalesce_tables,
    stable_argsort,
)
from edgeloom.llm.tasks import Batches, map_batches

PACKET_SCHEMA = "shard INT, packet BINARY"

# Number of records a task buffers at once, and the maximum number of packets per buffer.
BUFFER_RECORDS = 1 << 20
FAN_OUT = 1024

# Task startup costs about as much as processing one shard, so amortize it over several shards.
SHARDS_PER_TASK = 8

# Packet header entry for one column: bytes per value and number of values.
_COLUMN_SHAPE = struct.Struct("<BI")

Tables = Iterator[list[np.ndarray]]


@dataclass(frozen=True)
class Exchange:
    """A shuffle of integer records into ``shards``, each of which fits in memory.

    With more shards than ``fan_out``, the shuffle runs in stages: records are first routed to a
    range of shards and then repartitioned. This keeps packets large regardless of the task count.
    """

    shards: int
    fan_out: int = FAN_OUT

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        num_records: float,
        records_per_shard: int = BUFFER_RECORDS,
    ) -> Exchange:
        """Create an exchange sized for ``num_records``, with at least one shard per shuffle partition."""
        min_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(max(min_shards, math.ceil(num_records / records_per_shard)))

    def tasks(self, spark: SparkSession) -> int:
        """Return the number of tasks to distribute the shards across."""
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return max(
            min(self.shards, partitions), math.ceil(self.shards / SHARDS_PER_TASK)
        )

    def deal(self, shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Partition a task's records into packets by shard. The first column should be roughly sorted."""
        return _partition_into_packets(shard_ids, columns, self._spans()[0])

    def gather(
        self,
        packets: DataFrame,
        process_shard: Callable[[int, Tables], Iterable[pa.RecordBatch]],
        schema: str,
        side_inputs: Iterable[DataFrame] = (),
    ) -> DataFrame:
        """Shuffle packets and stream each non-empty shard to ``process_shard(shard, tables)``.

        ``side_inputs`` are DataFrames of ``pack_shard`` packets. Each shard receives these in the
        given order, before any other packets.
        """
        for span in self._spans()[:-1]:
            packets = self._relay(packets, span)
        tagged_inputs = [
            df.withColumn("turn", F.lit(index)) for index, df in enumerate(side_inputs)
        ]
        combined = packets.withColumn("turn", F.lit(len(tagged_inputs)))
        for df in tagged_inputs:
            combined = combined.unionByName(df)
        return map_shards(self._deliver(combined, "turn"), process_shard, schema)

    def _deliver(self, packets: DataFrame, *sort_columns: str) -> DataFrame:
        partitioned = packets.repartitionById(
            self.tasks(packets.sparkSession), F.col("shard")
        )
        return partitioned.sortWithinPartitions("shard", *sort_columns)

    def _spans(self) -> list[int]:
        """Return the number of shards a packet covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _relay(self, packets: DataFrame, span: int) -> DataFrame:
        next_span = span // self.fan_out

        def repartition_records(_: int, tables: Tables) -> Batches:
            for *columns, shard_ids in coalesce_tables(tables, BUFFER_RECORDS):
                yield _partition_into_packets(shard_ids, columns, next_span)

        range_start = F.col("shard") * span
        relay_shard = range_start + F.spark_partition_id() % F.least(
            F.lit(span), self.shards - range_start
        )
        return map_shards(
            self._deliver(packets.withColumn("shard", relay_shard)),
            repartition_records,
            PACKET_SCHEMA,
        )


def map_shards(
    packets: DataFrame,
    process_shard: Callable[[int, Tables], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``process_shard(shard, tables)`` to consecutive packets of a shard, without shuffling."""

    def process_partition(batches: Batches) -> Batches:
        for shard, shard_packets in groupby(unpack_batches(batches), itemgetter(0)):
            yield from process_shard(shard, map(itemgetter(1), shard_packets))

    return map_batches(packets.select("shard", "packet"), process_partition, schema)


def unpack_batches(batches: Batches) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield the shard ID and decoded columns of each packet."""
    for batch in batches:
        for shard, packet in zip(batch["shard"].to_pylist(), batch["packet"]):
            yield shard, unpack(packet.as_py())


def pack_shard(shard: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Serialize a whole table into a single packet for ``shard``."""
    return _build_packet_batch([shard], [pack(*columns)])


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns, which may differ in length. The first column is delta-encoded."""
    planes = [
        _split_byte_planes(np.diff(columns[0], prepend=0)),
        *map(_split_byte_planes, columns[1:]),
    ]
    return _compress(planes, zstandard.ZstdCompressor(1))


def unpack(packet: bytes) -> list[np.ndarray]:
    """Decode a packet into 64-bit integer columns."""
    header_end = 1 + packet[0] * _COLUMN_SHAPE.size
    payload = np.frombuffer(zstandard.decompress(packet[header_end:]), np.uint8)
    columns = []
    for width, length in _COLUMN_SHAPE.iter_unpack(packet[1:header_end]):
        value_bytes = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            value_bytes[:, byte_index], payload = payload[:length], payload[length:]
        columns.append(value_bytes.view("<i8").ravel())
    np.cumsum(columns[0], out=columns[0])
    return columns


def _partition_into_packets(
    shard_ids: np.ndarray, columns: Columns, span: int
) -> pa.RecordBatch:
    if span > 1:
        shard_ids, columns = shard_ids // span, [*columns, shard_ids]
    order = stable_argsort(shard_ids)
    sizes = np.bincount(shard_ids)
    offsets = sizes_to_offsets(sizes[sizes > 0])
    first_column = columns[0][order]
    deltas = np.diff(first_column, prepend=0)
    deltas[offsets[:-1]] = first_column[offsets[:-1]]
    planes = [
        _split_byte_planes(deltas),
        *(_split_byte_planes(column[order]) for column in columns[1:]),
    ]
    compressor = zstandard.ZstdCompressor(1)
    packets = [
        _compress([column[:, start:end] for column in planes], compressor)
        for start, end in pairwise(offsets.tolist())
    ]
    return _build_packet_batch(np.flatnonzero(sizes), packets)


def _build_packet_batch(
    shard_ids: Iterable[int], packets: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _split_byte_planes(column: np.ndarray) -> np.ndarray:
    """Return one row per byte position, least significant first, omitting all-zero high bytes."""
    values = np.ascontiguousarray(column, "<i8")
    width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:width])


def _compress(columns: list[np.ndarray], compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane as a separate zstd block so it gets its own entropy coding."""
    stream = compressor.compressobj(sum(planes.size for planes in columns))
    parts = [
        bytes([len(columns)]),
        *(_COLUMN_SHAPE.pack(*planes.shape) for planes in columns),
    ]
    for plane in chain.from_iterable(columns):
        parts += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return b"".join([*parts, stream.flush()])
