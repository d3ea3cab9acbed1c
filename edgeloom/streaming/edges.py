"""Streaming jobs for edge changes, which may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.operators.changes import to_edge_states, winning_changes
from edgeloom.sources.store import Store, Update
from edgeloom.stored_network import StoredNetwork
from edgeloom.streaming.sink import write_to_store


def write_edge_states(changes: DataFrame, store_path: str) -> DataStreamWriter:
    """Track the latest change for each edge key.

    No watermark is used: an arbitrarily late change may still apply, or be superseded by a delete.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        update.add("winners", winning_changes(batch), winning_changes)

    return write_to_store(changes, store_path, process_batch)


def read_edge_states(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the current ``(src, dst, change_id, live, weight)`` output of ``write_edge_states``."""
    return to_edge_states(winning_changes(Store(spark, store_path).table("winners")))


def write_distances(
    changes: DataFrame,
    edges: DataFrame | StoredNetwork,
    sources: DataFrame,
    store_path: str,
) -> DataStreamWriter:
    """Incrementally update a stored network and its distances, starting from ``edges``.

    Pass ``edges`` as an open ``StoredNetwork`` to avoid repartitioning them for every batch.
    Distances stored for different sources are recomputed immediately.
    """
    network = edges if isinstance(edges, StoredNetwork) else StoredNetwork(edges)
    initial_update = Update(Store(changes.sparkSession, store_path))
    if "distances" in initial_update.store:
        network.measure(sources, initial_update)
        initial_update.commit()
    return write_to_store(
        changes,
        store_path,
        lambda batch, update: network.take_in(batch, sources, update),
    )
