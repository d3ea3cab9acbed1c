"""Jobs that keep a stored network and its distances in sync with an edge change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.changes import is_valid_change, diff_distances
from edgeloom.operators.shortest_paths import get_first_source
from edgeloom.sources import schemas
from edgeloom.sources.store import Store, Update
from edgeloom.sources.tables import read_parquet
from edgeloom.stored_network import (
    StoredNetwork,
    read_current_distances,
    read_current_edges,
)


def merge_edge_changes(
    spark: SparkSession, *, edges: str, changes: str, store: str
) -> DataFrame:
    """Merge a change log into the stored edge table, which is initialized from ``edges``.

    Invalid changes are written to the ``quarantine`` table.
    """
    table_store = Store(spark, store)
    if "distances" in table_store:
        raise ValueError(
            f"{store} holds distances, which only update-distances keeps in step"
        )
    change_log = read_parquet(spark, changes, schemas.EDGE_CHANGES)
    quarantine = table_store.with_stored(
        "quarantine", change_log.filter(~is_valid_change())
    ).distinct()
    update = Update(table_store, {"quarantine": quarantine})
    StoredNetwork(read_parquet(spark, edges, schemas.EDGES)).merge(change_log, update)
    update.commit()
    return read_current_edges(table_store)


def update_distances(
    spark: SparkSession, *, edges: str, sources: str, changes: str, store: str
) -> DataFrame:
    """Apply a change log to the stored distances and return the vertices whose distance changed.

    Distances from the lowest source id are computed first, unless the store already has them. A
    new store is initialized from ``edges``.
    """
    table_store = Store(spark, store)
    source = get_first_source(read_parquet(spark, sources, schemas.SOURCES))
    change_log = read_parquet(spark, changes, schemas.EDGE_CHANGES)
    with StoredNetwork(read_parquet(spark, edges, schemas.EDGES)) as network:
        network.measure(source, initial_update := Update(table_store))
        initial_update.commit()
        old_distances = read_current_distances(table_store)
        network.take_in(change_log, source, incremental_update := Update(table_store))
        incremental_update.commit()
    return diff_distances(old_distances, read_current_distances(table_store))


def unused_parts(spark: SparkSession, *, store: str) -> DataFrame:
    """List the store directories left by earlier runs that no table references any more."""
    paths = Store(spark, store).unused_parts()
    return spark.range(1).select(
        F.explode(F.lit(paths).cast("array<string>")).alias("path")
    )
