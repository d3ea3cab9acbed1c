"""A persisted network that batch and streaming jobs update incrementally from edge changes.

An incremental update appends roughly as many rows as it receives, with no rewrites. Tables:

- ``edges``: the edges as of the last merge, with later changes in ``pending``.
- ``winners``: every change accepted as the latest for its edge key, which makes updates
  idempotent and independent of arrival order.
- ``distances``: each distance with the ``version`` that wrote it, or null once a vertex becomes
  unreachable. The source vertices are stored in ``sources``.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators import changes as edits
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.changes import (
    EDGE_KEY,
    apply_changes,
    winning_changes,
    with_changes,
)
from edgeloom.operators.joins import lookup, broadcast_if_small
from edgeloom.operators.relaxation import cheapest_edges
from edgeloom.sources.store import Store, Update
from edgeloom.workspace import checkpoint


def read_current_edges(store: Store) -> DataFrame:
    """Return the stored edges with all pending changes applied."""
    if "pending" not in store:
        return store.table("edges")
    return apply_changes(store.table("edges"), winning_changes(store.table("pending")))


def read_current_distances(store: Store) -> DataFrame:
    """Return the latest ``(id, dist)`` for each vertex reachable from the stored sources."""
    latest = (
        store.table("distances")
        .groupBy("id")
        .agg(F.max_by("dist", "version").alias("dist"))
    )
    return latest.dropna()


class StoredNetwork:
    """Plans network updates, using ``snapshot`` until the store has an ``edges`` table.

    Within a ``with`` block, the edges are partitioned once and reused across updates.
    """

    def __init__(self, snapshot: DataFrame) -> None:
        self._snapshot = snapshot
        self._lists = ExitStack()
        self._adjacency = None
        self._users = 0

    def __enter__(self) -> StoredNetwork:
        self._users += 1
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._users -= 1
        if not self._users:
            self._release()

    def merge(self, changes: DataFrame, update: Update) -> None:
        """Merge ``changes`` directly into the ``edges`` table."""
        candidates = update.store.with_stored("winners", winning_changes(changes))
        latest = checkpoint(winning_changes(candidates))
        update.replace(
            edges=apply_changes(self._folded(update.store), latest), winners=latest
        )

    def measure(self, sources: DataFrame, update: Update) -> None:
        """Recompute distances unless they are already stored for the same set of ``sources``."""
        store = update.store
        if not _has_same_sources(store, sources):
            with self, with_changes(
                self._partitioned(store), _read_pending_changes(store)
            ) as network:
                _reset_distances(
                    update, edits.compute_distances(network, sources), sources
                )

    def take_in(self, changes: DataFrame, sources: DataFrame, update: Update) -> None:
        """Ingest ``changes``, skipping stale ones, and update the distances from ``sources``."""
        store = update.store
        new_changes = checkpoint(_drop_stale_changes(changes, store))
        prev_pending = _read_pending_changes(store)
        pending = checkpoint(winning_changes(store.with_stored("pending", new_changes)))
        with self, with_changes(self._partitioned(store), pending) as new_network:
            if _has_same_sources(store, sources):
                old_distances = checkpoint(read_current_distances(store))
                with with_changes(
                    self._partitioned(store), prev_pending
                ) as old_network:
                    new_distances = edits.repair_distances(
                        old_distances, old_network, new_network, new_changes, sources
                    )
                changed = edits.diff_distances(old_distances, new_distances).select(
                    "id", "new_dist"
                )
                update.add(
                    "distances", _with_version(changed, store), _get_latest_distances
                )
            else:
                _reset_distances(
                    update, edits.compute_distances(new_network, sources), sources
                )

        update.add("winners", new_changes, winning_changes)
        if pending.count() > edits.MAX_PATCHED_PAIRS:
            merged_edges = apply_changes(self._folded(store), pending)
            update.replace(edges=merged_edges, pending=pending.limit(0))
            self._release()
        else:
            update.add("pending", new_changes, winning_changes)
            if "edges" not in store:
                update.replace(edges=self._snapshot)

    def _folded(self, store: Store) -> DataFrame:
        return store.table("edges") if "edges" in store else self._snapshot

    def _partitioned(self, store: Store) -> Adjacency:
        if self._adjacency is None:
            min_weight_edges = cheapest_edges(self._folded(store))
            self._adjacency = self._lists.enter_context(Adjacency(min_weight_edges))
        return self._adjacency

    def _release(self) -> None:
        self._adjacency = None
        self._lists.close()


def _read_pending_changes(store: Store) -> DataFrame | None:
    return winning_changes(store.table("pending")) if "pending" in store else None


def _drop_stale_changes(changes: DataFrame, store: Store) -> DataFrame:
    """Return the latest change per edge key, unless it is already stored or superseded."""
    incoming = winning_changes(changes)
    if "winners" not in store:
        return incoming
    incoming = checkpoint(incoming)
    existing = checkpoint(
        lookup(
            store.table("winners"), broadcast_if_small(incoming), EDGE_KEY, "left_semi"
        )
    )
    return winning_changes(incoming.unionByName(existing)).subtract(existing)


def _has_same_sources(store: Store, sources: DataFrame) -> bool:
    if "sources" not in store:
        return False
    stored = store.table("sources")
    requested = sources.select("id")
    return stored.subtract(requested).union(requested.subtract(stored)).isEmpty()


def _reset_distances(update: Update, distances: DataFrame, sources: DataFrame) -> None:
    update.replace(
        distances=_with_version(distances, update.store), sources=sources.select("id")
    )


def _with_version(distances: DataFrame, store: Store) -> DataFrame:
    return distances.toDF("id", "dist").withColumn(
        "version", F.lit(store.version).cast("long")
    )


def _get_latest_distances(distances: DataFrame) -> DataFrame:
    agg_exprs = F.max_by("dist", "version").alias("dist"), F.max("version").alias(
        "version"
    )
    return distances.groupBy("id").agg(*agg_exprs).dropna()
