"""Apply an edge change log and update distances incrementally.

A change has a ``change_id``, a ``changed_at`` time, a ``kind``, an edge key ``(src, dst)`` and a
``weight``. The latest valid change per key wins regardless of arrival order, with ties broken by
the largest ``change_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.joins import MAX_BROADCAST_ROWS, lookup, broadcast_if_small
from edgeloom.operators.relaxation import (
    Cost,
    cheapest_edges,
    build_cost_rule,
    relax,
    find_tight_edges,
)
from edgeloom.operators.shortest_paths import build_source_seeds
from edgeloom.operators.spreading import (
    LEAST,
    PropagationRule,
    run_supersteps,
    last,
    start,
)
from edgeloom.workspace import checkpoint

UPSERT, DELETE = "upsert", "delete"
EDGE_KEY = ["src", "dst"]

# Each deleted or costlier shortest-path edge invalidates a whole subtree. Once more than this
# fraction of the reachable vertices is directly affected, few old distances can be reused.
MAX_INVALIDATED_FRACTION = 0.25

# Up to this many changed pairs are broadcast and overlaid on the already partitioned edges.
MAX_PATCHED_PAIRS = MAX_BROADCAST_ROWS


def is_valid_change() -> Column:
    """Return whether a change has a known kind and non-null endpoints. Never null."""
    is_known_kind = F.coalesce(F.col("kind").isin(UPSERT, DELETE), F.lit(False))
    return is_known_kind & F.isnotnull("src") & F.isnotnull("dst")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per edge key. Works on streams and on its own output.

    Deletes are kept as tombstones, so a late-arriving older upsert cannot restore the edge.
    """
    change = F.struct("changed_at", "change_id", "kind", "weight")
    latest = (
        changes.filter(is_valid_change())
        .groupBy(*EDGE_KEY)
        .agg(F.max(change).alias("winner"))
    )
    return latest.select(*EDGE_KEY, "winner.*")


def to_edge_states(winners: DataFrame) -> DataFrame:
    """Convert the latest changes to edge states: ``(src, dst, change_id, live, weight)``."""
    is_live = F.col("kind") == UPSERT
    weight = F.when(is_live, F.col("weight"))
    return winners.select(
        *EDGE_KEY, "change_id", is_live.alias("live"), weight.alias("weight")
    )


def apply_changes(edges: DataFrame, winners: DataFrame) -> DataFrame:
    """Remove all edges with a changed key, then insert the upserts from ``winners``.

    The ``change_id`` column identifies the upsert, and is null for unchanged edges.
    """
    unchanged = lookup(edges, winners.select(EDGE_KEY), EDGE_KEY, "left_anti")
    upserts = winners.filter(F.col("kind") == UPSERT).select(
        *EDGE_KEY, "weight", "change_id"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


@contextmanager
def with_changes(network: Adjacency, winners: DataFrame | None) -> Iterator[Adjacency]:
    """Yield the minimum-weight edges in ``network`` with ``winners`` applied.

    Small change sets are patched in without repartitioning the edges.
    """
    winners = None if winners is None else checkpoint(winners)
    if winners is None or not (change_count := winners.count()):
        yield network
    elif change_count <= MAX_PATCHED_PAIRS:
        yield network.patched(
            winners.select(EDGE_KEY), to_edge_states(winners).dropna(subset="weight")
        )
    else:
        # Both sides have one row per edge key, so no deduplication is needed.
        edges = (
            apply_changes(network.edges, winners).select(*EDGE_KEY, "weight").dropna()
        )
        with Adjacency(edges) as new_network:
            yield new_network


def compute_distances(network: Adjacency, sources: DataFrame) -> DataFrame:
    """Compute ``(id, dist)`` from scratch over already partitioned edges."""
    return _relax_distances(network, build_source_seeds(sources, "dist"))


def diff_distances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(id, old_dist, new_dist)`` for changed distances; null means unreachable."""
    joined = old.toDF("id", "old_dist").join(new.toDF("id", "new_dist"), "id", "full")
    return joined.filter(~F.col("old_dist").eqNullSafe(F.col("new_dist")))


def refresh_distances(
    distances: DataFrame,
    edges: DataFrame,
    winners: DataFrame,
    sources: DataFrame,
    max_invalidated_fraction: float = MAX_INVALIDATED_FRACTION,
) -> DataFrame:
    """Update the ``(id, dist)`` computed on ``edges`` to match ``apply_changes(edges, winners)``."""
    with Adjacency(cheapest_edges(edges)) as old_network, with_changes(
        old_network, winners
    ) as new_network:
        return repair_distances(
            distances,
            old_network,
            new_network,
            winners,
            sources,
            max_invalidated_fraction,
        )


def repair_distances(
    distances: DataFrame,
    old_network: Adjacency,
    new_network: Adjacency,
    winners: DataFrame,
    sources: DataFrame,
    max_invalidated_fraction: float = MAX_INVALIDATED_FRACTION,
) -> DataFrame:
    """Like ``refresh_distances``, given the networks before and after applying ``winners``.

    An old distance from the same ``sources`` remains a valid upper bound unless it is downstream
    of a shortest-path edge that was deleted or increased in weight. Only the ``src`` vertices of
    changed edges and the boundary of the invalidated region are reactivated.
    """
    distances = distances.select("id", "dist")
    new_weights = checkpoint(
        to_edge_states(winners).select(*EDGE_KEY, F.col("weight").alias("new_weight"))
    )
    worsened_edges = lookup(
        old_network.edges, broadcast_if_small(new_weights), EDGE_KEY
    ).filter(F.isnull("new_weight") | (F.col("new_weight") > F.col("weight")))
    invalidated_roots = checkpoint(
        find_tight_edges(worsened_edges, distances).select("dst").distinct().toDF("id")
    )
    root_count = invalidated_roots.count()
    if root_count > max_invalidated_fraction * distances.count():
        return compute_distances(new_network, sources)

    senders = new_weights.dropna().select("src")
    if root_count:
        invalidated = _find_invalidated_vertices(
            old_network, distances, invalidated_roots
        )
        boundary_edges = lookup(
            new_network.edges,
            broadcast_if_small(invalidated.toDF("dst")),
            "dst",
            "left_semi",
        )
        senders = senders.union(boundary_edges.select("src"))
        distances = distances.join(invalidated, "id", "left_anti")
    valid_distances = build_source_seeds(sources, "dist").union(distances)
    grouped = valid_distances.unionByName(
        senders.toDF("id"), allowMissingColumns=True
    ).groupBy("id")
    seeds = grouped.agg(
        F.min("dist").alias("dist"), F.some(F.isnull("dist")).alias("active")
    )
    return _relax_distances(new_network, seeds.dropna())


def _relax_distances(network: Adjacency, seeds: DataFrame) -> DataFrame:
    rule = build_cost_rule([Cost()])
    return last(relax(network, start(seeds, rule), [Cost()], rule)).state.select(
        "id", "dist"
    )


def _find_invalidated_vertices(
    network: Adjacency, distances: DataFrame, invalidated_roots: DataFrame
) -> DataFrame:
    """Propagate invalidation along tight edges, where the candidate cost equals the old distance."""

    def build_label(dist: Column, is_valid: Column) -> Column:
        return F.struct(
            dist.alias("dist"), is_valid.cast("int").alias("trusted")
        ).alias("claim")

    messages = {
        "claim": build_label(F.col("claim.dist") + F.col("edge.weight"), F.lit(False))
    }
    # Only invalidated labels are sent, so adding zero keeps ``trusted`` at 0 in their messages.
    rule = PropagationRule(messages, LEAST, addends={"claim": ["weight", "0Y"]})
    flagged = distances.join(
        invalidated_roots.withColumn("broken", F.lit(True)), "id", "left"
    )
    is_intact = F.isnull("broken")
    seeds = flagged.select(
        "id", build_label(F.col("dist"), is_intact), (~is_intact).alias("active")
    )
    final_state = last(run_supersteps(network, start(seeds, rule), rule)).state
    return final_state.filter("claim.trusted = 0").select("id")
