"""Negative cycle detection: find the components where shortest-path distances are undefined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.adjacency import BURST_FACTOR, Adjacency
from edgeloom.operators.components import strongly_connected_components
from edgeloom.operators.joins import lookup, with_end_properties
from edgeloom.operators.relaxation import cheapest_edges, find_negative_cycle_witnesses
from edgeloom.operators.shortest_paths import (
    extract_distances_and_hops,
    build_source_seeds,
)
from edgeloom.operators.spreading import (
    LEAST,
    Progress,
    PropagationRule,
    run_supersteps,
    last,
    find_reachable,
    propagate_labels,
    start,
)
from edgeloom.workspace import checkpoint, stage

# Distances still decreasing after this many supersteps are checked for negative cycles.
SCREENING_STEPS = 2 * BURST_FACTOR


def find_negative_cycle_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` per vertex of strongly connected components with a negative cycle.

    In every superstep, each negative cycle decreases the distance of at least one of its vertices.
    A short run over the whole graph therefore leaves few candidates, and only the subgraph
    reachable from them is split into strongly connected components and checked.
    """
    edges = checkpoint(cheapest_edges(edges))
    candidates = propagate_labels(
        edges,
        _build_negative_edge_seeds(edges),
        _build_negative_prefix_rule(),
        SCREENING_STEPS,
    ).filter("active")
    if candidates.isEmpty():
        return candidates.select("id", F.col("id").alias("component"))

    reachable = find_reachable(edges, candidates)
    edges = stage(lookup(edges, reachable.toDF("src"), "src", "left_semi"))
    components = stage(strongly_connected_components(Graph(reachable, edges)))
    joined = with_end_properties(edges, components.select("id", "component"))
    internal_edges = joined.filter(
        F.col("src_component") == F.col("dst_component")
    ).select(edges.columns)
    diverging = _find_diverging_components(checkpoint(internal_edges), components)
    return lookup(components, diverging, "component", "left_semi").select(
        "id", "component"
    )


def _build_negative_edge_seeds(edges: DataFrame) -> DataFrame:
    return build_source_seeds(
        edges.filter(F.col("weight") < 0).select(F.col("src").alias("id")), "dist"
    )


def _build_negative_prefix_rule() -> PropagationRule:
    """Build a rule that extends a path only while its total weight is negative.

    Every negative cycle has a start vertex from which all prefix sums are negative.
    """
    total = F.col("dist") + F.col("edge.weight")
    return PropagationRule({"dist": F.when(total < 0, total)}, LEAST, count_hops=True)


def _find_diverging_components(
    internal_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Relax all components in parallel until each converges or is shown to have a negative cycle."""
    rule = _build_negative_prefix_rule()
    diverging = components.select("component").limit(0)
    progress = start(_build_negative_edge_seeds(internal_edges), rule)
    with Adjacency(internal_edges, progress.size) as adjacency:
        while progress.active:
            next_check_step = max(SCREENING_STEPS, 2 * progress.steps)
            progress = last(run_supersteps(adjacency, progress, rule, next_check_step))
            distances = progress.state.join(components, "id")
            over_step_limit = distances.filter(
                F.col("active") & (F.col("size") <= progress.steps)
            )
            witnesses = find_negative_cycle_witnesses(
                internal_edges, extract_distances_and_hops(progress.state)
            )
            confirmed = over_step_limit.unionByName(
                distances.join(witnesses, "id", "left_semi")
            )
            diverging = stage(diverging.union(confirmed.select("component")).distinct())
            remaining = lookup(distances, diverging, "component", "left_anti").drop(
                "component", "size"
            )
            progress = Progress.measure(checkpoint(remaining), progress.steps)
    return diverging
