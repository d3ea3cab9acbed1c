"""Betweenness from a set of sources (Brandes, "A faster algorithm for betweenness centrality")."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import reversed_edges, simple_edges
from edgeloom.operators.adjacency import Adjacency, own, receiver, edge_message
from edgeloom.operators.multi_source import SourceSlots
from edgeloom.operators.spreading import (
    SUM_OF_EARLIEST,
    PropagationRule,
    hops_of,
    propagate_labels,
)
from edgeloom.workspace import checkpoint


def source_betweenness(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, betweenness)`` for the vertices reachable from any source.

    For each source-target pair, an intermediate vertex scores the fraction of unweighted shortest
    paths that pass through it. A forward pass counts the shortest paths to every vertex;
    a backward pass accumulates dependencies, starting at the deepest level.
    """
    slots = SourceSlots(sources)
    count_cols = slots.names("paths")
    dependency_cols = slots.names("beyond")
    edges = checkpoint(simple_edges(edges))
    messages = {name: F.col(name) for name in count_cols}
    rule = PropagationRule(
        messages, SUM_OF_EARLIEST, count_hops=True, lanes=slots.lanes
    )
    state = propagate_labels(edges, slots.seeds("paths", F.lit(1.0)), rule).drop(
        "active", "step"
    )

    max_depth = (
        state.agg(F.max(F.array_max(F.array(*map(hops_of, count_cols))))).first()[0]
        or 0
    )
    state = state.withColumns(
        {"level": F.lit(max_depth), **dict.fromkeys(dependency_cols, F.lit(0.0))}
    )
    with Adjacency(reversed_edges(edges), lane_count=slots.blocks) as adjacency:
        # Stop at level 1 to exclude each source from its own paths.
        state = adjacency.repeat(
            _build_backward_step(adjacency, slots), state, max_depth - 1
        )

    scores = [
        F.zeroifnull(F.col(count) * F.col(dependency))
        for count, dependency in zip(count_cols, dependency_cols)
    ]
    return state.groupBy("id").agg(
        F.sum(reduce(operator.add, scores)).alias("betweenness")
    )


def _build_backward_step(
    adjacency: Adjacency, slots: SourceSlots
) -> Callable[[DataFrame], DataFrame]:
    """Build a superstep that sends dependencies from vertices at ``level`` to their predecessors.

    ``beyond`` holds the source's dependency on a vertex, divided by its shortest-path count.
    """
    level = F.col("level")
    aggregations, output_cols = [(F.max(level) - 1).alias("level")], [level]
    for count_col, dependency_col in zip(slots.names("paths"), slots.names("beyond")):
        hops_col, received_col = hops_of(count_col), f"_{dependency_col}_reported"
        on_level = F.col(hops_col) == level
        contribution = F.when(on_level, 1 / F.col(count_col) + F.col(dependency_col))
        aggregations += [
            own(name).alias(name) for name in (count_col, hops_col, dependency_col)
        ]
        aggregations.append(F.sum(edge_message(contribution)).alias(received_col))
        new_dependency = F.when(on_level, F.zeroifnull(received_col)).otherwise(
            F.col(dependency_col)
        )
        output_cols += [count_col, hops_col, new_dependency.alias(dependency_col)]
    group_keys = [receiver(), *slots.lanes]
    send_condition = f"level IN ({', '.join(map(hops_of, slots.names('paths')))})"

    def superstep(state: DataFrame) -> DataFrame:
        aggregated = (
            adjacency.fan_out(state, send_condition)
            .groupBy(*group_keys)
            .agg(*aggregations)
        )
        return aggregated.select("id", *slots.lanes, *output_cols)

    return superstep
