"""Bellman-Ford relaxation with negative cycle detection.

Costs are summed as 64-bit integers (or doubles, for floating-point weights). Negative weights are
allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from edgeloom.errors import NegativeCycleError
from edgeloom.graph import reversed_edges
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.joins import with_end_properties
from edgeloom.operators.spreading import (
    LEAST,
    Progress,
    PropagationRule,
    build_adjacency,
    run_supersteps,
    hops_of,
    last,
    start,
)
from edgeloom.operators.trees import find_rootless_vertices
from edgeloom.workspace import stage

# Check for negative cycles after this many supersteps, then each time the count doubles.
FIRST_CYCLE_SEARCH = 64


class Cost(NamedTuple):
    """A label that accumulates the edge column ``weight``, in ``field`` if it is a struct."""

    label: str = "dist"
    weight: str = "weight"
    field: str | None = None

    def amount(self) -> Column:
        """Return the column expression for the accumulated cost."""
        return F.col(self.label)[self.field] if self.field else F.col(self.label)


class RelaxationResult(NamedTuple):
    """The final state of a run and the materialised edges it used."""

    state: DataFrame
    edges: DataFrame


class CostAdjacency(Adjacency):
    """Adjacency lists for already staged edges that have only endpoint and weight columns.

    The shuffle that builds the lists also deduplicates parallel edges, keeping the minimum weights.
    """

    def _materialised(self, edges: DataFrame) -> DataFrame:
        return edges

    def _gather(self, partitioned_edges: DataFrame, keys: Sequence[str]) -> DataFrame:
        min_weights = [
            F.min(name).alias(name) for name in self.edges.drop("src", "dst").columns
        ]
        return super()._gather(
            partitioned_edges.groupBy(*keys, "dst").agg(*min_weights), keys
        )


def zero_cost() -> Column:
    """Return the cost of the empty path as a long literal."""
    return F.lit(0).cast("long")


def cheapest_edges(edges: DataFrame) -> DataFrame:
    """Return the minimum ``weight`` per ``(src, dst)`` pair, dropping edges with a null weight."""
    weighted_edges = edges.dropna(subset="weight")
    return weighted_edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def stage_weighted_edges(edges: DataFrame) -> DataFrame:
    """Stage the edges with a non-null ``weight`` for a ``CostAdjacency``.

    Deduplicating parallel edges is deferred to the adjacency, unless a higher-weight duplicate
    could overflow a sum.
    """
    if isinstance(
        edges.select("weight").schema[0].dataType, ByteType | ShortType | IntegerType
    ):
        return stage(edges.select("src", "dst", "weight").dropna())
    return stage(cheapest_edges(edges))


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Union the weighted edges (weight as ``outward``) with their reverses (as ``homeward``)."""
    weighted_edges = edges.select("src", "dst", "weight").dropna()
    forward = weighted_edges.withColumnRenamed("weight", "outward")
    backward = reversed_edges(weighted_edges).withColumnRenamed("weight", "homeward")
    return forward.unionByName(backward, allowMissingColumns=True)


def get_min_bidirectional_weights(edges: DataFrame) -> DataFrame:
    """Return the minimum forward (``outward``) and reverse (``homeward``) weight per ordered pair."""
    pairs = to_bidirectional_edges(edges).groupBy("src", "dst")
    return pairs.agg(
        F.min("outward").alias("outward"), F.min("homeward").alias("homeward")
    )


def build_cost_rule(
    costs: Sequence[Cost], lanes: Sequence[str] = ()
) -> PropagationRule:
    """Build a propagation rule that minimises the total weight for each of ``costs``."""
    messages = {
        cost.label: cost.amount() + F.col("edge")[cost.weight] for cost in costs
    }
    addends = {cost.label: [cost.weight] for cost in costs}
    return PropagationRule(
        messages,
        LEAST,
        count_hops=True,
        lanes=tuple(lanes),
        independent=True,
        addends=addends,
    )


def relax_until_converged(
    edges: DataFrame,
    seeds: DataFrame,
    costs: Sequence[Cost],
    rule: PropagationRule | None = None,
) -> RelaxationResult:
    """Relax ``edges`` from ``seeds`` until all costs converge."""
    rule = rule or build_cost_rule(costs)
    progress = start(seeds, rule)
    with build_adjacency(edges, progress, rule) as adjacency:
        return RelaxationResult(
            last(relax(adjacency, progress, costs, rule)).state, adjacency.edges
        )


def relax_staged_edges(
    edges: DataFrame, seeds: DataFrame, costs: Sequence[Cost], rule: PropagationRule
) -> RelaxationResult:
    """Like ``relax_until_converged``, for ``stage_weighted_edges`` output and a rule without lanes."""
    progress = start(seeds, rule)
    with CostAdjacency(edges, progress.size) as adjacency:
        return RelaxationResult(
            last(relax(adjacency, progress, costs, rule)).state, adjacency.edges
        )


def relax(
    adjacency: Adjacency,
    progress: Progress,
    costs: Sequence[Cost],
    rule: PropagationRule,
    max_steps: int | None = None,
) -> Iterator[Progress]:
    """Like ``spreading.run_supersteps``, but raise ``NegativeCycleError`` instead of diverging."""
    next_cycle_check = max(FIRST_CYCLE_SEARCH, progress.steps)
    for current in run_supersteps(adjacency, progress, rule, max_steps):
        # A shortest path with as many edges as there are vertices must contain a cycle.
        cycle_detected = current.active > 0 and current.steps >= current.size
        if current.active and not cycle_detected and current.steps >= next_cycle_check:
            next_cycle_check *= 2
            cycle_detected = any(
                _has_negative_cycle(adjacency.edges, current.state, cost, rule.lanes)
                for cost in costs
            )
        if cycle_detected:
            raise NegativeCycleError("a source reaches a cycle of negative cost")
        yield current


def find_negative_cycle_witnesses(
    edges: DataFrame, distances: DataFrame, lanes: Sequence[str] = ()
) -> DataFrame:
    """Return the vertices whose intermediate ``(dist, hops)`` derive from a negative cycle.

    Each vertex points to the predecessor that produces its current cost or would lower it. Along
    each pointer, either the candidate cost is lower or the hop count decreases. Hop counts cannot
    decrease all the way around a cycle, so any cycle of pointers has negative weight. One appears
    soon after the run traverses a negative cycle, long before the vertex-count bound is reached.
    """
    candidate = F.struct(
        (F.col("src_dist") + F.col("weight")).alias("dist"),
        F.col("src_hops").alias("hops"),
    )
    current = F.struct(F.col("dst_dist").alias("dist"), F.col("dst_hops").alias("hops"))
    predecessors = (
        with_end_properties(edges.dropna(subset="weight"), distances, lanes=lanes)
        .filter(candidate < current)
        .groupBy(*lanes, "dst")
        .agg(F.min(F.struct(candidate.alias("offer"), "src"))["src"].alias("src"))
    )
    parent_pointers = predecessors.select(
        F.struct(*lanes, F.col("dst").alias("id")).alias("id"),
        F.struct(*lanes, F.col("src").alias("id")).alias("parent"),
    )
    return find_rootless_vertices(parent_pointers).select("id.*")


def find_tight_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the edges on any shortest path, given the converged ``(id, dist)``."""
    triplets = with_end_properties(edges, distances)
    is_tight = F.col("src_dist") + F.col("weight") == F.col("dst_dist")
    return triplets.filter(is_tight).select(edges.columns)


def with_predecessors(
    result: RelaxationResult, costs: Sequence[Cost], lanes: Sequence[str] = ()
) -> DataFrame:
    """Add ``<label>_pred`` to a converged state: the smallest predecessor id on a shortest path.

    Computing it afterwards in one join keeps each superstep message to a single number.
    """
    if all(f"{cost.label}_pred" in result.state.columns for cost in costs):
        return result.state
    predecessor_aggs = []
    for label, weight, _ in costs:
        is_tight = F.col(f"src_{label}") + F.col(weight) == F.col(f"dst_{label}")
        has_min_hops = F.col(f"src_{hops_of(label)}") + 1 == F.col(
            f"dst_{hops_of(label)}"
        )
        predecessor_aggs.append(
            F.min(F.when(is_tight & has_min_hops, F.col("src"))).alias(f"{label}_pred")
        )
    triplets = with_end_properties(result.edges, result.state, lanes=lanes)
    predecessors = triplets.groupBy(*lanes, F.col("dst").alias("id")).agg(
        *predecessor_aggs
    )
    return result.state.join(predecessors, [*lanes, "id"], "left")


def _has_negative_cycle(
    edges: DataFrame, state: DataFrame, cost: Cost, lanes: Sequence[str]
) -> bool:
    weighted_edges = edges.select("src", "dst", F.col(cost.weight).alias("weight"))
    hops = F.col(hops_of(cost.label))
    improved_vertices = state.filter(F.col("active") & (hops == F.col("step")))
    if improved_vertices.isEmpty() or weighted_edges.filter("weight < 0").isEmpty():
        return False
    distances = state.select(
        "id", *lanes, cost.amount().alias("dist"), hops.alias("hops")
    ).dropna()
    return not find_negative_cycle_witnesses(weighted_edges, distances, lanes).isEmpty()
