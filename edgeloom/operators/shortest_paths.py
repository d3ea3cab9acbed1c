"""Shortest paths from a set of sources over ``(src, dst, weight)`` edges.

``sources`` is a DataFrame of ids; distances are measured from the nearest source. Results have one
row per reachable vertex, so left-join them to the vertices to include unreachable ones. Ties in
cost are broken by fewest hops, then by the smallest predecessor at each vertex. Unless noted
otherwise, a reachable negative cycle raises ``NegativeCycleError``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.report import PATH_SEPARATOR
from edgeloom.operators.joins import attach_labels, lookup
from edgeloom.operators.relaxation import (
    Cost,
    RelaxationResult,
    to_bidirectional_edges,
    cheapest_edges,
    build_cost_rule,
    relax_until_converged,
    relax_staged_edges,
    find_tight_edges,
    stage_weighted_edges,
    with_predecessors,
    zero_cost,
)
from edgeloom.operators.spreading import (
    GREATEST,
    LEAST,
    PropagationRule,
    hops_of,
    propagate_labels,
)
from edgeloom.operators.trees import reconstruct_paths, compute_subtree_sizes
from edgeloom.workspace import checkpoint


def get_first_source(sources: DataFrame) -> DataFrame:
    """Return the smallest ``id`` in ``sources`` as a DataFrame with at most one row."""
    return sources.agg(F.min("id").alias("id")).dropna()


def build_source_seeds(sources: DataFrame, *labels: str) -> DataFrame:
    """Return the distinct non-null sources with each of ``labels`` initialised to 0."""
    return (
        sources.select("id", *(zero_cost().alias(label) for label in labels))
        .dropna()
        .distinct()
    )


def extract_distances_and_hops(state: DataFrame) -> DataFrame:
    """Select ``(id, dist, hops)`` from the state of a run that uses the default cost."""
    return state.select("id", "dist", F.col(hops_of("dist")).alias("hops"))


def build_tree_rule() -> PropagationRule:
    """Build the default cost rule with a predecessor column for ``extract_path_tree``."""
    return replace(build_cost_rule([Cost()]), predecessor="dist_pred")


def extract_path_tree(result: RelaxationResult) -> DataFrame:
    """Extract ``(id, dist, hops, pred)`` from a converged run that uses the default cost."""
    tree = with_predecessors(result, [Cost()]).select(
        "id", "dist", hops_of("dist"), "dist_pred"
    )
    return tree.toDF("id", "dist", "hops", "pred")


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, dist, hops)``: the minimum total weight and the fewest hops that achieve it."""
    result = relax_until_converged(
        cheapest_edges(edges), build_source_seeds(sources, "dist"), [Cost()]
    )
    return extract_distances_and_hops(result.state)


def shortest_path_tree(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, dist, hops, pred)``, where ``pred`` is the predecessor on the shortest path."""
    seeds = build_source_seeds(sources, "dist")
    return checkpoint(
        extract_path_tree(
            relax_staged_edges(
                stage_weighted_edges(edges), seeds, [Cost()], build_tree_rule()
            )
        )
    )


def with_labelled_paths(
    tree: DataFrame, labels: DataFrame, separator: str | None = PATH_SEPARATOR
) -> DataFrame:
    """Add each vertex's ``label`` and its ``path`` of labels, source first, to a path tree.

    If ``separator`` is None, the path is an array.
    """
    labelled = attach_labels(tree, labels)
    vertex = F.struct(*labelled.drop("id").columns).alias("vertex")
    forest = labelled.select("id", F.col("pred").alias("parent"), "label", vertex)
    paths = reconstruct_paths(forest, separator, "impossible", keep=["vertex"])
    return paths.select("id", "vertex.*", "path")


def compute_hop_limited_distances(
    edges: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``(id, dist, hops)`` over paths of at most ``max_hops`` edges.

    Paths may revisit vertices, so negative cycles do not raise an error.
    """
    seeds = build_source_seeds(sources, "dist")
    return extract_distances_and_hops(
        propagate_labels(
            cheapest_edges(edges), seeds, build_cost_rule([Cost()]), max_hops
        )
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each vertex's nearest source as ``(id, source, dist)``, breaking ties by smallest id.

    Distances are computed first. Source ids then propagate over the few edges on shortest paths,
    so every message is a single value and numeric values aggregate without a sort.
    """
    seeds = build_source_seeds(sources, "dist")
    result = relax_until_converged(cheapest_edges(edges), seeds, [Cost()])
    distances = result.state.select("id", "dist")
    # Exclude sources reachable from another source at negative cost: no shortest path starts there.
    root_sources = seeds.join(distances, ["id", "dist"]).withColumn(
        "source", F.col("id")
    )
    tight_edges = find_tight_edges(result.edges, distances).select("src", "dst")
    nearest = propagate_labels(
        tight_edges, root_sources, PropagationRule({"source": F.col("source")}, LEAST)
    )
    return nearest.join(distances, "id").select("id", "source", "dist")


def round_trip_costs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, dist_out, dist_back, round_trip)``, computing both directions in one run."""
    costs = [Cost("dist_out", "outward"), Cost("dist_back", "homeward")]
    seeds = build_source_seeds(sources, "dist_out", "dist_back")
    result = relax_staged_edges(
        to_bidirectional_edges(stage_weighted_edges(edges)),
        seeds,
        costs,
        build_cost_rule(costs),
    )
    round_trip = (F.col("dist_out") + F.col("dist_back")).alias("round_trip")
    return result.state.select("id", "dist_out", "dist_back", round_trip)


def compute_outage_impact(
    edges: DataFrame, sources: DataFrame, failed_id: int | str | None
) -> DataFrame:
    """Return ``(id, dist, outage_dist)`` for vertices whose cost changes without ``failed_id``.

    ``outage_dist`` is null if the vertex becomes unreachable. Both costs are computed in one run.
    """
    is_failed_edge = F.col("src").eqNullSafe(failed_id) | F.col("dst").eqNullSafe(
        failed_id
    )
    weighted_edges = cheapest_edges(edges).withColumn(
        "outage_weight", F.when(~is_failed_edge, F.col("weight"))
    )
    costs = [Cost(), Cost("outage_dist", "outage_weight")]
    result = relax_until_converged(
        weighted_edges, build_source_seeds(sources, "dist", "outage_dist"), costs
    )
    has_changed = ~F.col("dist").eqNullSafe(F.col("outage_dist"))
    return result.state.filter(has_changed).select("id", "dist", "outage_dist")


def compute_tree_edge_loads(tree: DataFrame) -> DataFrame:
    """Count the shortest paths through each tree edge, as ``(src, dst, weight, destinations)``."""
    subtree_sizes = compute_subtree_sizes(tree.withColumnRenamed("pred", "parent"))
    pred_distances = tree.select(
        F.col("id").alias("pred"), F.col("dist").alias("pred_dist")
    )
    return lookup(tree.join(subtree_sizes, "id"), pred_distances, "pred").select(
        F.col("pred").alias("src"),
        F.col("id").alias("dst"),
        (F.col("dist") - F.col("pred_dist")).alias("weight"),
        F.col("size").alias("destinations"),
    )


def find_widest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, width)`` for non-source vertices: the maximum bottleneck capacity of a path.

    Weights are treated as capacities, and only edges with positive capacity are used.
    """
    positive_edges = edges.filter(F.col("weight") > 0)
    widest_edges = positive_edges.groupBy("src", "dst").agg(
        F.max("weight").alias("weight")
    )
    # ``least`` skips nulls, so a source with a null width sends the full capacity of its edges.
    unbounded_width = F.lit(None).cast(edges.schema["weight"].dataType)
    seeds = build_source_seeds(sources).withColumn("width", unbounded_width)
    final_state = propagate_labels(
        widest_edges,
        seeds,
        PropagationRule({"width": F.least("width", "edge.weight")}, GREATEST),
    )
    return final_state.join(sources, "id", "left_anti").select("id", "width")
