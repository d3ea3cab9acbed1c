"""Primary and fallback routes to every destination, leaving the source by different edges.

Routes are ranked by cost, then hop count, then *first hop* (the vertex after the source). If a
first hop ranks in the top two at a vertex, it does so at every vertex along that route. Two
shortest-path runs are therefore enough, regardless of the source's out-degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.errors import NegativeCycleError
from edgeloom.operators.joins import attach_labels, lookup
from edgeloom.operators.relaxation import (
    Cost,
    cheapest_edges,
    relax_until_converged,
    zero_cost,
)
from edgeloom.operators.spreading import LEAST, PropagationRule
from edgeloom.operators.trees import reconstruct_paths
from edgeloom.workspace import stage


def alternative_routes(
    edges: DataFrame, source: int | str | None, labels: DataFrame
) -> DataFrame:
    """Return ``(id, position, first_hop, cost, path)`` for the best route to each vertex reachable
    from ``source``, and for the best route with a different first hop, if any.

    Routes never revisit the source. ``path`` lists the labels starting at the source, with ties
    broken by smallest predecessor. Raises ``NegativeCycleError`` if a negative cycle is reachable.
    """
    source_id = F.lit(source).cast(edges.schema["src"].dataType)
    deduped_edges = stage(cheapest_edges(edges))
    non_source_edges = deduped_edges.filter(
        (F.col("src") != source_id) & (F.col("dst") != source_id)
    )
    source_edges = deduped_edges.filter(
        (F.col("src") == source_id) & (F.col("dst") != source_id)
    )
    direct_routes = source_edges.select(
        F.col("dst").alias("id"),
        _route_struct(zero_cost() + F.col("weight"), F.lit(1), F.col("dst")),
    )
    primary_routes = _compute_best_routes(non_source_edges, direct_routes)
    _check_no_negative_source_cycle(
        deduped_edges.filter(F.col("dst") == source_id), primary_routes
    )

    # A fallback starts where a candidate reaches a vertex whose primary route has another first hop.
    candidates = _get_candidate_routes(
        non_source_edges, primary_routes, direct_routes.withColumn("src", source_id)
    )
    is_crossing = F.col("route.first_hop") != F.col("held.first_hop")
    route = F.when(is_crossing | (F.col("route") == F.col("held")), F.col("route"))
    candidates = stage(
        candidates.withColumns({"crossing": is_crossing, "route": route}).drop("held")
    )
    best = F.min(F.struct("route", "src")).alias("best")
    seeds = stage(
        candidates.filter("crossing").groupBy("id").agg(best).select("id", "best.*")
    )
    internal_edges = candidates.filter(~F.col("crossing") & (F.col("src") != source_id))
    internal_edges = internal_edges.select("src", F.col("id").alias("dst"), "weight")
    fallback_routes = _compute_best_routes(internal_edges, seeds)

    primary_steps = candidates.filter("NOT crossing AND route IS NOT NULL")
    fallback_steps = _get_candidate_routes(
        internal_edges, fallback_routes, seeds
    ).filter("route = held")
    steps = _select_predecessors(primary_steps, 1).union(
        _select_predecessors(fallback_steps, 2)
    )
    return _reconstruct_paths(steps, labels, source_id)


def _route_struct(dist: Column, hops: Column, first_hop: Column) -> Column:
    fields = (
        dist.alias("dist"),
        hops.cast("long").alias("hops"),
        first_hop.alias("first_hop"),
    )
    return F.struct(*fields).alias("route")


def _extend_route(route_col: str, weight_col: str) -> Column:
    route = F.col(route_col)
    return _route_struct(
        route["dist"] + F.col(weight_col), route["hops"] + 1, route["first_hop"]
    )


def _compute_best_routes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    messages = {"route": _extend_route("route", "edge.weight")}
    rule = PropagationRule(
        messages, LEAST, count_hops=True, addends={"route": ["weight", "1Y", "0Y"]}
    )
    converged = relax_until_converged(edges, seeds, [Cost("route", field="dist")], rule)
    return converged.state.select("id", "route")


def _check_no_negative_source_cycle(
    edges_to_source: DataFrame, primary_routes: DataFrame
) -> None:
    edges_with_routes = edges_to_source.join(
        primary_routes.toDF("src", "route"), "src", "left"
    )
    src_dist = F.when(F.col("src") == F.col("dst"), 0).otherwise(F.col("route.dist"))
    if not edges_with_routes.filter(src_dist + F.col("weight") < 0).isEmpty():
        raise NegativeCycleError("the source lies on a cycle of negative cost")


def _get_candidate_routes(
    edges: DataFrame, routes: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return ``(id, src, weight, route, held)`` for each candidate route to a vertex.

    ``held`` is the vertex's best route. Candidates from ``seeds`` have a null weight.
    """
    extended = lookup(edges, routes.toDF("src", "route"), "src")
    extended = extended.select(
        F.col("dst").alias("id"), "src", "weight", _extend_route("route", "weight")
    )
    candidates = extended.unionByName(seeds, allowMissingColumns=True)
    return lookup(candidates, routes.toDF("id", "held"), "id")


def _select_predecessors(best_candidates: DataFrame, position: int) -> DataFrame:
    """Select the smallest ``src`` per vertex, with the position of the route that was extended."""
    min_predecessor = F.min(
        F.struct("src", F.isnull("weight").alias("seed"), "route")
    ).alias("best")
    return (
        best_candidates.groupBy("id")
        .agg(min_predecessor)
        .select(
            "id",
            F.lit(position).alias("position"),
            "best.src",
            F.when(F.col("best.seed"), 1).otherwise(position).alias("src_position"),
            "best.route.first_hop",
            F.col("best.route.dist").alias("cost"),
        )
    )


def _reconstruct_paths(
    steps: DataFrame, labels: DataFrame, source_id: Column
) -> DataFrame:
    """Reconstruct paths from the predecessor tree of ``(id, position)`` rooted at the source."""
    root = steps.sparkSession.range(1).select(
        source_id.alias("id"), F.lit(1).alias("position")
    )
    steps = steps.unionByName(root, allowMissingColumns=True)
    parent = F.struct(F.col("src").alias("id"), F.col("src_position").alias("position"))
    forest = attach_labels(steps, labels).withColumns(
        {"id": F.struct("id", "position"), "parent": F.when(F.isnotnull("src"), parent)}
    )
    paths = reconstruct_paths(forest, None, "impossible", keep=["first_hop", "cost"])
    position = F.col("id.position").cast("long").alias("position")
    return paths.filter("hops > 0").select(
        "id.id", position, "first_hop", "cost", "path"
    )
