"""Connected and strongly connected components.

Both algorithms propagate the minimum random token instead of the minimum id. This makes the work
independent of the id distribution, and the same for integer and string ids.

A vertex forwards several tokens before the minimum arrives. Most large graphs have one giant
strongly connected component (SCC), so the search starts from a single high-degree *pivot*, whose
token is forwarded only once per vertex.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, edge_endpoints, simple_edges, undirected_edges
from edgeloom.operators.adjacency import BURST_FACTOR
from edgeloom.operators.cleaning import filter_edges_by_vertices
from edgeloom.operators.degrees import get_max_degree_vertex, compute_endpoint_degrees
from edgeloom.operators.joins import lookup, with_end_properties
from edgeloom.operators.spreading import (
    GREATEST,
    LEAST,
    PropagationRule,
    propagate_labels,
    spread_both_ways,
)
from edgeloom.workspace import checkpoint, stage

MIN_EDGES_FOR_PIVOT = 1_000_000


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, size)``, ignoring direction; ``component`` is the smallest member id."""
    return _assign_component_ids(_contract_components(graph.vertex_ids(), graph.edges))


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, size)`` for the groups of mutually reachable vertices.

    Each vertex receives the minimum upstream and downstream tokens. If they are equal, it is in the
    same component as that token's owner. Otherwise its component lies among the vertices with the
    same token pair, so all other edges are dropped and the process repeats on the remainder.
    """
    resolved_groups = []

    def extract_components(edges: DataFrame, tokens: DataFrame) -> DataFrame:
        resolved = tokens.filter(F.col("upstream") == F.col("downstream"))
        component_key = F.struct(F.lit(len(resolved_groups)).alias("phase"), "upstream")
        resolved_groups.append(resolved.select("id", component_key.alias("token")))
        unresolved = tokens.filter(F.col("upstream") != F.col("downstream"))
        subgraph_keys = unresolved.select(
            "id", F.struct("upstream", "downstream").alias("part")
        )
        internal_edges = with_end_properties(edges, subgraph_keys).filter(
            F.col("src_part") == F.col("dst_part")
        )
        return checkpoint(internal_edges.select("src", "dst"))

    edges = checkpoint(simple_edges(graph.edges))
    if edges.count() >= MIN_EDGES_FOR_PIVOT:
        edges = extract_components(edges, _label_pivot_reachability(edges))
    while not (edges := _trim_sources_and_sinks(edges)).isEmpty():
        seeds = edge_endpoints(edges).distinct().withColumn("token", _random_token())
        edges = extract_components(edges, spread_both_ways(edges, seeds))

    one = F.lit(1).cast("long")
    singletons = graph.vertex_ids().withColumns({"component": F.col("id"), "size": one})
    if not resolved_groups:
        return singletons
    components = checkpoint(
        _assign_component_ids(reduce(DataFrame.union, resolved_groups))
    )
    return components.unionByName(singletons.join(components, "id", "left_anti"))


def compute_topological_layers(graph: Graph) -> DataFrame:
    """Return ``(id, component, layer)`` such that every edge between two SCCs leads to a higher
    layer. A component's layer is the length of the longest path to it in the condensation DAG.
    """
    components = stage(strongly_connected_components(graph).drop("size"))
    labelled_edges = with_end_properties(graph.edges.select("src", "dst"), components)
    condensed_edges = simple_edges(
        labelled_edges.select("src_component", "dst_component").toDF("src", "dst")
    )
    seeds = components.filter("id = component").select(
        "id", F.lit(0).cast("long").alias("layer")
    )
    layers = propagate_labels(
        condensed_edges, seeds, PropagationRule({"layer": F.col("layer") + 1}, GREATEST)
    )
    return lookup(
        components, layers.select(F.col("id").alias("component"), "layer"), "component"
    )


def mark_traps(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``trap`` column that is true for SCCs with an internal edge and no outgoing edges."""
    labelled_edges = with_end_properties(
        edges.select("src", "dst"), components.select("id", "component")
    )
    is_internal = F.col("src_component") == F.col("dst_component")
    traps = (
        labelled_edges.groupBy("src_component")
        .agg(F.every(is_internal))
        .toDF("component", "trap")
    )
    return lookup(components, traps, "component", "left").fillna({"trap": False})


def _random_token() -> Column:
    """Return a unique pseudorandom token per row; xxhash64 is bijective on one 64-bit value."""
    return F.xxhash64(F.monotonically_increasing_id())


def _contract_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, token)`` with one token per connected component.

    After one burst of supersteps, vertices that share a token are contracted into one. Even a long
    chain shrinks by a factor of about the burst length each time, so recursion depth is logarithmic.
    """
    seeds = ids.withColumn("token", _random_token())
    state = propagate_labels(
        undirected_edges(edges),
        seeds,
        PropagationRule({"token": F.col("token")}, LEAST),
        BURST_FACTOR,
    )
    tokens = state.select("id", "token")
    if state.filter("active").isEmpty():
        return tokens
    labelled_edges = with_end_properties(edges.select("src", "dst"), tokens)
    contracted_edges = stage(
        simple_edges(labelled_edges.select("src_token", "dst_token").toDF("src", "dst"))
    )
    token_mapping = _contract_components(
        stage(tokens.select("token").distinct().toDF("id")), contracted_edges
    )
    relabelled = lookup(tokens, token_mapping.toDF("token", "merged"), "token")
    return relabelled.select("id", F.col("merged").alias("token"))


def _label_pivot_reachability(edges: DataFrame) -> DataFrame:
    """Return ``(id, upstream, downstream)`` per endpoint; the labels match in the pivot's SCC."""
    degree_product = (F.col("in_degree").cast("double") * F.col("out_degree")).alias(
        "traffic"
    )
    endpoints = checkpoint(compute_endpoint_degrees(edges).select("id", degree_product))
    pivot = get_max_degree_vertex(endpoints, "traffic").withColumn(
        "token", F.lit(0).cast("long")
    )
    reachability = endpoints.select("id").join(
        spread_both_ways(edges, pivot), "id", "left"
    )
    return checkpoint(reachability.fillna({"upstream": 1, "downstream": 2}))


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of vertices with zero in-degree or out-degree, which cannot be on a cycle."""
    interior_vertices = (
        edges.select("src")
        .distinct()
        .intersect(edges.select("dst").distinct())
        .toDF("id")
    )
    return stage(filter_edges_by_vertices(edges, interior_vertices))


def _assign_component_ids(tokens: DataFrame) -> DataFrame:
    components = tokens.groupBy("token").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return lookup(tokens, components, "token").select("id", "component", "size")
