"""Find cut vertices (articulation points) without a depth-first search.

This follows Tarjan and Vishkin (1985). The vertices of a spanning forest are numbered in preorder,
so each subtree covers a contiguous range. The edge from a vertex to its parent is *separating*
(column ``sealed``) if no edge from the vertex's subtree leaves the parent's subtree. Removing the
separating edges gives the same connectivity below a parent as removing the parent itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, edge_endpoints, reversed_edges, simple_edges
from edgeloom.operators.adjacency import BURST_FACTOR
from edgeloom.operators.components import connected_components
from edgeloom.operators.degrees import get_max_degree_vertex
from edgeloom.operators.joins import lookup, with_end_properties
from edgeloom.operators.numbering import add_prefix_sum
from edgeloom.operators.spreading import (
    LEAST_OF_EARLIEST,
    PropagationRule,
    propagate_labels,
)
from edgeloom.operators.trees import (
    fold_to_roots,
    aggregate_subtrees,
    compute_subtree_sizes,
)
from edgeloom.workspace import stage

# With at least this many edges, search from the highest-degree vertex (the pivot) first. The search
# processes each edge it reaches once, whereas labelling all components at once revisits it often.
MIN_EDGES_FOR_PIVOT = 1_000_000


def find_cut_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(id, pieces, cut_off)`` for each vertex whose removal disconnects its component.

    Edge direction, duplicate edges and self-loops are ignored. ``cut_off`` counts the vertices in
    all ``pieces`` except the largest. Building the forest takes one superstep per level.
    """
    # Deduplicate undirected edges by using the smaller id as the source.
    canonical_edges = edges.select(
        F.least("src", "dst"), F.greatest("src", "dst")
    ).toDF("src", "dst")
    edges = stage(simple_edges(canonical_edges))
    use_pivot = edges.count() >= MIN_EDGES_FOR_PIVOT
    forest = _build_forest_from_pivot(edges) if use_pivot else _build_bfs_forest(edges)
    tree = stage(_add_preorder_numbers(stage(forest)))
    enriched_edges = with_end_properties(edges, tree.select("id", "parent", "first"))
    is_tree_edge = F.expr("src_parent <=> dst OR dst_parent <=> src")
    cross_edges = stage(
        enriched_edges.filter(~is_tree_edge).select(
            "src", "dst", "src_first", "dst_first"
        )
    )
    children = stage(_flag_separating_edges(tree, cross_edges))

    # In a BFS tree, non-tree edges never lead to an ancestor, so all of them can be kept.
    non_separating_edges = (
        children.filter(~F.col("sealed")).select("id", "parent").toDF("src", "dst")
    )
    auxiliary_graph = Graph(
        tree, non_separating_edges.union(cross_edges.select("src", "dst"))
    )
    blocks = (
        _find_components_from_pivot(auxiliary_graph)
        if use_pivot
        else connected_components(auxiliary_graph)
    )
    separating_edges = children.filter("sealed").withColumnsRenamed(
        {"parent": "src", "id": "dst"}
    )
    separating_edges = with_end_properties(
        separating_edges, stage(blocks.select("id", "component"))
    )
    inter_block_edges = separating_edges.filter(
        F.col("src_component") != F.col("dst_component")
    )
    detached_sizes = inter_block_edges.groupBy("src", "total", "dst_component").agg(
        F.sum("size").alias("size")
    )

    remaining_size = F.col("total") - 1
    parent_side_size = remaining_size - F.sum("size")
    candidates = detached_sizes.groupBy(F.col("src").alias("id"), "total").agg(
        (F.count("*") + (parent_side_size > 0).cast("long")).alias("pieces"),
        (remaining_size - F.greatest(F.max("size"), parent_side_size)).alias("cut_off"),
    )
    return candidates.filter(F.col("pieces") > 1).drop("total")


def _build_bfs_forest(edges: DataFrame) -> DataFrame:
    """Return a BFS forest as ``(id, parent, total)``, where ``total`` is the component size."""
    source_ids = edges.select(F.col("src").alias("id"))
    components = stage(connected_components(Graph(source_ids.limit(0), edges)))
    forest = _run_bfs(edges, components.filter("id = component"))
    return forest.join(components, "id").select(
        "id", "parent", F.col("size").alias("total")
    )


def _build_forest_from_pivot(edges: DataFrame) -> DataFrame:
    """Build a forest like ``_build_bfs_forest``, with the highest-degree vertex as a root."""
    pivot_tree = _run_bfs(edges, _select_pivot(edges))
    remaining_edges = stage(
        lookup(edges, pivot_tree.select(F.col("id").alias("src")), "src", "left_anti")
    )
    total = F.lit(pivot_tree.count()).cast("long")
    return pivot_tree.withColumn("total", total).union(
        _build_bfs_forest(remaining_edges)
    )


def _find_components_from_pivot(graph: Graph) -> DataFrame:
    """Compute ``(id, component)`` after contracting the vertices near the pivot into it."""
    seed = _select_pivot(graph.edges).withColumn("proxy", F.col("id"))
    rule = PropagationRule({"proxy": F.col("proxy")}, LEAST_OF_EARLIEST)
    neighbourhood = propagate_labels(
        _add_reverse_edges(graph.edges), seed, rule, BURST_FACTOR
    )
    proxy = F.coalesce("proxy", "id").alias("proxy")
    proxies = stage(
        graph.vertices.join(neighbourhood, "id", "left").select("id", proxy)
    )
    proxy_edges = with_end_properties(graph.edges, proxies).select(
        "src_proxy", "dst_proxy"
    )
    contracted_edges = stage(simple_edges(proxy_edges.toDF("src", "dst")))
    components = connected_components(
        Graph(proxies.select("proxy").toDF("id"), contracted_edges)
    )
    return lookup(proxies, components.withColumnRenamed("id", "proxy"), "proxy")


def _run_bfs(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``roots`` and return the trees as ``(id, parent)``."""
    seeds = roots.select("id", F.col("id").alias("parent"))
    visited = propagate_labels(
        _add_reverse_edges(edges),
        seeds,
        PropagationRule({"parent": F.col("id")}, LEAST_OF_EARLIEST),
    )
    return visited.select("id", F.nullif(F.col("parent"), F.col("id")).alias("parent"))


def _select_pivot(edges: DataFrame) -> DataFrame:
    return get_max_degree_vertex(edge_endpoints(edges).groupBy("id").count(), "count")


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(reversed_edges(edges))


def _add_preorder_numbers(forest: DataFrame) -> DataFrame:
    """Add each vertex's subtree ``size`` and preorder number ``first`` (zero-based per tree)."""
    with_sizes = stage(forest.join(compute_subtree_sizes(forest), "id"))
    prefix_sums = stage(
        add_prefix_sum(with_sizes, ["parent", "id"], F.col("size"), "before")
    )
    first_child_offsets = prefix_sums.groupBy("parent").agg(
        F.min("before").alias("before_eldest")
    )
    offset_from_parent = F.zeroifnull(F.col("before") - F.col("before_eldest") + 1)
    offsets = lookup(prefix_sums, first_child_offsets, "parent", "left").withColumn(
        "first", offset_from_parent
    )
    return with_sizes.join(
        fold_to_roots(offsets, {"first": F.col("above.first") + F.col("first")}), "id"
    )


def _flag_separating_edges(tree: DataFrame, cross_edges: DataFrame) -> DataFrame:
    """Return the non-root vertices, with ``sealed`` true where the parent edge is separating."""
    reachable = cross_edges.select("src", "dst_first").union(
        cross_edges.select("dst", "src_first")
    )
    reachable = reachable.union(tree.select("id", "first")).toDF("id", "number")
    vertex_bounds = reachable.groupBy("id").agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    )
    subtree_bounds = aggregate_subtrees(
        tree.join(vertex_bounds, "id"), low=F.min, high=F.max
    )
    parent_ranges = tree.select("id", "first", F.col("first") + F.col("size")).toDF(
        "parent", "from", "to"
    )
    is_separating = (F.col("low") >= F.col("from")) & (F.col("high") < F.col("to"))
    children = lookup(tree.join(subtree_bounds, "id"), parent_ranges, "parent")
    return children.select(
        "id", "parent", "size", "total", is_separating.alias("sealed")
    )
