"""Extract subgraphs and number their vertices for tools that index vertices by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, edge_endpoints
from edgeloom.operators.cleaning import filter_edges_by_vertices
from edgeloom.operators.joins import with_end_properties
from edgeloom.operators.numbering import add_row_index
from edgeloom.workspace import checkpoint


def subgraph(graph: Graph, vertex_condition: Column, edge_condition: Column) -> Graph:
    """Filter vertices and edges by their conditions, dropping dangling edges and isolated vertices.

    Requires one row per vertex. A condition that evaluates to null is treated as false.
    """
    vertices = checkpoint(graph.vertices.filter(vertex_condition))
    edges = checkpoint(
        filter_edges_by_vertices(graph.edges.filter(edge_condition), vertices)
    )
    return Graph(
        vertices.join(edge_endpoints(edges).distinct(), "id", "left_semi"), edges
    )


def build_adjacency_lists(graph: Graph) -> DataFrame:
    """Return the vertices with ``vertex_no``, a zero-based index in id order, and ``targets``, the
    sorted indices of their out-neighbours, including duplicates. The graph must be well formed.
    """
    vertices = checkpoint(add_row_index(graph.vertices, ["id"], "vertex_no"))
    indexed_edges = with_end_properties(
        graph.edges.select("src", "dst"), vertices.select("id", "vertex_no")
    )
    targets = F.sort_array(F.collect_list("dst_vertex_no")).alias("targets")
    adjacency_lists = indexed_edges.groupBy(
        F.col("src_vertex_no").alias("vertex_no")
    ).agg(targets)
    joined = vertices.join(adjacency_lists, "vertex_no", "left")
    return joined.select(
        *vertices.columns, F.coalesce("targets", F.array()).alias("targets")
    )
