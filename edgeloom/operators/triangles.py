"""Exact triangle counting that scales to vertices with millions of neighbours."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, edge_endpoints, simple_edges
from edgeloom.operators.joins import with_end_properties
from edgeloom.workspace import checkpoint


def count_triangles(graph: Graph) -> DataFrame:
    """Return ``(id, neighbours, triangles, clustering)``, ignoring direction and duplicate edges.

    ``clustering`` is the local clustering coefficient: the fraction of a vertex's neighbour pairs
    that are adjacent.
    """
    oriented = _orient_by_degree(graph.edges)
    degrees = (
        edge_endpoints(oriented).groupBy("id").agg(F.count("*").alias("neighbours"))
    )
    corners = _enumerate_triangles(oriented).select(
        F.explode(F.array("src", "dst", "apex")).alias("id")
    )
    triangle_counts = corners.groupBy("id").agg(F.count("*").alias("triangles"))
    pair_count = F.col("neighbours") * (F.col("neighbours") - 1.0) / 2
    return (
        graph.vertices.select("id")
        .join(degrees, "id", "left")
        .join(triangle_counts, "id", "left")
        .fillna(0, ["neighbours", "triangles"])
        .withColumn("clustering", F.try_divide("triangles", pair_count))
    )


def count_common_neighbours(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, common)`` in both directions for adjacent pairs sharing a neighbour."""
    edge_structs = [
        F.struct(F.col(src_col).alias("src"), F.col(dst_col).alias("dst"))
        for src_col, dst_col in itertools.permutations(("src", "dst", "apex"), 2)
    ]
    triangle_edges = _enumerate_triangles(_orient_by_degree(edges)).select(
        F.inline(F.array(*edge_structs))
    )
    return triangle_edges.groupBy("src", "dst").agg(F.count("*").alias("common"))


def _orient_by_degree(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and orient each toward its higher-degree endpoint.

    With E such edges, out-degree is at most ``sqrt(2 * E)``, and is zero for the largest hub.
    """
    undirected = edges.dropna(subset=["src", "dst"])
    undirected = undirected.select(
        F.least("src", "dst"), F.greatest("src", "dst")
    ).toDF("src", "dst")
    distinct_edges = checkpoint(simple_edges(undirected))
    degrees = (
        edge_endpoints(distinct_edges).groupBy("id").agg(F.count("*").alias("degree"))
    )
    is_oriented = F.col("src_degree") <= F.col("dst_degree")
    return checkpoint(
        with_end_properties(distinct_edges, degrees).select(
            F.when(is_oriented, F.col("src")).otherwise(F.col("dst")).alias("src"),
            F.when(is_oriented, F.col("dst")).otherwise(F.col("src")).alias("dst"),
        )
    )


def _enumerate_triangles(oriented: DataFrame) -> DataFrame:
    """Return each triangle once, as an edge and the ``apex`` that both endpoints point to."""
    adjacency = oriented.groupBy(F.col("src").alias("id")).agg(
        F.collect_list("dst").alias("above")
    )
    apexes = F.explode(F.array_intersect("src_above", "dst_above")).alias("apex")
    return with_end_properties(oriented, adjacency).select("src", "dst", apexes)
