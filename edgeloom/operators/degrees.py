"""Vertex degrees. Parallel edges are counted individually, and a self-loop counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph


def compute_endpoint_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree, out_degree)`` for every edge endpoint. Supports streaming input."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
    return endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )


def compute_vertex_degrees(graph: Graph) -> DataFrame:
    """Return each vertex's degrees and ``shape``: 'isolated', 'sink', 'orphan' or 'linked'."""
    degrees = graph.vertices.select("id").join(
        compute_endpoint_degrees(graph.edges), "id", "left"
    )
    no_in_edges = F.col("in_degree") == 0
    no_out_edges = F.col("out_degree") == 0
    shape = (
        F.when(no_in_edges & no_out_edges, "isolated")
        .when(no_out_edges, "sink")
        .when(no_in_edges, "orphan")
        .otherwise("linked")
    )
    return degrees.fillna(0, ["in_degree", "out_degree"]).withColumn("shape", shape)


def get_max_degree_vertex(degrees: DataFrame, degree_column: str) -> DataFrame:
    """Return the ``id`` with the largest ``degree_column`` value, breaking ties by smallest id."""
    return degrees.orderBy(F.desc(degree_column), "id").limit(1).select("id")
