"""Clean raw vertex and edge rows to produce a well-formed graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.ordering import nulls_last_key
from edgeloom.graph import Graph, edge_endpoints
from edgeloom.operators.joins import ENDPOINT_COLUMNS, lookup


def dedup_vertices(vertices: DataFrame, count_col: str | None = None) -> DataFrame:
    """Keep the smallest row per non-null id, comparing column by column with nulls last.

    ``count_col`` names an extra column holding each id's row count before deduplication.
    """
    properties = [name for name in vertices.columns if name != "id"]
    if len(properties) == 1:
        # A plain min already puts nulls last, and avoids a sort on numeric columns.
        aggregations = [F.min(name).alias(name) for name in properties]
    else:
        aggregations = [
            F.min(nulls_last_key(properties))[name].alias(name) for name in properties
        ]
    row_count = F.count("*").alias(count_col or "_copies")
    return (
        vertices.dropna(subset="id")
        .groupBy("id")
        .agg(*aggregations, row_count)
        .drop("_copies")
    )


def fill_missing_vertices(
    graph: Graph,
    defaults: Mapping[str, object] | None = None,
    flag_col: str | None = None,
) -> Graph:
    """Add a vertex for every edge endpoint missing from the vertex table.

    New vertices take their properties from ``defaults``; unspecified properties are null.
    ``flag_col`` names an extra column that is true for the added vertices.
    """
    existing = graph.vertices
    endpoints = edge_endpoints(graph.edges).dropna().distinct()
    missing = endpoints.join(existing.select("id").distinct(), "id", "left_anti")
    for name, value in (defaults or {}).items():
        missing = missing.withColumn(
            name, F.lit(value).cast(existing.schema[name].dataType)
        )
    if flag_col:
        existing = existing.withColumn(flag_col, F.lit(False))
        missing = missing.withColumn(flag_col, F.lit(True))
    return Graph(existing.unionByName(missing, allowMissingColumns=True), graph.edges)


def drop_dangling_edges(graph: Graph) -> Graph:
    """Remove edges with a null or unknown endpoint. Duplicate vertices do not duplicate edges."""
    return Graph(
        graph.vertices,
        filter_edges_by_vertices(graph.edges, graph.vertices.select("id").distinct()),
    )


def filter_edges_by_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``vertices``, which must have one row per id."""
    for endpoint in ENDPOINT_COLUMNS:
        edges = lookup(
            edges, vertices.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return edges


def clean_graph(graph: Graph) -> Graph:
    """The graph with one row per vertex id and without dangling edges."""
    return Graph(dedup_vertices(graph.vertices), drop_dangling_edges(graph).edges)


def collapse_parallel_edges(edges: DataFrame) -> DataFrame:
    """Aggregate edges by ``(src, dst)`` into ``copies``, minimum ``weight`` and ``total_weight``."""
    return edges.groupBy("src", "dst").agg(
        F.count("*").alias("copies"),
        F.min("weight").alias("weight"),
        F.sum("weight").alias("total_weight"),
    )
