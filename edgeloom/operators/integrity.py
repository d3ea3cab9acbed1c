"""Data quality reports for checking a raw graph before running a long job on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, edge_endpoints
from edgeloom.operators.joins import lookup, with_end_properties


def build_integrity_report(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return ``(finding, cases)`` for ten checks on a graph with ``value`` and ``weight`` columns.

    Findings that end in ``_ids`` count distinct ids; the others count edge rows.
    """
    totals = (_count_id_violations(graph, labels), _count_edge_violations(graph))
    id_findings, edge_findings = (
        total.unpivot([], None, "finding", "cases") for total in totals
    )
    return id_findings.union(edge_findings).fillna(0, "cases")


def find_missing_targets(graph: Graph) -> DataFrame:
    """Return ``(dst, links, linkers)`` for edge targets that are missing from the vertex table.

    ``links`` counts the incoming edges, and ``linkers`` their distinct declared source vertices.
    """
    vertex_ids = graph.vertices.select("id").distinct()
    dangling_edges = lookup(graph.edges, vertex_ids.toDF("dst"), "dst", "left_anti")
    pair_counts = dangling_edges.groupBy("src", "dst").agg(F.count("*").alias("links"))
    known_sources = vertex_ids.select(
        F.col("id").alias("src"), F.lit(True).alias("known")
    )
    return (
        lookup(pair_counts, known_sources, "src", "left")
        .groupBy("dst")
        .agg(F.sum("links").alias("links"), F.count("known").alias("linkers"))
    )


def _count_id_violations(graph: Graph, labels: DataFrame) -> DataFrame:
    occurrences = graph.vertices.select("id", "value", F.lit("vertex").alias("role"))
    for role, ids in (
        ("end", edge_endpoints(graph.edges)),
        ("label", labels.select("id")),
    ):
        occurrences = occurrences.unionByName(ids.withColumn("role", F.lit(role)), True)
    ids = occurrences.groupBy("id").agg(
        F.count_if(F.col("role") == "vertex").alias("declarations"),
        (F.min("value") != F.max("value")).alias("conflicting"),
        F.some(F.col("role") == "end").alias("on_edge"),
        F.some(F.col("role") == "label").alias("labelled"),
    )
    is_declared = F.col("declarations") > 0
    return ids.agg(
        F.count_if(F.col("declarations") > 1).alias("repeated_ids"),
        F.count_if("conflicting").alias("conflicting_ids"),
        F.count_if(~is_declared & F.col("on_edge")).alias("undeclared_ids"),
        F.count_if(is_declared & ~F.col("on_edge")).alias("isolated_ids"),
        F.count_if(is_declared & ~F.col("labelled")).alias("unlabelled_ids"),
    )


def _count_edge_violations(graph: Graph) -> DataFrame:
    pair_counts = graph.edges.groupBy("src", "dst").agg(
        F.count("*").alias("copies"),
        F.count_if(F.isnull("weight")).alias("null_weights"),
        F.count_if(F.col("weight") < 0).alias("negative_weights"),
    )
    declared_ids = graph.vertices.select("id", F.lit(True).alias("declared")).distinct()
    is_dangling = F.isnull("src_declared") | F.isnull("dst_declared")
    return with_end_properties(pair_counts, declared_ids, "left").agg(
        F.sum(F.when(is_dangling, F.col("copies"))).alias("dangling_edges"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("copies"))).alias(
            "self_loops"
        ),
        F.sum(F.col("copies") - 1).alias("parallel_edges"),
        F.sum("null_weights").alias("null_weights"),
        F.sum("negative_weights").alias("negative_weights"),
    )
