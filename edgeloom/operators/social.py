"""Aggregations over a social graph of people (``age``) and their edges (``relationship``).

Vertices must have one row per person. Edges with an endpoint missing from the vertices are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.ages import age_band
from edgeloom.graph import Graph, simple_edges
from edgeloom.operators.cleaning import filter_edges_by_vertices
from edgeloom.operators.joins import with_end_properties
from edgeloom.operators.messaging import aggregate_messages, send_messages

FRIEND, FOLLOW = "friend", "follow"


def build_friendship_graph(graph: Graph) -> Graph:
    """Keep all vertices and only the edges whose relationship is exactly 'friend'."""
    return Graph(graph.vertices, graph.edges.filter(F.col("relationship") == FRIEND))


def find_mutual_relationships(graph: Graph) -> DataFrame:
    """Return ``(id_a, id_b, relationship, a_to_b, b_to_a)`` for reciprocal edges of the same type.

    ``id_a`` is the smaller id; ``a_to_b`` and ``b_to_a`` count the edges in each direction.
    """
    mutual_edges = (
        graph.edges.dropna(subset="relationship")
        .groupBy(F.least("src", "dst"), F.greatest("src", "dst"), "relationship")
        .agg(
            F.count_if(F.col("src") < F.col("dst")),
            F.count_if(F.col("src") > F.col("dst")),
        )
        .toDF("src", "dst", "relationship", "a_to_b", "b_to_a")
        .filter(F.least("a_to_b", "b_to_a") > 0)
    )
    return filter_edges_by_vertices(mutual_edges, graph.vertices).withColumnsRenamed(
        {"src": "id_a", "dst": "id_b"}
    )


def summarise_audience_ages(graph: Graph) -> DataFrame:
    """Compute size and age statistics for each person's ``audience`` (others who link to them)."""
    message = F.struct(
        "src.age", (F.col("src.age") > F.col("dst.age")).alias("is_older")
    )
    audience_stats = aggregate_messages(
        send_messages(
            Graph(graph.vertices, simple_edges(graph.edges)), F.lit(True), message
        ),
        audience=F.count("*"),
        older=F.count_if("msg.is_older"),
        min_age=F.min("msg.age"),
        max_age=F.max("msg.age"),
        mean_age=F.avg("msg.age"),
    )
    return (
        graph.vertices.select("id")
        .join(audience_stats, "id", "left")
        .fillna(0, ["audience", "older"])
    )


def aggregate_edges_by_age_band(graph: Graph) -> DataFrame:
    """Count edges, distinct senders and distinct receivers per age band pair and ``kind``."""
    bands = graph.vertices.select("id", age_band(F.col("age")).alias("band"))
    relationship = F.col("relationship")
    kind = F.when(relationship.isin(FRIEND, FOLLOW), relationship).otherwise("other")
    return (
        with_end_properties(graph.edges, bands)
        .groupBy("src_band", "dst_band", kind.alias("kind"))
        .agg(
            F.count("*").alias("edges"),
            F.count_distinct("src").alias("senders"),
            F.count_distinct("dst").alias("receivers"),
        )
    )
