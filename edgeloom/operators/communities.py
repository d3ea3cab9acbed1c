"""Community detection and k-cores. Edge direction, parallel edges and self-loops are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.graph import Graph, undirected_edges
from edgeloom.operators.adjacency import BURST_FACTOR, Adjacency, receiver
from edgeloom.operators.joins import lookup
from edgeloom.workspace import checkpoint

LABEL_ITERATIONS = 10


def detect_communities(graph: Graph, iterations: int = LABEL_ITERATIONS) -> DataFrame:
    """Detect communities by label propagation and return ``(id, community, size)``.

    Every vertex starts with its id as its label. In each iteration it adopts the most frequent
    label among itself and its neighbours, with ties broken by the smallest label.
    """
    labels = checkpoint(graph.vertices.select("id", F.col("id").alias("community")))
    votes = F.col("neighbours") + F.col("is_own").cast("long")
    most_frequent = F.min(F.struct(-votes, "community"))["community"].alias("community")
    with Adjacency(undirected_edges(graph.edges), labels.count()) as adjacency:

        def update_labels(state: DataFrame) -> DataFrame:
            return (
                _count_neighbour_values(adjacency, state, "community")
                .groupBy("id")
                .agg(most_frequent)
            )

        labels = adjacency.repeat(update_labels, labels, iterations)
    return lookup(
        labels, labels.groupBy("community").agg(F.count("*").alias("size")), "community"
    )


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, degree, core)``, with the largest ``k`` whose ``k``-core contains the vertex.

    Starting from its degree, each vertex repeatedly takes the largest ``k`` such that ``k``
    neighbours have an estimate of at least ``k`` (Montresor et al., "Distributed k-core
    decomposition"). This finds all cores at once, instead of peeling them one by one.
    """
    core_desc_window = Window.partitionBy("id").orderBy(F.desc("core"))
    cumulative_count = F.sum("neighbours").over(
        core_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    new_core = F.max(F.least("core", "support")).alias("core")
    previous_core = F.max(F.when(F.col("is_own"), F.col("core"))).alias("before")
    with Adjacency(undirected_edges(graph.edges)) as adjacency:

        def update_cores(state: DataFrame) -> DataFrame:
            # A graph with E edges has at most 2 * sqrt(E) distinct degrees, so windows are small.
            with_support = _count_neighbour_values(adjacency, state, "core").withColumn(
                "support", cumulative_count
            )
            return with_support.groupBy("id").agg(new_core, previous_core)

        degrees = adjacency.edges.groupBy("src").count().toDF("id", "degree")
        cores = adjacency.repeat(
            update_cores, degrees.withColumnRenamed("degree", "core"), BURST_FACTOR
        )
        while not cores.filter(F.col("core") < F.col("before")).isEmpty():
            cores = adjacency.repeat(update_cores, cores, BURST_FACTOR)
    core_numbers = degrees.join(cores.select("id", "core"), "id")
    return (
        graph.vertices.select("id")
        .join(core_numbers, "id", "left")
        .fillna(0, ["degree", "core"])
    )


def _count_neighbour_values(
    adjacency: Adjacency, state: DataFrame, column: str
) -> DataFrame:
    """Count ``neighbours`` per vertex and ``column`` value; ``is_own`` flags the vertex's value."""
    grouped = adjacency.fan_out(state).groupBy(receiver(), column)
    return grouped.agg(
        F.count("edge").alias("neighbours"), F.some(F.isnull("edge")).alias("is_own")
    )
