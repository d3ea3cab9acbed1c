"""HITS hub and authority scores (Kleinberg, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, reversed_edges
from edgeloom.operators.adjacency import BURST_FACTOR, Adjacency, own, receiver
from edgeloom.operators.pagerank import rescale_ranks
from edgeloom.workspace import checkpoint

ITERATIONS = 20


def compute_hits(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Return ``(id, hub, authority)`` for a well-formed graph, counting every edge.

    Hub scores start at 1. Each iteration sums hub scores into the targets' authority scores, then
    sums those into the sources' hub scores. Each score column sums to the vertex count, or is all
    zeros if there are no edges. Rescaling commutes with the sums, so it runs once per burst.
    """
    if iterations < 1:
        raise ValueError("it takes at least one iteration")
    scores = checkpoint(graph.vertices.select("id", F.lit(1.0).alias("hub")))
    vertex_count = scores.count()
    weighted_edges = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    with (
        Adjacency(weighted_edges, vertex_count) as forward,
        Adjacency(reversed_edges(forward.edges), vertex_count) as backward,
    ):

        def iterate(state: DataFrame) -> DataFrame:
            state = forward.defer(
                _sum_neighbour_scores(forward, state, "hub", "authority")
            )
            return _sum_neighbour_scores(backward, state, "authority", "hub")

        for completed in range(0, iterations, BURST_FACTOR // 2):
            scores = backward.repeat(
                iterate, scores, min(BURST_FACTOR // 2, iterations - completed)
            )
            scores = rescale_ranks(scores, vertex_count)
    return scores.select("id", "hub", "authority")


def _sum_neighbour_scores(
    adjacency: Adjacency, state: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    score_sum = F.zeroifnull(F.sum(F.col(input_column) * F.col("edge.copies"))).alias(
        output_column
    )
    return (
        adjacency.fan_out(state)
        .groupBy(receiver())
        .agg(own(input_column).alias(input_column), score_sum)
    )
