"""Social graph queries over persons and their relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph, undirected_edges
from edgeloom.jobs import run_job
from edgeloom.operators import communities, social, triangles
from edgeloom.operators.motifs import PatternEdge, Pattern, find_motifs
from edgeloom.operators.two_step import suggest_neighbours
from edgeloom.plans.inputs import load_deduplicated_social_graph, load_social_graph
from edgeloom.sources.tables import table_path
from edgeloom.workspace import new_shared_path, stage


def neighbour_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and age statistics of each person's in-neighbours."""
    return social.summarise_audience_ages(
        load_deduplicated_social_graph(spark, data_dir)
    )


def mutual_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of persons with reciprocal edges of the same relationship type."""
    return social.find_mutual_relationships(
        load_deduplicated_social_graph(spark, data_dir)
    )


def age_band_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edges by relationship type and the ten-year age bands of their endpoints."""
    return social.aggregate_edges_by_age_band(
        load_deduplicated_social_graph(spark, data_dir)
    )


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friendship graph with ten iterations of label propagation."""
    return communities.detect_communities(
        social.build_friendship_graph(load_social_graph(spark, data_dir))
    )


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's friend count and k-core number in the friendship graph."""
    core_numbers = communities.compute_core_numbers(
        social.build_friendship_graph(load_social_graph(spark, data_dir))
    )
    return core_numbers.withColumnRenamed("degree", "friends")


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's triangle count and local clustering coefficient."""
    return triangles.count_triangles(load_social_graph(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's top ten friends of friends, ranked by mutual friend count."""
    friend_edges = undirected_edges(
        social.build_friendship_graph(load_social_graph(spark, data_dir)).edges
    )
    return suggest_neighbours(friend_edges).toDF(
        "id", "candidate", "shared_friends", "position"
    )


def motif_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``friend_ring`` and ``shared_follow`` motifs in the social graph.

    ``friend_ring`` is a directed cycle of three friends. In ``shared_follow``, a person and an
    older friend both follow a third person who has no edge back to either.
    """
    is_friend, is_follow = (
        f"relationship = '{relationship}'"
        for relationship in (social.FRIEND, social.FOLLOW)
    )
    friend_ring = Pattern(
        required=[
            PatternEdge("a", "b", is_friend),
            PatternEdge("b", "c", is_friend),
            PatternEdge("c", "a", is_friend),
        ],
        conditions={"a b": F.expr("a.id < b.id"), "a c": F.expr("a.id < c.id")},
    )
    shared_follow = Pattern(
        required=[
            PatternEdge("a", "b", is_friend),
            PatternEdge("a", "c", is_follow),
            PatternEdge("b", "c", is_follow),
        ],
        forbidden=[PatternEdge("c", "a"), PatternEdge("c", "b")],
        conditions={"a b": F.expr("a.age < b.age")},
    )
    graph = load_social_graph(spark, data_dir)
    graph = Graph(stage(graph.vertices), stage(graph.edges))
    matches = [
        find_motifs(graph, pattern).select(F.lit(name).alias("pattern"), "*")
        for name, pattern in (
            ("friend_ring", friend_ring),
            ("shared_follow", shared_follow),
        )
    ]
    return DataFrame.union(*matches)


def adoption_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a threshold cascade and return each person's adoption round.

    Young adults seed the cascade; others adopt once at least half of their influencers have.
    """
    return run_job(spark, "adoption-cascade", **_get_job_paths(spark, data_dir))


def subgraph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subgraph of follow edges between adults as reindexed adjacency lists."""
    return run_job(
        spark,
        "export-subgraph",
        **_get_job_paths(spark, data_dir),
        person_condition="age BETWEEN 18 AND 120",
        tie_condition=f"relationship = '{social.FOLLOW}'",
    )


def _get_job_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "persons": table_path(data_dir, "social_vertices"),
        "ties": table_path(data_dir, "social_edges"),
        "output": new_shared_path(spark, "social"),
    }
