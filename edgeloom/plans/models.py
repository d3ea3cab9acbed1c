"""Graph machine learning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.learning.ages import predict_ages
from edgeloom.learning.embeddings import embed_vertices
from edgeloom.learning.links import predict_links
from edgeloom.learning.relationships import predict_relationships
from edgeloom.operators.social import build_friendship_graph
from edgeloom.plans.inputs import load_article_graph, load_social_graph


def age_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's age from their neighbourhood, to impute missing or invalid ages."""
    return predict_ages(load_social_graph(spark, data_dir))


def relationship_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each edge's friendship probability, to impute malformed relationship types."""
    return predict_relationships(load_social_graph(spark, data_dir))


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 16-dimensional embedding per person such that friends have similar vectors."""
    return embed_vertices(
        build_friendship_graph(load_social_graph(spark, data_dir)).edges
    )


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten most likely missing links for each article."""
    return predict_links(load_article_graph(spark, data_dir))
