"""Classify edges as friendships or follows from the local graph structure."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.ages import plausible_age
from edgeloom.graph import Graph, reversed_edges
from edgeloom.learning.linear import LinearScore, cross_fit, assign_fold, probability
from edgeloom.operators.degrees import compute_endpoint_degrees
from edgeloom.operators.joins import with_end_properties
from edgeloom.operators.social import FOLLOW, FRIEND
from edgeloom.operators.triangles import count_common_neighbours
from edgeloom.workspace import checkpoint

_PAIR = ["src", "dst"]


def predict_relationships(graph: Graph) -> DataFrame:
    """Return ``(src, dst, known, p_friend)`` for every linked pair in a well-formed social graph.

    ``known`` is 'friend' or 'follow' if the pair's edges have exactly one of those types. A
    logistic regression is trained on these labelled pairs. No feature uses the relationship type,
    and each pair is scored out-of-fold.
    """
    relationship = F.when(
        F.col("relationship").isin(FRIEND, FOLLOW), F.col("relationship")
    )
    is_friend = relationship == FRIEND
    label = F.when(F.min(is_friend) == F.max(is_friend), F.max(is_friend)).alias(
        "label"
    )
    pairs = checkpoint(
        graph.edges.filter(F.col("src") != F.col("dst")).groupBy(_PAIR).agg(label)
    )

    examples = _with_features(pairs, graph.vertices)
    features = [name for name in examples.columns if name not in pairs.columns]
    # Assign an edge and its reverse to the same fold to prevent label leakage.
    examples = checkpoint(
        examples.withColumn("half", assign_fold(F.least(*_PAIR), F.greatest(*_PAIR)))
    )
    estimator = LogisticRegression(regParam=0.001, tol=1e-4)
    log_odds = cross_fit(estimator, examples, features, LinearScore(0.0, {}))
    known = F.when(F.col("label"), FRIEND).when(~F.col("label"), FOLLOW)
    return examples.select(
        *_PAIR, known.alias("known"), probability(log_odds).alias("p_friend")
    )


def _with_features(pairs: DataFrame, persons: DataFrame) -> DataFrame:
    ages = persons.select("id", plausible_age(F.col("age")).alias("age"))
    reciprocal = reversed_edges(pairs).select(*_PAIR, F.lit(1.0).alias("returned"))
    enriched = pairs.join(reciprocal, _PAIR, "left").join(
        count_common_neighbours(pairs), _PAIR, "left"
    )
    vertex_features = checkpoint(compute_endpoint_degrees(pairs).join(ages, "id"))
    enriched = with_end_properties(enriched, vertex_features)
    age_gap = F.abs(F.col("src_age") - F.col("dst_age"))
    features = {
        "returned": F.zeroifnull("returned"),
        "common_neighbours": F.log1p(F.zeroifnull("common")),
        "src_activity": F.log1p("src_out_degree"),
        "dst_activity": F.log1p("dst_out_degree"),
        "dst_popularity": F.log1p("dst_in_degree"),
        "age_gap": F.log1p(F.zeroifnull(age_gap)),
        "age_gap_unknown": age_gap.isNull().cast("double"),
    }
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    return enriched.select(*pairs.columns, *feature_cols)
