"""Predict the most likely missing links in a graph."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, reversed_edges, simple_edges
from edgeloom.learning.linear import LinearScore, fit, probability
from edgeloom.operators.degrees import compute_vertex_degrees
from edgeloom.operators.joins import (
    ENDPOINT_COLUMNS,
    lookup,
    broadcast_if_small,
    with_end_properties,
)
from edgeloom.operators.numbering import add_row_index
from edgeloom.operators.ranking import TOP, top_k_per_group
from edgeloom.operators.two_step import find_two_step_pairs
from edgeloom.scratch import settle
from edgeloom.workspace import checkpoint

# One in this many links is held out to provide positive training examples.
HOLDOUT_ONE_IN = 10

# Identical examples are merged into weighted rows, each representing at most 1 / EXAMPLE_ROWS of
# all examples (but at least one example).
EXAMPLE_ROWS = 500_000

_PAIR = ["src", "dst"]

# A hub's popular candidates are generated in chunks of this size to spread the work across tasks.
_POSITIONS_PER_RUN = 1_000

# Lower bound on each feature's coefficient. Two-hop paths need a positive weight so that the
# two-hop search finds exactly the pairs that the model scores highest.
_MIN_WEIGHTS = {
    "shared": 0.001,
    "links_back": 0.0,
    "dst_popularity": 0.0,
    "src_activity": float("-inf"),
}

# Fallback for graphs too small to train on: all link signals are weighted equally.
_DEFAULT_MODEL = LinearScore(
    -5.0, {"shared": 1.0, "links_back": 1.0, "dst_popularity": 1.0}
)


def predict_links(graph: Graph, k: int = TOP) -> DataFrame:
    """Return ``(id, candidate, score, position)`` for the top ``k`` missing links of each vertex.

    A vertex's candidates are its two-hop neighbours, its in-neighbours, and the vertices with the
    highest in-degree that it does not link to yet; no other vertex could score higher. ``score``
    is the predicted probability that a pair with these features is a held-out link.
    """
    is_holdout = F.pmod(F.xxhash64(*_PAIR), F.lit(HOLDOUT_ONE_IN)) == 0
    edges = settle(simple_edges(graph.edges).withColumn("hidden", is_holdout))
    codes, num_profiles = _encode_vertices(graph.vertices, edges)
    edges_with_codes = with_end_properties(edges, codes.select("id", "code"))
    encoded = Graph(
        codes.filter("declared").select(F.col("code").alias("id")),
        settle(
            edges_with_codes.select("src_code", "dst_code", "hidden").toDF(
                *edges.columns
            )
        ),
    )
    model = _learn(encoded, num_profiles, k)
    scored = _candidates(encoded, num_profiles, model, k).select(
        *_PAIR, model.column().alias("log_odds")
    )
    top_k = settle(
        top_k_per_group(scored, ["src"], [F.desc("log_odds"), F.asc("dst")], k)
    )
    return with_end_properties(
        top_k, codes.select("code", "id").toDF("id", "name")
    ).select(
        F.col("src_name").alias("id"),
        F.col("dst_name").alias("candidate"),
        probability(F.col("log_odds")).alias("score"),
        "position",
    )


def _encode_vertices(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(id, code, declared)`` for all vertices and edge endpoints, and the profile count.

    Vertices share a degree profile (``kind``) if their degrees match both with and without the
    held-out links. Codes preserve id order, and ``code % num_profiles`` gives the profile. The
    large set of candidate pairs can then look up its features in a small profile table, avoiding
    a shuffle join on each endpoint.
    """
    endpoints = edges.select(F.posexplode(F.array(*_PAIR)).alias("end", "id"), "hidden")
    rows = endpoints.unionByName(
        vertices.select("id").dropna(), allowMissingColumns=True
    )
    aggs = {"declared": F.some(F.isnull("end"))}
    for index, endpoint in enumerate(ENDPOINT_COLUMNS):
        aggs[f"as_{endpoint}"] = F.count_if(F.col("end") == index)
        aggs[f"as_hidden_{endpoint}"] = F.count_if(
            (F.col("end") == index) & F.col("hidden")
        )
    degrees = settle(rows.groupBy("id").agg(*(aggs[name].alias(name) for name in aggs)))
    profiles = checkpoint(
        add_row_index(degrees.drop("id").distinct(), list(aggs), "kind")
    )
    num_profiles = max(profiles.count(), 1)
    indexed = lookup(
        add_row_index(degrees, ["id"], "place"),
        broadcast_if_small(profiles),
        list(aggs),
    )
    code = (F.col("place") * num_profiles + F.col("kind")).alias("code")
    return settle(indexed.select("id", code, "declared")), num_profiles


def _learn(graph: Graph, num_profiles: int, k: int) -> LinearScore:
    """Fit a logistic regression that identifies the held-out links among the candidates."""
    train_graph = Graph(graph.vertices, graph.edges.filter(~F.col("hidden")))
    labels = graph.edges.filter("hidden").select(*_PAIR, F.lit(1.0).alias("label"))
    examples = _aggregate_examples(
        _candidates(train_graph, num_profiles, _DEFAULT_MODEL, k, labels).drop(*_PAIR)
    )
    lower_bounds = DenseMatrix(1, len(_MIN_WEIGHTS), list(_MIN_WEIGHTS.values()))
    estimator = LogisticRegression(
        regParam=1e-4,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
        weightCol="copies",
    )
    return fit(estimator, examples, list(_MIN_WEIGHTS), _DEFAULT_MODEL)


def _aggregate_examples(examples: DataFrame) -> DataFrame:
    """Merge identical ``examples`` into weighted rows, with the weight in ``copies``.

    MLlib treats weights as reliability weights when it standardises features, so a few heavily
    weighted rows would not reproduce the unaggregated model. Capping the weight avoids this.
    """
    counts = settle(examples.groupBy(examples.columns).count())
    max_weight = (counts.agg(F.sum("count")).first()[0] or 0) // EXAMPLE_ROWS or 1
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(max_weight))
    )
    weight = F.least(F.col("count") - F.col("first"), F.lit(max_weight)).alias("copies")
    return checkpoint(
        counts.withColumn("first", chunk_starts).select(*examples.columns, weight)
    )


def _candidates(
    graph: Graph,
    num_profiles: int,
    model: LinearScore,
    k: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return unlinked pairs with features, including each vertex's top ``k`` under ``model``.

    Vertex ids must be codes from ``_encode_vertices``. Extra columns in ``labels`` are added to
    the result and filled with 0 for all other pairs.
    """
    log_degrees = {
        "popularity": F.log1p("in_degree"),
        "activity": F.log1p("out_degree"),
    }
    vertices = checkpoint(
        compute_vertex_degrees(graph)
        .withColumns(log_degrees)
        .select("id", "out_degree", *log_degrees)
    )
    weight_ratio = model.weights["dst_popularity"] / model.weights["shared"]
    bonuses = vertices.select("id", F.col("popularity") * weight_ratio).toDF(
        "dst", "bonus"
    )

    back_links = reversed_edges(graph.edges.select(_PAIR))
    extra_pairs = _get_popular_candidates(vertices, bonuses, k).unionByName(back_links)
    pair_flags = back_links.withColumn("links_back", F.lit(1.0))
    if labels is not None:
        pair_flags = pair_flags.unionByName(labels, allowMissingColumns=True)

    pairs = find_two_step_pairs(graph.edges, k, bonuses, extra_pairs, marks=pair_flags)
    pairs = pairs.fillna(0.0, pair_flags.drop(*_PAIR).columns)
    features = vertices.select(
        (F.col("id") % num_profiles).alias("kind"), *log_degrees
    ).distinct()
    features = broadcast_if_small(checkpoint(features))
    for endpoint, name in (("src", "activity"), ("dst", "popularity")):
        feature = features.select("kind", F.col(name).alias(f"{endpoint}_{name}"))
        pairs = lookup(
            pairs.withColumn("kind", F.col(endpoint) % num_profiles), feature, "kind"
        ).drop("kind")
    return pairs


def _get_popular_candidates(
    vertices: DataFrame, bonuses: DataFrame, k: int
) -> DataFrame:
    """Pair each vertex with the most popular vertices.

    Generates enough pairs that ``k`` remain after the vertex's existing links are excluded.
    """
    ranking = add_row_index(bonuses, [F.desc("bonus"), "dst"], "place")
    max_rank = F.col("out_degree") + k
    chunk_starts = F.explode(F.sequence(F.lit(0), max_rank, F.lit(_POSITIONS_PER_RUN)))
    chunks = vertices.withColumn("first", chunk_starts).repartition("id", "first")
    ranks = F.sequence(
        "first", F.least(max_rank, F.col("first") + _POSITIONS_PER_RUN - 1)
    )
    candidate_ranks = chunks.select(
        F.col("id").alias("src"), F.explode(ranks).alias("place")
    )
    return lookup(candidate_ranks, ranking, "place").select(_PAIR)
