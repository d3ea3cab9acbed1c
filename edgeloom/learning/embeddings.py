"""Low-dimensional vertex embeddings that place adjacent vertices close together."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import undirected_edges
from edgeloom.learning.celebrities import neighbour_weights
from edgeloom.operators.adjacency import Adjacency, own, receiver
from edgeloom.operators.joins import lookup
from edgeloom.workspace import checkpoint

DIMENSIONS = 16

# Smoothing steps before each whitening. More steps favour large communities over local clusters.
SMOOTHING_STEPS = (4, 3)

# Eigenvalues below this fraction of the largest are clamped to avoid amplifying noise.
_EIGENVALUE_TOLERANCE = 1e-9


def embed_vertices(edges: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return ``(id, embedding)`` with a unit vector for every vertex that has a neighbour.

    Computes a spectral embedding by subspace iteration. Random vectors are repeatedly averaged
    over neighbourhoods, which acts as a low-pass filter, and then whitened to stop the dimensions
    from converging to the same direction. High-degree vertices are down-weighted in the averages.

    The last dimension is constant before normalization. The vectors of a hub's neighbours tend to
    cancel out, which leaves the hub on that axis, moderately close to every other vertex.
    """
    cols = [f"x{index}" for index in range(dimensions - 1)]
    weight = F.col("edge.weight")
    total_weight = F.sum(weight) + 1
    averages = [
        ((own(c) + F.sum(weight * F.col(c))) / total_weight).alias(c) for c in cols
    ]
    noise = [(F.xxhash64(F.lit(c), "id") / 2.0**63).alias(c) for c in cols]
    pairs = checkpoint(undirected_edges(edges))
    weights = neighbour_weights(pairs.withColumnRenamed("src", "id")).toDF(
        "src", "weight"
    )
    with Adjacency(lookup(pairs, weights, "src")) as adjacency:

        def smooth(state: DataFrame) -> DataFrame:
            return adjacency.fan_out(state).groupBy(receiver()).agg(*averages)

        vectors = (
            adjacency.edges.select(F.col("src").alias("id"))
            .distinct()
            .select("id", *noise)
        )
        for steps in SMOOTHING_STEPS if adjacency.edge_count else ():
            vectors = _whiten(adjacency.repeat(smooth, vectors, steps), cols)
        vectors = adjacency.repeat(smooth, _l2_normalize(vectors, cols), 1)

    cols.append("common")
    vectors = _l2_normalize(vectors.withColumn("common", F.lit(1.0)), cols)
    return vectors.select("id", F.array(*cols).alias("embedding"))


def _l2_normalize(vectors: DataFrame, cols: Sequence[str]) -> DataFrame:
    with_norm = vectors.withColumn("length", F.sqrt(sum(F.col(c) ** 2 for c in cols)))
    return with_norm.select(
        "id", *((F.col(c) / F.col("length")).alias(c) for c in cols)
    )


def _whiten(vectors: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply a whitening transform that makes the columns orthogonal with equal norms."""
    col_pairs = itertools.combinations_with_replacement(cols, 2)
    gram_matrix = np.zeros((len(cols), len(cols)))
    gram_matrix[np.triu_indices(len(cols))] = vectors.selectExpr(
        *(f"sum({left} * {right})" for left, right in col_pairs)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="U")
    eigenvalues = np.maximum(eigenvalues, eigenvalues.max() * _EIGENVALUE_TOLERANCE)
    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)) @ eigenvectors.T
    exprs = (
        " + ".join(map("{:.17e} * {}".format, weights, cols))
        for weights in whitening_matrix
    )
    return vectors.selectExpr("id", *exprs).toDF("id", *cols)
