"""Down-weight edges to high-degree vertices, which carry little signal about their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.workspace import checkpoint

# Vertices with a degree up to this multiple of the median get full weight.
CELEBRITY_DEGREE_FACTOR = 4


def neighbour_weights(endpoints: DataFrame) -> DataFrame:
    """Return ``(id, weight)`` for each vertex, given one ``id`` row per neighbour.

    The weight is 1 up to the degree threshold and ``(threshold / degree) ** 2`` above it.
    """
    degrees = checkpoint(endpoints.groupBy("id").agg(F.count("*").alias("degree")))
    threshold = CELEBRITY_DEGREE_FACTOR * (
        degrees.agg(F.median("degree")).first()[0] or 1
    )
    weight = F.least(threshold / F.col("degree"), F.lit(1)) ** 2
    return degrees.select("id", weight.alias("weight"))
