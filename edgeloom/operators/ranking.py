"""Top-k selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.ordering import score_desc_keys, field_comparator

TOP = 10


def top_k_vertices(vertices: DataFrame, score_col: str, k: int = TOP) -> DataFrame:
    """Return the ``k`` vertices with the highest ``score_col``, with their ``position``.

    Ties are broken by smallest id.
    """
    top_k = vertices.orderBy(*score_desc_keys(score_col, "id")).limit(k)
    entry = F.struct(
        F.struct(*score_desc_keys(score_col, "id")).alias("key"),
        F.struct("*").alias("vertex"),
    )
    sorted_entries = F.array_sort(F.collect_list(entry), field_comparator("key"))
    aggregated = top_k.agg(sorted_entries["vertex"].alias("board"))
    ranked = aggregated.select(F.posexplode("board").alias("index", "vertex"))
    return ranked.select(
        (F.col("index") + 1).cast("long").alias("position"), "vertex.*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int = TOP
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle, so
    groups can be arbitrarily large.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_k = df.withColumn("position", position).filter(F.col("position") <= k)
    return top_k.withColumn("position", F.col("position").cast("long"))
