"""Minimum spanning forest using Boruvka's algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.joins import lookup, with_end_properties
from edgeloom.operators.trees import fold_to_roots
from edgeloom.workspace import checkpoint, stage


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return each connected component's minimum spanning tree as ``(id_a, id_b, weight, tree)``.

    Edge direction, self-loops and edges with a null weight are ignored. ``id_a`` is the smaller
    endpoint, and ties in weight are broken by endpoint ids. ``tree`` is the smallest vertex id in
    the component.
    """
    endpoints = F.least("src", "dst").alias("id_a"), F.greatest("src", "dst").alias(
        "id_b"
    )
    weighted_edges = edges.dropna(subset="weight")
    forest = _contract(
        weighted_edges.select(
            "src", "dst", F.struct("weight", *endpoints).alias("link")
        )
    )
    tree_ids = forest.groupBy("root").agg(F.min("link.id_a").alias("tree"))
    labelled_forest = lookup(forest, tree_ids, "root")
    return labelled_forest.select("link.id_a", "link.id_b", "link.weight", "tree")


def _contract(edges: DataFrame) -> DataFrame:
    """Return ``(link, root)`` for each forest edge; edges in the same tree share a ``root``.

    Each vertex selects its minimum-weight edge, and each resulting component is contracted into
    one vertex. This at least halves the vertex count, so the number of levels is logarithmic.
    """
    levels = []
    while not (edges := stage(_keep_min_edge_per_pair(edges))).isEmpty():
        parent_pointers = stage(_hook_to_nearest_neighbour(edges))
        roots = fold_to_roots(
            parent_pointers.withColumn("root", F.col("id")),
            {"root": F.col("above.root")},
        )
        levels.append(stage(parent_pointers.join(roots, "id")))
        contracted = with_end_properties(edges, levels[-1].select("id", "root"))
        edges = contracted.select("src_root", "dst_root", "link").toDF(
            "src", "dst", "link"
        )

    forest = edges.select("link", F.col("src").alias("root"))
    final_roots = edges.select("src", "dst").toDF("root", "last")
    for level in reversed(levels):
        joined = lookup(level, final_roots, "root", "left")
        level = checkpoint(joined.withColumn("root", F.coalesce("last", "root")))
        forest = forest.union(level.dropna(subset="parent").select("link", "root"))
        final_roots = level.select("id", "root").toDF("root", "last")
    return forest


def _keep_min_edge_per_pair(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    non_loop_edges = edges.filter(F.col("src") != F.col("dst"))
    return non_loop_edges.groupBy(*endpoints).agg(F.min("link").alias("link"))


def _hook_to_nearest_neighbour(edges: DataFrame) -> DataFrame:
    """Return ``(id, parent, link)``. If two vertices select each other, the smaller is the root."""
    endpoint = F.explode(F.array("src", "dst")).alias("id")
    incident_edges = edges.select(
        endpoint, F.struct("link", "src", "dst").alias("edge")
    )
    min_edges = incident_edges.groupBy("id").agg(F.min("edge").alias("edge"))
    ids_by_edge = min_edges.groupBy("edge").agg(F.collect_list("id").alias("ids"))
    selected_edges = ids_by_edge.select(
        "edge.*", F.size("ids").alias("choosers"), F.explode("ids").alias("id")
    )
    parent = F.expr("CASE WHEN id = dst THEN src WHEN choosers = 1 THEN dst END")
    return selected_edges.select("id", parent.alias("parent"), "link")
