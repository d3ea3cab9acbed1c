"""Exact top-k two-hop neighbours, computed without cross-joining the neighbours of a hub.

A pair ``(src, dst)`` is scored by ``shared``, its number of routes ``src -> middle -> dst``.
Enumerating all routes costs ``in-degree * out-degree`` per middle vertex, which is quadratic for a
hub. However, a hub contributes equally to every pair it connects, so two regular vertices need not
be joined through it. Each stores a short list of its hubs, and intersecting the two lists completes
the count. Pairs connected only through hubs differ only in their hubs and a tie-breaker, so the few
top-k candidates can be looked up in ranked shortlists, one per set of hubs. That work is linear in
the number of vertices.

Two cases are still matched against every vertex they share a hub with, using evenly partitioned
joins: sources with a very high out-degree, and hub lists too long to enumerate their subsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.adjacency import partition_count
from edgeloom.operators.degrees import compute_endpoint_degrees
from edgeloom.operators.joins import join_many_to_many, lookup, with_end_properties
from edgeloom.operators.ranking import TOP, top_k_per_group
from edgeloom.workspace import checkpoint

# Maximum out-degree of a regular source, and maximum hub count of a regular target. A vertex is a
# hub if its in-degree, out-degree or number of routes through it exceeds the square of this value.
HUB_DEGREE = 500

# A hub list is exploded into subsets if they do not outnumber the lists it would be matched with.
# Lists up to SHORT_LIST long are always exploded, and lists longer than LONG_LIST never are.
SHORT_LIST, LONG_LIST = 12, 20

# The targets' hub lists are broadcast if they have at most this many entries in total.
MAX_BROADCAST_ENTRIES = 200_000


def suggest_neighbours(
    edges: DataFrame, k: int = TOP, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return ``(src, dst, shared, position)``: each vertex's top ``k`` by two-hop route count.

    ``edges`` must be distinct and have no self-loops. Vertices that ``src`` already points to are
    excluded, and ties are broken by smallest id.
    """
    pairs = find_two_step_pairs(edges, k, hub_degree=hub_degree)
    return top_k_per_group(pairs, ["src"], [F.desc("shared"), F.asc("dst")], k)


def find_two_step_pairs(
    edges: DataFrame,
    k: int,
    bonuses: DataFrame | None = None,
    also: DataFrame | None = None,
    hub_degree: int = HUB_DEGREE,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Return ``(src, dst, shared)`` for non-adjacent pairs, including the top ``k`` per ``src``.

    Pairs rank by largest ``shared + bonus``, then smallest ``dst``, where ``bonuses`` is an
    optional ``(dst, bonus)`` table covering all targets. The pairs in ``also`` are counted as well.
    ``marks`` holds extra columns for some pairs, which are attached without another shuffle.
    """
    edges = checkpoint(edges.select("src", "dst"))
    routes_through = F.col("in_degree").cast("double") * F.col("out_degree")
    is_hub = F.greatest(routes_through, "in_degree", "out_degree") > hub_degree**2
    vertices = checkpoint(compute_endpoint_degrees(edges).withColumn("hub", is_hub))
    non_hub_route_count = F.zeroifnull(F.sum(F.when(~F.col("hub"), routes_through)))
    hub_count, route_count = vertices.agg(
        F.count_if("hub"), non_hub_route_count
    ).first()
    # Routes far outnumber edges, so derive the partition count from the route count.
    repartitioned = edges.repartition(
        partition_count(edges.sparkSession, route_count), "src", "dst"
    )
    extra_pairs = [] if also is None else [also.select("src", "dst")]
    if hub_count == 0:
        routes = [_as_first_hop(repartitioned).join(_as_second_hop(edges), "middle")]
        return _count_routes(edges, routes, extra_pairs, marks)

    hub_edges = lookup(
        edges, vertices.filter("hub").select(F.col("id").alias("src")), "src"
    )
    in_hub_counts = hub_edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("hub_count")
    )
    steps = checkpoint(
        with_end_properties(repartitioned, vertices.join(in_hub_counts, "id", "left"))
    )
    is_regular_src = F.col("src_out_degree") <= hub_degree
    is_regular_dst = F.col("dst_hub_count") <= hub_degree
    routes = _enumerate_routes(steps, is_regular_src, is_regular_dst)

    # A shortlist must still have k entries after excluding the source and its direct neighbours.
    required_size = (F.max("src_out_degree") + k + 1).alias("needed")
    sources = steps.filter(F.col("dst_hub") & is_regular_src).groupBy("src")
    sources = checkpoint(
        sources.agg(_collect_sorted_list("dst").alias("src_hubs"), required_size)
    )
    targets = steps.filter(F.col("src_hub") & is_regular_dst).groupBy("dst")
    targets = checkpoint(
        _with_bonus(targets.agg(_collect_sorted_list("src").alias("dst_hubs")), bonuses)
    )
    extra_pairs.append(_find_top_hub_candidates(sources, targets))

    if targets.select(F.explode("dst_hubs")).count() <= MAX_BROADCAST_ENTRIES:
        targets = F.broadcast(targets)
    pair_counts = _count_routes(edges, routes, extra_pairs, marks)
    # Join sources last, so that a caller can take the top pairs per source before the next shuffle.
    pairs = lookup(lookup(pair_counts, targets, "dst", "left"), sources, "src", "left")
    return pairs.withColumn("shared", F.col("shared") + _count_shared_hubs()).select(
        pair_counts.columns
    )


def _enumerate_routes(
    steps: DataFrame, is_regular_src: Column, is_regular_dst: Column
) -> list[DataFrame]:
    """Return all two-hop routes except those connecting two regular vertices through a hub."""
    to_hub = F.col("dst_hub")
    from_hub = F.col("src_hub")
    heavy_src_hops = _as_first_hop(steps.filter(to_hub & ~is_regular_src))
    heavy_dst_hops = _as_second_hop(steps.filter(from_hub & ~is_regular_dst))
    return [
        _as_first_hop(steps.filter(~to_hub)).join(
            _as_second_hop(steps.filter(~from_hub)), "middle"
        ),
        join_many_to_many(
            _as_second_hop(steps.filter(from_hub)), heavy_src_hops, "middle"
        ),
        join_many_to_many(
            _as_first_hop(steps.filter(to_hub & is_regular_src)),
            heavy_dst_hops,
            "middle",
        ),
    ]


def _as_first_hop(edges: DataFrame) -> DataFrame:
    return edges.select("src", F.col("dst").alias("middle"))


def _as_second_hop(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("middle"), "dst")


def _with_bonus(targets: DataFrame, bonuses: DataFrame | None) -> DataFrame:
    if bonuses is None:
        return targets.withColumn("bonus", F.lit(0))
    return targets.join(bonuses, "dst")


def _count_routes(
    edges: DataFrame,
    routes: Sequence[DataFrame],
    extra_pairs: Sequence[DataFrame],
    marks: DataFrame | None,
) -> DataFrame:
    """Count ``routes`` per non-adjacent pair, including ``extra_pairs`` that have no route."""
    combined = edges.withColumn("role", F.lit("edge"))
    for role, dfs in (("route", routes), ("extra", extra_pairs)):
        for df in dfs:
            combined = combined.unionByName(
                df.select("src", "dst", F.lit(role).alias("role"))
            )
    if marks is not None:
        # A pair found only in ``marks`` has no role, so ``joined`` is null and it is filtered out.
        combined = combined.unionByName(marks, allowMissingColumns=True)
    pair_counts = combined.groupBy("src", "dst").agg(
        F.count_if(F.col("role") == "route").alias("shared"),
        F.some(F.col("role") == "edge").alias("joined"),
        *(
            F.max(name).alias(name)
            for name in combined.drop("src", "dst", "role").columns
        ),
    )
    return pair_counts.filter(~F.col("joined") & (F.col("src") != F.col("dst"))).drop(
        "joined"
    )


def _find_top_hub_candidates(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each source with its top targets by shared hub count plus bonus.

    Vertices with the same hubs are interchangeable here, so only distinct hub lists are matched.
    """
    hub_lists = checkpoint(
        sources.groupBy("src_hubs").agg(F.max("needed").alias("needed"))
    )
    list_count, shortlist_size = hub_lists.agg(
        F.count("*"), F.zeroifnull(F.max("needed"))
    ).first()
    top_targets = checkpoint(
        _build_shortlists(targets, "dst_hubs", "bonus", shortlist_size)
    )
    max_hubs = min(max(SHORT_LIST, list_count.bit_length() - 1), LONG_LIST)
    few_src_hubs = F.size("src_hubs") <= max_hubs
    few_dst_hubs = F.size("dst_hubs") <= max_hubs
    candidates = (
        _score_candidates_by_subset(
            hub_lists.filter(few_src_hubs),
            top_targets.filter(few_dst_hubs),
            shortlist_size,
        )
        .union(
            _score_candidates_by_hub(
                hub_lists.filter(few_src_hubs), top_targets.filter(~few_dst_hubs)
            )
        )
        .union(_score_candidates_by_hub(hub_lists.filter(~few_src_hubs), top_targets))
    )
    return _join_shortlists(
        sources,
        _build_shortlists(candidates, "src_hubs", "score", shortlist_size),
        "src_hubs",
    )


def _score_candidates_by_subset(
    hub_lists: DataFrame, targets: DataFrame, shortlist_size: int
) -> DataFrame:
    """Return ``(src_hubs, dst, score)`` from the shortlist of every subset of a source's hubs.

    A top target for a source also ranks near the top among all targets that have the hubs the two
    share. A shortlist that is long enough on its own sets a cutoff, and only entries ranked at or
    above that cutoff are read.
    """
    dst_subsets = _explode_hub_subsets(targets, "dst_hubs").withColumn(
        "score", F.size("subset") + F.col("bonus")
    )
    entry = F.struct((-F.col("score")).alias("rank"), "dst")
    shortlists = _build_shortlists(
        dst_subsets.select("subset", "dst", "score"), "subset", "score", shortlist_size
    )
    shortlists = checkpoint(
        shortlists.groupBy("subset").agg(_collect_sorted_list(entry).alias("entries"))
    )

    src_subsets = _explode_hub_subsets(hub_lists, "src_hubs")
    cutoff = F.min(F.get("entries", (F.col("needed") - 1).cast("int"))).alias("bar")
    cutoffs = lookup(src_subsets, shortlists, "subset").groupBy("src_hubs").agg(cutoff)
    top_entries = F.filter(
        "entries", lambda entry: F.isnull("bar") | (entry <= F.col("bar"))
    )
    matched = lookup(
        _explode_hub_subsets(checkpoint(cutoffs), "src_hubs"), shortlists, "subset"
    )
    candidates = matched.select("src_hubs", F.inline(top_entries)).groupBy(
        "src_hubs", "dst"
    )
    return candidates.agg((-F.min("rank")).alias("score"))


def _score_candidates_by_hub(hub_lists: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(src_hubs, dst, score)`` once per pair sharing a hub, via the smallest such hub."""
    src_by_hub = hub_lists.select("src_hubs", F.explode("src_hubs").alias("hub"))
    dst_by_hub = targets.select(
        "dst", "dst_hubs", "bonus", F.explode("dst_hubs").alias("hub")
    )
    min_shared_hub = F.array_min(F.array_intersect("src_hubs", "dst_hubs"))
    matched = join_many_to_many(src_by_hub, dst_by_hub, "hub").filter(
        F.col("hub") == min_shared_hub
    )
    return matched.select(
        "src_hubs", "dst", (_count_shared_hubs() + F.col("bonus")).alias("score")
    )


def _explode_hub_subsets(rows: DataFrame, hubs: str) -> DataFrame:
    """Explode each row into one row per non-empty ``subset`` of its hub list."""
    subset_count = F.expr(f"shiftleft(1L, size({hubs})) - 1")
    num_partitions = partition_count(
        rows.sparkSession, rows.agg(F.zeroifnull(F.sum(subset_count))).first()[0]
    )
    masked = rows.repartition(num_partitions, *rows.columns).withColumn(
        "mask", F.explode(F.sequence(F.lit(1), subset_count))
    )
    subset = F.filter(hubs, lambda _, index: F.getbit("mask", index) == 1)
    return masked.select(*rows.columns, subset.alias("subset"))


def _build_shortlists(
    targets: DataFrame, key: str, score: str, shortlist_size: int
) -> DataFrame:
    return top_k_per_group(
        targets, [key], [F.desc(score), F.asc("dst")], shortlist_size
    )


def _join_shortlists(sources: DataFrame, shortlists: DataFrame, key: str) -> DataFrame:
    positions = sources.select(
        "src", key, F.explode(F.sequence(F.lit(1), "needed")).alias("position")
    )
    matched = lookup(
        positions, shortlists.select(key, "position", "dst"), [key, "position"]
    )
    return matched.select("src", "dst")


def _collect_sorted_list(column: Column | str) -> Column:
    return F.sort_array(F.collect_list(column))


def _count_shared_hubs() -> Column:
    return F.zeroifnull(F.array_size(F.array_intersect("src_hubs", "dst_hubs")))
