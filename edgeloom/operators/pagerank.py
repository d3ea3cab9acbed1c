"""PageRank and its variants.

In each iteration a vertex's rank becomes ``(1 - damping) + damping * (incoming rank)``, and each
vertex splits its rank evenly over its out-edges, including parallel edges and self-loops. Rank that
reaches a sink vertex is not redistributed; a single rescale at the end restores the total.

Input graphs must be well formed: one row per vertex, and no edges with an unknown endpoint.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.ordering import score_desc_keys
from edgeloom.graph import Graph
from edgeloom.operators.adjacency import (
    BURST_FACTOR,
    Adjacency,
    collect_edges,
    own,
    receiver,
)
from edgeloom.operators.blocks import (
    Parts,
    numbers,
    send_contributions,
    sum_contributions,
)
from edgeloom.operators.joins import lookup, broadcast_if_small
from edgeloom.operators.matrix import EdgeMatrix, should_use_matrix
from edgeloom.operators.ranking import TOP, top_k_per_group, top_k_vertices
from edgeloom.workspace import checkpoint, stage

DAMPING = 0.925
ITERATIONS = 20

# By this batch of iterations, the error is mostly rank still accumulating in rank sinks
# (groups of vertices that no edge leaves).
_EXTRAPOLATED_BURST = 3


class RankAdjacency(Adjacency):
    """Adjacency lists in which each edge carries ``edge.amount / out_total`` of its source's rank.

    A single shuffle builds the lists, merges parallel edges and computes the totals. Totals are
    precomputed only for hub vertices, whose edges are split across several lists.
    """

    def __init__(
        self, edges: DataFrame, state_rows: int = 0, weight: str | None = None
    ) -> None:
        super().__init__(_get_edge_amounts(edges, weight), state_rows)

    def _hub_totals(self) -> list[Column]:
        return [F.sum("amount").alias("hub_total")]

    def _gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        hub_cols = [name for name in df.columns if name == "hub_total"]
        merged_edges = df.groupBy(*keys, "dst", *hub_cols).agg(
            F.sum("amount").alias("amount")
        )
        total = F.coalesce(*map(F.max, hub_cols), F.sum("amount")).alias("out_total")
        return merged_edges.groupBy(*keys).agg(collect_edges("dst", "amount"), total)


def partition_rank_edges(
    edges: DataFrame,
    vertices: DataFrame,
    vertex_count: int = 0,
    weight: str | None = None,
) -> RankAdjacency | EdgeMatrix:
    """Partition ``edges`` as an edge matrix or as adjacency lists, depending on the edge count.

    ``vertices`` holds the ``vertex_count`` vertices with an initial rank and must be materialised.
    """
    weighted_edges = stage(_get_edge_amounts(edges, weight))
    edge_count = weighted_edges.count()
    if should_use_matrix(weighted_edges, edge_count, vertices):
        return EdgeMatrix(weighted_edges, edge_count, vertices, "sum")
    return RankAdjacency(weighted_edges, vertex_count, "amount")


def pagerank(
    graph: Graph,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    weight: str | None = None,
) -> DataFrame:
    """Return the vertices with their ``pagerank``, which starts at 1 and sums to the vertex count.

    With ``weight``, rank is split in proportion to the positive values of that edge column.
    """
    vertices = checkpoint(graph.vertices)
    vertex_count = vertices.count()
    with partition_rank_edges(graph.edges, vertices, vertex_count, weight) as adjacency:
        ranks = iterate_ranks(
            adjacency, init_uniform_ranks(vertices), iterations, damping
        )
    return vertices.join(rescale_ranks(ranks, vertex_count), "id")


def personalized_pagerank(
    graph: Graph,
    sources: DataFrame,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return the vertices with their ``pagerank`` personalized to ``sources``; the ranks sum to 1.

    Rank starts at the sources and teleports only to them, so unreachable vertices have rank 0.
    """
    seeds = sources.select(
        "id", F.lit(1.0).alias("pagerank"), F.lit(1.0).alias("base")
    ).distinct()
    seeds = checkpoint(seeds)
    with partition_rank_edges(graph.edges, seeds) as adjacency:
        ranks = _run_iterations(
            adjacency, seeds, iterations, {"pagerank": damping}, personal=True
        )
    total = ranks.agg(F.sum("pagerank")).first()[0] or 1.0
    scaled = ranks.select("id", (F.col("pagerank") / total).alias("pagerank"))
    return graph.vertices.join(scaled, "id", "left").fillna({"pagerank": 0.0})


def converged_pagerank(
    graph: Graph, tolerance: float = 0.01, damping: float = DAMPING
) -> DataFrame:
    """Run PageRank until the relative error of every rank is provably within ``tolerance``.

    Let ``floor`` be the ranks after one batch of iterations starting from zero. The exact ranks
    are the sum of repeated batches applied to ``floor``, and the remaining error is the same sum
    applied to the delta over the last batch. So if no rank changed by more than a given fraction
    of its floor, no rank has a relative error above that fraction.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    vertices = checkpoint(graph.vertices)
    vertex_count = vertices.count()
    with partition_rank_edges(graph.edges, vertices, vertex_count) as adjacency:
        state = init_uniform_ranks(vertices).withColumn("floor", F.lit(0.0))
        dampings = {"pagerank": damping, "floor": damping}
        state = _run_iterations(adjacency, state, BURST_FACTOR, dampings, refine=True)
        ranks, floors = state.drop("floor"), state.drop("pagerank")
        delta = F.col("pagerank") - F.col("before")
        for batch in itertools.count(2):
            prev_ranks = ranks.withColumnRenamed("pagerank", "before")
            ranks = _run_iterations(
                adjacency, ranks, BURST_FACTOR, {"pagerank": damping}, refine=True
            )
            joined = ranks.join(prev_ranks, "id")
            if _is_within_tolerance(
                tolerance, joined.join(floors, "id"), delta / F.col("floor")
            ):
                break
            if batch == _EXTRAPOLATED_BURST:
                # Rank sink error decays by exactly the damping factor, so sum its geometric series.
                correction = delta * (
                    damping**BURST_FACTOR / (1 - damping**BURST_FACTOR)
                )
                ranks = joined.select(
                    "id", (F.col("pagerank") + correction).alias("pagerank")
                )
    return vertices.join(rescale_ranks(ranks, vertex_count), "id")


def pagerank_sweep(
    graph: Graph, dampings: Sequence[float], iterations: Sequence[int]
) -> DataFrame:
    """Return ``(damping, iterations, id, pagerank)`` for every parameter combination.

    Uses a single run, with one column per damping factor and a snapshot at each iteration count.
    """
    damping_by_col = {f"rank{index}": damping for index, damping in enumerate(dampings)}
    state = checkpoint(
        graph.vertices.select(
            "id", *(F.lit(1.0).alias(name) for name in damping_by_col)
        )
    )
    vertex_count, results = state.count(), []
    with partition_rank_edges(graph.edges, state, vertex_count) as adjacency:
        for completed, target in itertools.pairwise([0, *sorted(set(iterations))]):
            state = _run_iterations(
                adjacency, state, target - completed, damping_by_col
            )
            scaled = rescale_ranks(state, vertex_count).withColumn(
                "iterations", F.lit(target).cast("long")
            )
            results += [
                scaled.select(F.lit(damping), "iterations", "id", name)
                for name, damping in damping_by_col.items()
            ]
    return reduce(DataFrame.union, results).toDF(
        "damping", "iterations", "id", "pagerank"
    )


def find_top_contributors(
    edges: DataFrame, ranks: DataFrame, k: int = TOP
) -> DataFrame:
    """Return the ``k`` largest rank contributions to each of the top ``k`` vertices.

    The output columns are ``(target, contributor, position, flow)``.
    """
    targets = top_k_vertices(ranks, "pagerank", k).select(F.col("id").alias("dst"))
    src_ranks = ranks.select(F.col("id").alias("src"), "pagerank")
    weighted_edges = _get_edge_amounts(edges)
    totals = weighted_edges.groupBy("src").agg(F.sum("amount").alias("out_total"))
    in_edges = lookup(
        weighted_edges, broadcast_if_small(checkpoint(targets)), "dst", "left_semi"
    )
    merged_edges = in_edges.groupBy("src", "dst").agg(F.sum("amount").alias("amount"))
    contributions = merged_edges.join(totals.join(src_ranks, "src"), "src").select(
        F.col("dst").alias("target"),
        F.col("src").alias("contributor"),
        (F.col("pagerank") * (F.col("amount") / F.col("out_total"))).alias("flow"),
    )
    top_k = top_k_per_group(
        contributions, ["target"], score_desc_keys("flow", "contributor"), k
    )
    return top_k.select("target", "contributor", "position", "flow")


def init_uniform_ranks(vertices: DataFrame) -> DataFrame:
    """Return the initial ``(id, pagerank)`` state, with every rank set to 1."""
    return vertices.select("id", F.lit(1.0).alias("pagerank"))


def iterate_ranks(
    adjacency: RankAdjacency | EdgeMatrix,
    ranks: DataFrame,
    iterations: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Run the given number of PageRank ``iterations`` on unscaled ``(id, pagerank)`` rows."""
    return _run_iterations(adjacency, ranks, iterations, {"pagerank": damping})


def rescale_ranks(ranks: DataFrame, vertex_count: int) -> DataFrame:
    """Scale each rank column of a finished run so that it sums to the number of vertices."""
    rank_cols = [name for name in ranks.columns if name != "id"]
    rank_count, *totals = ranks.agg(F.count("*"), *map(F.sum, rank_cols)).first()
    if rank_count != vertex_count:
        raise ValueError(
            f"{vertex_count} vertex rows gave {rank_count} ranks: the graph has repeated ids or "
            "dangling edges, see edgeloom.operators.cleaning"
        )
    factors = {
        name: vertex_count / (total or 1.0) for name, total in zip(rank_cols, totals)
    }
    return ranks.withColumns(
        {name: F.col(name) * factor for name, factor in factors.items()}
    )


def _get_edge_amounts(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``(src, dst, amount)`` for edges with non-null endpoints and a positive amount.

    The amount is the ``weight`` column, or 1 if no weight is given.
    """
    amount = (F.col(weight) if weight else F.lit(1)).cast("double")
    valid_edges = edges.dropna(subset=["src", "dst"]).filter(amount > 0)
    return valid_edges.select("src", "dst", amount.alias("amount"))


def _run_iterations(
    adjacency: RankAdjacency | EdgeMatrix,
    state: DataFrame,
    iterations: int,
    dampings: Mapping[str, float],
    personal: bool = False,
    refine: bool = False,
) -> DataFrame:
    """Iterate each rank column of ``state`` using that column's damping factor."""
    if not all(0 <= damping < 1 for damping in dampings.values()):
        raise ValueError("damping must be at least 0 and less than 1")
    if isinstance(adjacency, RankAdjacency):
        return adjacency.repeat(
            _superstep(adjacency, dampings, personal), state, iterations
        )
    state = state if personal else state.withColumn("base", F.lit(1.0))
    return _iterate_on_matrix(adjacency, state, iterations, dampings, refine)


def _iterate_on_matrix(
    matrix: EdgeMatrix,
    df: DataFrame,
    iterations: int,
    dampings: Mapping[str, float],
    refine: bool,
) -> DataFrame:
    """Iterate on an edge matrix. A vertex missing from ``df`` is added once it receives rank.

    With ``refine``, only the first iteration sends full ranks. Later iterations send the latest
    delta in single precision, so the rounding error shrinks with the delta as the ranks converge.
    """
    rank_cols = list(dampings)
    damping = np.array(list(dampings.values()))[:, None]

    def init_state(table: pa.Table) -> Parts:
        ranks = np.stack([numbers(table[name]) for name in rank_cols])
        base = numbers(table["base"])
        listed = numbers(table["listed"])
        return Parts(ranks=ranks, change=None, base=base, listed=listed, counts=())

    def send(send_block: Parts, state: Parts) -> Iterator[tuple]:
        if state.change is None:
            return send_contributions(send_block, state.ranks, np.float64)
        return send_contributions(send_block, state.change, np.float32)

    def receive(receive_block: Parts, state: Parts, messages: Sequence[tuple]) -> Parts:
        inflow = damping * sum_contributions(receive_block, messages, len(rank_cols))
        ranks = inflow + (
            (1 - damping) * state.base if state.change is None else state.ranks
        )
        state.ranks, state.change = ranks, (ranks - state.ranks if refine else None)
        return state

    def to_arrow_table(ids: pa.Array, state: Parts) -> pa.Table:
        table = pa.table([ids, *state.ranks], ["id", *rank_cols])
        return table.filter(state.listed | state.ranks.any(axis=0))

    matrix.load(df, init_state)
    for _ in range(iterations):
        matrix.superstep(send, receive)
    return stage(
        matrix.unload(to_arrow_table, ", ".join(f"{name} DOUBLE" for name in rank_cols))
    )


def _superstep(
    adjacency: RankAdjacency, dampings: Mapping[str, float], personal: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one iteration on each rank column.

    With ``personal``, the state also keeps each vertex's teleport weight in ``base``.
    """
    base = F.coalesce(own("base"), F.lit(0.0)) if personal else F.lit(1.0)
    agg_exprs = [base.alias("base")] if personal else []
    transition_prob = F.col("edge.amount") / F.col("out_total")
    for name, damping in dampings.items():
        inflow = F.coalesce(F.sum(F.col(name) * transition_prob), F.lit(0.0))
        agg_exprs.append(((1 - damping) * base + damping * inflow).alias(name))
    group_key = receiver()
    return lambda state: adjacency.fan_out(state).groupBy(group_key).agg(*agg_exprs)


def _is_within_tolerance(
    tolerance: float, ranks: DataFrame, relative_delta: Column
) -> bool:
    """Return whether the error after rescaling is within ``tolerance``.

    The minimum and maximum of ``relative_delta`` bound the relative error of every unscaled rank.
    """
    min_delta, max_delta = ranks.agg(
        F.min(relative_delta), F.max(relative_delta)
    ).first()
    overestimate = max(-(min_delta or 0.0), 0.0)
    underestimate = max(max_delta or 0.0, 0.0)
    return overestimate + underestimate <= tolerance * (1 - underestimate)
