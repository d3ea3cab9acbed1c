"""Long-running iterative jobs that save their state and resume from it when rerun.

Spark checkpoints survive executor loss; this state also survives an application restart.
``stop_after`` ends a run once that many iterations have completed across all runs, e.g. to fit a
batch window. The result table appears in the store only when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators.adjacency import BURST_FACTOR
from edgeloom.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    iterate_ranks,
    partition_rank_edges,
    rescale_ranks,
    init_uniform_ranks,
)
from edgeloom.operators.relaxation import (
    Cost,
    CostAdjacency,
    RelaxationResult,
    relax,
    stage_weighted_edges,
)
from edgeloom.operators.shortest_paths import (
    get_first_source,
    build_source_seeds,
    extract_path_tree,
    build_tree_rule,
)
from edgeloom.operators.spreading import Progress, start
from edgeloom.sources import schemas
from edgeloom.sources.store import Store
from edgeloom.sources.tables import read_network, read_parquet


def network_rank(
    spark: SparkSession,
    *,
    vertices: str,
    edges: str,
    store: str,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Rank the vertices of a network by PageRank and store them as ``ranks``."""
    graph = read_network(spark, vertices, edges)
    job_params = {
        "vertices": vertices,
        "edges": edges,
        "damping": damping,
        "iterations": iterations,
    }
    table_store = _open_checkpoint_store(
        spark, store, job_params, init_uniform_ranks(graph.vertex_ids())
    )
    if "ranks" in table_store:
        return table_store.table("ranks")

    ranks = table_store.table("state")
    num_vertices = ranks.count()
    target_steps = iterations if stop_after is None else min(stop_after, iterations)
    with partition_rank_edges(graph.edges, ranks, num_vertices) as network:
        while (completed_steps := table_store.notes["steps"]) < target_steps:
            steps = min(BURST_FACTOR, target_steps - completed_steps)
            ranks = iterate_ranks(network, ranks, steps, damping)
            table_store.commit({"state": ranks}, steps=completed_steps + steps)
    if table_store.notes["steps"] < iterations:
        return None
    table_store.commit({"ranks": rescale_ranks(ranks, num_vertices)})
    return table_store.table("ranks")


def path_tree(
    spark: SparkSession,
    *,
    vertices: str,
    edges: str,
    sources: str,
    store: str,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Build the shortest-path tree from the lowest source id and store it as ``tree``."""
    graph = read_network(spark, vertices, edges)
    source_ids = read_parquet(spark, sources, schemas.SOURCES)
    costs = [Cost()]
    rule = build_tree_rule()
    initial_progress = start(
        build_source_seeds(get_first_source(source_ids), "dist"), rule
    )
    job_params = {"vertices": vertices, "edges": edges, "sources": sources}
    table_store = _open_checkpoint_store(
        spark, store, job_params, initial_progress.state
    )
    if "tree" in table_store:
        return table_store.table("tree")

    saved_progress = Progress.measure(
        table_store.table("state"), table_store.notes["steps"]
    )
    with CostAdjacency(
        stage_weighted_edges(graph.edges), saved_progress.size
    ) as adjacency:
        for progress in relax(adjacency, saved_progress, costs, rule, stop_after):
            if progress.steps > saved_progress.steps:
                table_store.commit({"state": progress.state}, steps=progress.steps)
    if progress.active:
        return None
    reachable = extract_path_tree(RelaxationResult(progress.state, adjacency.edges))
    tree = graph.vertex_ids(source_ids).join(reachable, "id", "left")
    table_store.commit({"tree": tree.select("id", "dist", "pred", "hops")})
    return table_store.table("tree")


def _open_checkpoint_store(
    spark: SparkSession,
    path: str,
    job_params: dict[str, object],
    initial_state: DataFrame,
) -> Store:
    """Open the checkpoint store for ``job_params``, seeding a new one with ``initial_state``."""
    table_store = Store(spark, path)
    if "state" not in table_store:
        table_store.commit({"state": initial_state}, task=job_params, steps=0)
    if table_store.notes["task"] != job_params:
        raise ValueError(
            f"{path} holds the saves of another task: {table_store.notes['task']}"
        )
    return table_store
