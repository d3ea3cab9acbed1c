"""Registry of end-to-end jobs, and the entry point that runs them by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs import articles, exports, maintenance, reports, resumable, streams

JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "max-value": reports.max_value,
    "shortest-distances": reports.shortest_distances,
    "shortest-paths": reports.shortest_paths,
    "social-graph": reports.social_graph,
    "article-rank": reports.article_rank,
    "alternative-routes": exports.alternative_routes,
    "adoption-cascade": exports.adoption_cascade,
    "export-subgraph": exports.subgraph,
    "edge-history": exports.edge_history,
    "edges-at": exports.edges_at,
    "load-articles": articles.load_articles,
    "merge-deliveries": articles.merge_deliveries,
    "refresh-ranks": articles.refresh_ranks,
    "network-rank": resumable.network_rank,
    "path-tree": resumable.path_tree,
    "merge-edge-changes": maintenance.merge_edge_changes,
    "update-distances": maintenance.update_distances,
    "unused-parts": maintenance.unused_parts,
    "watch-degrees": streams.link_degrees,
    "watch-links": streams.resolved_links,
    "watch-edges": streams.edge_states,
    "watch-distances": streams.distances,
    "watch-inboxes": streams.hourly_inboxes,
    "watch-maxima": streams.maxima,
}


def run_job(
    spark: SparkSession, name: str | None, **arguments: object
) -> DataFrame | None:
    """Run the job called ``name`` and return its result, or ``None`` if it stopped early on request."""
    if name not in JOBS:
        raise ValueError(f"expected one of the jobs {', '.join(JOBS)}; got {name!r}")
    return JOBS[name](spark, **arguments)
