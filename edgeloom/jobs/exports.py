"""Jobs that export one Parquet table for downstream tools. ``output`` must not exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators import alternatives, cascades, history, subgraphs
from edgeloom.operators.cleaning import dedup_vertices, clean_graph
from edgeloom.sources import schemas
from edgeloom.sources.files import Folder
from edgeloom.sources.tables import read_parquet
from edgeloom.workspace import write_table


def alternative_routes(
    spark: SparkSession, *, edges: str, sources: str, labels: str, output: str
) -> DataFrame:
    """Export a primary and a fallback route from the lowest source id to every destination."""
    _require_empty_output(spark, output)
    source_id = (
        read_parquet(spark, sources, schemas.SOURCES).agg(F.min("id")).first()[0]
    )
    routes = alternatives.alternative_routes(
        read_parquet(spark, edges, schemas.EDGES),
        source_id,
        read_parquet(spark, labels, schemas.LABELS),
    )
    return write_table(routes, output)


def adoption_cascade(
    spark: SparkSession,
    *,
    persons: str,
    ties: str,
    output: str,
    first_adopters: str = "age BETWEEN 18 AND 29",
    share: float = 0.5,
) -> DataFrame:
    """Simulate a cascade in which a person adopts once a ``share`` of their influencers have.

    ``first_adopters`` is a SQL predicate that selects the initial adopters.
    """
    _require_empty_output(spark, output)
    graph = clean_graph(_read_social_graph(spark, persons, ties))
    return write_table(
        cascades.simulate_adoption_cascade(graph, F.expr(first_adopters), share), output
    )


def subgraph(
    spark: SparkSession,
    *,
    persons: str,
    ties: str,
    output: str,
    person_condition: str = "true",
    tie_condition: str = "true",
) -> DataFrame:
    """Filter persons and ties by SQL predicates and export them as indexed adjacency lists."""
    _require_empty_output(spark, output)
    raw_graph = _read_social_graph(spark, persons, ties)
    graph = Graph(dedup_vertices(raw_graph.vertices), raw_graph.edges)
    filtered_graph = subgraphs.subgraph(
        graph, F.expr(person_condition), F.expr(tie_condition)
    )
    return write_table(subgraphs.build_adjacency_lists(filtered_graph), output)


def edge_history(
    spark: SparkSession, *, edges: str, changes: str, output: str
) -> DataFrame:
    """Export every version of every edge with its validity interval."""
    _require_empty_output(spark, output)
    change_log = read_parquet(spark, changes, schemas.EDGE_CHANGES)
    return write_table(
        history.build_edge_history(
            read_parquet(spark, edges, schemas.EDGES), change_log
        ),
        output,
    )


def edges_at(
    spark: SparkSession, *, versions: str, moment: str | None = None
) -> DataFrame:
    """Query a stored edge history as of ``moment``, such as '2025-03-01 12:00Z' (default: now)."""
    as_of = F.lit(moment).cast("timestamp") if moment else F.current_timestamp()
    return history.get_edges_as_of(spark.read.parquet(versions), as_of)


def _read_social_graph(spark: SparkSession, persons: str, ties: str) -> Graph:
    return Graph(
        read_parquet(spark, persons, schemas.PERSONS),
        read_parquet(spark, ties, schemas.RELATIONSHIPS),
    )


def _require_empty_output(spark: SparkSession, output: str) -> None:
    if Folder(spark, output).names("."):
        raise FileExistsError(f"{output} is not empty")
