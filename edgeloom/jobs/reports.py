"""Reporting jobs that each run one analysis on a graph.

Each writes text lines to ``<output>/report``, and its rows to ``<output>/result`` as Parquet.
Existing output is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.report import (
    DISTANCE_LINE,
    MAXIMUM_LINE,
    PATH_LINE,
    format_report_line,
)
from edgeloom.graph import PREVIEW_ROWS, Graph
from edgeloom.operators import shortest_paths as routes
from edgeloom.operators.cleaning import clean_graph
from edgeloom.operators.joins import attach_labels
from edgeloom.operators.pagerank import DAMPING, ITERATIONS, pagerank
from edgeloom.operators.propagation import (
    propagate_max,
    summarise_maxima,
    init_vertex_values,
)
from edgeloom.operators.ranking import TOP, top_k_vertices
from edgeloom.sources import schemas
from edgeloom.sources.files import Folder
from edgeloom.sources.tables import read_network, read_parquet
from edgeloom.sources.text import OnMalformed, read_graph_tsv, write_report
from edgeloom.workspace import write_table


def max_value(
    spark: SparkSession, *, vertices: str, edges: str, output: str
) -> DataFrame:
    """Propagate maximum values along the edges and report the graph's maximum."""
    _require_empty_output(spark, output)
    graph = init_vertex_values(read_network(spark, vertices, edges))
    summary = summarise_maxima(propagate_max(graph))
    return _write_result(
        summary.withColumn("line", format_report_line(MAXIMUM_LINE, "max_value")),
        output,
    )


def shortest_distances(
    spark: SparkSession,
    *,
    vertices: str,
    edges: str,
    sources: str,
    labels: str,
    output: str,
) -> DataFrame:
    """Report the shortest distance from the lowest source id to every vertex."""
    _require_empty_output(spark, output)
    graph = read_network(spark, vertices, edges)
    source_ids = read_parquet(spark, sources, schemas.SOURCES)
    label_lookup = read_parquet(spark, labels, schemas.LABELS)
    source = routes.get_first_source(source_ids)

    distances = routes.shortest_distances(graph.edges, source)
    all_vertices = attach_labels(graph.vertex_ids(source_ids), label_lookup).join(
        distances, "id", "left"
    )
    line = format_report_line(
        DISTANCE_LINE, _lookup_label(source, label_lookup), "label", "dist"
    )
    return _write_result(
        all_vertices.select("id", "label", "dist", line.alias("line")), output
    )


def shortest_paths(
    spark: SparkSession,
    *,
    vertices: str,
    edges: str,
    sources: str,
    labels: str,
    output: str,
) -> DataFrame:
    """Report the shortest path from the lowest source id to every vertex, with its cost."""
    _require_empty_output(spark, output)
    graph = read_network(spark, vertices, edges)
    source_ids = read_parquet(spark, sources, schemas.SOURCES)
    label_lookup = read_parquet(spark, labels, schemas.LABELS)
    source = routes.get_first_source(source_ids)

    tree = routes.shortest_path_tree(graph.edges, source).drop("hops")
    unreachable = graph.vertex_ids(source_ids).join(tree, "id", "left_anti")
    paths = routes.with_labelled_paths(tree, label_lookup)
    all_vertices = paths.unionByName(unreachable, allowMissingColumns=True)
    line = format_report_line(
        PATH_LINE, _lookup_label(source, label_lookup), "label", "path", "dist"
    )
    return _write_result(
        all_vertices.select("id", "dist", "pred", line.alias("line")), output
    )


def social_graph(
    spark: SparkSession, *, persons: str, ties: str, output: str
) -> DataFrame:
    """Build a graph from persons and ties, and report its schemas and first rows.

    No result table is written. Returns the union of the vertices and edges, and registers them as
    the temporary views ``social_graph_vertices`` and ``social_graph_edges``.
    """
    _require_empty_output(spark, output)
    graph = Graph.from_rows(
        spark,
        spark.read.parquet(persons),
        schemas.PERSONS,
        spark.read.parquet(ties),
        schemas.RELATIONSHIPS,
    )
    graph.create_views("social_graph")
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    lines = [graph.summary()]
    for heading, df in (("vertices:", graph.vertices), ("edges:", graph.edges)):
        lines += [heading, *(row[0] for row in df.select(row_json).take(PREVIEW_ROWS))]
    report = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(lines)).alias("line")
    )
    write_report(report, f"{output}/report")
    return graph.elements()


def article_rank(
    spark: SparkSession,
    *,
    articles: str,
    links: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    top: int = TOP,
) -> DataFrame:
    """Rank articles from TSV files by PageRank and report the top results."""
    _require_empty_output(spark, output)
    graph = clean_graph(read_graph_tsv(spark, articles, links, on_malformed))
    top_articles = top_k_vertices(pagerank(graph, damping, iterations), "pagerank", top)
    top_articles = (
        write_table(top_articles, f"{output}/result").orderBy("position").limit(top)
    )
    line = format_report_line("%s\t%s\t%s\t%s", "position", "id", "pagerank", "title")
    write_report(top_articles.select(line.alias("line")), f"{output}/report")
    return top_articles


def _require_empty_output(spark: SparkSession, output: str) -> None:
    """Fail fast if job output already exists, rather than at write time after a long run."""
    if {"result", "report"}.intersection(Folder(spark, output).names(".")):
        raise FileExistsError(f"{output} already holds the output of a job")


def _lookup_label(source: DataFrame, labels: DataFrame) -> Column:
    row = attach_labels(source, labels.join(source, "id", "left_semi")).first()
    return F.lit(row and row.label).cast("string")


def _write_result(result: DataFrame, output: str) -> DataFrame:
    stored_result = write_table(result, f"{output}/result")
    write_report(stored_result, f"{output}/report")
    return stored_result
