"""Queries that read, build, clean and inspect graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph
from edgeloom.jobs import run_job
from edgeloom.operators import cleaning, degrees, integrity, joins
from edgeloom.operators.propagation import DEFAULT_VERTEX_VALUE
from edgeloom.plans import inputs
from edgeloom.sources import schemas, text
from edgeloom.sources.tables import read_table, table_path
from edgeloom.workspace import new_shared_path


def read_vertices_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(id, title)`` from the article TSV files, dropping lines without a tab."""
    input_dir = inputs.unpack_to_text_files(spark, data_dir, "article_lines")
    return text.read_vertices_tsv(spark, input_dir, on_malformed="drop")


def read_edges_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(src, dst)`` from the link TSV files, dropping lines without a tab."""
    input_dir = inputs.unpack_to_text_files(spark, data_dir, "link_lines")
    return text.read_edges_tsv(spark, input_dir, on_malformed="drop")


def article_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article and link files into stored tables and return line counts by outcome."""
    return run_job(
        spark,
        "load-articles",
        articles=inputs.unpack_to_text_files(spark, data_dir, "article_lines"),
        links=inputs.unpack_to_text_files(spark, data_dir, "link_lines"),
        store=new_shared_path(spark, "articles"),
    )


def social_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and describe the social graph; return the union of its raw vertices and edges."""
    return run_job(
        spark,
        "social-graph",
        persons=table_path(data_dir, "social_vertices"),
        ties=table_path(data_dir, "social_edges"),
        output=new_shared_path(spark, "social-graph"),
    )


def graph_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fixed schemas to the network and return the union of its vertices and edges."""
    vertices = spark.read.parquet(table_path(data_dir, "net_vertices"))
    edges = spark.read.parquet(table_path(data_dir, "net_edges"))
    return Graph.from_rows(
        spark, vertices, schemas.VERTICES, edges, schemas.EDGES
    ).elements()


def property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the cleaned article graph's vertices, with titles, and its edges."""
    return inputs.load_article_graph(spark, data_dir, titles=True).elements()


def dedup_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate persons by id, keeping the smallest name, then age, and counting ``copies``."""
    return cleaning.dedup_vertices(
        read_table(spark, data_dir, "social_vertices"), "copies"
    )


def fill_missing_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's vertex rows plus one ``added`` row per undeclared edge endpoint."""
    network = inputs.load_raw_network(spark, data_dir)
    return cleaning.fill_missing_vertices(
        network, {"value": DEFAULT_VERTEX_VALUE}, "added"
    ).vertices


def drop_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social edges whose endpoints are both known persons."""
    return cleaning.drop_dangling_edges(
        inputs.load_raw_social_graph(spark, data_dir)
    ).edges


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge between known persons, with the name and age of both endpoints."""
    triplets_df = joins.build_triplets(
        inputs.load_deduplicated_social_graph(spark, data_dir)
    )
    return triplets_df.select("src.*", "edge.relationship", "dst.*").toDF(
        "src", "src_name", "src_age", "relationship", "dst", "dst_name", "dst_age"
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every network edge with the display labels of both endpoints."""
    edges = read_table(spark, data_dir, "net_edges")
    labels = read_table(spark, data_dir, "net_labels")
    for endpoint in joins.ENDPOINT_COLUMNS:
        edges = joins.attach_labels(edges, labels, endpoint, f"{endpoint}_label")
    return edges.select("src", "src_label", "dst", "dst_label", "weight")


def collapse_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the network's parallel edges into one edge per ``(src, dst)`` pair."""
    return cleaning.collapse_parallel_edges(read_table(spark, data_dir, "net_edges"))


def graph_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of ten integrity checks in the raw network."""
    labels = read_table(spark, data_dir, "net_labels")
    return integrity.build_integrity_report(
        inputs.load_raw_network(spark, data_dir), labels
    )


def missing_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link targets with no matching article, with counts of links and linking articles."""
    return integrity.find_missing_targets(inputs.load_raw_articles(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree, out-degree and ``shape`` category of every article."""
    return degrees.compute_vertex_degrees(inputs.load_article_graph(spark, data_dir))
