"""Loaders for the input graphs that the queries read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph
from edgeloom.operators.cleaning import dedup_vertices, clean_graph
from edgeloom.operators.propagation import init_vertex_values
from edgeloom.operators.shortest_paths import get_first_source
from edgeloom.sources.tables import read_table, table_path
from edgeloom.sources.text import append_lines, parse_edges, parse_vertices
from edgeloom.workspace import new_shared_path


def load_raw_network(spark: SparkSession, data_dir: str) -> Graph:
    """Load the weighted network without cleaning it."""
    vertices = read_table(spark, data_dir, "net_vertices")
    return Graph(vertices, read_table(spark, data_dir, "net_edges"))


def load_valued_network(spark: SparkSession, data_dir: str) -> Graph:
    """Load the network with one initial value for every declared vertex and edge endpoint."""
    return init_vertex_values(load_raw_network(spark, data_dir))


def load_network_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of all declared vertices, edge endpoints and source vertices."""
    return load_raw_network(spark, data_dir).vertex_ids(
        read_table(spark, data_dir, "net_sources")
    )


def get_network_paths(data_dir: str, *table_names: str) -> dict[str, str]:
    """Return job arguments mapping network tables, such as 'edges' or 'labels', to their paths."""
    return {name: table_path(data_dir, f"net_{name}") for name in table_names}


def load_main_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source vertex with the smallest id, for single-source queries."""
    return get_first_source(read_table(spark, data_dir, "net_sources"))


def load_raw_articles(spark: SparkSession, data_dir: str) -> Graph:
    """Parse articles and links into an uncleaned graph, dropping lines without a tab."""
    articles = parse_vertices(
        read_table(spark, data_dir, "article_lines").select("line"), "drop"
    )
    links = parse_edges(
        read_table(spark, data_dir, "link_lines").select("line"), "drop"
    )
    return Graph(articles, links)


def load_article_graph(
    spark: SparkSession, data_dir: str, titles: bool = False
) -> Graph:
    """Load the article graph without duplicate articles or dangling links.

    If ``titles`` is set, each article keeps its smallest title.
    """
    raw = load_raw_articles(spark, data_dir)
    return clean_graph(raw if titles else Graph(raw.vertices.select("id"), raw.edges))


def load_raw_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the social graph without cleaning it."""
    persons = read_table(spark, data_dir, "social_vertices")
    return Graph(persons, read_table(spark, data_dir, "social_edges"))


def load_deduplicated_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load deduplicated persons and all edges, for queries whose own joins drop dangling edges."""
    raw = load_raw_social_graph(spark, data_dir)
    return Graph(dedup_vertices(raw.vertices), raw.edges)


def load_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the social graph without duplicate persons or dangling edges."""
    return clean_graph(load_raw_social_graph(spark, data_dir))


def unpack_to_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write an archived table of lines to text files and return their directory."""
    output_dir = new_shared_path(spark, table_name)
    append_lines(read_table(spark, data_dir, table_name), output_dir)
    return output_dir
