"""Vertex ranking queries using PageRank and HITS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.ages import age_band
from edgeloom.functions.ordering import score_desc_keys
from edgeloom.graph import Graph
from edgeloom.jobs import run_job
from edgeloom.operators import hits
from edgeloom.operators import pagerank as ranks
from edgeloom.operators.cleaning import filter_edges_by_vertices
from edgeloom.operators.ranking import top_k_per_group, top_k_vertices
from edgeloom.operators.sequences import build_consecutive_edges
from edgeloom.plans import inputs
from edgeloom.sources.tables import read_table
from edgeloom.workspace import new_shared_path, write_table

RANK_STOP = 10
SWEEP_DAMPINGS = (0.85, 0.925)
SWEEP_ITERATIONS = (10, 15, 20)


def article_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article and link files, and report the top ten articles by PageRank."""
    return run_job(
        spark,
        "article-rank",
        articles=inputs.unpack_to_text_files(spark, data_dir, "article_lines"),
        links=inputs.unpack_to_text_files(spark, data_dir, "link_lines"),
        output=new_shared_path(spark, "article-rank"),
        on_malformed="drop",
    )


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the PageRank and title of every article."""
    graph = inputs.load_article_graph(spark, data_dir, titles=True)
    return write_table(ranks.pagerank(graph), new_shared_path(spark, "ranks"))


def top_network_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten network vertices by PageRank."""
    return top_k_vertices(
        ranks.pagerank(_load_full_network(spark, data_dir)), "pagerank"
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each article."""
    return hits.compute_hits(inputs.load_article_graph(spark, data_dir))


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network PageRank in two runs: stop after ten of twenty iterations, then resume."""
    input_paths = inputs.get_network_paths(data_dir, "vertices", "edges")
    store_path = new_shared_path(spark, "network-rank")
    run_job(
        spark, "network-rank", **input_paths, store=store_path, stop_after=RANK_STOP
    )
    return run_job(spark, "network-rank", **input_paths, store=store_path)


def coorder_top_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten parts by PageRank, linking each part to the next on the same order."""
    parts = read_table(spark, data_dir, "part").toDF("id", "title")
    line_items = read_table(spark, data_dir, "lineitem")
    edges = build_consecutive_edges(
        line_items, "l_orderkey", "l_linenumber", "l_partkey"
    )
    return top_k_vertices(
        ranks.pagerank(Graph(parts, filter_edges_by_vertices(edges, parts))), "pagerank"
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank to within 1% of its converged value."""
    return ranks.converged_pagerank(inputs.load_article_graph(spark, data_dir))


def pagerank_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles for each damping factor and iteration count in the sweep."""
    graph = inputs.load_article_graph(spark, data_dir)
    sweep_results = ranks.pagerank_sweep(graph, SWEEP_DAMPINGS, SWEEP_ITERATIONS)
    return top_k_per_group(
        sweep_results, ["damping", "iterations"], score_desc_keys("pagerank", "id")
    ).select(
        F.rint(F.col("damping") * 1000).cast("long").alias("damping_permille"),
        F.col("iterations").alias("rounds"),
        "position",
        "id",
        "pagerank",
    )


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank on the network, using the sources as seed vertices."""
    graph = Graph(
        inputs.load_network_ids(spark, data_dir),
        read_table(spark, data_dir, "net_edges"),
    )
    return ranks.personalized_pagerank(
        graph, read_table(spark, data_dir, "net_sources")
    )


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank on the network, using only edges with positive weights."""
    return ranks.pagerank(_load_full_network(spark, data_dir), weight="weight")


def top_persons_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten persons by PageRank in each age band."""
    person_ranks = ranks.pagerank(inputs.load_social_graph(spark, data_dir))
    with_age_band = person_ranks.withColumn("age_band", age_band(F.col("age")))
    top_persons = top_k_per_group(
        with_age_band, ["age_band"], score_desc_keys("pagerank", "id")
    )
    return top_persons.select("age_band", "position", "id", "name", "pagerank")


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest PageRank contributors to each of the top ten articles."""
    graph = inputs.load_article_graph(spark, data_dir)
    return ranks.find_top_contributors(graph.edges, ranks.pagerank(graph))


def _load_full_network(spark: SparkSession, data_dir: str) -> Graph:
    network = inputs.load_raw_network(spark, data_dir)
    return Graph(network.vertex_ids(), network.edges)
