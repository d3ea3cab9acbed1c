"""Jobs that keep the stored article, link and rank tables in sync with incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.cleaning import clean_graph
from edgeloom.operators.joins import lookup, with_end_properties
from edgeloom.operators.pagerank import pagerank
from edgeloom.sources import schemas
from edgeloom.sources.store import Store
from edgeloom.sources.tables import read_parquet
from edgeloom.sources.text import (
    TAB,
    OnMalformed,
    has_tab,
    parse_edges,
    parse_vertices,
    read_graph_tsv,
    read_lines,
)
from edgeloom.workspace import checkpoint

LOADED = "loaded"
OUTCOMES = {
    "articles": ("no_tab", "repeated_id", LOADED),
    "links": ("no_tab", "unknown_src", "unknown_dst", LOADED),
}


def load_articles(
    spark: SparkSession, *, articles: str, links: str, store: str
) -> DataFrame:
    """Validate and load article and link files, quarantining every rejected line.

    Writes ``vertices``, ``edges`` and ``quarantine`` (rejected lines with their outcome) to the
    store, overwriting any previous load. Returns the stored line count per dataset and outcome.
    """
    article_lines = read_lines(spark, articles)
    link_lines = read_lines(spark, links)
    is_valid = F.col("outcome") == LOADED
    checked_articles = checkpoint(_validate_articles(article_lines))
    vertices = checked_articles.filter(is_valid).drop("outcome")
    checked_links = checkpoint(_validate_links(link_lines, vertices))
    quarantine = _get_rejected_lines("articles", article_lines, checked_articles).union(
        _get_rejected_lines("links", link_lines, checked_links)
    )
    edges = checked_links.filter(is_valid).drop("outcome")

    table_store = Store(spark, store)
    table_store.commit({"vertices": vertices, "edges": edges, "quarantine": quarantine})
    return _count_outcomes(table_store, "articles", "vertices").union(
        _count_outcomes(table_store, "links", "edges")
    )


def open_articles(spark: SparkSession, store: str) -> Graph:
    """Read the graph written by ``load_articles``."""
    table_store = Store(spark, store)
    return Graph(table_store.table("vertices"), table_store.table("edges"))


def merge_deliveries(spark: SparkSession, *, lines: str, store: str) -> DataFrame:
    """Upsert each new delivery from a table of article lines into the stored ``vertices``.

    Each id keeps the title from its highest-numbered delivery, with ties going to the title that
    sorts first. Deliveries are committed separately, and those already merged are skipped.
    """
    delivered_lines = read_parquet(spark, lines, schemas.DELIVERED_LINES)
    articles = parse_vertices(delivered_lines, "drop").select(
        "id", "title", "delivery", "delivery"
    )
    articles = articles.toDF("id", "title", "first_delivery", "last_delivery")
    table_store = Store(spark, store)
    if "vertices" not in table_store:
        table_store.commit({"vertices": articles.limit(0)}, merged=[])

    delivery_ids = {
        row.delivery
        for row in delivered_lines.select("delivery").dropna().distinct().collect()
    }
    for delivery_id in sorted(delivery_ids.difference(table_store.notes["merged"])):
        combined = table_store.with_stored(
            "vertices", articles.filter(F.col("last_delivery") == delivery_id)
        )
        table_store.commit(
            {"vertices": _get_latest_titles(combined)},
            merged=[*table_store.notes["merged"], delivery_id],
        )
    return table_store.table("vertices")


def refresh_ranks(
    spark: SparkSession,
    *,
    articles: str,
    links: str,
    store: str,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Recompute the stored ``ranks`` from the current files and return the old and new values."""
    raw_graph = read_graph_tsv(spark, articles, links, on_malformed)
    ranks = pagerank(
        clean_graph(Graph(raw_graph.vertices.select("id"), raw_graph.edges))
    )
    table_store = Store(spark, store)
    old_ranks = table_store.with_stored("ranks", ranks.limit(0)).toDF(
        "id", "old_pagerank"
    )
    table_store.commit({"ranks": ranks})
    return old_ranks.join(
        table_store.table("ranks").toDF("id", "new_pagerank"), "id", "right"
    )


def _validate_articles(lines: DataFrame) -> DataFrame:
    # A unique row id breaks ties between duplicate lines.
    numbered = parse_vertices(lines, "drop").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    numbered = checkpoint(numbered)
    first_per_id = numbered.groupBy("id").agg(
        F.min(F.struct("title", "serial"))["serial"].alias("kept")
    )
    outcome = F.when(F.col("serial") == F.col("kept"), LOADED).otherwise("repeated_id")
    return lookup(numbered, first_per_id, "id").select(
        "id", "title", outcome.alias("outcome")
    )


def _validate_links(lines: DataFrame, vertices: DataFrame) -> DataFrame:
    known_ids = vertices.select("id", F.lit(True).alias("known"))
    outcome = (
        F.when(F.isnull("src_known"), "unknown_src")
        .when(F.isnull("dst_known"), "unknown_dst")
        .otherwise(LOADED)
    )
    joined_edges = with_end_properties(parse_edges(lines, "drop"), known_ids, "left")
    return joined_edges.select("src", "dst", outcome.alias("outcome"))


def _get_rejected_lines(
    dataset: str, lines: DataFrame, checked_rows: DataFrame
) -> DataFrame:
    """Return the rejected lines with their outcome and original text."""
    malformed = lines.filter(~has_tab()).select(
        F.lit("no_tab").alias("outcome"), "line"
    )
    line = F.concat_ws(TAB, *checked_rows.drop("outcome").columns)
    invalid = checked_rows.filter(F.col("outcome") != LOADED).select("outcome", line)
    return malformed.union(invalid).select(
        F.lit(dataset).alias("dataset"), "outcome", "line"
    )


def _count_outcomes(table_store: Store, dataset: str, table_name: str) -> DataFrame:
    rejected = (
        table_store.table("quarantine")
        .filter(F.col("dataset") == dataset)
        .select("outcome")
    )
    outcomes = rejected.union(table_store.table(table_name).select(F.lit(LOADED)))
    counts = [
        F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES[dataset]
    ]
    totals = outcomes.agg(*counts).withColumn("dataset", F.lit(dataset))
    return totals.unpivot("dataset", None, "outcome", "line_count")


def _get_latest_titles(articles: DataFrame) -> DataFrame:
    latest_first_key = F.struct(-F.col("last_delivery").cast("long"), "title")
    return articles.groupBy("id").agg(
        F.min(latest_first_key)["title"].alias("title"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
