"""Streaming jobs for articles and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.graph import edge_endpoints
from edgeloom.operators.degrees import compute_endpoint_degrees
from edgeloom.operators.joins import lookup, broadcast_if_small, with_end_properties
from edgeloom.sources.store import Store, Update
from edgeloom.streaming.sink import write_to_store
from edgeloom.workspace import checkpoint

_LINK_COLUMNS = ["src", "dst", "delivery"]


def write_degrees(links: DataFrame, store_path: str) -> DataStreamWriter:
    """Track vertex degrees from ``(src, dst)`` links. Each batch writes only its increments."""
    return write_to_store(
        links,
        store_path,
        lambda batch, update: update.add(
            "degrees", compute_endpoint_degrees(batch), _sum_degrees
        ),
    )


def read_degrees(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the current ``(id, in_degree, out_degree)`` output of ``write_degrees``."""
    return _sum_degrees(Store(spark, store_path).table("degrees"))


def write_resolved_links(
    articles: DataFrame, links: DataFrame, store_path: str
) -> DataStreamWriter:
    """Write each link to the ``edges`` table once both of its endpoint articles have arrived.

    The input streams are ``(id, delivery)`` and ``(src, dst, delivery)``. Resolved links get a
    ``ready_delivery`` column: the first delivery by which the link and both articles had arrived.
    Links can stay pending indefinitely and be heavily skewed toward one article, so they are
    buffered in the ``waiting`` table rather than in the per-key state of a stream-stream join.
    """
    arrivals = articles.select("id", "delivery").unionByName(
        links.select(_LINK_COLUMNS), True
    )
    return write_to_store(arrivals, store_path, _resolve_links)


def read_pending_links(store: Store) -> DataFrame:
    """Read the links buffered by ``write_resolved_links`` that are still missing an article."""
    return _filter_unresolved_links(store.table("waiting"), store.table("articles"))


def _sum_degrees(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("id").agg(
        F.sum("in_degree").alias("in_degree"), F.sum("out_degree").alias("out_degree")
    )


def _resolve_links(arrivals: DataFrame, update: Update) -> None:
    """Append new articles and links. Resolved links remain in ``waiting`` until compaction, but
    a link is rechecked only when one of its endpoints first arrives, so it is emitted once.
    """
    store = update.store
    arrivals = checkpoint(arrivals)
    incoming = checkpoint(_get_first_deliveries(arrivals.dropna(subset="id")))
    links = arrivals.dropna(subset=["src", "dst"]).select(_LINK_COLUMNS)
    existing = store.with_stored("articles", incoming.limit(0))
    joined = incoming.join(
        _lookup_first_deliveries(existing, incoming).toDF("id", "before"), "id", "left"
    )
    upserts = checkpoint(
        joined.filter(F.isnull("before") | (F.col("delivery") < F.col("before")))
    )
    articles = existing.union(upserts.drop("before"))

    candidates = links.withColumn("is_new", F.lit(True))
    if "waiting" in store:
        retry_links = _filter_incident_links(
            store.table("waiting"), upserts.filter(F.isnull("before"))
        )
        candidates = checkpoint(
            candidates.union(retry_links.withColumn("is_new", F.lit(False)))
        )
    endpoint_deliveries = _lookup_first_deliveries(
        articles, checkpoint(edge_endpoints(candidates).distinct())
    )
    enriched_links = checkpoint(
        with_end_properties(candidates, endpoint_deliveries, "left")
    )
    is_resolved = F.isnotnull("src_delivery") & F.isnotnull("dst_delivery")
    resolved = _select_resolved_links(enriched_links.filter(is_resolved))
    pending = enriched_links.filter(~is_resolved & F.col("is_new"))

    update.add("articles", upserts.drop("before"), _get_first_deliveries)
    update.add(
        "waiting",
        pending.select(_LINK_COLUMNS),
        lambda df: _filter_unresolved_links(df, articles),
    )
    if upserts.dropna(subset="before").isEmpty():
        update.add("edges", resolved)
    else:
        # An out-of-order delivery can lower the ``ready_delivery`` of links already stored.
        recomputed = with_end_properties(
            store.table("edges"), _get_first_deliveries(articles)
        )
        update.replace(edges=_select_resolved_links(recomputed).union(resolved))


def _get_first_deliveries(articles: DataFrame) -> DataFrame:
    return articles.groupBy("id").agg(F.min("delivery").alias("delivery"))


def _lookup_first_deliveries(articles: DataFrame, ids: DataFrame) -> DataFrame:
    return _get_first_deliveries(
        lookup(articles, broadcast_if_small(ids.select("id")), "id", "left_semi")
    )


def _filter_incident_links(links: DataFrame, ids: DataFrame) -> DataFrame:
    flagged_ids = broadcast_if_small(ids.select("id", F.lit(True).alias("hit")))
    flagged_links = with_end_properties(links, flagged_ids, "left")
    return flagged_links.filter(F.col("src_hit") | F.col("dst_hit")).select(
        _LINK_COLUMNS
    )


def _select_resolved_links(enriched_links: DataFrame) -> DataFrame:
    ready_delivery = F.greatest("delivery", "src_delivery", "dst_delivery")
    return enriched_links.select(*_LINK_COLUMNS, ready_delivery.alias("ready_delivery"))


def _filter_unresolved_links(links: DataFrame, articles: DataFrame) -> DataFrame:
    enriched_links = with_end_properties(links, _get_first_deliveries(articles), "left")
    return enriched_links.filter(
        F.isnull("src_delivery") | F.isnull("dst_delivery")
    ).select(_LINK_COLUMNS)
