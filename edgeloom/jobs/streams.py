"""Streaming jobs that watch a directory and incrementally update a stored table.

Each processes the files that have arrived since its last run, stops, and returns the table. If
``every`` is set, it keeps running and polls for new files at that interval, such as '1 minute'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import simple_edges
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.propagation import init_vertex_values
from edgeloom.operators.shortest_paths import get_first_source
from edgeloom.sources import schemas
from edgeloom.sources.store import Store
from edgeloom.sources.tables import read_network, read_parquet, read_parquet_stream
from edgeloom.sources.text import parse_edges, parse_vertices, read_lines_stream
from edgeloom.stored_network import StoredNetwork, read_current_distances
from edgeloom.streaming.edges import (
    write_distances,
    write_edge_states,
    read_edge_states,
)
from edgeloom.streaming.links import write_degrees, write_resolved_links, read_degrees
from edgeloom.streaming.messages import (
    write_hourly_inboxes,
    write_max_values,
    read_hourly_inboxes,
)
from edgeloom.streaming.sink import catch_up


def link_degrees(
    spark: SparkSession, *, links: str, store: str, every: str | None = None
) -> DataFrame:
    """Count the outgoing and incoming links for each id as link files arrive."""
    catch_up(
        write_degrees(parse_edges(read_lines_stream(spark, links), "drop"), store),
        every,
    )
    degrees = read_degrees(spark, store).select("id", "out_degree", "in_degree")
    return degrees.toDF("id", "out_links", "in_links")


def resolved_links(
    spark: SparkSession,
    *,
    articles: str,
    links: str,
    store: str,
    every: str | None = None,
) -> DataFrame:
    """Emit each link once both its source and destination articles have arrived."""
    new_articles = parse_vertices(
        read_parquet_stream(spark, articles, schemas.DELIVERED_LINES), "drop"
    )
    new_links = parse_edges(
        read_parquet_stream(spark, links, schemas.DELIVERED_LINES), "drop"
    )
    catch_up(write_resolved_links(new_articles, new_links, store), every)
    return Store(spark, store).table("edges")


def edge_states(
    spark: SparkSession, *, changes: str, store: str, every: str | None = None
) -> DataFrame:
    """Track the current state of every modified edge as changes arrive."""
    catch_up(
        write_edge_states(
            read_parquet_stream(spark, changes, schemas.EDGE_CHANGES), store
        ),
        every,
    )
    return read_edge_states(spark, store)


def distances(
    spark: SparkSession,
    *,
    edges: str,
    sources: str,
    changes: str,
    store: str,
    every: str | None = None,
) -> DataFrame:
    """Update the shortest distances from the lowest source id as changes arrive."""
    change_log = read_parquet_stream(spark, changes, schemas.EDGE_CHANGES)
    source = get_first_source(read_parquet(spark, sources, schemas.SOURCES))
    with StoredNetwork(read_parquet(spark, edges, schemas.EDGES)) as network:
        catch_up(write_distances(change_log, network, source, store), every)
    return read_current_distances(Store(spark, store))


def hourly_inboxes(
    spark: SparkSession, *, messages: str, store: str, every: str | None = None
) -> DataFrame:
    """Aggregate incoming messages by vertex and hour, keeping late arrivals separate."""
    catch_up(
        write_hourly_inboxes(
            read_parquet_stream(spark, messages, schemas.MESSAGES), store
        ),
        every,
    )
    return read_hourly_inboxes(spark, store)


def maxima(
    spark: SparkSession,
    *,
    vertices: str,
    edges: str,
    messages: str,
    store: str,
    every: str | None = None,
) -> DataFrame:
    """Update the propagated maxima as messages with new vertex values arrive."""
    network = read_network(spark, vertices, edges)
    message_stream = read_parquet_stream(spark, messages, schemas.MESSAGES)
    with Adjacency(simple_edges(network.edges), network.vertices.count()) as adjacency:
        catch_up(
            write_max_values(
                message_stream, init_vertex_values(network).vertices, adjacency, store
            ),
            every,
        )
    return Store(spark, store).table("values")
