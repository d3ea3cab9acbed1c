"""Shortest-path and routing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.report import DISTANCE_LINE, format_report_line
from edgeloom.graph import Graph
from edgeloom.jobs import run_job
from edgeloom.operators import betweenness, multi_source, routing, shortest_paths, trees
from edgeloom.operators.degrees import get_max_degree_vertex, compute_vertex_degrees
from edgeloom.operators.joins import attach_labels
from edgeloom.operators.negative_cycles import find_negative_cycle_components
from edgeloom.plans import inputs
from edgeloom.sources.tables import read_table
from edgeloom.workspace import checkpoint, new_shared_path, write_table

MAX_ROUTE_HOPS = 4
TREE_STOP = 3


def shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distance from the source to each reachable vertex."""
    return shortest_paths.shortest_distances(
        *_load_single_source_inputs(spark, data_dir)
    ).select("id", "dist")


def shortest_path_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, hop count and predecessor of each vertex reachable from the source."""
    return shortest_paths.shortest_path_tree(
        *_load_single_source_inputs(spark, data_dir)
    )


def shortest_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest distance from the source to every vertex, using vertex labels."""
    input_paths = inputs.get_network_paths(
        data_dir, "vertices", "edges", "sources", "labels"
    )
    return run_job(
        spark,
        "shortest-distances",
        **input_paths,
        output=new_shared_path(spark, "distances"),
    )


def shortest_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest path from the source to every vertex, as a list of labels."""
    input_paths = inputs.get_network_paths(
        data_dir, "vertices", "edges", "sources", "labels"
    )
    return run_job(
        spark, "shortest-paths", **input_paths, output=new_shared_path(spark, "paths")
    )


def shortest_path_tree_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shortest-path tree in two runs: stop after three supersteps, then resume."""
    input_paths = inputs.get_network_paths(data_dir, "vertices", "edges", "sources")
    store_path = new_shared_path(spark, "path-tree")
    run_job(spark, "path-tree", **input_paths, store=store_path, stop_after=TREE_STOP)
    return run_job(spark, "path-tree", **input_paths, store=store_path)


def reconstruct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct labelled paths from parent pointers; chains with no root yield nulls."""
    labels = read_table(spark, data_dir, "net_labels")
    forest = attach_labels(read_table(spark, data_dir, "net_parents"), labels)
    return trees.reconstruct_paths(forest, on_cycle="null")


def alternative_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a primary and a fallback route to every destination, as lists of labels."""
    input_paths = inputs.get_network_paths(data_dir, "edges", "sources", "labels")
    return run_job(
        spark,
        "alternative-routes",
        **input_paths,
        output=new_shared_path(spark, "routes"),
    )


def nearest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with its nearest source, or null if it is unreachable."""
    nearest = shortest_paths.nearest_sources(
        *_load_multi_source_inputs(spark, data_dir)
    )
    return inputs.load_network_ids(spark, data_dir).join(nearest, "id", "left")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reachable vertex's distance from its nearest source as a labelled report line."""
    labels = read_table(spark, data_dir, "net_labels")
    nearest = shortest_paths.nearest_sources(
        *_load_multi_source_inputs(spark, data_dir)
    )
    labelled = attach_labels(
        attach_labels(nearest, labels), labels, "source", "source_label"
    )
    line = format_report_line(DISTANCE_LINE, "source_label", "label", "dist")
    return labelled.select("id", line.alias("line"))


def source_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shortest distance from each source to every reachable vertex."""
    distances = multi_source.distance_table(*_load_multi_source_inputs(spark, data_dir))
    return write_table(distances, new_shared_path(spark, "distance-table"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reachable vertex count and approximate distance percentiles per source."""
    distances = multi_source.distance_table(*_load_multi_source_inputs(spark, data_dir))
    return multi_source.distance_percentiles(distances)


def round_trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum outbound, return and round-trip costs between the source and each vertex."""
    costs = shortest_paths.round_trip_costs(
        *_load_single_source_inputs(spark, data_dir)
    )
    return inputs.load_network_ids(spark, data_dir).join(costs, "id", "left")


def hop_limited_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distances from the source using at most four hops."""
    return shortest_paths.compute_hop_limited_distances(
        *_load_single_source_inputs(spark, data_dir), MAX_ROUTE_HOPS
    )


def route_request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path and its cost for each request that starts at a source."""
    requests = read_table(spark, data_dir, "route_requests")
    return routing.route_paths(*_load_multi_source_inputs(spark, data_dir), requests)


def route_costs_via_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum cost of routing each request through one of the sources."""
    requests = read_table(spark, data_dir, "route_requests")
    return routing.costs_via_sources(
        *_load_multi_source_inputs(spark, data_dir), requests
    )


def click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest link paths, as titles, from the article with the highest in-degree."""
    graph = inputs.load_article_graph(spark, data_dir, titles=True)
    graph = Graph(checkpoint(graph.vertices), checkpoint(graph.edges))
    source = get_max_degree_vertex(compute_vertex_degrees(graph), "in_degree")
    tree = shortest_paths.shortest_path_tree(
        graph.edges.withColumn("weight", F.lit(1)), source
    )
    paths = shortest_paths.with_labelled_paths(tree, graph.vertices.toDF("id", "label"))
    return graph.vertices.join(paths, "id", "left").select("id", "hops", "pred", "path")


def path_tree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the destinations routed through each edge of the shortest-path tree."""
    edge_loads = shortest_paths.compute_tree_edge_loads(
        shortest_path_tree(spark, data_dir)
    )
    return edge_loads.withColumn("weight", F.col("weight").cast("int"))


def hub_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that cost more to reach or become unreachable when the hub fails.

    The hub is the non-source vertex with the highest out-degree.
    """
    edges, source = _load_single_source_inputs(spark, data_dir)
    out_degrees = (
        edges.groupBy(F.col("src").alias("id")).count().join(source, "id", "left_anti")
    )
    hub = get_max_degree_vertex(out_degrees, "count").first()
    return shortest_paths.compute_outage_impact(edges, source, hub and hub.id)


def widest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum bottleneck capacity of a path from the source to each vertex."""
    return shortest_paths.find_widest_paths(
        *_load_single_source_inputs(spark, data_dir)
    )


def negative_cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of every strongly connected component with a negative cycle."""
    return find_negative_cycle_components(read_table(spark, data_dir, "net_edges"))


def source_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's betweenness centrality over shortest paths from the sources."""
    scores = betweenness.source_betweenness(*_load_multi_source_inputs(spark, data_dir))
    return (
        inputs.load_network_ids(spark, data_dir)
        .join(scores, "id", "left")
        .fillna(0.0, "betweenness")
    )


def _load_single_source_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "net_edges"), inputs.load_main_source(
        spark, data_dir
    )


def _load_multi_source_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "net_edges"), read_table(
        spark, data_dir, "net_sources"
    )
