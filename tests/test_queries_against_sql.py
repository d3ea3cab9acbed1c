"""Verify that each query expressible in SQL matches the rows and types of its reference SQL."""

import pytest

from edgeloom.plans import (
    loading,
    loading_sql,
    messaging,
    messaging_sql,
    paths,
    paths_sql,
    ranks,
    ranks_sql,
    social,
    social_sql,
)
from tests.support import assert_matches_sql

QUERIES = [
    (loading.read_vertices_tsv, loading_sql.PARSED_ARTICLES),
    (loading.read_edges_tsv, loading_sql.PARSED_LINKS),
    (loading.article_graph_load, loading_sql.LINE_OUTCOMES),
    (loading.social_graph_job, loading_sql.SOCIAL_ELEMENTS),
    (loading.graph_from_rows, loading_sql.NETWORK_ELEMENTS),
    (loading.property_graph, loading_sql.ARTICLE_ELEMENTS),
    (loading.dedup_vertices, loading_sql.DISTINCT_PERSONS),
    (loading.fill_missing_vertices, loading_sql.FILLED_VERTICES),
    (loading.drop_dangling_edges, loading_sql.VALID_SOCIAL_EDGES),
    (loading.triplets, loading_sql.SOCIAL_TRIPLETS),
    (loading.attach_labels, loading_sql.LABELLED_EDGES),
    (loading.collapse_parallel_edges, loading_sql.COLLAPSED_EDGES),
    (loading.graph_integrity_report, loading_sql.INTEGRITY_FINDINGS),
    (loading.missing_link_targets, loading_sql.MISSING_TARGETS),
    (loading.vertex_degrees, loading_sql.ARTICLE_DEGREES),
    (messaging.send_messages, messaging_sql.SENT_MESSAGES),
    (messaging.aggregate_messages, messaging_sql.AGGREGATED_MESSAGES),
    (messaging.update_vertices, messaging_sql.UPDATED_VERTICES),
    (messaging.vertex_program, messaging_sql.GAINED_WEIGHTS),
    (messaging.pregel, messaging_sql.OLDEST_UPSTREAM),
    (messaging.superstep_trace, messaging_sql.COST_UPDATES),
    (messaging.propagate_max, messaging_sql.PROPAGATED_MAXIMA),
    (messaging.graph_max, messaging_sql.LARGEST_VALUE),
    (messaging.max_value_job, messaging_sql.MAXIMUM_REPORT),
    (messaging.max_value_origin, messaging_sql.MAXIMUM_ORIGINS),
    (messaging.superstep_trace_updates, messaging_sql.MAXIMUM_UPDATES),
    (messaging.superstep_trace_sends, messaging_sql.MAXIMUM_MESSAGES),
    (paths.shortest_distances, paths_sql.DISTANCES),
    (paths.shortest_path_tree, paths_sql.PATH_TREE),
    (paths.shortest_distances_job, paths_sql.DISTANCE_REPORT),
    (paths.shortest_paths_job, paths_sql.PATH_REPORT),
    (paths.shortest_path_tree_resume, paths_sql.FULL_PATH_TREE),
    (paths.reconstruct_paths, paths_sql.EXPANDED_POINTERS),
    (paths.nearest_source, paths_sql.NEAREST_SOURCES),
    (paths.report_lines, paths_sql.NEAREST_SOURCE_LINES),
    (paths.source_distance_table, paths_sql.DISTANCE_TABLE),
    (paths.round_trip_costs, paths_sql.ROUND_TRIP_COSTS),
    (paths.hop_limited_distances, paths_sql.HOP_LIMITED_DISTANCES),
    (paths.route_request_paths, paths_sql.REQUESTED_ROUTES),
    (paths.route_costs_via_source, paths_sql.COSTS_VIA_SOURCES),
    (paths.click_paths, paths_sql.CLICK_PATHS),
    (paths.path_tree_load, paths_sql.TREE_EDGE_LOADS),
    (paths.hub_outage_impact, paths_sql.OUTAGE_IMPACT),
    (paths.widest_paths, paths_sql.WIDEST_PATHS),
    (ranks.article_rank_job, ranks_sql.TOP_ARTICLES),
    (ranks.pagerank, ranks_sql.ARTICLE_RANKS),
    (ranks.top_network_vertices, ranks_sql.TOP_NETWORK_VERTICES),
    (ranks.pagerank_resume, ranks_sql.NETWORK_RANKS),
    (ranks.coorder_top_parts, ranks_sql.TOP_PARTS),
    (ranks.pagerank_settings_sweep, ranks_sql.TOP_ARTICLES_BY_SETTING),
    (ranks.personalized_pagerank, ranks_sql.PERSONALIZED_RANKS),
    (ranks.weighted_pagerank, ranks_sql.WEIGHTED_RANKS),
    (ranks.top_persons_by_age_band, ranks_sql.TOP_PERSONS_BY_AGE_BAND),
    (ranks.rank_contributors, ranks_sql.LARGEST_FLOWS),
    (ranks.hubs_and_authorities, ranks_sql.HUBS_AND_AUTHORITIES),
    (social.neighbour_age_stats, social_sql.AUDIENCE_AGES),
    (social.mutual_relationships, social_sql.MUTUAL_RELATIONSHIPS),
    (social.age_band_graph, social_sql.EDGES_BETWEEN_AGE_BANDS),
    (social.label_communities, social_sql.LABEL_COMMUNITIES),
    (social.triangle_counts, social_sql.TRIANGLE_COUNTS),
    (social.friend_suggestions, social_sql.FRIEND_SUGGESTIONS),
    (social.motif_search, social_sql.MOTIFS),
    (social.adoption_cascade, social_sql.ADOPTIONS),
    (social.subgraph_export, social_sql.ADULT_FOLLOW_LISTS),
]


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize(
    "query, sql", QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, data, query, sql, tables):
    assert_matches_sql(query(spark, data[tables]), sql, data[tables])
