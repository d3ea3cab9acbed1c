"""Test cut vertices, alternative routes and motifs against brute force, plus row indexing."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from edgeloom import Graph, NegativeCycleError
from edgeloom.operators.alternatives import alternative_routes
from edgeloom.operators.cuts import find_cut_vertices
from edgeloom.operators.motifs import PatternEdge, Pattern, find_motifs
from edgeloom.operators.numbering import add_row_index
from edgeloom.plans import paths
from edgeloom.sources import schemas
from tests import brute_force
from tests.support import (
    collect_multiset,
    collect_by_id,
    create_graph,
    fetch_sql_rows,
    table,
    create_edges_df,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["small", "odd", "empty"])


def read_edge_rows(data_dir):
    return fetch_sql_rows("SELECT src, dst, weight FROM net_edges", data_dir)


def add_path_labels(routes, labels):
    return sorted(
        (*row, [labels.get(vertex, str(vertex)) for vertex in path])
        for *row, path in routes
    )


def test_cut_vertices_on_sparse_graphs_with_string_ids(spark):
    pairs = [
        (f"{seed}-{src}", f"{seed}-{dst}")
        for seed in range(150)
        for src, dst in brute_force.generate_random_pairs(seed, 12, 8 + seed % 12)
    ]
    actual = find_cut_vertices(create_graph(spark, [], pairs, "STRING").edges)
    assert collect_by_id(actual, "pieces", "cut_off") == brute_force.cut_vertices(pairs)


@parametrize_datasets
def test_alternative_routes_match_brute_force(spark, data, tables):
    ((source,),) = fetch_sql_rows("SELECT min(id) FROM net_sources", data[tables])
    labels = dict(fetch_sql_rows("SELECT id, label FROM net_labels", data[tables]))
    expected = add_path_labels(
        brute_force.find_alternative_routes(read_edge_rows(data[tables]), source),
        labels,
    )
    assert (
        sorted(map(tuple, paths.alternative_routes(spark, data[tables]).collect()))
        == expected
    )


def test_alternative_routes_with_ties_and_negative_weights(spark):
    edges = brute_force.generate_weighted_edges(3, 40, 200)
    labels = {0: "a, b", 1: ""}
    labels_df = table(spark, list(labels.items()), schemas.LABELS)
    actual = alternative_routes(create_edges_df(spark, edges), 0, labels_df).collect()
    assert sorted(map(tuple, actual)) == add_path_labels(
        brute_force.find_alternative_routes(edges, 0), labels
    )


@pytest.mark.parametrize("closing", [(3, 1, -3), (3, 2, -2), (1, 1, -1)])
def test_alternative_routes_raise_on_reachable_negative_cycle(spark, closing):
    edges = create_edges_df(spark, [(1, 2, 1), (2, 3, 1), closing])
    with pytest.raises(NegativeCycleError):
        alternative_routes(edges, 1, table(spark, [], schemas.LABELS))


def test_four_vertex_motif_matches_brute_force(spark):
    edges = brute_force.generate_weighted_edges(4, 12, 70)
    pairs = {edge[:2] for edge in edges}
    high_weight_pairs = {edge[:2] for edge in edges if (edge[2] or 0) > 1}
    pattern = Pattern(
        [
            PatternEdge(*"ab"),
            PatternEdge(*"ba"),
            PatternEdge(*"cb", "weight > 1"),
            PatternEdge(*"cd"),
            PatternEdge(*"da"),
        ],
        forbidden=[PatternEdge("a", "c")],
        conditions={"a": F.expr("a.id > 0"), "b d": F.expr("b.id < d.id")},
    )
    expected = Counter(
        (a, b, c, d)
        for a, b, c, d in permutations(range(12), 4)
        if {(a, b), (b, a), (c, d), (d, a)} <= pairs
        and (c, b) in high_weight_pairs
        and (a, c) not in pairs
        if a > 0 and b < d
    )
    actual = find_motifs(Graph(spark.range(12), create_edges_df(spark, edges)), pattern)
    assert expected and collect_multiset(actual) == expected


@pytest.mark.parametrize(
    "required, forbidden",
    [([], []), (["aa"], []), (["ab", "cd"], []), (["ab"], ["ac"])],
)
def test_invalid_pattern_raises(required, forbidden):
    with pytest.raises(ValueError):
        Pattern(
            [PatternEdge(*endpoints) for endpoints in required],
            [PatternEdge(*endpoints) for endpoints in forbidden],
        )


def test_row_index_is_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df = add_row_index(spark.range(500), [F.desc("id")], "place")
    assert collect_by_id(indexed_df, "place") == {
        vertex: 499 - vertex for vertex in range(500)
    }
