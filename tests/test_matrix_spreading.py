"""Tests that matrix-based integer label propagation for large graphs matches row-based results."""

import pytest

from edgeloom import Graph, NegativeCycleError
from edgeloom.jobs import run_job
from edgeloom.operators import components, matrix, relaxation, spreading, trees
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.alternatives import alternative_routes
from edgeloom.operators.propagation import trace_max_propagation
from edgeloom.operators.shortest_paths import (
    round_trip_costs,
    shortest_distances,
    shortest_path_tree,
    with_labelled_paths,
)
from edgeloom.sources import schemas
from tests import brute_force
from tests.support import (
    collect_by_id,
    create_graph,
    ids,
    parquet,
    table,
    create_edges_df,
)


def test_main_and_fallback_routes(spark, on_matrix, monkeypatch):
    monkeypatch.setattr(trees, "MIN_ROWS_TO_PRUNE", 30)
    edges = brute_force.generate_weighted_edges(4, 25, 120)
    actual = alternative_routes(
        create_edges_df(spark, edges), 1, table(spark, [], schemas.LABELS)
    )
    routes = brute_force.find_alternative_routes(edges, 1)
    expected = sorted((*row, list(map(str, path))) for *row, path in routes)
    assert sorted(map(tuple, actual.collect())) == expected and len(expected) > 30


def test_strongly_connected_components_with_string_ids(spark, on_matrix, monkeypatch):
    monkeypatch.setattr(components, "MIN_EDGES_FOR_PIVOT", 0)
    pairs = list(map(tuple, "ab ba ac ca cd de ed fg gf ga eh".split()))
    actual = components.strongly_connected_components(
        create_graph(spark, "abcdefghi", pairs, "STRING")
    )
    assert collect_by_id(
        actual, "component", "size"
    ) == brute_force.find_strong_components("abcdefghi", pairs)


def test_negative_cycle_raises(spark, on_matrix):
    with pytest.raises(NegativeCycleError):
        shortest_distances(
            create_edges_df(spark, [(1, 2, 1), (2, 1, -2)]), ids(spark, 1)
        )


def test_cost_overflow_raises(spark, on_matrix):
    edges = table(
        spark, [(1, 2, 2**62), (2, 3, 2**62)], "src BIGINT, dst BIGINT, weight BIGINT"
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        shortest_distances(edges, ids(spark, 1))


def test_small_frontier_falls_back_to_row_based_search(spark, monkeypatch):
    monkeypatch.setattr(matrix, "MIN_MATRIX_EDGES", 0)
    monkeypatch.setattr(spreading, "MAX_SMALL_MATRIX_STEPS", 1)
    chain = create_edges_df(spark, [(vertex, vertex + 1, 2) for vertex in range(12)])
    actual = collect_by_id(shortest_distances(chain, ids(spark, 0)), "dist", "hops")
    assert actual == {vertex: (2 * vertex, vertex) for vertex in range(13)}


def test_every_message_is_traced(spark, on_matrix):
    int_min, int_max = -(2**31), 2**31 - 1
    vertices = table(
        spark, [(1, int_max), (2, int_min), (3, None), (4, None)], schemas.VERTICES
    )
    edges = create_edges_df(
        spark, [(1, 2, 1), (2, 3, 1), (2, 3, None), (3, 3, 1), (4, 1, 1)]
    )
    trace = trace_max_propagation(Graph(vertices, edges))
    assert sorted(map(tuple, trace.sends.collect())) == [
        (0, 1, 2, int_max, int_min, int_max),
        *[(0, 2, 3, int_min, None, int_min)] * 2,
        *[(1, 2, 3, int_max, int_min, int_max)] * 2,
    ]


def test_labelled_paths_avoid_join_back_to_tree(spark, on_matrix, capsys):
    tree = shortest_path_tree(
        create_edges_df(spark, [(1, 2, 5), (1, 3, 1), (3, 2, 1)]), ids(spark, 1)
    )
    paths = with_labelled_paths(tree, table(spark, [(1, "A"), (2, "")], schemas.LABELS))
    paths.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(map(tuple, paths.collect())) == [
        (1, 0, 0, None, "A", "A"),
        (2, 2, 2, 3, "", "A, 3, "),
        (3, 1, 1, 1, "3", "A, 3"),
    ]


def test_path_tree_resumes_from_checkpoint(spark, on_matrix, tmp_path):
    edges = brute_force.generate_weighted_edges(5, 20, 70)
    job_args = {
        "vertices": parquet(tmp_path / "v", [], schemas.VERTICES),
        "edges": parquet(tmp_path / "e", edges, schemas.EDGES),
        "sources": parquet(tmp_path / "s", [(1,)], schemas.SOURCES),
        "store": str(tmp_path / "store"),
    }
    assert run_job(spark, "path-tree", **job_args, stop_after=2) is None
    tree = run_job(spark, "path-tree", **job_args).dropna(subset="dist")
    assert collect_by_id(
        tree, "dist", "hops", "pred"
    ) == brute_force.compute_shortest_path_tree(edges, 1)


def test_round_trip_costs_respect_edge_direction(spark, on_matrix):
    edges = create_edges_df(
        spark, [(1, 2, 5), (1, 3, 1), (3, 2, 1), (2, 1, 4), (4, 1, 7), (3, 5, -1)]
    )
    actual = collect_by_id(
        round_trip_costs(edges, ids(spark, 1)), "dist_out", "dist_back"
    )
    assert actual == {1: (0, 0), 2: (2, 4), 3: (1, 5), 4: (None, 7), 5: (0, None)}


def test_resumed_path_tree_skips_degree_count_and_join(
    spark, on_matrix, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        Adjacency, "_hub_totals", lambda _: pytest.fail("degrees were counted")
    )
    monkeypatch.setattr(
        relaxation, "with_end_properties", lambda *_, **__: pytest.fail("joined")
    )
    edges = [
        (1, 9, 2),
        (1, 9, 5),
        (1, -4, 2),
        (1, 12, 2),
        (9, 1, -2),
        (1, 3, 1),
        (3, 2, 1),
    ]
    edges += [(9, leaf, 1) for leaf in range(20, 2500)] + [(7, 20, -50), (1, 20, None)]
    edges += [(-4, 20, 1), (12, 21, 1), (2, 22, 1), (2, 23, 0), (23, 23, 0)]
    job_args = {
        "vertices": parquet(tmp_path / "v", [], schemas.VERTICES),
        "edges": parquet(tmp_path / "e", edges, schemas.EDGES),
        "sources": parquet(tmp_path / "s", [(1,)], schemas.SOURCES),
        "store": str(tmp_path / "store"),
    }
    assert run_job(spark, "path-tree", **job_args, stop_after=1) is None
    tree = collect_by_id(
        run_job(spark, "path-tree", **job_args), "dist", "hops", "pred"
    )
    assert tree == {
        7: (None, None, None),
        **brute_force.compute_shortest_path_tree(edges, 1),
    }
    assert [tree[vertex][2] for vertex in (1, 20, 21, 22, 23)] == [None, -4, 9, 9, 2]


def test_round_trip_costs_do_not_pre_aggregate_edges(spark, on_matrix, monkeypatch):
    edges = create_edges_df(
        spark, [(1, 2, 5), (1, 2, -1), (1, 2, None), (2, 1, 4), (2, 1, 9), (3, 1, 7)]
    )
    group_by = type(edges).groupBy

    def checked_group_by(df, *keys):
        assert [key for key in keys if isinstance(key, str)] != ["src", "dst"]
        return group_by(df, *keys)

    monkeypatch.setattr(type(edges), "groupBy", checked_group_by)
    actual = collect_by_id(
        round_trip_costs(edges, ids(spark, 1)), "dist_out", "dist_back", "round_trip"
    )
    assert actual == {1: (0, 0, 0), 2: (-1, 4, 3), 3: (None, 7, None)}


def test_higher_cost_parallel_edge_does_not_overflow(spark, on_matrix):
    edges = [(1, 2, 3), (2, 1, 2**63 - 1), (2, 1, 4)]
    edges = table(spark, edges, "src BIGINT, dst BIGINT, weight BIGINT")
    assert collect_by_id(round_trip_costs(edges, ids(spark, 1)), "round_trip") == {
        1: 0,
        2: 7,
    }
