"""Verify that large-graph mode avoids shuffling state and matches small-graph results."""

import pytest

from edgeloom import NegativeCycleError
from edgeloom.operators import spreading
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.alternatives import alternative_routes
from edgeloom.operators.betweenness import source_betweenness
from edgeloom.operators.shortest_paths import round_trip_costs, find_widest_paths
from edgeloom.sources import schemas
from tests import brute_force
from tests.support import collect_by_id, ids, table, create_edges_df


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(spreading, "MIN_ROWS_IN_PLACE", 0, raising=False)


def test_shuffles_only_messages(spark, as_if_large, monkeypatch, capsys):
    original_save = Adjacency.save

    def explain_and_save(adjacency, state):
        adjacency.in_loop(state).explain()
        return original_save(adjacency, state)

    monkeypatch.setattr(Adjacency, "save", explain_and_save)
    edges = create_edges_df(
        spark, [(1, 2, 5), (1, 3, 1), (3, 2, 1), (2, 1, 4), (4, 1, 7)]
    )
    actual = collect_by_id(
        round_trip_costs(edges, ids(spark, 1)), "dist_out", "dist_back"
    )
    assert actual == {1: (0, 0), 2: (2, 4), 3: (1, 5), 4: (None, 7)}
    _, shuffle_plan = (
        capsys.readouterr().out.split("InMemoryTableScan")[0].split("Exchange")
    )
    assert shuffle_plan.splitlines()[1].count("partial_min") == 2


def test_cached_state_is_computed_once_when_read_twice(spark):
    timestamp_expr = "reflect('java.lang.System', 'nanoTime') AS computed_at"
    state = spark.range(10).repartition(2, "id").selectExpr("id", timestamp_expr)
    with Adjacency(
        create_edges_df(spark, [(1, 2, 1)])
    ) as adjacency, adjacency.holding() as cache:
        state = cache(state)
        assert len(set(state.union(state).collect())) == 10


def test_vertex_with_null_label_can_send_messages(spark, as_if_large):
    edges = create_edges_df(spark, [(1, 2, 5), (2, 3, 4), (1, 3, 2)])
    assert collect_by_id(find_widest_paths(edges, ids(spark, 1)), "width") == {
        2: 5,
        3: 4,
    }


def test_supports_sum_aggregation_of_messages(spark, as_if_large):
    edges = create_edges_df(spark, [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1)])
    actual = collect_by_id(source_betweenness(edges, ids(spark, 1)), "betweenness")
    assert actual == {1: 0, 2: 0.5, 3: 0.5, 4: 0}


def test_supports_struct_labels(spark, as_if_large):
    edges = [(1, 2, 1), (1, 3, 2), (2, 4, 3), (3, 4, 1), (4, 5, -1)]
    actual = alternative_routes(
        create_edges_df(spark, edges), 1, table(spark, [], schemas.LABELS)
    )
    routes = brute_force.find_alternative_routes(edges, 1)
    expected = sorted((*row, list(map(str, path))) for *row, path in routes)
    assert sorted(map(tuple, actual.collect())) == expected


def test_negative_cycle_raises(spark, as_if_large):
    with pytest.raises(NegativeCycleError):
        round_trip_costs(create_edges_df(spark, [(1, 2, 1), (2, 1, -2)]), ids(spark, 1))
