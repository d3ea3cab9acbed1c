"""Test single-source and multi-source shortest paths, including negative cycle handling."""

import pytest

from edgeloom import NegativeCycleError
from edgeloom.operators import relaxation, shortest_paths
from edgeloom.operators.betweenness import source_betweenness
from edgeloom.operators.negative_cycles import find_negative_cycle_components
from edgeloom.plans import paths, paths_sql
from tests import brute_force
from tests.examples import ROAD_TREE, ROADS
from tests.support import collect_by_id, ids, fetch_sql_rows, table, create_edges_df


def collect_shortest_path_tree(spark, edges):
    tree = shortest_paths.shortest_path_tree(
        create_edges_df(spark, edges), ids(spark, 1)
    )
    return collect_by_id(tree, "dist", "hops", "pred")


def test_lower_cost_path_replaces_first_path_found(spark):
    assert collect_shortest_path_tree(spark, ROADS) == ROAD_TREE


@pytest.mark.parametrize(
    "edges, vertex, expected",
    [
        pytest.param(
            [(1, 3, 1), (1, 2, 1), (3, 4, 1), (2, 4, 1)], 4, (2, 2, 2), id="smallest id"
        ),
        pytest.param(
            [(1, 2, 1), (2, 3, 1), (3, 5, 1), (1, 4, 2), (4, 5, 1)],
            5,
            (3, 2, 4),
            id="fewest hops",
        ),
        pytest.param(
            [(1, 2, 5), (1, 3, 2), (2, 3, -4)], 3, (1, 2, 2), id="negative edge"
        ),
        pytest.param(
            [(1, 2, 3), (1, 2, 1), (2, 3, 0), (3, 2, 0)], 2, (1, 1, 1), id="zero cycle"
        ),
        pytest.param(
            [(1, 2, 2 * 10**9), (2, 3, 2 * 10**9)], 3, (4 * 10**9, 2, 2), id="64 bits"
        ),
    ],
)
def test_path_selection_and_tie_breaking(spark, edges, vertex, expected):
    assert collect_shortest_path_tree(spark, edges)[vertex] == expected


def test_string_ids_and_fractional_weights(spark):
    rows = [("a", "b", 0.5), ("b", "c", 0.25), ("a", "c", 1.0)]
    edges = table(spark, rows, "src STRING, dst STRING, weight DOUBLE")
    tree = shortest_paths.shortest_path_tree(edges, table(spark, [("a",)], "id STRING"))
    assert collect_by_id(tree, "dist", "pred") == {
        "a": (0, None),
        "b": (0.5, "a"),
        "c": (0.75, "b"),
    }


def test_paths_through_sharded_hub(spark, either_kind_of_burst):
    edges = brute_force.generate_weighted_edges(2, 50, 150) + [(1, 7, 5)]
    edges += [(7, leaf, 3 + leaf % 5) for leaf in range(3000)]
    assert collect_shortest_path_tree(
        spark, edges
    ) == brute_force.compute_shortest_path_tree(edges, 1)


def test_long_negative_weight_chain_is_not_a_negative_cycle(
    spark, either_kind_of_burst
):
    length = relaxation.FIRST_CYCLE_SEARCH + 5
    chain = [(vertex, vertex + 1, -1) for vertex in range(1, length + 1)]
    chain.append((length, 1, length - 1))
    assert collect_shortest_path_tree(spark, chain)[length + 1] == (
        -length,
        length,
        length,
    )


@pytest.mark.parametrize(
    "edges", [[(1, 2, 1), (2, 1, -2)], [(1, 1, -1)]], ids=["pair", "loop"]
)
def test_reachable_negative_cycle_raises(spark, edges):
    with pytest.raises(NegativeCycleError):
        collect_shortest_path_tree(spark, edges)


@pytest.mark.parametrize(
    "operator",
    [
        shortest_paths.shortest_distances,
        shortest_paths.nearest_sources,
        shortest_paths.round_trip_costs,
    ],
)
def test_negative_cycle_is_detected_early(spark, monkeypatch, operator):
    monkeypatch.setattr(relaxation, "FIRST_CYCLE_SEARCH", 8)
    cycle = [(2, 3, 10**9), (3, 4, -(10**9)), (4, 2, -1)]
    edges = create_edges_df(spark, cycle + [(1, leaf, 1) for leaf in range(2, 20_000)])
    with pytest.raises(NegativeCycleError):
        operator(edges, ids(spark, 1, 5))


def test_hop_limited_distances_allow_negative_cycles(spark):
    edges = create_edges_df(spark, [(1, 2, 1), (2, 1, -2)])
    distances = shortest_paths.compute_hop_limited_distances(
        edges, ids(spark, 1), max_hops=4
    )
    assert collect_by_id(distances, "dist", "hops") == {1: (-2, 4), 2: (0, 3)}


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_distance_percentiles_are_within_rank_tolerance(spark, data, tables):
    data_dir = data[tables]
    exact_distances = fetch_sql_rows(paths_sql.DISTANCE_TABLE, data_dir)
    rows = paths.approx_distance_quantiles(spark, data_dir).collect()
    assert sorted(row.source for row in rows) == sorted(
        {source for source, *_ in exact_distances}
    )
    for row in rows:
        costs = [
            dist
            for source, vertex, dist, _ in exact_distances
            if source == row.source != vertex
        ]
        assert row.reached == len(costs)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in (costs or [None])
            assert 100 * sum(cost < estimate for cost in costs) <= (
                percentile + 0.5
            ) * len(costs)
            assert 100 * sum(cost <= estimate for cost in costs) >= (
                percentile - 0.5
            ) * len(costs)


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_betweenness_matches_brute_force(spark, data, tables):
    data_dir = data[tables]
    sources = [source for (source,) in fetch_sql_rows("FROM net_sources", data_dir)]
    expected = brute_force.compute_betweenness(
        fetch_sql_rows("FROM net_edges", data_dir), sources
    )
    vertex_ids = [
        vertex for vertex, *_ in fetch_sql_rows(paths_sql.FULL_PATH_TREE, data_dir)
    ]
    actual = collect_by_id(paths.source_betweenness(spark, data_dir), "betweenness")
    assert actual == pytest.approx({vertex: expected[vertex] for vertex in vertex_ids})


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_negative_cycle_components_match_brute_force(spark, data, tables):
    data_dir = data[tables]
    expected = brute_force.faulty_components(fetch_sql_rows("FROM net_edges", data_dir))
    assert (
        collect_by_id(paths.negative_cycle_check(spark, data_dir), "component")
        == expected
    )


def test_valid_component_downstream_of_negative_cycle_is_not_flagged(spark):
    star = [edge for leaf in range(2, 300) for edge in ((1, leaf, 50), (leaf, 1, 50))]
    negative_cycle_component = star + [(2, 3, 4), (3, 2, -5)]
    zero_cycle = [(vertex, vertex + 1, -1) for vertex in range(400, 420)] + [
        (420, 400, 20)
    ]
    edges = (
        negative_cycle_component
        + zero_cycle
        + [(3, 400, 0), (420, 500, 0), (500, 500, -1)]
    )
    actual = collect_by_id(
        find_negative_cycle_components(create_edges_df(spark, edges)), "component"
    )
    assert actual == {**dict.fromkeys(range(1, 300), 1), 500: 500}


def test_source_can_have_different_nearest_source(spark):
    edges = [
        (5, 1, -2),
        (1, 7, 3),
        (2, 3, 0),
        (3, 2, 0),
        (3, 8, 4),
        (5, 8, 4),
        (9, 8, 1),
    ]
    nearest = shortest_paths.nearest_sources(
        create_edges_df(spark, edges), ids(spark, 1, 2, 3, 5, 6)
    )
    expected = {
        1: (5, -2),
        2: (2, 0),
        3: (2, 0),
        5: (5, 0),
        6: (6, 0),
        7: (5, 1),
        8: (2, 4),
    }
    assert collect_by_id(nearest, "source", "dist") == expected
