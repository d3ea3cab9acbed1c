"""Tests for connected components, strongly connected components (SCCs) and k-core decomposition."""

import pytest

from edgeloom.operators import components, spreading
from edgeloom.operators.communities import compute_core_numbers
from edgeloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from edgeloom.plans import inputs_sql, social
from tests import brute_force
from tests.support import collect_by_id, create_graph, fetch_sql_graph


def test_connected_components_contracts_long_chain(spark, either_kind_of_burst):
    vertex_ids = [f"v{i:05d}" for i in range(3000)]
    pairs = list(zip(vertex_ids[1:], vertex_ids)) + [("x", "y"), ("z", "z")]
    components_df = connected_components(
        create_graph(spark, ["alone"], pairs, "STRING")
    )
    expected = dict.fromkeys(vertex_ids, (vertex_ids[0], len(vertex_ids)))
    expected |= {"x": ("x", 2), "y": ("x", 2), "z": ("z", 1), "alone": ("alone", 1)}
    assert collect_by_id(components_df, "component", "size") == expected


def test_sccs_match_brute_force_on_chain_of_cycles(spark):
    cycle_edges = [
        (3 * cycle + step, 3 * cycle + (step + 1) % 3)
        for cycle in range(8)
        for step in range(3)
    ]
    pairs = cycle_edges + [(3 * cycle, 3 * cycle + 3) for cycle in range(8)]
    pairs += [
        (src + 30, dst + 30)
        for src, dst in brute_force.generate_random_pairs(8, 70, 110)
    ]
    components_df = strongly_connected_components(
        create_graph(spark, range(100), pairs)
    )
    assert collect_by_id(
        components_df, "component", "size"
    ) == brute_force.find_strong_components(range(100), pairs)


def test_core_numbers_match_brute_force_on_hub_with_long_chain(spark):
    pairs = brute_force.generate_random_pairs(9, 30, 150) + [
        (0, leaf) for leaf in range(100, 1300)
    ]
    pairs += [(vertex, vertex + 1) for vertex in range(29, 50)]
    cores_df = compute_core_numbers(create_graph(spark, range(1300), pairs))
    assert collect_by_id(cores_df, "degree", "core") == brute_force.core_numbers(
        range(1300), pairs
    )


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_friend_core_numbers_match_brute_force(spark, data, tables):
    data_dir = data[tables]
    friendships = fetch_sql_graph(
        inputs_sql.SOCIAL_GRAPH, data_dir, "relationship = 'friend'"
    )
    actual = collect_by_id(
        social.friend_core_numbers(spark, data_dir), "friends", "core"
    )
    assert actual == brute_force.core_numbers(*friendships)


def test_giant_scc_is_found_from_single_seed(spark, monkeypatch):
    monkeypatch.setattr(components, "MIN_EDGES_FOR_PIVOT", 100, raising=False)
    monkeypatch.setattr(spreading, "MIN_ROWS_IN_PLACE", 50, raising=False)
    seed_ids = []

    def spread_both_ways_spy(edges, seeds):
        seed_ids.extend(row.id for row in seeds.collect())
        return spreading.spread_both_ways(edges, seeds)

    monkeypatch.setattr(components, "spread_both_ways", spread_both_ways_spy)
    pairs = [pair for leaf in range(1, 60) for pair in ((0, leaf), (leaf, 0))]
    pairs += [
        pair
        for vertex in (60, 70, 80)
        for pair in ((vertex, vertex + 1), (vertex + 1, vertex))
    ]
    pairs += [(60, 1), (2, 70), (61, 80), (81, 71), (3, 90)]
    components_df = strongly_connected_components(
        create_graph(spark, range(100), pairs)
    )
    assert collect_by_id(
        components_df, "component", "size"
    ) == brute_force.find_strong_components(range(100), pairs)
    assert [vertex for vertex in seed_ids if vertex < 60] == [0]
