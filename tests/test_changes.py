"""Tests for refreshing shortest-path distances after edge changes."""

from unittest.mock import Mock

import pytest

from edgeloom import NegativeCycleError
from edgeloom.operators import changes
from edgeloom.operators.changes import refresh_distances, winning_changes
from edgeloom.sources import schemas
from tests import brute_force
from tests.odd_tables import make_timestamp
from tests.support import collect_by_id, ids, table, create_edges_df


def compute_refreshed_distances(spark, edges, updates, max_broken_share):
    """Return the distances from vertex 1 after applying ``updates``.

    ``updates`` maps each changed ``(src, dst)`` pair to its new weight or 'delete'.
    """
    change_log = [
        (
            (change_id, make_timestamp(0), make_timestamp(0), "delete", *pair, None)
            if weight == "delete"
            else (
                change_id,
                make_timestamp(0),
                make_timestamp(0),
                "upsert",
                *pair,
                weight,
            )
        )
        for change_id, (pair, weight) in enumerate(updates.items())
    ]
    initial_distances_df = table(
        spark,
        list(brute_force.compute_distances(edges, 1).items()),
        "id BIGINT, dist BIGINT",
    )
    latest_changes_df = winning_changes(table(spark, change_log, schemas.EDGE_CHANGES))
    graph_inputs = create_edges_df(spark, edges), latest_changes_df, ids(spark, 1)
    return collect_by_id(
        refresh_distances(initial_distances_df, *graph_inputs, max_broken_share), "dist"
    )


@pytest.mark.parametrize("max_broken_share", [1.0, 0.0], ids=["repaired", "recomputed"])
def test_distances_match_brute_force_after_upserts_and_deletes(spark, max_broken_share):
    edges = brute_force.generate_weighted_edges(15, 80, 220)
    tree_edges = [
        (pred, vertex)
        for vertex, (_, _, pred) in brute_force.compute_shortest_path_tree(
            edges, 1
        ).items()
    ][8:]
    updates = {
        (src, dst): weight
        for src, dst, weight in brute_force.generate_weighted_edges(16, 90, 12)
    }
    updates |= dict(zip(tree_edges[::9], ["delete", 50, None] * 9))
    updated_edges = [edge for edge in edges if edge[:2] not in updates]
    updated_edges += [
        (*pair, weight) for pair, weight in updates.items() if weight != "delete"
    ]
    assert compute_refreshed_distances(
        spark, edges, updates, max_broken_share
    ) == brute_force.compute_distances(updated_edges, 1)


def test_disconnected_zero_weight_cycle_becomes_unreachable(spark):
    edges = [(1, 2, 1), (2, 3, 0), (3, 2, 0), (1, 4, 0), (4, 1, 0)]
    assert compute_refreshed_distances(
        spark, edges, {(1, 2): "delete", (4, 1): "delete"}, 1.0
    ) == {1: 0, 4: 0}


def test_raises_when_change_creates_negative_cycle(spark):
    with pytest.raises(NegativeCycleError):
        compute_refreshed_distances(spark, [(1, 2, 1), (2, 3, 1)], {(3, 2): -2}, 1.0)


def test_large_change_set_deduplicates_parallel_edges_only_once(spark, monkeypatch):
    monkeypatch.setattr(changes, "MAX_PATCHED_PAIRS", 0)
    cheapest_edges_spy = Mock(wraps=changes.cheapest_edges)
    monkeypatch.setattr(changes, "cheapest_edges", cheapest_edges_spy)
    edges = [(1, 2, 5), (1, 2, 3), (2, 3, 1), (2, 3, 2), (3, 4, 1), (1, 5, 1)]
    updates = {(2, 3): 4, (3, 4): None, (1, 5): "delete", (3, 6): -1}
    assert compute_refreshed_distances(spark, edges, updates, 1.0) == {
        1: 0,
        2: 3,
        3: 7,
        6: 6,
    }
    assert cheapest_edges_spy.call_count == 1


@pytest.mark.parametrize("patched_pairs", [100, 0], ids=["patched", "partitioned anew"])
def test_large_graph_refreshes_incrementally_on_matrix_backend(
    spark, on_matrix, monkeypatch, patched_pairs
):
    monkeypatch.setattr(changes, "MAX_PATCHED_PAIRS", patched_pairs)
    edges = [
        (1, 2, 1),
        (2, 3, 0),
        (3, 2, 0),
        (3, 4, 1),
        (1, 4, 9),
        (1, 5, 4),
        (4, 6, 1),
    ]
    updates = {(1, 2): "delete", (1, 5): 2, (5, 7): -1}
    assert compute_refreshed_distances(spark, edges, updates, 1.0) == {
        1: 0,
        4: 9,
        5: 2,
        6: 10,
        7: 1,
    }
