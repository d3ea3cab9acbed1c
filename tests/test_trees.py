"""Tests for traversing forests stored as parent pointers."""

import random

import pytest
from pyspark.sql import functions as F

from edgeloom import CycleError
from edgeloom.operators import trees
from tests.support import collect_multiset, collect_by_id, table

FOREST_SCHEMA = "id BIGINT, parent BIGINT, label STRING"
ROWS_WITH_CYCLES = [
    (1, None, "r"),
    (2, 2, "self"),
    (3, 4, "a"),
    (4, 3, "b"),
    (5, 4, "tail"),
]


def test_reconstructs_paths_from_root_in_deep_chain(spark):
    depth = 600
    chain = [
        (vertex, vertex - 1 if vertex else None, str(vertex)) for vertex in range(depth)
    ]
    paths = collect_by_id(
        trees.reconstruct_paths(table(spark, chain, FOREST_SCHEMA), ">"),
        "root",
        "hops",
        "path",
    )
    assert paths == {
        vertex: (0, vertex, ">".join(map(str, range(vertex + 1))))
        for vertex in range(depth)
    }


def test_paths_preserve_empty_labels_and_are_null_for_orphans(spark):
    rows = [(1, None, ""), (2, 1, ""), (3, 2, "c"), (4, 99, "d"), (5, 4, "e")]
    paths = collect_by_id(
        trees.reconstruct_paths(table(spark, rows, FOREST_SCHEMA)), "path"
    )
    assert paths == {1: "", 2: ", ", 3: ", , c", 4: None, 5: None}


def test_cycle_raises_unless_on_cycle_is_null(spark):
    forest_df = table(spark, ROWS_WITH_CYCLES, FOREST_SCHEMA)
    with pytest.raises(CycleError):
        trees.reconstruct_paths(forest_df)
    with pytest.raises(ValueError, match="on_cycle"):
        trees.reconstruct_paths(forest_df, on_cycle="skip")
    paths = collect_by_id(trees.reconstruct_paths(forest_df, on_cycle="null"), "path")
    assert paths == {1: "r", 2: None, 3: None, 4: None, 5: None}


def test_rootless_vertices_include_descendants_of_cycles(spark):
    assert set(
        collect_multiset(
            trees.find_rootless_vertices(table(spark, ROWS_WITH_CYCLES, FOREST_SCHEMA))
        )
    ) == {(vertex,) for vertex in (2, 3, 4, 5)}


def test_subtree_sizes_count_every_descendant(spark):
    rng = random.Random(5)
    parents = {0: None, 1: None}
    parents |= {
        child: rng.randrange(max(0, child - 4), child) for child in range(2, 200)
    }
    expected = dict.fromkeys(parents, 1)
    for child in reversed(range(2, 200)):
        expected[parents[child]] += expected[child]
    forest_df = table(spark, list(parents.items()), FOREST_SCHEMA)
    assert collect_by_id(trees.compute_subtree_sizes(forest_df), "size") == expected


def test_subtree_sizes_raise_on_cycle(spark):
    with pytest.raises(CycleError):
        trees.compute_subtree_sizes(table(spark, ROWS_WITH_CYCLES, FOREST_SCHEMA))


def test_array_paths_preserve_labels_containing_commas(spark):
    rows = [(1, None, "a, b"), (2, 1, ""), (3, 2, "c"), (4, 99, "d"), (5, 5, "e")]
    paths = collect_by_id(
        trees.reconstruct_paths(table(spark, rows, FOREST_SCHEMA), None, "null"), "path"
    )
    assert paths == {
        1: ["a, b"],
        2: ["a, b", ""],
        3: ["a, b", "", "c"],
        4: None,
        5: None,
    }


def test_rows_leading_into_cycle_do_not_accumulate_paths(spark, monkeypatch):
    chain = [(vertex, vertex - 1 if vertex else None, "x") for vertex in range(100)]
    rootless_rows = [(vertex, 100, "y" * 50) for vertex in range(100, 1100)]
    total_path_lengths = []
    original_cut_self_join = trees.cut_self_join

    def record_total_path_length(df, iteration):
        if "path" in df.columns:
            total_path_lengths.append(df.agg(F.sum(F.length("path"))).first()[0])
        return original_cut_self_join(df, iteration)

    monkeypatch.setattr(trees, "cut_self_join", record_total_path_length)
    paths_df = trees.reconstruct_paths(
        table(spark, chain + rootless_rows, FOREST_SCHEMA), on_cycle="null"
    )
    assert max(total_path_lengths) <= paths_df.agg(F.sum(F.length("path"))).first()[0]


def test_large_forest_is_pruned_before_self_join_iterations(spark, monkeypatch):
    monkeypatch.setattr(trees, "MIN_ROWS_TO_PRUNE", 50, raising=False)
    row_counts = []
    original_cut_self_join = trees.cut_self_join

    def record_row_count(df, iteration):
        row_counts.append(df.count())
        return original_cut_self_join(df, iteration)

    monkeypatch.setattr(trees, "cut_self_join", record_row_count)
    binary_tree_rows = [
        (vertex, vertex // 2 or None, str(vertex % 2)) for vertex in range(1, 128)
    ]
    corner_case_rows = [(200, 999, "lost"), (201, 200, "below"), (300, None, "lone")]
    paths_df = trees.reconstruct_paths(
        table(spark, binary_tree_rows + corner_case_rows, FOREST_SCHEMA),
        "",
        "impossible",
    )
    expected = {
        vertex: (1, vertex.bit_length() - 1, f"{vertex:b}") for vertex in range(1, 128)
    }
    expected |= {200: (None,) * 3, 201: (None,) * 3, 300: (300, 0, "lone")}
    assert collect_by_id(paths_df, "root", "hops", "path") == expected
    assert max(row_counts) < 50


@pytest.mark.parametrize("min_rows", [1000, 10**6], ids=["pruned", "whole"])
def test_subtree_sizes_avoid_null_join_key_skew(spark, monkeypatch, min_rows):
    monkeypatch.setattr(trees, "MIN_ROWS_TO_PRUNE", min_rows, raising=False)
    original_lookup = trees.lookup

    def validate_and_lookup(df, lookup_df, key, how):
        assert df.filter(F.isnull(key)).isEmpty() and df.count() < min_rows
        return original_lookup(df, lookup_df, key, how)

    monkeypatch.setattr(trees, "lookup", validate_and_lookup)
    forest_df = spark.range(1, 10_000).selectExpr(
        "id", "nullif(id div 10, 0) AS parent"
    )
    expected = {
        vertex: int("1" * (5 - len(str(vertex)))) for vertex in range(1, 10_000)
    }
    assert collect_by_id(trees.compute_subtree_sizes(forest_df), "size") == expected
