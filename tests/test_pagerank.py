"""Tests for PageRank, top-k ranking, and building edges from consecutive rows."""

import itertools
import random
from collections import Counter

import pytest

from edgeloom import Graph
from edgeloom.operators.pagerank import converged_pagerank, pagerank
from edgeloom.operators.ranking import top_k_vertices
from edgeloom.operators.sequences import build_consecutive_edges
from edgeloom.plans import inputs_sql, ranks
from edgeloom.sources import schemas
from tests import brute_force
from tests.examples import PERSONS, TIES
from tests.support import (
    collect_multiset,
    collect_by_id,
    create_graph,
    fetch_sql_graph,
    table,
)


def test_social_example_matches_expected_ranks(spark):
    graph = Graph(
        table(spark, PERSONS, schemas.PERSONS),
        table(spark, TIES, schemas.RELATIONSHIPS),
    )
    expected = [0.253509, 3.081208, 3.013936, 0.180622, 0.203681, 0.180622, 0.086420]
    actual = collect_by_id(pagerank(graph), "pagerank")
    assert actual == pytest.approx(dict(zip("abcdefg", expected)), abs=1e-6)


def test_all_ranks_are_one_without_edges(spark):
    assert collect_by_id(
        pagerank(create_graph(spark, [1, 2], [])), "pagerank"
    ) == pytest.approx({1: 1, 2: 1})


def test_custom_parameters_with_skewed_in_and_out_degrees(spark):
    vertices = range(2500)
    pairs = brute_force.generate_random_pairs(6, 2500, 500) + [
        (0, leaf) for leaf in vertices
    ]
    pairs += [(leaf, 0) for leaf in range(1000)] + [(0, 1)] * 2000
    actual = pagerank(create_graph(spark, vertices, pairs), damping=0.8, iterations=9)
    assert collect_by_id(actual, "pagerank") == pytest.approx(
        brute_force.pagerank(vertices, pairs, 0.8, 9)
    )


@pytest.mark.parametrize(
    "vertices", [[1], [1, 2, 2]], ids=["dangling edge", "repeated id"]
)
def test_rejects_malformed_graph(spark, vertices):
    with pytest.raises(ValueError, match="cleaning"):
        pagerank(create_graph(spark, vertices, [(1, 2)]), iterations=1)


def test_rejects_damping_factor_of_one(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(create_graph(spark, [1], []), damping=1)


def test_converges_to_tight_tolerance_on_slowly_mixing_cycles(spark):
    cycles = [(vertex, (vertex + 1) % 16) for vertex in range(16)] + [
        (20, 21),
        (21, 22),
        (22, 20),
    ]
    pairs = cycles + [(leaf, 0) for leaf in range(30, 200)] + [(200, 20), (200, 201)]
    vertices = {endpoint for pair in pairs for endpoint in pair}
    actual = collect_by_id(
        converged_pagerank(create_graph(spark, vertices, pairs), 0.002), "pagerank"
    )
    assert actual == pytest.approx(
        brute_force.pagerank(vertices, pairs, iterations=500), rel=0.002
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_converged_article_ranks_are_within_one_percent(spark, data, tables):
    data_dir = data[tables]
    vertices, pairs = fetch_sql_graph(inputs_sql.ARTICLE_GRAPH, data_dir)
    actual = collect_by_id(ranks.pagerank_converged(spark, data_dir), "pagerank")
    assert actual == pytest.approx(
        brute_force.pagerank(vertices, pairs, iterations=400), rel=0.01
    )
    assert sum(actual.values()) == pytest.approx(len(vertices))


def test_top_k_ignores_floating_point_noise_in_ties(spark):
    scores = table(
        spark, [(3, 0.5 + 1e-12), (2, 0.5), (1, 0.1), (4, 0.9)], "id INT, score DOUBLE"
    )
    assert collect_by_id(top_k_vertices(scores, "score", k=3), "position") == {
        4: 1,
        2: 2,
        3: 3,
    }


@pytest.mark.parametrize("max_window_rows", [10_000, 50], ids=["whole", "sliced"])
def test_build_consecutive_edges_handles_skewed_group(
    spark, configure, max_window_rows
):
    rng = random.Random(7)
    baskets = (rng.choice([5, rng.randrange(40)]) for _ in range(600))
    rows = [(basket, rng.randrange(6), rng.randrange(9)) for basket in baskets]
    rows += [(5, 3, 3)] * 300
    row_pairs = itertools.pairwise(sorted(rows))
    expected = Counter(
        (row[2], next_row[2]) for row, next_row in row_pairs if row[0] == next_row[0]
    )
    line_items = table(
        spark, rows + [(5, None, 1), (5, 1, None)], "basket INT, line INT, part INT"
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_multiset(
            build_consecutive_edges(
                line_items, "basket", "line", "part", max_window_rows
            )
        )
        == expected
    )


def test_top_k_supports_non_orderable_properties(spark):
    vertices = spark.range(5).selectExpr(
        "id", "id % 2 AS score", "map('id', id) AS tags"
    )
    top_rows = top_k_vertices(vertices, "score", 3).select("position", "tags").collect()
    assert list(map(tuple, top_rows)) == [
        (1, {"id": 1}),
        (2, {"id": 3}),
        (3, {"id": 0}),
    ]
