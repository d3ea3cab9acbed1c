"""Two-step suggestions and triangles stay exact, and cheap, around hubs."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from edgeloom import Graph
from edgeloom.graph import undirected_edges
from edgeloom.operators import two_step
from edgeloom.operators.triangles import count_common_neighbours, count_triangles
from edgeloom.operators.two_step import suggest_neighbours, find_two_step_pairs
from tests import brute_force
from tests.support import collect_multiset, collect_by_id, create_graph, table


def generate_edges_with_hubs(seed):
    """Distinct directed edges among 150 vertices, of which the first six are hubs."""
    generator = random.Random(seed)
    pairs = set(brute_force.generate_random_pairs(seed, 150, 200))
    for hub in range(6):
        pairs |= {
            (hub, other) for other in generator.sample(range(150), 100 // (hub + 1))
        }
        pairs |= {
            (other, hub) for other in generator.sample(range(150), 100 // (hub + 1))
        }
    return sorted((src, dst) for src, dst in pairs if src != dst)


@pytest.mark.parametrize("hub_degree", [2, 8, 1000])
def test_suggestions_do_not_depend_on_what_counts_as_a_hub(spark, hub_degree):
    pairs = generate_edges_with_hubs(10)
    counts = brute_force.count_two_hop_paths(pairs)
    found = suggest_neighbours(
        create_graph(spark, [], pairs).edges, 5, hub_degree
    ).collect()
    assert sorted(map(tuple, found)) == sorted(
        (*pair, counts[pair], position)
        for pair, position in brute_force.rank_top_k_per_source(counts, 5).items()
    )


def test_a_bonus_changes_which_pairs_are_found_but_not_their_counts(spark):
    pairs = generate_edges_with_hubs(11)
    counts = brute_force.count_two_hop_paths(pairs)
    bonus = {vertex: vertex * 37 % 11 / 4 for vertex in range(150)}
    asked = [(src, 149 - src) for src in range(150)]
    rows = find_two_step_pairs(
        create_graph(spark, [], pairs).edges,
        k=3,
        bonuses=table(spark, list(bonus.items()), "dst BIGINT, bonus DOUBLE"),
        also=create_graph(spark, [], asked).edges,
        hub_degree=8,
    )
    found = {(row.src, row.dst): row.shared for row in rows.collect()}
    best = brute_force.rank_top_k_per_source(
        {pair: counts[pair] + bonus[pair[1]] for pair in counts}, 3
    )
    assert found.keys() >= best.keys() | (set(asked) - set(pairs))
    assert found == {pair: counts[pair] for pair in found}


def generate_bipartite_hub_edges(count):
    """Ties in both directions between 30 hubs and fans, each of whom has about six of them."""
    generator = random.Random(count)
    fans = [
        pair
        for pair in product(range(30, 30 + count), range(30))
        if generator.random() < 0.2
    ]
    return fans + [(hub, fan) for fan, hub in fans]


def count_intermediate_rows(spark, action):
    """What ``action`` returns, and how many rows all its joins and explosions made."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    first = store.executionsList().last().executionId() + 1
    result, total = action(), 0
    bus.waitUntilEmpty()
    for number in range(first, store.executionsList().last().executionId() + 1):
        described = store.planGraph(number).makeDotFile(store.executionMetrics(number))
        made = re.findall(
            r"<b>(?:\w*Join|Generate)[^\n]*?output rows: ([\d,]+)", described
        )
        total += sum(int(count.replace(",", "")) for count in made)
    return result, total


def test_varied_lists_of_hubs_cost_in_proportion_to_the_fans(spark):
    def suggest(pairs):
        edges = create_graph(spark, [], pairs).edges
        assert edges.count() == len(pairs)
        return count_intermediate_rows(
            spark, lambda: suggest_neighbours(edges, hub_degree=50).collect()
        )

    found, fewer = suggest(pairs := generate_bipartite_hub_edges(1000))
    counts = brute_force.count_two_hop_paths(pairs)
    best = brute_force.rank_top_k_per_source(counts, 10)
    assert sorted(map(tuple, found)) == sorted(
        (*pair, counts[pair], best[pair]) for pair in best
    )
    assert (
        len(found)
        < fewer
        < suggest(generate_bipartite_hub_edges(2000))[1]
        < 2.5 * fewer
    )


def test_long_lists_of_hubs_are_matched_exactly_too(spark, monkeypatch):
    monkeypatch.setattr(two_step, "LONG_LIST", 2)
    test_suggestions_do_not_depend_on_what_counts_as_a_hub(spark, 8)


@pytest.fixture
def two_celebrities(spark):
    """Vertices 0 and 1 are joined to each other and to the same 50,000 fans."""
    fans = spark.range(2, 50_002).select(F.col("id").alias("src"))
    ties = fans.withColumn("dst", F.explode(F.lit([0, 1])))
    return Graph(
        spark.range(50_002), ties.union(create_graph(spark, [], [(0, 1)]).edges)
    )


def test_the_fans_of_celebrities_are_not_all_paired(two_celebrities):
    found = suggest_neighbours(undirected_edges(two_celebrities.edges), k=2)
    assert collect_multiset(found.select("dst", "shared")) == {
        (2, 2): 49_999,
        (3, 2): 49_999,
        (4, 2): 2,
    }


def test_celebrities_have_all_their_triangles(two_celebrities):
    counts = collect_by_id(
        count_triangles(two_celebrities).filter("id < 3"), "neighbours", "triangles"
    )
    assert counts == {0: (50_001, 50_000), 1: (50_001, 50_000), 2: (2, 1)}


def test_common_neighbours_of_joined_pairs(spark):
    pairs = generate_edges_with_hubs(12)
    around = brute_force.build_undirected_adjacency(pairs)
    joined = [(one, other) for one in around for other in around[one]]
    shared = {(one, other): len(around[one] & around[other]) for one, other in joined}
    found = count_common_neighbours(create_graph(spark, [], pairs).edges).collect()
    assert {(row.src, row.dst): row.common for row in found} == {
        pair: count for pair, count in shared.items() if count
    }


def test_marks_are_added_to_pairs_but_make_none(spark):
    edges = create_graph(spark, [], [(1, 2), (2, 3), (2, 4)]).edges
    marks = create_graph(spark, [], [(1, 3), (1, 2), (4, 1)]).edges.selectExpr(
        "*", "7 AS mark"
    )
    found = find_two_step_pairs(edges, 5, marks=marks).collect()
    assert sorted(map(tuple, found)) == [(1, 3, 1, 7), (1, 4, 1, None)]
