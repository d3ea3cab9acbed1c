"""Tests that matrix-based PageRank for large graphs matches the small-graph results."""

import pickle

import numpy as np
import pytest

from edgeloom import Graph
from edgeloom.jobs import run_job
from edgeloom.operators.blocks import Parts, send_contributions, sum_contributions
from edgeloom.operators.pagerank import (
    converged_pagerank,
    iterate_ranks,
    pagerank,
    personalized_pagerank,
    partition_rank_edges,
    rescale_ranks,
    init_uniform_ranks,
)
from edgeloom.operators.ranking import top_k_vertices
from edgeloom.sources import schemas
from tests import brute_force
from tests.support import (
    collect_by_id,
    create_graph,
    ids,
    parquet,
    write_text_file,
    create_edges_df,
)


def test_converges_to_tight_tolerance_with_string_ids(spark, on_matrix):
    names = ["", "0", "00", "é", "a\0", "a", *map(str, range(1, 25))]
    pairs = [
        (names[src], names[dst])
        for src, dst in brute_force.generate_random_pairs(1, 28, 70)
    ]
    actual = converged_pagerank(
        create_graph(spark, names, pairs, "STRING"), 1e-9, damping=0.3
    )
    expected = brute_force.pagerank(names, pairs, 0.3, 100)
    assert collect_by_id(actual, "pagerank") == pytest.approx(expected, rel=1e-9)


def test_hub_edges_are_balanced_and_evicted_blocks_recompute_consistently(
    spark, on_matrix
):
    leaves = range(1, 3000)
    pairs = [(0, leaf) for leaf in leaves] * 2 + [(leaf, leaf % 2) for leaf in leaves]
    graph = create_graph(spark, range(3001), pairs)
    with partition_rank_edges(graph.edges, graph.vertices) as matrix:
        for blocks_rdd in (matrix.sending, matrix.receiving):
            edge_counts = np.array(
                [len(block.edges.near) for _, (_, block) in blocks_rdd.collect()]
            )
            assert edge_counts.max() < 0.6 * edge_counts.sum()
        matrix.receiving.unpersist(blocking=True)
        actual = rescale_ranks(
            iterate_ranks(matrix, init_uniform_ranks(graph.vertices), 2), 3001
        )
    expected = brute_force.pagerank(range(3001), pairs, iterations=2)
    assert collect_by_id(actual, "pagerank") == pytest.approx(expected, rel=1e-11)
    assert not matrix.sending.is_cached


def test_network_rank_resumes_from_checkpoint(spark, on_matrix, tmp_path):
    pairs = brute_force.generate_random_pairs(2, 20, 50)
    job_args = {
        "vertices": parquet(
            tmp_path / "v", [(vertex, 1) for vertex in range(22)], schemas.VERTICES
        ),
        "edges": parquet(
            tmp_path / "e", [(*pair, None) for pair in pairs], schemas.EDGES
        ),
        "store": str(tmp_path / "store"),
        "iterations": 3,
    }
    assert run_job(spark, "network-rank", **job_args, stop_after=1) is None
    expected = brute_force.pagerank(range(22), pairs, iterations=3)
    actual = collect_by_id(run_job(spark, "network-rank", **job_args), "pagerank")
    assert actual == pytest.approx(expected, rel=1e-12)


def test_rejects_dangling_edge(spark, on_matrix):
    with pytest.raises(ValueError, match="cleaning"):
        pagerank(create_graph(spark, [1], [(1, 2)]), iterations=1)


def test_edge_weight_is_equivalent_to_parallel_edges(spark, on_matrix):
    edges = [(0, leaf, leaf % 3) for leaf in range(2000)] + [
        (1, 2, 3),
        (1, 0, -1),
        (2, 0, None),
    ]
    pairs = [(src, dst) for src, dst, weight in edges for _ in range(weight or 0)]
    graph = Graph(spark.range(2000), create_edges_df(spark, edges))
    actual = collect_by_id(pagerank(graph, iterations=2, weight="weight"), "pagerank")
    assert actual == pytest.approx(
        brute_force.pagerank(range(2000), pairs, iterations=2), rel=1e-11
    )


def test_top_k_breaks_ties_by_id(spark, on_matrix):
    pairs = [(leaf, hub) for leaf in range(10, 200) for hub in (7, 3, 5)] + [(10, 5)]
    ranks = pagerank(create_graph(spark, range(200), pairs), iterations=2)
    assert collect_by_id(top_k_vertices(ranks, "pagerank", 3), "position") == {
        5: 1,
        3: 2,
        7: 3,
    }


def test_ranks_are_refreshed_after_new_files_arrive(spark, on_matrix, tmp_path):
    paths = {key: str(tmp_path / key) for key in ("articles", "links", "store")}
    for name, articles, links in (
        ("1", "a\tA\nb\tB\n", "a\tb\nb\tc\n"),
        ("2", "c\tC\n", "c\tb\n"),
    ):
        write_text_file(tmp_path / "articles" / name, articles)
        write_text_file(tmp_path / "links" / name, links)
        actual = run_job(spark, "refresh-ranks", **paths)
    expected_old = brute_force.pagerank("ab", ["ab"])
    expected_new = brute_force.pagerank("abc", ["ab", "bc", "cb"])
    old_ranks = collect_by_id(actual, "old_pagerank")
    assert old_ranks.pop("c") is None and old_ranks == pytest.approx(
        expected_old, rel=1e-12
    )
    assert collect_by_id(actual, "new_pagerank") == pytest.approx(
        expected_new, rel=1e-12
    )


def test_personalized_pagerank_is_exactly_zero_for_unreached_vertices(spark, on_matrix):
    graph = create_graph(spark, range(6), [(0, 1), (1, 2), (2, 3), (3, 4)])
    actual = collect_by_id(
        personalized_pagerank(graph, ids(spark, 1, 1, 5), 0.5, 2), "pagerank"
    )
    assert actual == {0: 0, 1: 1 / 3, 2: 1 / 6, 3: 1 / 6, 4: 0, 5: 1 / 3}


def test_parallel_edges_are_aggregated_before_shuffle(spark, on_matrix):
    edges = spark.range(0, 9000, 1, 1).selectExpr(
        "0L AS src", "least(id % 3, 1) + 1 AS dst"
    )
    with partition_rank_edges(edges, spark.range(3)) as matrix:
        blocks = matrix.sending.union(matrix.receiving).collect()
    assert sorted(
        weight for _, (_, block) in blocks for weight in block.edges.values[0]
    ) == [3000, 6000]


def test_contributions_serialize_losslessly_in_under_eight_bytes_each():
    num_vertices = 20_000
    indices = np.arange(num_vertices)
    ones = np.ones(num_vertices)
    ranks = np.random.default_rng(0).random((2, num_vertices))
    self_loops = Parts(
        near=indices,
        far=indices,
        far_count=num_vertices,
        values=[ones],
        spans={0: slice(num_vertices)},
    )
    messages = list(
        send_contributions(
            Parts(edges=self_loops, hubs={}, out_totals=ones), ranks, np.float64
        )
    )
    assert len(pickle.dumps(messages)) < 0.9 * ranks.nbytes
    empty_edges = Parts(
        near=indices[:0], far=indices[:0], far_count=0, values=[ones[:0]]
    )
    receiving = Parts(ids=indices, edges=empty_edges, targets={0: indices})
    assert np.array_equal(sum_contributions(receiving, messages, 2), ranks)
