"""Tests for model accuracy on held-out rows and behavior on tiny graphs."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeloom import Graph
from edgeloom.learning import links
from edgeloom.learning.ages import predict_ages
from edgeloom.learning.linear import LinearScore
from edgeloom.learning.links import predict_links
from edgeloom.learning.relationships import predict_relationships
from edgeloom.plans import inputs, inputs_sql, models
from edgeloom.sources.tables import table_path
from edgeloom.workspace import new_shared_path
from tests import brute_force
from tests.support import collect_by_id, create_graph, fetch_sql_graph


def compute_auc(positives, negatives):
    """Return the probability that a random positive outscores a random negative; ties count half."""
    negatives = sorted(negatives)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def create_skewed_dataset(spark, data_dir, num_hubs):
    """Copy the social graph with ``num_hubs`` extra hub vertices and return the new directory.

    Each hub receives friend edges from about a third of the original vertices.
    """
    raw = inputs.load_raw_social_graph(spark, data_dir)
    output_dir = new_shared_path(spark, "celebrities")
    hubs = spark.range(num_hubs).selectExpr(
        "'star' || id AS dst", "'' AS name", "int(9 + 9 * id)"
    )
    hub_edges = raw.vertices.crossJoin(hubs.select("dst")).filter(
        "pmod(hash(id, dst), 3) = 0"
    )
    raw.vertices.union(hubs).write.parquet(table_path(output_dir, "social_vertices"))
    edges = raw.edges.union(hub_edges.selectExpr("id", "dst", "'friend'"))
    edges.write.parquet(table_path(output_dir, "social_edges"))
    return output_dir


@pytest.mark.parametrize("celebrities", [0, 9])
def test_age_prediction_beats_median_baseline(spark, data, celebrities):
    data_dir = create_skewed_dataset(spark, data["medium"], celebrities)
    labelled = (
        models.age_prediction(spark, data_dir).dropna(subset="known_age").collect()
    )
    median = statistics.median(row.known_age for row in labelled)
    mae = statistics.mean(abs(row.known_age - row.predicted_age) for row in labelled)
    assert mae <= 0.75 * statistics.mean(
        abs(row.known_age - median) for row in labelled
    )


def test_age_prediction_has_no_target_leakage(spark, data):
    graph = inputs.load_social_graph(spark, data["small"])
    _, pairs = fetch_sql_graph(
        inputs_sql.SOCIAL_GRAPH, data["small"], "relationship = 'friend'"
    )
    person = Counter(src for src, _ in pairs).most_common(1)[0][0]

    def predict_with_age(age):
        age_col = F.when(F.col("id") == person, age).otherwise(F.col("age"))
        modified_graph = Graph(graph.vertices.withColumn("age", age_col), graph.edges)
        return collect_by_id(predict_ages(modified_graph), "predicted_age")

    young = predict_with_age(2)
    old = predict_with_age(119)
    assert young[person] == pytest.approx(old[person])
    assert young != pytest.approx(old)


def test_friend_edges_score_higher_than_follow_edges(spark, data):
    rows = models.relationship_prediction(spark, data["medium"]).collect()
    friend_scores = [row.p_friend for row in rows if row.known == "friend"]
    follow_scores = [row.p_friend for row in rows if row.known == "follow"]
    assert compute_auc(friend_scores, follow_scores) >= 0.8


def test_relationship_prediction_has_no_target_leakage(spark, data):
    graph = inputs.load_social_graph(spark, data["small"])
    src, dst = min(
        fetch_sql_graph(inputs_sql.SOCIAL_GRAPH, data["small"], "src <> dst")[1]
    )
    is_pair = (F.col("src") == src) & (F.col("dst") == dst)

    def predict_with_label(relationship):
        label_col = F.when(is_pair, relationship).otherwise(F.col("relationship"))
        modified_graph = Graph(
            graph.vertices, graph.edges.withColumn("relationship", label_col)
        )
        return predict_relationships(modified_graph).filter(is_pair).first()

    friend = predict_with_label("friend")
    follow = predict_with_label("follow")
    assert (friend.known, follow.known) == ("friend", "follow")
    assert friend.p_friend == pytest.approx(follow.p_friend)


@pytest.mark.parametrize("celebrities", [0, 9])
def test_embedding_similarity_is_higher_for_friends_than_non_friends(
    spark, data, celebrities
):
    data_dir = create_skewed_dataset(spark, data["medium"], celebrities)
    friend_edges = inputs.load_social_graph(spark, data_dir).edges.filter(
        "relationship = 'friend'"
    )
    friends = brute_force.build_undirected_adjacency(
        friend_edges.select("src", "dst").collect()
    )
    vectors = collect_by_id(models.vertex_embeddings(spark, data_dir), "embedding")
    rng, persons = random.Random(13), sorted(vectors)
    sampled_pairs = (rng.sample(persons, 2) for _ in range(20_000))
    negative_pairs = [
        (src, dst) for src, dst in sampled_pairs if dst not in friends[src]
    ]
    negative_scores = [
        np.dot(vectors[src], vectors[dst]) for src, dst in negative_pairs
    ]
    positive_scores = [
        np.dot(vectors[src], vectors[dst]) for src in friends for dst in friends[src]
    ]
    assert compute_auc(positive_scores, negative_scores) >= 0.9


def test_link_prediction_beats_popularity_baseline_on_held_out_edges(spark, data):
    vertices, pairs = fetch_sql_graph(
        inputs_sql.ARTICLE_GRAPH, data["medium"], "src <> dst"
    )
    edges = sorted(set(pairs))
    test_edges = set(random.Random(14).sample(edges, len(edges) // 10))
    train_edges = set(edges) - test_edges
    popular = [
        dst for dst, _ in Counter(dst for _, dst in sorted(train_edges)).most_common()
    ]
    baseline = set()
    for src in vertices:
        baseline.update(
            [(src, dst) for dst in popular if (src, dst) not in train_edges][:10]
        )

    rows = predict_links(
        create_graph(spark, vertices, sorted(train_edges), "STRING")
    ).collect()
    predicted = {(row.id, row.candidate) for row in rows}
    assert len(predicted & test_edges) >= 1.25 * len(baseline & test_edges)


def test_vertex_linked_to_all_popular_vertices_still_gets_top_ten(spark, monkeypatch):
    weights = {"shared": 0.7, "links_back": 0.4, "dst_popularity": 1.0}
    monkeypatch.setattr(links, "_learn", lambda *_: LinearScore(0.0, weights))
    pairs = {(src, dst) for src in range(11, 41) for dst in range(11)}
    pairs |= {
        (src, dst)
        for src, dst in brute_force.generate_random_pairs(17, 55, 60)
        if src != dst
    }
    path_counts = brute_force.count_two_hop_paths(pairs)
    in_degrees = Counter(dst for _, dst in pairs)
    scores = {
        (src, dst): 0.7 * path_counts[src, dst]
        + 0.4 * ((dst, src) in pairs)
        + math.log1p(in_degrees[dst])
        for src, dst in set(permutations(range(55), 2)) - pairs
    }
    actual = predict_links(create_graph(spark, range(55), sorted(pairs))).collect()
    assert {
        row[:2]: row.position for row in actual
    } == brute_force.rank_top_k_per_source(scores, 10)


@pytest.mark.parametrize("tables", ["odd", "empty"])
class TestTinyGraphs:
    def test_every_person_gets_a_plausible_age(self, spark, data, tables):
        data_dir = data[tables]
        ages = collect_by_id(
            models.age_prediction(spark, data_dir), "known_age", "predicted_age"
        )
        assert sorted(ages) == sorted(
            fetch_sql_graph(inputs_sql.SOCIAL_GRAPH, data_dir)[0]
        )
        for person, (known, predicted) in ages.items():
            assert known == {"a": 30, "alone": 39}.get(person) and 1 <= predicted <= 120

    def test_every_adjacent_pair_gets_a_probability(self, spark, data, tables):
        data_dir = data[tables]
        rows = models.relationship_prediction(spark, data_dir).collect()
        pairs = set(fetch_sql_graph(inputs_sql.SOCIAL_GRAPH, data_dir, "src <> dst")[1])
        assert sorted((row.src, row.dst) for row in rows) == sorted(pairs)
        assert all(0 <= row.p_friend <= 1 for row in rows)
        assert all(
            row.known is None for row in rows if (row.src, row.dst) == ("a", "b")
        )

    def test_every_person_with_a_friend_gets_a_unit_vector(self, spark, data, tables):
        data_dir = data[tables]
        vectors = collect_by_id(models.vertex_embeddings(spark, data_dir), "embedding")
        _, pairs = fetch_sql_graph(
            inputs_sql.SOCIAL_GRAPH, data_dir, "relationship = 'friend'"
        )
        assert vectors.keys() == brute_force.build_undirected_adjacency(pairs).keys()
        for vector in vectors.values():
            assert len(vector) == 16 and np.linalg.norm(vector) == pytest.approx(1)

    def test_predicted_links_are_new_and_ordered_by_score(self, spark, data, tables):
        data_dir = data[tables]
        vertices, pairs = fetch_sql_graph(inputs_sql.ARTICLE_GRAPH, data_dir)
        rows = (
            models.link_prediction(spark, data_dir).orderBy("id", "position").collect()
        )
        assert {row.id for row in rows} == set(vertices)
        assert all(row.id != row.candidate and row[:2] not in pairs for row in rows)
        for prev_row, next_row in zip(rows, rows[1:]):
            assert prev_row.id != next_row.id or prev_row.score >= next_row.score


def test_aggregating_duplicate_examples_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(links, "EXAMPLE_ROWS", 100)
    examples = spark.range(100_007).selectExpr(
        "id % 3 AS shared", "double(id < 5) AS label"
    )
    aggregated = links._aggregate_examples(examples)
    totals = aggregated.groupBy(examples.columns).sum("copies")
    assert sorted(totals.collect()) == sorted(
        examples.groupBy(examples.columns).count().collect()
    )
    assert (
        aggregated.count() <= 106 and aggregated.agg(F.max("copies")).first()[0] == 1000
    )


def test_candidate_features_are_joined_without_extra_shuffle(spark, capsys):
    graph = create_graph(
        spark, range(30), [(vertex, (vertex + 1) % 30) for vertex in range(30)]
    )
    links._candidates(graph, 1, links._DEFAULT_MODEL, 3).explain()
    post_agg_plan = capsys.readouterr().out.split("HashAggregate")[0]
    assert post_agg_plan.count("BroadcastHashJoin") == post_agg_plan.count("Join") == 2
    assert "Exchange" not in post_agg_plan
