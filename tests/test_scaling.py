"""Verify that query plans and partitioning scale to large and skewed graphs."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edgeloom.graph import Graph, reversed_edges
from edgeloom.operators import adjacency as adjacency_module
from edgeloom.operators import joins, messaging
from edgeloom.operators.adjacency import BURST_FACTOR, Adjacency, receiver, edge_message
from edgeloom.operators.cleaning import filter_edges_by_vertices
from edgeloom.operators.joins import lookup
from edgeloom.operators.messaging import VertexProgram
from edgeloom.operators.pagerank import RankAdjacency
from edgeloom.operators.ranking import top_k_per_group, top_k_vertices
from edgeloom.operators.shortest_paths import shortest_distances, shortest_path_tree
from edgeloom.workspace import checkpoint
from tests import brute_force
from tests.support import collect_multiset, collect_by_id, ids, create_edges_df

EDGES, VERTICES = 90_000, 40_000


@pytest.fixture
def lopsided(spark):
    """Return distinct edges, skewed so that a third have vertex 0 as their source."""
    edge_id = F.col("id")
    is_hub_edge = edge_id < EDGES // 3
    return spark.range(EDGES).select(
        F.when(is_hub_edge, 0).otherwise(edge_id % (VERTICES - 1) + 1).alias("src"),
        (edge_id * 7 % VERTICES).alias("dst"),
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def count_senders(adjacency, state):
    messages_by_receiver = adjacency.fan_out(state).groupBy(receiver())
    return messages_by_receiver.agg(
        F.count(edge_message(F.col("senders"))).alias("senders")
    )


def test_superstep_shuffles_only_messages(spark, capsys):
    ring = spark.range(1000).selectExpr("id AS src", "(id + 1) % 1000 AS dst")
    state = spark.range(1000).withColumn("senders", F.lit(0))
    with Adjacency(ring) as adjacency:
        for finalize_state in (adjacency.save, adjacency.defer):
            state = finalize_state(count_senders(adjacency, state))
            plan = get_query_plan(
                adjacency.in_loop(count_senders(adjacency, state)), capsys
            )
            plan_above_cache, _ = plan.split("InMemoryRelation")
            assert plan_above_cache.count("Exchange") == 1
            assert "Sort [src" not in plan_above_cache and "Python" not in plan


def test_hub_adds_one_state_shuffle_and_no_edge_shuffle(spark, lopsided, capsys):
    state = spark.range(VERTICES).withColumn("senders", F.lit(0))
    with Adjacency(lopsided.filter("src < 100")) as adjacency:
        state = adjacency.save(count_senders(adjacency, state))
        plan = get_query_plan(
            adjacency.in_loop(count_senders(adjacency, state)), capsys
        )
    assert (
        plan.count("InMemoryTableScan") == 2 and plan.count("ENSURE_REQUIREMENTS") == 2
    )


def test_rank_adjacency_builds_lists_and_totals_in_one_shuffle(lopsided, capsys):
    with RankAdjacency(lopsided.union(lopsided)) as adjacency:
        assert (
            get_query_plan(adjacency.lists, capsys).count("Exchange hashpartitioning")
            == 1
        )
        assert adjacency.lists.filter("_src = 0").count() > 1
        totals = adjacency.lists.select("_src", "out_total").distinct()
        assert collect_multiset(totals) == collect_multiset(
            lopsided.groupBy("src").agg(2.0 * F.count("*"))
        )


def test_sender_filter_prunes_cached_batches(spark, configure):
    configure({"spark.sql.inMemoryColumnarStorage.batchSize": "5"})
    ring = spark.range(VERTICES).selectExpr(
        "id AS src", f"(id + 1) % {VERTICES} AS dst"
    )
    senders = spark.range(0, VERTICES, VERTICES // adjacency_module.MAX_FILTER_SENDERS)
    with Adjacency(ring) as adjacency:
        assert adjacency.leaving(senders.union(spark.range(1))) is adjacency
        lists = adjacency.leaving(senders).lists
        assert Counter(row[:1] for row in lists.collect()) == collect_multiset(senders)
        scan = lists._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() <= 5 * senders.count()


@pytest.mark.parametrize("id_type", ["BIGINT", "STRING"])
def test_sender_filter_applies_only_to_small_frontiers(
    spark, configure, monkeypatch, either_kind_of_burst, id_type
):
    configure({"spark.sql.inMemoryColumnarStorage.batchSize": "10"})
    original_leaving = Adjacency.leaving
    filter_applied = []

    def spy_leaving(adjacency, senders):
        view = original_leaving(adjacency, senders)
        filter_applied.append(view is not adjacency)
        return view

    monkeypatch.setattr(Adjacency, "leaving", spy_leaving)
    leaves = range(100, 2100)
    pairs = [
        (0, 1),
        *((1, leaf) for leaf in leaves),
        *((leaf, 3) for leaf in leaves[:1500]),
    ]
    pairs += [(vertex, vertex + 1) for vertex in range(3, 11)]
    edges = create_edges_df(spark, [(src, dst, 2) for src, dst in pairs])
    edges = edges.withColumns(
        {column: F.col(column).cast(id_type) for column in ("src", "dst")}
    )
    actual = shortest_distances(edges, ids(spark, 0).select(F.col("id").cast(id_type)))
    expected = {vertex: (2 * vertex, vertex) for vertex in (0, 1, *range(3, 12))}
    expected |= dict.fromkeys(leaves, (4, 2))
    assert (
        collect_by_id(actual.withColumn("id", F.col("id").cast("long")), "dist", "hops")
        == expected
    )
    assert filter_applied == [True, True, False, *[True] * BURST_FACTOR]


def capture_superstep_plans(graph, program, monkeypatch, capsys):
    plans = []

    def capture_plan_and_checkpoint(state, _):
        plans.append(get_query_plan(state, capsys))
        return checkpoint(state)

    monkeypatch.setattr(messaging, "cut_self_join", capture_plan_and_checkpoint)
    return messaging.pregel(graph, program, 2).vertices, plans


def test_program_without_dst_attributes_avoids_edge_shuffle(spark, monkeypatch, capsys):
    ring = spark.range(1000).selectExpr(
        "id AS src", "(id + 1) % 1000 AS dst", "'x' AS unused"
    )
    vertices = spark.range(1000).selectExpr("id", "id AS value", "'y' AS unused")
    program = VertexProgram(
        F.lit(True), F.col("src.value"), F.sum("msg"), {"value": F.col("msg")}
    )
    _, (_, plan) = capture_superstep_plans(
        Graph(vertices, ring), program, monkeypatch, capsys
    )
    _, message_plan, *sender_plans = plan.split("InMemoryTableScan")[0].split(
        "Exchange"
    )
    assert (
        "partial_sum" in message_plan.splitlines()[1]
        and "explode(_edges" in message_plan
    )
    assert len(sender_plans) <= 1 and all(
        part.startswith(" hashpartitioning(id") for part in sender_plans
    )
    assert "edge" not in "".join(sender_plans) and "unused" not in plan


def test_skewed_receiver_state_is_replicated(spark, lopsided, monkeypatch, capsys):
    edges = reversed_edges(lopsided)
    vertices = spark.range(VERTICES).withColumn("n", F.lit(0))
    program = VertexProgram(
        F.col("dst.n") == 0, F.lit(1), F.count("*"), {"n": F.col("msg")}
    )
    result, plans = capture_superstep_plans(
        Graph(vertices, edges), program, monkeypatch, capsys
    )
    assert "_wanted_copy" in plans[0]
    assert collect_multiset(result.filter("n > 0")) == collect_multiset(
        edges.groupBy("dst").count()
    )


def test_wide_messages_increase_partition_count(lopsided, monkeypatch):
    monkeypatch.setattr(adjacency_module, "MAX_PARTITION_ROWS", EDGES)
    with Adjacency(lopsided, row_bytes=2048) as adjacency:
        assert adjacency.partitions == 2048 // adjacency_module.NARROW_ROW_BYTES


def test_many_to_many_join_distributes_output_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_CELL", 20)
    left, right = (
        spark.range(300).selectExpr("id div 250 AS key", f"id AS {alias}")
        for alias in "ab"
    )
    rows = (
        joins.join_many_to_many(left, right, "key")
        .select(F.spark_partition_id(), "*")
        .collect()
    )
    assert Counter(row[1:] for row in rows) == collect_multiset(left.join(right, "key"))
    assert max(Counter(row[0] for row in rows).values()) < len(rows) / 4


@pytest.mark.parametrize("broadcast_limit", [1, 0], ids=["few hubs", "many hubs"])
def test_hub_is_sharded_across_partitions(
    spark, lopsided, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(adjacency_module, "MAX_PARTITION_ROWS", EDGES // 20)
    monkeypatch.setattr(adjacency_module, "MAX_BROADCAST_HUBS", broadcast_limit)
    with Adjacency(lopsided) as adjacency:
        partitions = adjacency.lists.groupBy(F.spark_partition_id())
        edge_counts = [
            row[1] for row in partitions.agg(F.sum(F.size("_edges") - 1)).collect()
        ]
        state = spark.range(VERTICES).withColumn("senders", F.lit(0))
        sender_counts = collect_by_id(
            adjacency.save(count_senders(adjacency, state)), "senders"
        )
    assert sum(edge_counts) == EDGES and max(edge_counts) < EDGES / 8
    assert sender_counts == collect_by_id(
        lopsided.groupBy(F.col("dst").alias("id")).count(), "count"
    )


def test_cache_is_released_on_error(lopsided):
    with pytest.raises(ZeroDivisionError), Adjacency(lopsided) as adjacency:
        assert adjacency.lists.storageLevel.useMemory
        raise ZeroDivisionError
    assert not adjacency.lists.storageLevel.useMemory


def test_lookup_uses_aqe_skew_join_between_aggregations(lopsided, configure, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    edges = lopsided.repartition(8, "dst")
    joined = lookup(edges, edges.groupBy("src").count(), "src")
    totals = joined.groupBy("src").agg(F.sum(F.col("dst") / F.col("count")))
    configure(skew_join_conf)
    totals.collect()
    assert "skew=true" in get_query_plan(totals, capsys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_skewed_key_without_aqe(
    spark, lopsided, configure, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)
    monkeypatch.setattr(joins, "COUNTED_SHARE", 0.1)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
    }
    edges = lopsided.repartition(60, "dst")
    start_id = 1 if how == "left_anti" else 0
    lookup_df = spark.range(start_id, VERTICES, 2).selectExpr(
        "id AS src", "-id AS value"
    )
    configure(no_aqe_conf)
    rows = (
        lookup(edges, lookup_df, "src", how)
        .select(F.spark_partition_id(), "*")
        .collect()
    )
    assert Counter(row[1:] for row in rows) == collect_multiset(
        edges.join(lookup_df, "src", how)
    )
    assert max(Counter(row[0] for row in rows).values()) < EDGES / 10


def test_recovers_from_lost_shuffle_output_and_cached_blocks(spark, monkeypatch):
    spark_env = spark.sparkContext._jsc.sc().env()
    original_save = Adjacency.save

    def save_and_simulate_executor_loss(adjacency, state):
        saved_state = original_save(adjacency, state)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet():
            spark_env.blockManager().removeRdd(rdd_id)
        return saved_state

    monkeypatch.setattr(Adjacency, "save", save_and_simulate_executor_loss)
    edges = [(vertex, vertex + 1, 1) for vertex in range(2 * BURST_FACTOR)]
    tree = shortest_path_tree(create_edges_df(spark, edges), ids(spark, 0))
    assert collect_by_id(
        tree, "dist", "hops", "pred"
    ) == brute_force.compute_shortest_path_tree(edges, 0)


def test_top_k_limits_rows_before_shuffle(lopsided, capsys):
    per_group_plan = get_query_plan(
        top_k_per_group(lopsided, ["src"], [F.desc("dst")]), capsys
    )
    assert "row_number(), 10, Partial" in per_group_plan
    global_plan = get_query_plan(
        top_k_vertices(lopsided.toDF("id", "score"), "score"), capsys
    )
    assert "TakeOrderedAndProject" in global_plan and "Exchange" not in global_plan


def test_dangling_edge_filter_shuffles_no_extra_columns(spark, lopsided, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = lopsided.selectExpr("string(src) AS src", "string(dst) AS dst")
    valid_edges = filter_edges_by_vertices(
        edges, spark.range(1, 500).selectExpr("string(id) AS id")
    )
    with redirect_stdout(StringIO()) as plan:
        valid_edges.explain("formatted")
    column_counts = re.findall(r"Exchange\s+Input \[(\d+)\]", plan.getvalue())
    assert sorted(column_counts) == ["1", "1", "2", "2"]
    assert collect_multiset(valid_edges) == collect_multiset(
        edges.filter("src BETWEEN 1 AND 499 AND dst BETWEEN 1 AND 499")
    )
