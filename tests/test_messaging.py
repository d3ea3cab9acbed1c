"""Tests for Pregel vertex programs and max-value propagation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgeloom import Graph
from edgeloom.operators import messaging, propagation
from edgeloom.operators.messaging import VertexProgram
from edgeloom.plans import messaging as queries
from edgeloom.plans import paths
from edgeloom.sources import schemas
from tests import brute_force
from tests.examples import VALUE_EDGES, VALUES
from tests.support import collect_multiset, collect_by_id, table, create_edges_df

EXPECTED_UPDATES = [
    (0, 1, 9, None, 9),
    (0, 2, 1, None, 1),
    (0, 3, 6, None, 6),
    (0, 4, 8, None, 8),
    (1, 2, 1, 9, 9),
    (2, 3, 6, 9, 9),
    (2, 4, 8, 9, 9),
]
EXPECTED_SENDS = [(0, 1, 2, 9, 1, 9), (1, 2, 3, 9, 6, 9), (1, 2, 4, 9, 8, 9)]


def create_value_graph(spark, values, edges):
    edges = [(src, dst, 1) for src, dst, *_ in edges]
    return Graph(table(spark, values, schemas.VERTICES), create_edges_df(spark, edges))


def create_max_value_program():
    return VertexProgram(
        send_if=F.col("src.value") > F.col("dst.value"),
        message=F.col("src.value"),
        merge=F.max("msg"),
        update={"value": F.greatest("value", "msg")},
    )


def test_max_propagation_trace_records_updates_and_sends(spark):
    trace = propagation.trace_max_propagation(
        create_value_graph(spark, VALUES, VALUE_EDGES)
    )
    assert (collect_multiset(trace.updates), collect_multiset(trace.sends)) == (
        Counter(EXPECTED_UPDATES),
        Counter(EXPECTED_SENDS),
    )


def test_vertex_program_trace_matches_max_propagation(spark):
    graph = create_value_graph(spark, VALUES, VALUE_EDGES)
    trace = messaging.trace_supersteps(graph, create_max_value_program(), "value")
    assert (collect_multiset(trace.updates), collect_multiset(trace.sends)) == (
        Counter(EXPECTED_UPDATES),
        Counter(EXPECTED_SENDS),
    )


def test_trace_ends_with_last_update_at_max_supersteps(spark):
    graph = create_value_graph(spark, VALUES, VALUE_EDGES)
    trace = messaging.trace_supersteps(
        graph, create_max_value_program(), "value", max_supersteps=1
    )
    assert (collect_multiset(trace.updates), collect_multiset(trace.sends)) == (
        Counter(EXPECTED_UPDATES[:5]),
        Counter(EXPECTED_SENDS[:1]),
    )


@pytest.mark.parametrize(
    "cap, values", [(0, [9, 1, 6, 8]), (1, [9, 9, 6, 8]), (None, [9] * 4)]
)
def test_pregel_returns_current_state_at_max_supersteps(spark, cap, values):
    result = messaging.pregel(
        create_value_graph(spark, VALUES, VALUE_EDGES), create_max_value_program(), cap
    )
    assert collect_by_id(result.vertices, "value") == dict(enumerate(values, start=1))


def test_only_message_recipients_stay_active(spark):
    program = VertexProgram(
        F.lit(True), F.lit(1), F.sum("msg"), {"value": F.col("value") + F.col("msg")}
    )
    chain = create_value_graph(
        spark, [(1, 0), (2, 0), (3, 0)], [(1, 2), (2, 3), (2, 3)]
    )
    assert collect_by_id(messaging.pregel(chain, program).vertices, "value") == {
        1: 0,
        2: 1,
        3: 4,
    }


def test_pregel_handles_many_supersteps(spark):
    length = 40
    values = [(vertex, -vertex) for vertex in range(length)]
    chain = create_value_graph(
        spark, values, [(vertex, vertex + 1) for vertex in range(length - 1)]
    )
    assert set(
        collect_by_id(
            messaging.pregel(chain, create_max_value_program()).vertices, "value"
        ).values()
    ) == {0}


def test_update_vertices_rejects_unknown_column(spark):
    vertices = table(spark, VALUES, schemas.VERTICES)
    with pytest.raises(ValueError, match="typo"):
        messaging.update_vertices(vertices, vertices.select("id"), {"typo": F.lit(1)})


@pytest.mark.parametrize(
    "values, edges, expected",
    [
        pytest.param([9, 7, 1], [(1, 3), (2, 3)], [9, 7, 9], id="two messages at once"),
        pytest.param([1, 5], [(1, 2)], [1, 5], id="maximum at a sink"),
        pytest.param([2**31 - 1, 0], [(1, 2)], [2**31 - 1] * 2, id="largest integer"),
        pytest.param(
            [None, -3, None], [(1, 2), (2, 3)], [None, -3, -3], id="null values"
        ),
        pytest.param([2, 1], [], [2, 1], id="no edges"),
    ],
)
def test_values_propagate_only_downstream(spark, values, edges, expected):
    graph = create_value_graph(spark, list(enumerate(values, start=1)), edges)
    assert collect_by_id(propagation.propagate_max(graph), "value") == dict(
        enumerate(expected, start=1)
    )


def test_origin_is_nearest_upstream_vertex_with_max_value(spark, either_kind_of_burst):
    pairs = brute_force.generate_random_pairs(1, 60, 80)
    values = {vertex: vertex % 4 for vertex in range(60)}
    upstream = brute_force.build_adjacency((dst, src) for src, dst in pairs)
    expected = {}
    for vertex in values:
        hops = brute_force.compute_hop_counts(vertex, upstream)
        _, distance, origin = min(
            (-values[ancestor], hops[ancestor], ancestor) for ancestor in hops
        )
        expected[vertex] = (values[origin], origin, distance)
    origins = propagation.find_max_value_origins(
        create_value_graph(spark, list(values.items()), pairs)
    )
    assert collect_by_id(origins, "value", "origin", "hops") == expected


def simulate_pregel(values, pairs, to, active, supersteps):
    """Simulate the next test's vertex program edge by edge; return final values and sent messages."""
    values, recipients, sends = (
        {vertex: value + 1 for vertex, value in values.items()},
        set(values),
        [],
    )
    for superstep in range(supersteps):
        message_sums = Counter()
        for src, dst in (pair for pair in pairs if set(pair) <= values.keys()):
            endpoint_active = [src in recipients, dst in recipients]
            edge_active = {
                "src": endpoint_active[0],
                "dst": endpoint_active[1],
                "either": any(endpoint_active),
                "both": all(endpoint_active),
            }
            directions = {
                "dst": [(src, dst)],
                "src": [(dst, src)],
                "both": [(src, dst), (dst, src)],
            }
            for sender, receiver in directions[to] if edge_active[active] else []:
                if values[sender] % 3 == 0:
                    message_sums[receiver] += src + 1
                    endpoint_values = values[sender], values[receiver]
                    sends.append(
                        (superstep, sender, receiver, *endpoint_values, src + 1)
                    )
        recipients = set(message_sums)
        values = {
            vertex: value + message_sums[vertex] for vertex, value in values.items()
        }
    return values, Counter(sends)


@pytest.mark.parametrize("active", ["src", "dst", "either", "both"])
@pytest.mark.parametrize("to", ["dst", "src", "both"])
def test_program_with_initial_message_matches_simulation_in_all_directions(
    spark, to, active
):
    values = {vertex: vertex for vertex in range(28)}
    pairs = brute_force.generate_random_pairs(2, 30, 90)
    program = VertexProgram(
        send_if=F.col("sender.value") % 3 == 0,
        message=F.col("edge.src") + F.col("edge.weight"),
        merge=F.sum("msg"),
        update={"value": (F.col("value") + F.col("msg")).cast("int")},
        initial_message=F.lit(1).cast("long"),
        to=to,
        active=active,
    )
    graph = create_value_graph(spark, list(values.items()), pairs)
    trace = messaging.trace_supersteps(graph, program, "value", 3)
    final = trace.updates.groupBy("id").agg(
        F.max_by("new_value", "superstep").alias("value")
    )
    assert (
        collect_by_id(final, "value"),
        collect_multiset(trace.sends),
    ) == simulate_pregel(values, pairs, to, active, 3)


def test_pregel_preserves_unreferenced_vertex_properties(spark):
    graph = create_value_graph(spark, VALUES, VALUE_EDGES)
    tagged = Graph(
        graph.vertices.withColumn("tags", F.create_map(F.lit("id"), "id")), graph.edges
    )
    final = messaging.pregel(tagged, create_max_value_program()).vertices
    assert collect_by_id(final, "value", "tags") == {
        vertex: (9, {"id": vertex}) for vertex, _ in VALUES
    }


def test_final_trace_values_match_shortest_distances(spark, data):
    updates = queries.superstep_trace(spark, data["small"])
    final = (
        updates.groupBy("id")
        .agg(F.max_by("new_value", "superstep").alias("dist"))
        .dropna()
    )
    assert collect_by_id(final, "dist") == collect_by_id(
        paths.shortest_distances(spark, data["small"]), "dist"
    )
