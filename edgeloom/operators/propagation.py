"""Maximum propagation: every vertex takes the largest value found upstream of it.

The graphs here have one row per vertex, a ``value`` column, and a vertex for every edge end.
Values move only from ``src`` to ``dst``, and null means that a vertex has no value yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.graph import Graph, simple_edges
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.cleaning import dedup_vertices, fill_missing_vertices
from edgeloom.operators.joins import with_end_properties
from edgeloom.operators.messaging import Trace
from edgeloom.operators.spreading import (
    GREATEST,
    LEAST_OF_EARLIEST,
    PropagationRule,
    run_supersteps,
    hops_of,
    last,
    propagate_labels,
    propagate_with_history,
    start,
)
from edgeloom.workspace import checkpoint, stage

# The start value of a vertex that only its edges mention.
DEFAULT_VERTEX_VALUE = 1


def init_vertex_values(graph: Graph) -> Graph:
    """Prepare raw ``(id, value)`` vertices: the least value per id, and 1 for undeclared ends."""
    declared = Graph(dedup_vertices(graph.vertices), graph.edges)
    return fill_missing_vertices(declared, {"value": DEFAULT_VERTEX_VALUE})


def propagate_max(graph: Graph) -> DataFrame:
    """``(id, start_value, value)``, where ``value`` is the largest that reaches the vertex."""
    vertices = checkpoint(graph.vertices.select("id", "value"))
    settled = propagate_labels(
        simple_edges(graph.edges), vertices, _build_max_value_rule()
    )
    start_values = vertices.withColumnRenamed("value", "start_value")
    return start_values.join(settled.select("id", "value"), "id")


def propagate_value_updates(
    adjacency: Adjacency, values: DataFrame, offers: DataFrame, settled: bool
) -> DataFrame:
    """Offer new values to some vertices and propagate. All three tables are ``(id, value)``.

    If ``values`` are ``settled`` already, only the vertices that an offer raises have to send.
    Offers to ids that are no vertex are ignored.
    """
    best_offers = offers.groupBy("id").agg(F.max("value").alias("offer"))
    raised = F.greatest("value", "offer")
    sends = ~raised.eqNullSafe(F.col("value")) if settled else F.lit(True)
    offered = values.join(best_offers, "id", "left")
    seeds = offered.select("id", raised.alias("value"), sends.alias("active"))
    rule = _build_max_value_rule()
    return last(run_supersteps(adjacency, start(seeds, rule), rule)).state.select(
        "id", "value"
    )


def compute_global_max(vertices: DataFrame) -> DataFrame:
    """One row with ``max_value``, the largest value of any vertex."""
    return vertices.agg(F.max("value").alias("max_value"))


def summarise_maxima(propagated: DataFrame) -> DataFrame:
    """One row about the result of ``propagate_max``.

    ``holders`` vertices end with ``max_value``, and ``raised`` end above their start.
    """
    raised = ~F.col("value").eqNullSafe(F.col("start_value"))
    per_value = propagated.dropna(subset="value").groupBy("value")
    return per_value.agg(
        F.count("*").alias("holders"), F.count_if(raised).alias("raised")
    ).agg(
        F.max("value").alias("max_value"),
        F.zeroifnull(F.max_by("holders", "value")).alias("holders"),
        F.zeroifnull(F.sum("raised")).alias("raised"),
    )


def find_max_value_origins(graph: Graph) -> DataFrame:
    """``(id, value, origin, hops)``: each propagated maximum and the nearest vertex it came from.

    The smallest id wins among equally near origins. Values settle first. A maximum passes only
    through vertices that end with it, so origins then spread over the edges between equal values.
    """
    maxima = checkpoint(propagate_max(graph))
    values = maxima.select("id", "value")
    ends = with_end_properties(simple_edges(graph.edges), values)
    level = ends.filter(F.col("src_value") == F.col("dst_value")).select("src", "dst")
    seeds = maxima.filter(F.col("value") == F.col("start_value")).withColumn(
        "origin", F.col("id")
    )
    rule = PropagationRule(
        {"origin": F.col("origin")}, LEAST_OF_EARLIEST, count_hops=True
    )
    explained = values.join(propagate_labels(level, seeds, rule), "id", "left")
    return explained.select(
        "id", "value", "origin", F.col(hops_of("origin")).alias("hops")
    )


def trace_max_propagation(graph: Graph) -> Trace:
    """Record every update and every message of maximum propagation.

    An edge sends when its source holds more than its target. The loop keeps only the updates;
    all messages follow from them afterwards, in a single pass over the edges.
    """
    vertices = graph.vertices.select("id", "value")
    history = propagate_with_history(
        simple_edges(graph.edges), vertices, _build_max_value_rule()
    )
    return Trace(_extract_updates(history), _replay_messages(history, graph.edges))


def _build_max_value_rule() -> PropagationRule:
    return PropagationRule(
        {"value": F.col("value")}, GREATEST, addends={"value": ["0"]}
    )


def _extract_updates(history: DataFrame) -> DataFrame:
    later = F.col("superstep") > 0
    before = F.lag("value").over(Window.partitionBy("id").orderBy("superstep"))
    return history.select(
        "superstep",
        "id",
        F.when(later, before).otherwise(F.col("value")).alias("old_value"),
        F.when(later, F.col("value")).alias("msg"),
        F.col("value").alias("new_value"),
    )


def _replay_messages(history: DataFrame, edges: DataFrame) -> DataFrame:
    """Compare each value that a source took with what its target held in that superstep."""
    # A vertex changes at most once per superstep, which bounds these lists.
    changes = F.sort_array(F.collect_list(F.struct("superstep", "value"))).alias(
        "changes"
    )
    lists = history.groupBy("id").agg(changes)
    steps = F.col("changes.superstep").cast("array<int>").alias("steps")
    lists = stage(lists.select("id", steps, F.col("changes.value").alias("values")))
    ends = with_end_properties(edges.select("src", "dst"), lists)
    offers = ends.select("*", F.posexplode("src_values").alias("change", "value"))
    step = F.col("src_steps")[F.col("change")]
    # The next step sorts right after the changes so far. A lambda would not be compiled.
    so_far = (
        F.array_position(F.sort_array(F.array_append("dst_steps", step + 1)), step + 1)
        - 1
    )
    compared = offers.select(
        step.cast("long").alias("superstep"),
        "src",
        "dst",
        F.col("value").alias("src_value"),
        F.element_at("dst_values", so_far.cast("int")).alias("dst_value"),
        F.col("value").alias("msg"),
    )
    raises_target = F.coalesce(F.col("dst_value") < F.col("msg"), F.lit(True))
    return compared.filter(F.isnotnull("msg") & raises_target)
