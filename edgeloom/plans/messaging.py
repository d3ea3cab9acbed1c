"""Queries that pass messages along edges and propagate maximum values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.jobs import run_job
from edgeloom.operators import messaging, propagation
from edgeloom.operators.cleaning import dedup_vertices
from edgeloom.operators.messaging import VertexProgram
from edgeloom.operators.shortest_paths import build_source_seeds
from edgeloom.plans import inputs
from edgeloom.sources.tables import read_table
from edgeloom.workspace import checkpoint, new_shared_path

PROGRAM_SUPERSTEPS = 5


def send_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages sent from the initial values under the max-value and min-cost rules."""
    network = inputs.load_valued_network(spark, data_dir)
    network = Graph(checkpoint(network.vertices), network.edges)
    src_value = F.col("src.value").cast("long")
    dst_value = F.col("dst.value")
    cost = src_value + F.col("edge.weight")

    def apply_rule(rule: str, candidate: Column, is_improvement: Column) -> DataFrame:
        send_if = candidate.isNotNull() & (dst_value.isNull() | is_improvement)
        messages = messaging.send_messages(network, send_if, candidate)
        return messages.select(F.lit(rule).alias("rule"), "*")

    return apply_rule("max", src_value, src_value > dst_value).union(
        apply_rule("cost", cost, cost < dst_value)
    )


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged messages per receiver: count, max and min payload, and sender of the min."""
    message_log = read_table(spark, data_dir, "net_messages").dropna(subset="payload")
    return messaging.aggregate_messages(
        message_log.select("message_id", "src", "dst", "payload").distinct(),
        messages=F.count("*"),
        max_payload=F.max("payload"),
        min_payload=F.min("payload"),
        min_sender=F.min(F.struct("payload", "src"))["src"],
    )


def update_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged messages to the declared vertices using a max rule and an overwrite rule."""
    declared = dedup_vertices(read_table(spark, data_dir, "net_vertices"))
    state_cols = ("old_value", "raised_value", "replaced_value")
    vertices = declared.select(
        "id", *(F.col("value").alias(name) for name in state_cols)
    )
    message_log = read_table(spark, data_dir, "net_messages").dropna(subset="payload")
    aggregated = messaging.aggregate_messages(
        message_log, largest=F.max("payload"), least=F.min("payload")
    )
    update_exprs = {
        "raised_value": F.greatest("old_value", "largest"),
        "replaced_value": F.col("least"),
    }
    updated = messaging.update_vertices(vertices, aggregated, update_exprs)
    return updated.select("id", "old_value", "received", *update_exprs)


def vertex_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five supersteps adding to each vertex the weights of its edges from higher values."""
    network = inputs.load_valued_network(spark, data_dir)
    vertices = network.vertices.withColumns(
        {"value": F.col("value").cast("long"), "rounds_received": F.lit(0).cast("long")}
    )
    program = VertexProgram(
        send_if=F.isnotnull("edge.weight") & (F.col("src.value") > F.col("dst.value")),
        message=F.col("edge.weight"),
        merge=F.sum("msg"),
        update={
            "value": F.col("value") + F.col("msg"),
            "rounds_received": F.col("rounds_received") + 1,
        },
    )
    return messaging.pregel(
        Graph(vertices, network.edges), program, PROGRAM_SUPERSTEPS
    ).vertices


def pregel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pregel on string ids to find the maximum age within five hops upstream of each person."""
    social = inputs.load_deduplicated_social_graph(spark, data_dir)
    persons = social.vertices.select("id", F.col("age").alias("oldest"))
    candidate = F.col("src.oldest")
    current = F.col("dst.oldest")
    program = VertexProgram(
        send_if=candidate.isNotNull() & (current.isNull() | (candidate > current)),
        message=candidate,
        merge=F.max("msg"),
        update={"oldest": F.col("msg")},
    )
    return messaging.pregel(
        Graph(persons, social.edges), program, PROGRAM_SUPERSTEPS
    ).vertices


def superstep_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every update of a shortest-path vertex program until it converges."""
    seeds = build_source_seeds(inputs.load_main_source(spark, data_dir), "dist")
    vertices = inputs.load_network_ids(spark, data_dir).join(seeds, "id", "left")
    candidate = F.col("src.dist") + F.col("edge.weight")
    current = F.col("dst.dist")
    program = VertexProgram(
        send_if=candidate.isNotNull() & (current.isNull() | (candidate < current)),
        message=candidate,
        merge=F.min("msg"),
        update={"dist": F.col("msg")},
    )
    network = Graph(vertices, read_table(spark, data_dir, "net_edges"))
    return messaging.trace_supersteps(network, program, "dist").updates


def propagate_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex with the maximum initial value found anywhere upstream of it."""
    return propagation.propagate_max(inputs.load_valued_network(spark, data_dir))


def graph_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's maximum initial value, which requires no propagation."""
    return propagation.compute_global_max(
        inputs.load_valued_network(spark, data_dir).vertices
    )


def max_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run max propagation; report the global maximum and how many vertices hold it or increased."""
    paths = inputs.get_network_paths(data_dir, "vertices", "edges")
    return run_job(
        spark, "max-value", **paths, output=new_shared_path(spark, "max-value")
    )


def max_value_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin vertex and hop count of each propagated maximum."""
    return propagation.find_max_value_origins(
        inputs.load_valued_network(spark, data_dir)
    )


def superstep_trace_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's old, received and new value in each superstep of max propagation."""
    return propagation.trace_max_propagation(
        inputs.load_valued_network(spark, data_dir)
    ).updates


def superstep_trace_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every max propagation message, with the values of both endpoints at send time."""
    return propagation.trace_max_propagation(
        inputs.load_valued_network(spark, data_dir)
    ).sends
