"""Pregel-style vertex programs with send, merge and update steps defined as Column expressions."""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.dependencies import referenced_columns, referenced_fields
from edgeloom.functions.ordering import field_comparator
from edgeloom.graph import Graph, reversed_edges
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.joins import build_triplets, with_end_properties
from edgeloom.workspace import cut_self_join, stage


@dataclass(frozen=True)
class VertexProgram:
    """The expressions that define one superstep.

    ``send_if`` and ``message`` are evaluated on a triplet: ``src.*``, ``edge.*`` and ``dst.*``.
    ``to`` sets whether messages go to the edge's dst, its src, or both independently. The
    expressions can therefore also reference the endpoints as ``sender.*`` and ``receiver.*``, and
    ``along``, which is true for a message to the dst. ``active`` sets which endpoints (src, dst,
    either or both) must have received a message in the previous superstep for an edge to be active.

    ``merge`` aggregates the ``msg`` and ``src`` (the sender) columns per receiver. ``update`` maps
    vertex columns to expressions for their new values, which can reference the old values and the
    merged ``msg``. If ``initial_message`` is set, ``update`` is first applied to every vertex.
    """

    send_if: Column
    message: Column
    merge: Column
    update: Mapping[str, Column]
    initial_message: Column | None = None
    to: Literal["dst", "src", "both"] = "dst"
    active: Literal["src", "dst", "either", "both"] = "src"

    def __post_init__(self) -> None:
        if self.to not in ("dst", "src", "both"):
            raise ValueError(f"messages go to 'dst', 'src' or 'both', not {self.to!r}")
        if self.active not in ("src", "dst", "either", "both"):
            raise ValueError(
                f"active is 'src', 'dst', 'either' or 'both', not {self.active!r}"
            )


class Trace(NamedTuple):
    """The audit tables of a run.

    ``updates`` has columns ``(superstep, id, old_value, msg, new_value)``. Superstep 0 includes
    every vertex, unchanged unless there is an initial message; later supersteps include only the
    receivers. ``sends`` has columns ``(superstep, src, dst, src_value, dst_value, msg)``, from
    sender to receiver, with one row per message, including those discarded by the merge.
    """

    updates: DataFrame
    sends: DataFrame


def send_messages(graph: Graph, send_if: Column, message: Column) -> DataFrame:
    """Return one ``(src, dst, msg)`` row per edge whose triplet satisfies ``send_if``."""
    return _build_messages(
        _add_sender_and_receiver(build_triplets(graph), "dst").filter(send_if), message
    )


def aggregate_messages(messages: DataFrame, /, **aggregations: Column) -> DataFrame:
    """Group messages by ``dst``, returning each receiver's ``id`` and the named aggregates."""
    grouped = messages.groupBy(F.col("dst").alias("id"))
    return grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))


def update_vertices(
    vertices: DataFrame, merged_messages: DataFrame, update: Mapping[str, Column]
) -> DataFrame:
    """Apply ``update`` to vertices with a row in ``merged_messages``, leaving the rest unchanged.

    All expressions read the pre-update state. The added ``received`` column flags the receivers.
    """
    _validate_update_columns(vertices, update)
    received = F.isnotnull("_received")
    updated = {
        name: F.when(received, expr).otherwise(F.col(name))
        for name, expr in update.items()
    }
    joined = vertices.join(
        merged_messages.withColumn("_received", F.lit(True)), "id", "left"
    )
    return joined.withColumns(updated).select(
        *vertices.columns, received.alias("received")
    )


def pregel(
    graph: Graph, program: VertexProgram, max_supersteps: int | None = None
) -> Graph:
    """Run ``program`` until no messages are sent or ``max_supersteps`` is reached.

    All edges are active in the first superstep. Unreferenced columns are pruned from the loop.
    If the sender is the active endpoint and the expressions do not read the receiver, a superstep
    shuffles only the senders and the merged messages; otherwise it also shuffles the active edges.
    """
    run = _PregelRun(graph, program)
    (state,) = deque(run.states(max_supersteps), maxlen=1)
    passthrough = run.vertices.drop(*state.drop("id").columns)
    if passthrough.columns != ["id"]:
        state = passthrough.join(state, "id", "left")
    return Graph(state.select(graph.vertices.columns), graph.edges)


def trace_supersteps(
    graph: Graph,
    program: VertexProgram,
    value_col: str,
    max_supersteps: int | None = None,
) -> Trace:
    """Run ``program`` like ``pregel``, tracing the vertex column ``value_col``."""
    messages = _build_messages(
        _add_sender_and_receiver(build_triplets(graph), program.to), program.message
    )
    message_type = (
        aggregate_messages(messages, msg=program.merge).schema["msg"].dataType
    )
    # Store each vertex's previous value and message so the trace can be built from the states.
    trace_init = {"_old": F.col(value_col), "_msg": F.lit(None).cast(message_type)}
    trace_update = {"_old": F.col(value_col), "_msg": F.col("msg")}
    traced_program = replace(program, update={**program.update, **trace_update})
    run = _PregelRun(
        Graph(graph.vertices.withColumns(trace_init), graph.edges), traced_program
    )
    receiver_states = (
        state.filter("received").withColumn("superstep", F.lit(superstep).cast("long"))
        for superstep, state in enumerate(run.states(max_supersteps))
    )
    history = reduce(DataFrame.unionByName, receiver_states)
    updates = history.select("superstep", "id", "_old", "_msg", value_col)
    sends = _replay_messages(
        history.drop("received", "_old", "_msg"), graph.edges, program, value_col
    )
    return Trace(
        updates.toDF("superstep", "id", "old_value", "msg", "new_value"),
        (
            sends
            if max_supersteps is None
            else sends.filter(F.col("superstep") < max_supersteps)
        ),
    )


class _PregelRun:
    """Execution of a vertex program on a graph, pruned to the columns the program references.

    Each edge is keyed by its *near* endpoint, the one that activates it, or by both endpoints if
    either can activate it. The state of the *far* endpoint is joined only when needed.
    """

    def __init__(self, graph: Graph, program: VertexProgram) -> None:
        _validate_update_columns(graph.vertices, program.update)
        self._program = program
        self.vertices = stage(graph.vertices)
        send_fields = referenced_fields(
            {"src": self.vertices, "edge": graph.edges, "dst": self.vertices},
            lambda rows: _add_sender_and_receiver(rows, program.to).select(
                program.send_if, program.message
            ),
        )
        messages = _build_messages(
            _add_sender_and_receiver(build_triplets(graph), program.to), program.message
        )
        merged_messages = aggregate_messages(messages, msg=program.merge)
        update_inputs = referenced_columns(
            self.vertices.join(merged_messages, "id"), program.update.values()
        )
        required_cols = {
            "id",
            *send_fields["src"],
            *send_fields["dst"],
            *update_inputs,
            *program.update,
        }
        self._columns = [
            name for name in self.vertices.columns if name in required_cols
        ]

        self._near = {"either": ("src", "dst"), "dst": ("dst",)}.get(
            program.active, ("src",)
        )
        self._needs_far = bool(
            {program.to, program.active} != {"src", "dst"}
            or send_fields[program.to] - {"id"}
        )
        self._properties = sorted(send_fields["edge"] - {"src", "dst"})
        edges = graph.edges.select("src", "dst", *self._properties)
        edge_dfs = [
            edges if endpoint == "src" else reversed_edges(edges)
            for endpoint in self._near
        ]
        if len(edge_dfs) > 1:
            edge_dfs = [df.withColumn("_own", F.lit(df is edges)) for df in edge_dfs]
        self._edges = reduce(DataFrame.union, edge_dfs)

    def states(self, max_supersteps: int | None) -> Iterator[DataFrame]:
        """Yield the vertex state, including ``received``, initially and after each superstep."""
        if max_supersteps is not None and max_supersteps < 0:
            raise ValueError("max_supersteps must not be negative")
        state = self.vertices.select(self._columns)
        program = self._program
        if program.initial_message is not None:
            state = state.withColumn("msg", program.initial_message).withColumns(
                {**program.update}
            )
        state = state.select(*self._columns, F.lit(True).alias("received"))
        with Adjacency(self._edges, self.vertices.count()) as adjacency:
            for superstep in itertools.count():
                yield state
                if superstep == max_supersteps or not state.filter("received").count():
                    return
                state = self._superstep(adjacency, state)
                state = adjacency.save(
                    state, lambda rows: cut_self_join(rows, superstep + 1)
                )

    def _superstep(self, adjacency: Adjacency, state: DataFrame) -> DataFrame:
        program = self._program
        triplets = _add_sender_and_receiver(
            self._active_triplets(adjacency, state), program.to
        )
        messages = _build_messages(triplets.filter(program.send_if), program.message)
        merged_messages = aggregate_messages(messages, msg=program.merge)
        return update_vertices(state.drop("received"), merged_messages, program.update)

    def _active_triplets(self, adjacency: Adjacency, state: DataFrame) -> DataFrame:
        vertex = F.struct(*self._columns)
        outgoing = adjacency.fan_out(
            state.filter("received").select("id", vertex.alias("near"))
        )
        rows = outgoing.filter(F.isnotnull("edge")).select("id", "near", "edge")
        if self._needs_far:
            rows = adjacency.meet_targets(
                rows, state.select("id", vertex.alias("far"), "received")
            )
        else:
            rows = rows.withColumn(
                "far", F.col("near").withField("id", F.col("edge.dst"))
            )

        near_is_src = (
            F.col("edge._own") if len(self._near) > 1 else F.lit(self._near == ("src",))
        )
        if self._program.active == "both":
            rows = rows.filter("received")
        elif self._program.active == "either":
            rows = rows.filter(near_is_src | ~F.col("received"))
        near, far = F.col("near"), F.col("far")
        src = F.when(near_is_src, near).otherwise(far)
        dst = F.when(near_is_src, far).otherwise(near)
        properties = (F.col("edge")[name].alias(name) for name in self._properties)
        edge = F.struct(
            F.col("src.id").alias("src"), F.col("dst.id").alias("dst"), *properties
        )
        return rows.withColumns({"src": src, "dst": dst}).select(
            "src", edge.alias("edge"), "dst"
        )


def _add_sender_and_receiver(rows: DataFrame, to: str) -> DataFrame:
    """Add ``along``, ``sender`` and ``receiver`` to triplets, one row per message direction."""
    along = F.explode(F.lit([True, False])) if to == "both" else F.lit(to == "dst")
    roles = {
        "sender": F.expr("if(along, src, dst)"),
        "receiver": F.expr("if(along, dst, src)"),
    }
    return rows.withColumn("along", along).withColumns(roles)


def _build_messages(triplets: DataFrame, message: Column) -> DataFrame:
    return triplets.select("sender.id", "receiver.id", message).toDF(
        "src", "dst", "msg"
    )


def _replay_messages(
    history: DataFrame, edges: DataFrame, program: VertexProgram, value_col: str
) -> DataFrame:
    """Reconstruct the messages of all supersteps in one pass over the edges.

    ``history`` has one row per vertex for each superstep in which it was flagged as a receiver.
    """
    entry = F.struct(
        "superstep", F.struct(*history.drop("superstep").columns).alias("vertex")
    )
    sorted_entries = F.array_sort(F.collect_list(entry), field_comparator("superstep"))
    edge_structs = edges.select("src", "dst", F.struct("*").alias("edge"))
    joined = with_end_properties(
        edge_structs, history.groupBy("id").agg(sorted_entries.alias("past"))
    )
    received_steps = F.col("src_past.superstep"), F.col("dst_past.superstep")
    active_steps = {
        "src": received_steps[0],
        "dst": received_steps[1],
        "either": F.array_union(*received_steps),
        "both": F.array_intersect(*received_steps),
    }[program.active]

    def get_state_at_superstep(endpoint: str) -> Column:
        snapshots = F.filter(
            f"{endpoint}_past", lambda x: x["superstep"] <= F.col("superstep")
        )
        return F.element_at(snapshots, -1)["vertex"].alias(endpoint)

    active_edges = joined.withColumn("superstep", F.explode(active_steps))
    triplets = active_edges.select(
        "superstep",
        get_state_at_superstep("src"),
        "edge",
        get_state_at_superstep("dst"),
    )
    sending_triplets = _add_sender_and_receiver(triplets, program.to).filter(
        program.send_if
    )
    trace_cols = (
        "sender.id",
        "receiver.id",
        f"sender.{value_col}",
        f"receiver.{value_col}",
    )
    sends = sending_triplets.select("superstep", *trace_cols, program.message)
    return sends.toDF("superstep", "src", "dst", "src_value", "dst_value", "msg")


def _validate_update_columns(
    vertices: DataFrame, columns: Sequence[str] | Mapping[str, Column]
) -> None:
    unknown = sorted(set(columns) - set(vertices.columns))
    if unknown:
        raise ValueError(
            f"cannot update {unknown}: the vertices have {vertices.columns}"
        )
