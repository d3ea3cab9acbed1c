"""Label propagation (``spreading``) on an ``EdgeMatrix``, for additive integer labels."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from edgeloom.operators.blocks import (
    Parts,
    numbers,
    send_candidate_labels,
    send_predecessors,
    relax_labels,
    select_predecessors,
)
from edgeloom.operators.matrix import EdgeMatrix

Addends = Mapping[str, Sequence[str]]


def has_integer_operands(edges: DataFrame, state: DataFrame, addends: Addends) -> bool:
    """Return whether all label fields and their edge addends have integral types."""
    label_fields = state.select(
        *(field for label in addends for field in _get_label_fields(state, label))
    )
    columns = (
        *label_fields.schema,
        *edges.selectExpr(*_get_distinct_addends(addends)).schema,
    )
    return all(isinstance(column.dataType, IntegralType) for column in columns)


class MatrixRun:
    """A label propagation run that resumes from ``state`` after ``steps`` completed supersteps.

    Each vertex keeps the minimum candidate label, or the maximum if ``greatest`` is set.
    ``hops`` maps each label to its hop count column, if hops are tracked.
    """

    def __init__(
        self,
        edges: DataFrame,
        edge_count: int,
        state: DataFrame,
        steps: int,
        addends: Addends,
        hops: Mapping[str, str],
        greatest: bool,
    ) -> None:
        self.steps = steps
        self._first = state
        self._predecessors = []
        self._addends = addends
        self._hops = hops
        self._greatest = greatest
        addend_exprs = _get_distinct_addends(addends)
        values = [
            -F.expr(expr).cast("long") if greatest else F.expr(expr)
            for expr in addend_exprs
        ]
        values = [value.alias(f"value{index}") for index, value in enumerate(values)]
        # Only merge single-field labels: the minima of several fields may come from different edges.
        merge = (
            "min"
            if all(len(label_addends) == 1 for label_addends in addends.values())
            else None
        )
        self._matrix = EdgeMatrix(
            edges.select("src", "dst", *values), edge_count, state, merge
        )

        columns, layout = [], []
        for label, label_addends in addends.items():
            hops_column, *field_names = self._columns_of(label)
            hop_count = F.col(hops[label]) if hops else F.lit(0)
            columns.append(
                F.when(F.isnotnull(label), hop_count + 1).cast("int").alias(hops_column)
            )
            for field, name in zip(_get_label_fields(state, label), field_names):
                columns.append(self._oriented(field.cast("long")).alias(name))
            layout.append(
                (
                    hops_column,
                    field_names,
                    [addend_exprs.index(expr) for expr in label_addends],
                )
            )

        def init_state(table: pa.Table) -> Parts:
            labels = []
            for hops_column, field_names, addend_indices in layout:
                hop_counts = numbers(table[hops_column]) - 1
                fields = np.stack([numbers(table[name]) for name in field_names])
                active_mask = numbers(table["active"]) & (hop_counts >= 0)
                labels.append(
                    Parts(
                        fields=fields,
                        hops=hop_counts,
                        fresh=active_mask,
                        addends=addend_indices,
                    )
                )
            return Parts(
                labels=labels, listed=numbers(table["listed"]), predecessors=[]
            )

        self._matrix.load(state.select("id", "active", *columns), init_state)

    def __enter__(self) -> MatrixRun:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._matrix.__exit__(*exc_info)

    def superstep(self) -> Sequence[int]:
        """Run one superstep and return the resulting row count and active vertex count."""
        self.steps = step = self.steps + 1

        def send(sending: Parts, state: Parts) -> Iterator[tuple]:
            for index, label in enumerate(state.labels):
                for peer, candidates in send_candidate_labels(sending, label):
                    yield peer, (index, candidates)

        def receive(receiving: Parts, state: Parts, messages: Sequence[tuple]) -> Parts:
            for index, label in enumerate(state.labels):
                label_messages = [
                    (peer, candidates)
                    for peer, (label_index, candidates) in messages
                    if label_index == index
                ]
                relax_labels(receiving, label, label_messages, step)
            state.active = np.any([label.fresh for label in state.labels], axis=0)
            state.listed = state.listed | state.active
            state.counts = state.listed.sum(), state.active.sum()
            return state

        return self._matrix.superstep(send, receive) or (0, 0)

    def find_predecessors(self, output_column: str) -> None:
        """Add ``output_column`` with each vertex's smallest predecessor id on an optimal path.

        Requires a converged run with a single cost label, hop tracking and integer ids. Takes one
        extra message exchange.
        """

        def attach_ids(ids: pa.Array, state: Parts) -> Parts:
            state.ids = ids.to_numpy()
            return state

        def send(sending: Parts, state: Parts) -> Iterator[tuple]:
            return send_predecessors(sending, state.labels[0], state.ids)

        def receive(receiving: Parts, state: Parts, messages: Sequence[tuple]) -> Parts:
            state.predecessors = [
                select_predecessors(receiving, state.labels[0], messages)
            ]
            return state

        self._matrix.update(attach_ids)
        self._matrix.superstep(send, receive)
        self._predecessors = [output_column]

    def state(self, only_active: bool = False) -> DataFrame:
        """Return the latest state, with the initial state's columns and any predecessor column."""
        names = [name for label in self._addends for name in self._columns_of(label)]
        names += self._predecessors

        def to_table(ids: pa.Array, state: Parts) -> pa.Table:
            arrays = [
                row
                for label in state.labels
                for row in np.vstack([label.hops, label.fields])
            ]
            arrays += state.predecessors
            table = pa.table([ids, state.active, *arrays], ["id", "active", *names])
            return table.filter(state.active if only_active else state.listed)

        ddl = ", ".join(["active BOOLEAN", *(f"{name} BIGINT" for name in names)])
        columns = {"step": F.lit(self.steps).cast("long")}
        for label in self._addends:
            hop_count, *fields = map(F.col, self._columns_of(label))
            data_type = self._first.schema[label].dataType
            fields = list(map(self._oriented, fields))
            value = (
                F.struct(*fields) if isinstance(data_type, StructType) else fields[0]
            )
            columns[label] = F.when(hop_count >= 0, value).cast(
                data_type.simpleString()
            )
            if self._hops:
                columns[self._hops[label]] = F.when(hop_count >= 0, hop_count)
        predecessor_columns = [
            F.col(name).cast(self._first.schema["id"].dataType)
            for name in self._predecessors
        ]
        rows = self._matrix.unload(to_table, ddl).withColumns(columns)
        return rows.select(*self._first.columns, *predecessor_columns)

    def _columns_of(self, label: str) -> list[str]:
        """Return a label's internal column names: the hop count, followed by one per field."""
        return [f"_{label}_{index}" for index in range(len(self._addends[label]) + 1)]

    def _oriented(self, field: Column) -> Column:
        # Unlike negation, bitwise NOT reverses the order of all integers without overflow.
        return F.bitwise_not(field) if self._greatest else field


def _get_label_fields(state: DataFrame, label: str) -> list[Column]:
    data_type = state.schema[label].dataType
    column = F.col(label)
    return (
        [column[name] for name in data_type.names]
        if isinstance(data_type, StructType)
        else [column]
    )


def _get_distinct_addends(addends: Addends) -> list[str]:
    return sorted(
        {expr for label_addends in addends.values() for expr in label_addends}
    )
