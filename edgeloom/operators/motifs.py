"""Motif finding: enumerate all matches of a small edge pattern.

Each match starts as one edge and is extended one vertex at a time. When several pattern edges
connect the next vertex to those already matched, each partial match joins on the edge with the
fewest candidates and filters on the others. This avoids generating pairs of a high-degree vertex's
neighbours only to discard them (Ngo, Ré and Rudra, "Skew strikes back", 2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, simple_edges
from edgeloom.operators.joins import join_many_to_many, lookup
from edgeloom.workspace import checkpoint, stage


class PatternEdge(NamedTuple):
    """An edge between two named vertices, with a SQL ``condition`` on the edge columns."""

    src: str
    dst: str
    condition: str = "true"

    @property
    def ends(self) -> list[str]:
        """The source and destination vertex names."""
        return [self.src, self.dst]


@dataclass(frozen=True)
class Pattern:
    """A motif of distinct vertices with all ``required`` edges and no ``forbidden`` edges.

    Each required edge after the first must share a vertex with an earlier one. ``conditions``
    access each vertex as a struct and are keyed by the vertex names they reference:
    ``{"a b": F.expr("a.age < b.age")}``.
    """

    required: Sequence[PatternEdge]
    forbidden: Sequence[PatternEdge] = ()
    conditions: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.required or any(edge.src == edge.dst for edge in self.links):
            raise ValueError(
                "a pattern needs links, each between two different vertices"
            )
        for index, edge in enumerate(self.required):
            if index and not set(edge.ends) & set(
                _get_vertex_names(self.required[:index])
            ):
                raise ValueError(f"{edge} touches no earlier link")
        referenced = {
            *_get_vertex_names(self.forbidden),
            *" ".join(self.conditions).split(),
        }
        if unknown := sorted(referenced - set(self.names)):
            raise ValueError(f"no required link has the vertices {unknown}")

    @property
    def names(self) -> list[str]:
        """The vertex names, in matching order."""
        return _get_vertex_names(self.required)

    @property
    def links(self) -> list[PatternEdge]:
        """All required and forbidden edges."""
        return [*self.required, *self.forbidden]


def find_motifs(graph: Graph, pattern: Pattern) -> DataFrame:
    """Return one row per distinct match, with the id of each named vertex.

    The graph must be well formed.
    """
    predicates = {edge.condition for edge in pattern.links}
    filtered_edges = {
        predicate: stage(simple_edges(graph.edges.filter(predicate)))
        for predicate in predicates
    }
    edge_tables = {
        edge: filtered_edges[edge.condition].toDF(*edge.ends) for edge in pattern.links
    }
    matches = edge_tables[pattern.required[0]]
    for count in range(2, len(pattern.names) + 1):
        bound, prev_bound = set(pattern.names[:count]), set(
            pattern.names[: count - 1] * (count > 2)
        )

        def is_newly_bound(names: Iterable[str]) -> bool:
            return set(names) <= bound and not set(names) <= prev_bound

        edge_dfs = [
            edge_tables[edge]
            for edge in pattern.required[1:]
            if is_newly_bound(edge.ends)
        ]
        if prev_bound:
            matches = _extend_matches(
                stage(matches), pattern.names[count - 1], edge_dfs
            )
        else:
            matches = _filter_by_edges(matches, edge_dfs)
        for names, condition in pattern.conditions.items():
            if is_newly_bound(names.split()):
                matches = _filter_by_vertex_condition(
                    matches, graph.vertices, names.split(), condition
                )
        for edge in pattern.forbidden:
            if is_newly_bound(edge.ends):
                matches = lookup(matches, edge_tables[edge], edge.ends, "left_anti")
    return matches.select(pattern.names)


def _get_vertex_names(edges: Iterable[PatternEdge]) -> list[str]:
    return list(dict.fromkeys(name for edge in edges for name in edge.ends))


def _extend_matches(
    matches: DataFrame, name: str, edge_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Add the vertex ``name``, which each of ``edge_dfs`` connects to an already matched vertex."""
    bound_cols = matches.columns
    degree_cols = [f"_choices{i}" for i in range(len(edge_dfs))]
    join_keys = [edges.drop(name).columns[0] for edges in edge_dfs]
    for edges, key, degree_col in zip(edge_dfs, join_keys, degree_cols):
        matches = lookup(
            matches, edges.groupBy(key).agg(F.count("*").alias(degree_col)), key
        )
    min_degree_index = (
        F.array_position(F.array(*degree_cols), F.array_min(F.array(*degree_cols))) - 1
    )
    matches = checkpoint(matches.select(*bound_cols, min_degree_index.alias("_way")))

    extended_dfs = []
    for i, (edges, key) in enumerate(zip(edge_dfs, join_keys)):
        candidates = join_many_to_many(
            matches.filter(F.col("_way") == i).drop("_way"), edges, key
        )
        other_dfs = [*edge_dfs[:i], *edge_dfs[i + 1 :]]
        extended_dfs.append(
            _filter_by_edges(
                candidates.filter(~F.col(name).isin(*map(F.col, bound_cols))), other_dfs
            )
        )
    return reduce(DataFrame.unionByName, extended_dfs)


def _filter_by_edges(matches: DataFrame, edge_dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, df: lookup(acc, df, df.columns, "left_semi"), edge_dfs, matches
    )


def _filter_by_vertex_condition(
    matches: DataFrame, vertices: DataFrame, names: Sequence[str], condition: Column
) -> DataFrame:
    df = matches.withColumn("_match", F.struct("*"))
    for name in names:
        vertex_structs = vertices.select(
            F.col("id").alias(name), F.struct("*").alias("_vertex")
        )
        df = (
            lookup(df, vertex_structs, name)
            .withColumn(name, F.col("_vertex"))
            .drop("_vertex")
        )
    return df.filter(condition).select("_match.*")
