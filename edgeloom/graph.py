"""Directed property graph backed by a vertex DataFrame and an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class Graph:
    """Vertices keyed by ``id`` and edges from ``src`` to ``dst``; other columns are properties.

    Ids may be integers or strings. Rows are not validated: duplicate ids, parallel edges and
    dangling edges are allowed. Use ``edgeloom.operators.cleaning`` to resolve them.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        _require_columns(self.vertices, "vertices", ["id"])
        _require_columns(self.edges, "edges", ["src", "dst"])

    @classmethod
    def from_rows(
        cls,
        spark: SparkSession,
        vertices: Iterable[Sequence] | DataFrame,
        vertex_schema: str,
        edges: Iterable[Sequence] | DataFrame,
        edge_schema: str,
    ) -> Graph:
        """Build a graph with explicit, nullable schemas from in-memory rows or DataFrames."""
        return cls(
            _create_dataframe(spark, vertices, vertex_schema),
            _create_dataframe(spark, edges, edge_schema),
        )

    def vertex_ids(self, *extra_dfs: DataFrame) -> DataFrame:
        """Return every distinct non-null ``id`` in the vertices, edge endpoints and ``extra_dfs``."""
        ids = self.vertices.select("id").union(edge_endpoints(self.edges))
        for df in extra_dfs:
            ids = ids.union(df.select("id"))
        return ids.dropna().distinct()

    def elements(self) -> DataFrame:
        """Union the vertices and edges, adding an ``element`` column set to 'vertex' or 'edge'."""
        vertices = self.vertices.select(F.lit("vertex").alias("element"), "*")
        edges = self.edges.select(F.lit("edge").alias("element"), "*")
        return vertices.unionByName(edges, allowMissingColumns=True)

    def create_views(self, name: str) -> None:
        """Register the graph as the temporary views ``<name>_vertices`` and ``<name>_edges``."""
        self.vertices.createOrReplaceTempView(f"{name}_vertices")
        self.edges.createOrReplaceTempView(f"{name}_edges")

    def summary(self) -> str:
        """Return a one-line summary of the vertex and edge schemas."""
        vertex_schema = self.vertices.schema.simpleString()
        edge_schema = self.edges.schema.simpleString()
        return f"Graph(vertices: {vertex_schema}, edges: {edge_schema})"

    def show(self, num_rows: int = PREVIEW_ROWS) -> None:
        """Print the summary and the first rows of both DataFrames."""
        print(self.summary())
        self.vertices.show(num_rows)
        self.edges.show(num_rows)


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row for each endpoint of every edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def reversed_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with ``src`` and ``dst`` swapped."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
    return edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each pair of adjacent vertices once in each direction, excluding self-loops."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return simple_edges(edges.select(F.inline(F.array(forward, backward))))


def _require_columns(
    df: DataFrame, table_name: str, required_cols: Sequence[str]
) -> None:
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lack the column(s) {missing}; found {df.columns}"
        )


def _create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence] | DataFrame, schema: str
) -> DataFrame:
    if isinstance(rows, DataFrame):
        fields = StructType.fromDDL(schema)
        _require_columns(rows, "the rows", fields.names)
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
    return spark.createDataFrame(list(rows), schema)
