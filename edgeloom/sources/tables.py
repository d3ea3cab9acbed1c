"""Read Parquet tables by path, or from a data directory that stores each as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph
from edgeloom.sources import schemas

TABLE_SCHEMAS = {
    "net_vertices": schemas.VERTICES,
    "net_edges": schemas.EDGES,
    "net_labels": schemas.LABELS,
    "net_sources": schemas.SOURCES,
    "net_parents": schemas.PARENTS,
    "net_messages": schemas.MESSAGES,
    "edge_changes": schemas.EDGE_CHANGES,
    "route_requests": schemas.ROUTE_REQUESTS,
    "article_lines": schemas.DELIVERED_LINES,
    "link_lines": schemas.DELIVERED_LINES,
    "social_vertices": schemas.PERSONS,
    "social_edges": schemas.RELATIONSHIPS,
    "part": schemas.PARTS,
    "lineitem": schemas.ORDER_LINES,
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with an explicit schema.

    Raises ``ValueError`` on missing columns. Spark would otherwise fill them with nulls, so a
    wrong path would silently produce an empty graph.
    """
    df = spark.read.schema(schema).parquet(path)
    file_columns = {name.lower() for name in spark.read.parquet(path).columns}
    missing = [name for name in df.columns if name.lower() not in file_columns]
    if missing:
        raise ValueError(f"{path} lacks the column(s) {missing}")
    return df


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema."""
    return spark.readStream.schema(schema).parquet(path)


def read_network(spark: SparkSession, vertex_path: str, edge_path: str) -> Graph:
    """Read a raw weighted network from its vertex and edge Parquet tables."""
    return Graph(
        read_parquet(spark, vertex_path, schemas.VERTICES),
        read_parquet(spark, edge_path, schemas.EDGES),
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
