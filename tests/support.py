"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom import Graph
from edgeloom.sources import schemas
from edgeloom.sources.tables import TABLE_SCHEMAS, table_path

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT[]": "array<bigint>"}


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema):
    """Create a small DataFrame, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def parquet(path, rows, schema):
    """Write rows to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_text_file(path, content):
    """Write a UTF-8 file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def create_edges_df(spark, edges):
    return table(spark, edges, schemas.EDGES)


def ids(spark, *values):
    return table(spark, [(value,) for value in values], schemas.SOURCES)


def create_graph(spark, vertex_ids, pairs, id_type="BIGINT"):
    vertices_df = table(spark, [(vertex,) for vertex in vertex_ids], f"id {id_type}")
    return Graph(vertices_df, table(spark, pairs, f"src {id_type}, dst {id_type}"))


def collect_multiset(df):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_by_id(df, *columns):
    """Return a dict mapping each ``id`` to a column value or tuple of values. IDs must be unique."""
    rows = df.select("id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), "an id occurs twice"
    return result


def run_sql(sql, data_dir):
    """Run DuckDB SQL on the tables in ``data_dir`` and return the result's schema and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_rows(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def fetch_sql_graph(graph_ctes, data_dir, condition="true"):
    """Return the vertex IDs and ``(src, dst)`` pairs of a graph defined in ``inputs_sql``."""
    vertices = fetch_sql_rows(f"WITH {graph_ctes} SELECT id FROM vertices", data_dir)
    pairs = fetch_sql_rows(
        f"WITH {graph_ctes} SELECT src, dst FROM edges WHERE {condition}", data_dir
    )
    return [vertex for (vertex,) in vertices], pairs


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual = [tuple(map(_to_naive_utc, row)) for row in df.collect()]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _non_float_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
