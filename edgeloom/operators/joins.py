"""Skew-resistant edge-to-vertex joins that stay balanced when one vertex is on most edges."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from edgeloom.graph import Graph
from edgeloom.workspace import checkpoint

ENDPOINT_COLUMNS = ("src", "dst")

# Salting: target rows per key per task, the sample fraction used to detect skewed keys, and the
# maximum number of keys to salt. Any key past that limit has under 1 / MAX_SALTED_KEYS of the rows.
ROWS_PER_SALT = 2_000_000
COUNTED_SHARE = 0.001
MAX_SALTED_KEYS = 100_000

# Broadcast threshold for narrow tables with a known row count.
MAX_BROADCAST_ROWS = 500_000

# Approximate number of rows from each side per grid cell in a many-to-many join.
ROWS_PER_CELL = 1_000

_KEY_HASH, _SALT = "_key_hash", "_salt"


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts a small table and otherwise splits skewed partitions,
    but it will not split a shuffle shared with an aggregation before or after the join. Joining on
    the key *and its hash* gives the join its own shuffles, so the split is always allowed and a
    later aggregation by the key still does a partial aggregation before its shuffle.

    If the session's configuration prevents AQE from handling skew, the keys are salted instead,
    which takes one extra pass over ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    key_types = [_get_common_key_type(rows, table, key) for key in keys]

    def hash_keys(names: Sequence[str]) -> Column:
        return F.hash(
            *(F.col(name).cast(data_type) for name, data_type in zip(names, key_types))
        )

    if _aqe_handles_skew(rows.sparkSession):
        # Hash in the join condition: a hash column would add incompressible data to the shuffle.
        temp_columns = [f"_table_{key}" for key in keys]
        conditions = [hash_keys(keys) == hash_keys(temp_columns)]
        conditions += [
            F.col(key) == F.col(table_key) for key, table_key in zip(keys, temp_columns)
        ]
        joined = rows.join(
            table.withColumnsRenamed(dict(zip(keys, temp_columns))), conditions, how
        )
    else:
        temp_columns = [_KEY_HASH, _SALT]
        hashed = (df.withColumn(_KEY_HASH, hash_keys(keys)) for df in (rows, table))
        left, right = _salt_skewed_keys(*hashed)
        joined = left.join(right, [*temp_columns, *keys], how)
    added_columns = [
        name for name in joined.columns if name not in (*rows.columns, *temp_columns)
    ]
    return joined.select(*rows.columns, *added_columns)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialised ``table`` and add a broadcast hint if it is small.

    With the hint, the other side of the join is only scanned; AQE would shuffle it first.
    """
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a ``key`` that may have many rows on both sides. Each input is read twice.

    Each key's rows are partitioned into a grid to balance *output* rows across tasks.
    AQE can only balance input bytes.
    """

    def count_by_key(rows: DataFrame, count_column: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count("*").alias(count_column))

    key_counts = checkpoint(
        count_by_key(left, "_rows").join(count_by_key(right, "_columns"), key)
    )
    output_count = (
        key_counts.agg(
            F.sum(F.col("_rows").cast("double") * F.col("_columns"))
        ).first()[0]
        or 0
    )
    min_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min_partitions, math.ceil(output_count / (30 * ROWS_PER_CELL**2))
    )

    def partition_by_cell(
        rows: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(*rows.columns), F.ceil(F.col(hash_axis) / ROWS_PER_CELL)
        )
        replica = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(replica_axis) / ROWS_PER_CELL) - 1)
        )
        with_cells = (
            lookup(rows, key_counts, key)
            .withColumn(hash_axis, bucket)
            .withColumn(replica_axis, replica)
        )
        return with_cells.repartition(num_partitions, *key_counts.columns)

    partitioned = partition_by_cell(left, "_rows", "_columns"), partition_by_cell(
        right, "_columns", "_rows"
    )
    return DataFrame.join(*partitioned, key_counts.columns).drop("_rows", "_columns")


def with_end_properties(
    edges: DataFrame, vertices: DataFrame, how: str = "inner", lanes: Sequence[str] = ()
) -> DataFrame:
    """Add ``src_<property>`` and ``dst_<property>`` from vertices that have one row per id.

    ``lanes`` names extra key columns: the vertices then have one row per id and lane, and the
    result has one row per edge and lane.
    """
    properties = [name for name in vertices.columns if name not in ("id", *lanes)]
    for endpoint, extra_keys in (("src", ()), ("dst", lanes)):
        renamed = [F.col(name).alias(f"{endpoint}_{name}") for name in properties]
        table = vertices.select(F.col("id").alias(endpoint), *lanes, *renamed)
        edges = lookup(edges, table, [endpoint, *extra_keys], how)
    return edges


def build_triplets(graph: Graph, source_vertices: DataFrame | None = None) -> DataFrame:
    """Return ``src``, ``edge`` and ``dst`` structs for each edge whose endpoints both exist.

    The vertices must have one row per id. ``source_vertices``, a subset of those rows, restricts
    the result to their outgoing edges.
    """
    triplets = graph.edges.select(
        F.col("src").alias("src_id"),
        F.col("dst").alias("dst_id"),
        F.struct("*").alias("edge"),
    )
    vertices_by_endpoint = {
        "src": graph.vertices if source_vertices is None else source_vertices,
        "dst": graph.vertices,
    }
    for endpoint, vertices in vertices_by_endpoint.items():
        vertex_structs = vertices.select(
            F.col("id").alias(f"{endpoint}_id"), F.struct("*").alias(endpoint)
        )
        triplets = lookup(triplets, vertex_structs, f"{endpoint}_id")
    return triplets.select("src", "edge", "dst")


def attach_labels(
    rows: DataFrame,
    labels: DataFrame,
    id_column: str = "id",
    label_column: str = "label",
) -> DataFrame:
    """Add the display label for ``id_column`` from an ``(id, label)`` lookup table of any size.

    Missing labels default to the id cast to a string.
    """
    label_lookup = labels.select(
        F.col("id").alias(id_column), F.col("label").alias(label_column)
    )
    label = F.coalesce(label_column, F.col(id_column).cast("string"))
    return lookup(rows, label_lookup, id_column, "left").withColumn(label_column, label)


def _get_common_key_type(rows: DataFrame, table: DataFrame, key: str) -> DataType:
    """Return a common type for hashing ``key``, since equal ints and longs hash differently."""
    left_type = rows.schema[key].dataType
    right_type = table.schema[key].dataType
    return (
        left_type
        if left_type == right_type
        else rows.select(key).union(table.select(key)).schema[0].dataType
    )


def _aqe_handles_skew(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and has accurate shuffle statistics.

    Above 2,000 partitions, a shuffle reports only average block sizes unless configured otherwise.
    """
    get_conf = spark.conf.get
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    return all(get_conf(flag).lower() == "true" for flag in required_flags) and (
        num_partitions
        <= int(get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000"))
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def _salt_skewed_keys(rows: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys in ``rows`` and replicate the matching ``table`` rows for each salt.

    Sampling is only used to detect skewed keys; every row is still joined. The salt is derived
    from the partition id, so it is deterministic across task retries.
    """
    sample = rows.select(_KEY_HASH).sample(COUNTED_SHARE, seed=0)
    required_salts = F.ceil(F.count("*") / (COUNTED_SHARE * ROWS_PER_SALT)).alias(
        "_salts"
    )
    skewed_keys = (
        sample.groupBy(_KEY_HASH).agg(required_salts).filter(F.col("_salts") > 1)
    )
    skewed_keys = F.broadcast(
        checkpoint(skewed_keys.orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, _KEY_HASH, "left")
            .withColumn(_SALT, salt)
            .drop("_salts")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id()), num_salts)
    return add_salt(rows, row_salt), add_salt(
        table, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
