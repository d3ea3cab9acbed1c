"""Adjacency lists that are partitioned once, so that supersteps never reshuffle the edges.

A superstep is ``adjacency.fan_out(state).groupBy(receiver()).agg(...)``. Each vertex sends its own
state as a self-message alongside the messages to its neighbours, so one aggregation both merges
messages and updates state. A burst of supersteps runs as one Spark job that ends in one checkpoint.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from edgeloom.operators.joins import lookup
from edgeloom.session import bind_to_session, clone_session
from edgeloom.workspace import checkpoint

# Checkpoint interval in supersteps. Bounds the work to recompute after an executor is lost.
BURST_FACTOR = 8

# Rows per partition: the minimum that justifies a core, the target above which a graph uses more
# partitions than cores, and a hard limit that overrides ``spark.sql.shuffle.partitions``.
MIN_PARTITION_ROWS = 20_000
TARGET_PARTITION_ROWS = 2_000_000
MAX_PARTITION_ROWS = 30_000_000

# The row size assumed by the limits above; a wider row counts as several.
NARROW_ROW_BYTES = 32

# A vertex is a hub if its out-degree exceeds the average partition size, clamped to this range.
MIN_HUB_DEGREE = 1_000
MAX_HUB_DEGREE = 100_000
MAX_BROADCAST_HUBS = 200_000

# Shards are this many times smaller than the hub threshold, so a few can share a partition without
# causing skew.
_SHARDS_PER_HUB_DEGREE = 4

# Cached batches have min/max statistics on ids. Filtering on a superstep's senders to prune batches
# is only worthwhile with enough batches and few enough senders.
MIN_BATCHES_TO_SKIP = 100
MAX_FILTER_SENDERS = 1_000
_BATCHES_PER_FILTER_SENDER = 4

_LOOP_SETTINGS = {
    # A checkpoint preserves its partitioning only if its plan is not adaptive.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Inferred constraints double with every label in a superstep and eventually exhaust the heap.
    "spark.sql.constraintPropagation.enabled": "false",
    # Let identical supersteps, even across loops, share one generated class that is compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use hash aggregation for sketches and lists; the default falls back to sorting after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # Later supersteps in a burst read shuffle files from queries that have already finished.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false",
}


def receiver() -> Column:
    """Return the id of the vertex that receives a ``fan_out`` row."""
    return F.coalesce("edge.dst", "id").alias("id")


def own(name: str) -> Column:
    """Return an aggregate that selects the receiver's own value of a state column."""
    return F.min(F.when(F.isnull("edge"), F.col(name)))


def edge_message(message: Column) -> Column:
    """Return ``message`` for rows sent along an edge, and null for self-messages."""
    return F.when(F.isnotnull("edge"), message)


def collect_edges(*fields: str) -> Column:
    """Aggregate edges into a list, with a trailing null that produces the vertex's self-message."""
    return F.array_append(F.collect_list(F.struct(*fields)), F.lit(None)).alias(
        "_edges"
    )


class Adjacency:
    """Cached lists of out-edges, hash-partitioned and sorted by source vertex.

    All columns of ``edges`` except ``src`` become fields of the ``edge`` struct. A hub's edges are
    sharded across partitions, which bounds both list length and work per task. Use as a context
    manager to release the cache.

    Partitions are sized for ``state_rows`` rows of state, which matters if many vertices are
    isolated, plus ``lane_count`` messages per edge, at about ``row_bytes`` per row.
    """

    def __init__(
        self,
        edges: DataFrame,
        state_rows: int = 0,
        lane_count: int = 1,
        row_bytes: int = NARROW_ROW_BYTES,
    ) -> None:
        self._spark = edges.sparkSession
        self._patch = None
        self.edges = self._materialised(edges.dropna(subset=["src", "dst"]))
        self.edge_count = self.edges.count()
        self._cached = []
        scaled_rows = (
            (self.edge_count * lane_count + state_rows) * row_bytes // NARROW_ROW_BYTES
        )
        self.partitions = partition_count(self._spark, scaled_rows)
        self._loop_session = clone_session(
            self._spark,
            {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(self.partitions)},
        )

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for cached in self._cached:
            cached.unpersist()

    @cached_property
    def lists(self) -> DataFrame:
        """The adjacency lists, planned lazily so that matrix-based loops avoid the cost."""
        edges, keys = self.edges, ["src"]
        if self._hub_shards is not None:
            edges = _assign_shards(edges, self._hub_shards)
            keys = ["src", "_list_shard"]
        partitioned = edges.repartition(self.partitions, *keys)
        lists = self._gather(partitioned, keys).sortWithinPartitions(*keys)
        if self.few_senders:
            # Every partition spans the full id range, so batch pruning also needs the partition id.
            lists = lists.withColumn("_place", self._place(keys))
        return self._cache(lists.withColumnRenamed("src", "_src"))

    @property
    def list_count(self) -> int:
        """The number of vertices that have out-edges."""
        return self._degree_totals.sources

    @cached_property
    def few_senders(self) -> int:
        """The maximum number of senders for which filtering the adjacency lists is worthwhile."""
        return _sender_filter_limit(self.edges, self.list_count)

    def fan_out(self, state: DataFrame, send_condition: str = "true") -> DataFrame:
        """Replicate ``state`` rows along their out-edges, adding the struct column ``edge``.

        Every row is emitted at least once with a null ``edge``. Rows that satisfy the SQL
        predicate ``send_condition`` are also emitted once per out-edge of their ``id``.
        """
        rows = self._along_lists(state, send_condition)
        if self._patch is None:
            return rows
        removed, added = self._patch
        is_removed = F.expr("id = _patched AND edge.dst = _patched_dst")
        retained_rows = rows.join(removed, is_removed, "left_anti").select(
            *state.columns, "edge"
        )
        added_rows = (
            state.filter(send_condition)
            .join(added, F.expr("id = _patched"))
            .drop("_patched")
        )
        return retained_rows.unionByName(added_rows)

    def patched(self, removed: DataFrame, added: DataFrame) -> Adjacency:
        """Return a view that drops the ``(src, dst)`` pairs in ``removed``, then adds the edges in
        ``added``. Both are broadcast, so the caller must check their size first.
        """
        view = self._view()
        added = added.select(self.edges.columns)
        view.edges = self.edges.join(F.broadcast(removed), ["src", "dst"], "left_anti")
        view.edges = view.edges.unionByName(added)
        edge = F.struct(*added.drop("src").columns).alias("edge")
        view._patch = (
            F.broadcast(removed.toDF("_patched", "_patched_dst")),
            F.broadcast(added.select(F.col("src").alias("_patched"), edge)),
        )
        return view

    def leaving(self, senders: DataFrame) -> Adjacency:
        """Return a view filtered to the lists of ``senders``, scanning one cached batch per list.

        Returns ``self`` if there are more than ``few_senders`` such lists.
        """
        ids = senders.select(
            F.col("id").try_cast(self.edges.schema["src"].dataType).alias("id")
        )
        keys = (
            ids
            if self._hubs is None
            else self._once_per_shard(ids).select("id", "_shard")
        )
        locations_df = self.in_loop(keys.select(self._place(keys.columns), "id"))
        locations = locations_df.take(self.few_senders + 1)
        if len(locations) > self.few_senders:
            return self
        view = self._view()
        view.lists = self.lists.filter(_build_sender_filter(locations))
        return view

    def meet_targets(self, rows: DataFrame, state: DataFrame) -> DataFrame:
        """Join ``fan_out`` rows with the ``state`` of their destination vertex, ``edge.dst``.

        This shuffles the rows. The join is salted for high in-degree vertices to avoid skew.
        """
        condition = "edge.dst = _target"
        state = state.withColumnRenamed("id", "_target")
        if self._crowded_targets is not None:
            salt_count = F.coalesce("_copies", F.lit(1))
            rows = rows.join(
                self._crowded_targets, F.expr("edge.dst = _crowded"), "left"
            )
            rows = rows.withColumn(
                "_wanted_copy", F.pmod(F.xxhash64("id", "edge.dst"), salt_count)
            )
            state = state.join(
                self._crowded_targets, F.expr("_target = _crowded"), "left"
            )
            state = state.withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), salt_count - 1))
            )
            condition += " AND _wanted_copy = _copy"
        return rows.join(
            state.drop("_crowded", "_copies").hint("shuffle_hash"), F.expr(condition)
        )

    def _materialised(self, edges: DataFrame) -> DataFrame:
        """Materialise ``edges`` so that every read returns the same rows in the same order."""
        return checkpoint(edges)

    def _view(self) -> Adjacency:
        """Return a shallow copy that shares this instance's caches instead of building its own."""
        lists, hubs = self.lists, self._hubs
        view = copy.copy(self)
        view.lists, view._hubs = lists, hubs
        return view

    def _cache(self, rows: DataFrame) -> DataFrame:
        self._cached.append(self.in_loop(rows).persist())
        return self._cached[-1]

    def _degrees(self) -> DataFrame:
        return self.edges.groupBy("src").agg(
            F.count("*").alias("degree"), *self._hub_totals()
        )

    @cached_property
    def _degree_totals(self) -> Row:
        max_degree = F.zeroifnull(F.max("degree")).alias("largest")
        return self._degrees().agg(max_degree, F.count("*").alias("sources")).first()

    @cached_property
    def _hub_shards(self) -> DataFrame | None:
        threshold = min(
            max(self.edge_count // self.partitions, MIN_HUB_DEGREE), MAX_HUB_DEGREE
        )
        if self._degree_totals.largest <= threshold:
            return None
        shard_count = F.ceil(F.col("degree") * _SHARDS_PER_HUB_DEGREE / threshold)
        hubs = (
            self._degrees()
            .filter(F.col("degree") > threshold)
            .withColumn("_shards", shard_count)
        )
        return checkpoint(hubs.drop("degree"))

    @cached_property
    def _hubs(self) -> DataFrame | None:
        if self._hub_shards is None:
            return None
        shard_counts = self._hub_shards.selectExpr("src AS id", "_shards")
        return self._cache(shard_counts.repartition(self.partitions, "id"))

    def _hub_totals(self) -> list[Column]:
        """Return per-hub aggregates, which are joined to each hub edge for use in ``_gather``."""
        return []

    def _gather(self, partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collect one adjacency list per key from edges already partitioned by ``keys``."""
        return partitioned.groupBy(*keys).agg(
            collect_edges(*self.edges.drop("src").columns)
        )

    @cached_property
    def _crowded_targets(self) -> DataFrame | None:
        """Skewed destination vertices, whose in-degree exceeds the average partition size.

        There are fewer of them than partitions, so they are safe to broadcast.
        """
        threshold = max(math.ceil(self.edge_count / self.partitions), MIN_HUB_DEGREE)
        skewed = self.edges.groupBy("dst").count().filter(F.col("count") > threshold)
        salt_count = F.ceil(F.col("count") * _SHARDS_PER_HUB_DEGREE / threshold)
        skewed = checkpoint(
            skewed.select("dst", salt_count).toDF("_crowded", "_copies")
        )
        return None if skewed.isEmpty() else F.broadcast(skewed)

    def _along_lists(self, state: DataFrame, send_condition: str) -> DataFrame:
        join_condition = "id = _src"
        if self._hubs is not None:
            state = self._once_per_shard(state)
            join_condition += " AND _shard = _list_shard"
        joined = state.join(self.lists, F.expr(join_condition), "left")
        return joined.selectExpr(
            "*", f"explode_outer(if({send_condition}, _edges, NULL)) AS edge"
        )

    def _once_per_shard(self, state: DataFrame) -> DataFrame:
        shard = F.expr("explode(sequence(0, coalesce(_shards, 1) - 1))")
        return state.join(self._hubs.hint("shuffle_hash"), "id", "left").withColumn(
            "_shard", shard
        )

    def _place(self, keys: Sequence[str]) -> Column:
        """Return the id of the partition that holds the adjacency list for ``keys``."""
        return F.pmod(F.hash(*keys), F.lit(self.partitions))

    def in_loop(self, rows: DataFrame) -> DataFrame:
        """Bind ``rows`` to the loop session, whose partition count matches the adjacency lists."""
        return bind_to_session(rows, self._loop_session)

    @contextmanager
    def beside_lists(
        self, state: DataFrame, keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Cache a saved state partitioned by ``keys``, so supersteps read it without a shuffle."""
        cached = self.in_loop(state).repartition(self.partitions, *keys).persist()
        try:
            # Populate the cache to get exact size statistics. Estimates would grow with every join.
            cached.count()
            yield cached
        finally:
            cached.unpersist()

    def defer(self, state: DataFrame) -> DataFrame:
        """Plan a superstep now, but defer its execution to the next ``save``.

        Spark writes only the last in a chain of lazy checkpoints. The others truncate the plan.
        """
        return self.in_loop(state).checkpoint(eager=False)

    @contextmanager
    def holding(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a ``defer`` for states that are read twice, caching them until the block exits."""
        cached_states = []

        def defer_and_cache(state: DataFrame) -> DataFrame:
            cached_states.append(self.defer(state).persist())
            # Defer again, or a plan that references the state twice would hit the cache only once.
            return self.defer(cached_states[-1].select("*"))

        try:
            yield defer_and_cache
        finally:
            for state in cached_states:
                state.unpersist()

    def save(
        self,
        state: DataFrame,
        checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    ) -> DataFrame:
        """Run pending supersteps and checkpoint ``state``, co-partitioned with the lists."""
        return bind_to_session(checkpoint_fn(self.in_loop(state)), self._spark)

    def repeat(
        self,
        superstep: Callable[[DataFrame], DataFrame],
        state: DataFrame,
        iterations: int,
    ) -> DataFrame:
        """Apply ``superstep`` a fixed number of times, checkpointing after each burst."""
        for iteration in range(1, iterations + 1):
            should_checkpoint = iteration % BURST_FACTOR == 0 or iteration == iterations
            state = (self.save if should_checkpoint else self.defer)(superstep(state))
        return state


def partition_count(spark: SparkSession, rows: int) -> int:
    """Choose the number of partitions for the given row count."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_PARTITION_ROWS)
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = min(shuffle_partitions, math.ceil(rows / TARGET_PARTITION_ROWS))
    return max(2, parallelism, target_partitions, math.ceil(rows / MAX_PARTITION_ROWS))


def _sender_filter_limit(edges: DataFrame, list_count: int) -> int:
    batch_size = int(
        edges.sparkSession.conf.get("spark.sql.inMemoryColumnarStorage.batchSize")
    )
    batch_count = list_count // batch_size
    supports_pruning = isinstance(
        edges.schema["src"].dataType, IntegralType | StringType
    )
    if not supports_pruning or batch_count < MIN_BATCHES_TO_SKIP:
        return 0
    return min(MAX_FILTER_SENDERS, batch_count // _BATCHES_PER_FILTER_SENDER)


def _build_sender_filter(locations: Sequence[Row]) -> Column:
    """Build a predicate matching the lists at ``locations``, rows of ``(partition_id, id)``.

    Splitting in half recursively keeps the expression tree shallow.
    """
    if mid := len(locations) // 2:
        return _build_sender_filter(locations[:mid]) | _build_sender_filter(
            locations[mid:]
        )
    if not locations:
        return F.isnull("_src")
    partition_id, vertex_id = locations[0]
    return (F.col("_place") == partition_id) & (F.col("_src") == vertex_id)


def _assign_shards(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Assign edges to shards by hashing the row id.

    This spreads out even duplicate edges, and is deterministic for materialised input.
    """
    indexed_edges = edges.withColumn("_row", F.monotonically_increasing_id())
    if hubs.count() <= MAX_BROADCAST_HUBS:
        joined = indexed_edges.join(F.broadcast(hubs), "src", "left")
    else:
        joined = checkpoint(lookup(indexed_edges, hubs, "src", "left"))
    shard = F.pmod(F.xxhash64("_row"), F.coalesce("_shards", F.lit(1)))
    return joined.withColumn("_list_shard", shard)
