"""Traversal and aggregation of forests stored as ``(id, parent)`` pointers.

Pointer jumping doubles the distance each row covers per iteration, so a forest of depth ``d`` takes
about ``log2(d)`` self-joins. The join keys become skewed toward the roots, which ``lookup``
handles. The shallowest unresolved row of a tree always resolves in the next iteration, so if an
iteration resolves no rows, only cycles remain.

Most rows of a large forest are near its leaves. They are pruned in layers and joined once each, so
that only the remaining core needs pointer jumping.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.errors import CycleError
from edgeloom.functions.report import PATH_SEPARATOR
from edgeloom.operators.joins import MAX_BROADCAST_ROWS, lookup
from edgeloom.scratch import settle
from edgeloom.workspace import checkpoint, cut_self_join, stage

_JUMPS_PER_PASS = 3

# Pruning stops once the row count or the fraction of leaves falls below these thresholds.
MIN_ROWS_TO_PRUNE = 100_000
MIN_LEAF_FRACTION = 0.25


def reconstruct_paths(
    forest: DataFrame,
    separator: str | None = PATH_SEPARATOR,
    on_cycle: Literal["fail", "null", "impossible"] = "fail",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand ``(id, parent, label)`` rows into ``(id, root, hops, path)``.

    A root has a null parent. ``path`` concatenates the labels from the root to the vertex, or is an
    array if ``separator`` is None. All three results are null if an ancestor has no row. If the
    parent chain reaches a cycle, ``on_cycle`` chooses between a ``CycleError`` and nulls.

    Cycles are detected first, using only the pointers, since a cyclic path would double in length
    every iteration. Pass 'impossible' to skip detection when the input is known to be acyclic.

    The columns in ``keep`` are passed through, which avoids shuffling the paths to join them back.
    """
    if on_cycle not in ("fail", "null", "impossible"):
        raise ValueError(
            f"on_cycle must be 'fail', 'null' or 'impossible', not {on_cycle!r}"
        )
    rootless_ids = forest.select("id").limit(0)
    if on_cycle != "impossible":
        forest = checkpoint(
            forest.select(*dict.fromkeys(["id", "parent", "label", *keep]))
        )
        rootless_ids = find_rootless_vertices(forest)
        if on_cycle == "fail":
            _raise_on_cycles(rootless_ids)
        forest = forest.join(rootless_ids, "id", "left_anti")

    segments = forest.select(
        "id",
        "parent",
        F.col("id").alias("root"),
        F.lit(0).cast("long").alias("hops"),
        (F.array("label") if separator is None else F.col("label")).alias("path"),
        *keep,
    )
    separator_cols = [] if separator is None else [F.lit(separator)]
    combine_exprs = {
        "root": F.col("above.root"),
        "hops": F.col("above.hops") + F.col("hops") + 1,
        "path": F.concat("above.path", *separator_cols, "path"),
        **{name: F.col(name) for name in keep},
    }
    return fold_to_roots(segments, combine_exprs).unionByName(
        rootless_ids, allowMissingColumns=True
    )


def fold_to_roots(forest: DataFrame, combine_exprs: Mapping[str, Column]) -> DataFrame:
    """Fold the columns in ``combine_exprs`` along the path from each ``id`` to its root.

    Each expression combines a path segment with its ancestor segment, ``above``, and must be
    associative. Once few rows remain, iteration overhead outweighs the joins, so each iteration
    performs several jumps.
    """
    updated_cols = [
        F.when(F.isnull("parent"), F.col(name)).otherwise(expr).alias(name)
        for name, expr in combine_exprs.items()
    ]

    def jump(df: DataFrame, ancestors: DataFrame) -> DataFrame:
        return lookup(df, ancestors, "parent", "left").select(
            "id", "above.parent", *updated_cols
        )

    core, layers = _prune_leaves(forest.select("id", "parent", *combine_exprs))
    folded = _fold_by_doubling(core, jump)
    while layers:
        leaves = jump(layers.pop(), _as_ancestors(folded))
        folded = folded.union(settle(leaves) if layers else leaves)
    return folded.drop("parent")


def _prune_leaves(
    forest: DataFrame,
    merge_leaves: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the core, which retains all roots and cycles, and the leaf layers, outermost first.

    If given, ``merge_leaves`` merges each newly pruned layer into the remaining core.
    """
    core, layers = stage(forest), []
    row_count = core.count()
    while row_count >= MIN_ROWS_TO_PRUNE:
        parents = core.select(
            F.col("parent").alias("id"), F.lit(True).alias("_inner")
        ).distinct()
        flagged = settle(core.join(parents, "id", "left"))
        is_leaf = F.isnull("_inner") & F.isnotnull("parent")
        leaves, core = (
            flagged.filter(cond).drop("_inner") for cond in (is_leaf, ~is_leaf)
        )
        layers.append(leaves)
        core = settle(merge_leaves(core, leaves)) if merge_leaves else core
        prev_row_count = row_count
        row_count = core.count()
        if prev_row_count - row_count < MIN_LEAF_FRACTION * prev_row_count:
            break
    return core, layers


def _as_ancestors(segments: DataFrame) -> DataFrame:
    ancestor_struct = F.struct(*segments.drop("id").columns).alias("above")
    return segments.select(F.col("id").alias("parent"), ancestor_struct)


def _fold_by_doubling(
    segments: DataFrame, jump: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply pointer jumping to staged ``segments`` until every parent is null."""
    resolved, prev_active_count = [], None
    for iteration in itertools.count(1):
        resolved.append(segments.filter(F.isnull("parent")))
        active = segments.filter(F.isnotnull("parent"))
        active_count = active.count()
        if active_count == 0:
            return reduce(DataFrame.union, resolved)
        if active_count == prev_active_count:
            _raise_on_cycles(active)
        prev_active_count = active_count

        ancestors = _as_ancestors(reduce(DataFrame.union, resolved[:-1], segments))
        segments, num_jumps = active, 1
        if active_count <= MAX_BROADCAST_ROWS:
            parent_keys = F.broadcast(active.select("parent"))
            ancestors = ancestors.join(parent_keys, "parent", "left_semi")
            num_jumps = _JUMPS_PER_PASS
        for _ in range(num_jumps):
            segments = jump(segments, ancestors)
        segments = cut_self_join(segments, iteration)


def find_rootless_vertices(pointers: DataFrame) -> DataFrame:
    """Return the ``id`` of every row whose parent chain reaches a cycle.

    A row is dropped once it jumps past the end of its chain. The rows are narrow enough that it is
    cheaper to perform several jumps per iteration.
    """
    active = pointers.select("id", "parent").dropna(subset="parent")
    prev_active_count = None
    while True:
        active = stage(active)
        active_count = active.count()
        if active_count in (0, prev_active_count):
            return active.select("id")
        prev_active_count = active_count

        ancestors = active.toDF("parent", "ancestor")
        ancestors = (
            F.broadcast(ancestors) if active_count <= MAX_BROADCAST_ROWS else ancestors
        )
        for _ in range(_JUMPS_PER_PASS):
            active = (
                lookup(active, ancestors, "parent").drop("parent").toDF("id", "parent")
            )


def compute_subtree_sizes(forest: DataFrame) -> DataFrame:
    """Return the subtree ``size`` for each ``id``, including the vertex itself."""
    return aggregate_subtrees(
        forest.withColumn("size", F.lit(1).cast("long")), size=F.sum
    )


def aggregate_subtrees(
    forest: DataFrame, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Aggregate the named columns over the subtree of each ``id``, for example with ``F.sum``.

    Every parent must have a row. After ``k`` iterations a row covers the descendants fewer than
    ``2**k`` edges below it, and ``parent`` is the ancestor exactly ``2**k`` edges above.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def merge_into_parents(df: DataFrame, children: DataFrame) -> DataFrame:
        contributions = children.select(F.col("parent").alias("id"), *agg_funcs)
        combined = df.unionByName(contributions, allowMissingColumns=True)
        return combined.groupBy("id").agg(F.max("parent").alias("parent"), *agg_exprs)

    state, layers = _prune_leaves(
        forest.select("id", "parent", *agg_funcs), merge_into_parents
    )
    prev_active_count = None
    for iteration in itertools.count(1):
        active = state.dropna(subset="parent")
        active_count = active.count()
        if active_count == 0:
            return reduce(DataFrame.union, layers, state).select("id", *agg_funcs)
        if active_count == prev_active_count:
            _raise_on_cycles(active)
        prev_active_count = active_count

        # Exclude resolved rows from the join: their null keys would all land in one partition.
        ancestors = active.select(
            F.col("id").alias("parent"), F.col("parent").alias("ancestor")
        )
        jumped = lookup(active, ancestors, "parent", "left").select(
            "id", "ancestor", *agg_funcs
        )
        next_state = state.filter(F.isnull("parent")).union(jumped)
        state = cut_self_join(merge_into_parents(next_state, active), iteration)


def _raise_on_cycles(rootless_vertices: DataFrame) -> None:
    if example := rootless_vertices.first():
        raise CycleError(f"the parents of vertex {example.id!r} run in a circle")
