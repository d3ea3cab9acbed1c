"""Propagate labels along edges until convergence.

Maximum values, shortest paths, widest paths and component ids all use this loop with different
rules. The state has one row per reached vertex:

- ``id`` and the rule's ``lanes``;
- each label, plus ``<label>_hops`` if the rule counts hops;
- ``active``, true if a label has just improved, so the vertex sends messages in the next superstep.

Supersteps are synchronous, so the superstep in which a label last improved equals the minimum
number of edges needed to reach its value. This is used as the hop count.
"""

from __future__ import annotations

import operator
from collections import deque
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from edgeloom.graph import reversed_edges, simple_edges
from edgeloom.operators.adjacency import (
    BURST_FACTOR,
    Adjacency,
    own,
    receiver,
    edge_message,
)
from edgeloom.operators.matrix import should_use_matrix
from edgeloom.operators.matrix_spreading import Addends, MatrixRun, has_integer_operands
from edgeloom.workspace import checkpoint, stage

# Once inactive rows reach both this count and this fraction of the state, excluding them from the
# shuffle saves more than the extra join costs.
MIN_RESTING_ROWS = 200_000
MIN_RESTING_SHARE = 0.9

# Minimum vertex count at which caching each superstep's state is cheaper than shuffling it.
MIN_ROWS_IN_PLACE = 100_000

# The matrix backend scans all edges in every superstep. Skip it for incremental updates with less
# than this fraction of the state active, and fall back to DataFrames if the state is still small
# after this many supersteps.
MIN_MATRIX_SENDER_FRACTION = 0.005
MAX_SMALL_MATRIX_STEPS = 32


@dataclass(frozen=True)
class MergeStrategy:
    """Defines how a vertex aggregates messages and when the result replaces its current label."""

    merge: Callable[[Column], Column]
    replaces: Callable[[Column, Column], Column]


LEAST = MergeStrategy(F.min, operator.lt)
GREATEST = MergeStrategy(F.max, operator.gt)
LEAST_OF_EARLIEST = MergeStrategy(F.min, lambda candidate, current: F.lit(False))
SUM_OF_EARLIEST = MergeStrategy(F.sum, lambda candidate, current: F.lit(False))


@dataclass(frozen=True)
class PropagationRule:
    """Defines which labels propagate and how their messages are merged.

    ``offers`` maps each label column to the message it sends along an ``edge``; null means no
    message. Multiple labels share the joins and shuffles of one run. ``lanes`` are additional key
    columns; labels propagate separately for each key.

    Labels are ``independent`` if each message reads only its own label and is null when that label
    is null. If hops are also counted, a vertex only needs to send the labels that just improved.

    If messages only add to their labels and are merged by min or max, ``addends`` may specify the
    increments as SQL over the edges, one expression per field of each label. Null suppresses the
    message. On large graphs, integer labels then propagate by matrix multiplication.

    A single-cost rule may name a ``predecessor`` column. If the ids are integers, a run that
    converges on the matrix backend adds it to the final state, avoiding a join with the edges.
    """

    offers: Mapping[str, Column]
    choice: MergeStrategy
    count_hops: bool = False
    lanes: tuple[str, ...] = ()
    independent: bool = False
    addends: Addends | None = None
    predecessor: str | None = None


@dataclass(frozen=True)
class Progress:
    """The checkpointed state after ``steps`` supersteps, with its total and active row counts."""

    state: DataFrame
    steps: int
    size: int
    active: int

    @classmethod
    def measure(cls, state: DataFrame, steps: int) -> Progress:
        """Count the total and active rows of an already materialised state."""
        row_count, active_count = state.agg(F.count("*"), F.count_if("active")).first()
        return cls(state, steps, row_count, active_count)


def hops_of(label: str) -> str:
    """Return the name of the hop count column for ``label``."""
    return f"{label}_hops"


def start(seeds: DataFrame, rule: PropagationRule) -> Progress:
    """Build the initial state. All seeds are active unless an ``active`` column is provided."""
    if "active" not in seeds.columns:
        seeds = seeds.withColumn("active", F.lit(True))
    state = seeds.select("id", *rule.lanes, *rule.offers, "active")
    if rule.count_hops:
        zero = F.lit(0).cast("long")
        hops = {
            hops_of(label): F.when(F.isnotnull(label), zero) for label in rule.offers
        }
        state = state.withColumns({**hops, "step": zero})
    return Progress.measure(checkpoint(state), 0)


def build_adjacency(
    edges: DataFrame, progress: Progress, rule: PropagationRule
) -> Adjacency:
    """Partition ``edges`` based on the state size and lane count of ``progress``."""
    lane_count = (
        progress.state.select(*rule.lanes).distinct().count() if rule.lanes else 1
    )
    return Adjacency(edges, progress.size, lane_count)


def run_supersteps(
    adjacency: Adjacency,
    progress: Progress,
    rule: PropagationRule,
    max_steps: int | None = None,
) -> Iterator[Progress]:
    """Yield the initial ``progress``, then the progress after each burst of supersteps.

    Stops when no vertex is active or the total superstep count reaches ``max_steps``.
    """
    runner = _SuperstepRunner(adjacency, rule)
    yield progress
    if _get_next_burst_size(progress, max_steps) and _should_run_on_matrix(
        adjacency, progress, rule
    ):
        progress = yield from _run_matrix_supersteps(
            adjacency, progress, rule, max_steps
        )
    while steps := _get_next_burst_size(progress, max_steps):
        inactive_count = progress.size - progress.active
        is_mostly_inactive = inactive_count >= max(
            MIN_RESTING_ROWS, MIN_RESTING_SHARE * progress.size
        )
        runner.names_senders = progress.active <= adjacency.few_senders
        run_full_state = (
            runner.in_place if _is_large(adjacency, progress) else runner.on_everything
        )
        run_burst = runner.on_changes if is_mostly_inactive else run_full_state
        progress = Progress.measure(
            run_burst(progress.state, steps), progress.steps + steps
        )
        yield progress


def last(run: Iterable[Progress]) -> Progress:
    """Consume ``run`` and return its final progress."""
    return deque(run, maxlen=1).pop()


def propagate_labels(
    edges: DataFrame,
    seeds: DataFrame,
    rule: PropagationRule,
    max_steps: int | None = None,
) -> DataFrame:
    """Propagate the labels of ``seeds`` over ``edges`` and return the final state."""
    progress = start(seeds, rule)
    with build_adjacency(edges, progress, rule) as adjacency:
        return last(run_supersteps(adjacency, progress, rule, max_steps)).state


def propagate_with_history(
    edges: DataFrame, seeds: DataFrame, rule: PropagationRule
) -> DataFrame:
    """Like ``propagate_labels``, but return the seeds and every update with its ``superstep``."""

    def get_updates(state: DataFrame, superstep: int) -> DataFrame:
        return state.filter("active").withColumn(
            "superstep", F.lit(superstep).cast("long")
        )

    progress = start(seeds, rule)
    history = get_updates(progress.state, 0)
    with build_adjacency(edges, progress, rule) as adjacency:
        runner, active_count = _SuperstepRunner(adjacency, rule), progress.active
        if active_count and _should_run_on_matrix(adjacency, progress, rule):
            with _create_matrix_run(adjacency, progress, rule) as run:
                while active_count := run.superstep()[1]:
                    updates = get_updates(run.state(only_active=True), run.steps)
                    history = history.unionByName(stage(updates))
        while active_count:
            state, burst_updates = progress.state, []
            for superstep in range(
                progress.steps + 1, progress.steps + BURST_FACTOR + 1
            ):
                state = adjacency.defer(runner.once(state))
                burst_updates.append(get_updates(state, superstep))
            # The second save reuses the shuffle output of the first, so the burst runs only once.
            history = history.unionByName(
                adjacency.save(reduce(DataFrame.union, burst_updates))
            )
            progress = Progress.measure(adjacency.save(state), superstep)
            active_count = progress.active
    return history.select("superstep", "id", *rule.lanes, *rule.offers)


def find_reachable(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``id`` of every vertex reachable from ``sources``, including the sources."""
    seeds = sources.select("id", F.lit(True).alias("reached")).distinct()
    rule = PropagationRule({"reached": F.col("reached")}, GREATEST)
    return propagate_labels(simple_edges(edges), seeds, rule).select("id")


def spread_both_ways(edges: DataFrame, tokens: DataFrame) -> DataFrame:
    """Propagate ``(id, token)`` in both edge directions in one run.

    Returns ``(id, upstream, downstream)``: the minimum token that reaches the vertex and the
    minimum token reachable from it.
    """
    forward_edges = edges.select("src", "dst", F.lit(True).alias("along"))
    bidirectional_edges = forward_edges.unionByName(
        reversed_edges(forward_edges).withColumn("along", F.lit(False))
    )
    messages = {
        "upstream": F.when(F.col("edge.along"), F.col("upstream")),
        "downstream": F.when(~F.col("edge.along"), F.col("downstream")),
    }
    seeds = tokens.withColumns(dict.fromkeys(messages, F.col("token")))
    addends = {
        "upstream": ["if(along, 0Y, NULL)"],
        "downstream": ["if(along, NULL, 0Y)"],
    }
    rule = PropagationRule(
        messages, LEAST, count_hops=True, independent=True, addends=addends
    )
    return propagate_labels(bidirectional_edges, seeds, rule).select("id", *messages)


def _get_next_burst_size(progress: Progress, max_steps: int | None) -> int:
    """Return the number of supersteps to run next, or 0 if the run is finished."""
    remaining_steps = (
        BURST_FACTOR if max_steps is None else max(max_steps - progress.steps, 0)
    )
    return min(BURST_FACTOR, remaining_steps) if progress.active else 0


def _should_run_on_matrix(
    adjacency: Adjacency, progress: Progress, rule: PropagationRule
) -> bool:
    return (
        rule.addends is not None
        and rule.choice in (LEAST, GREATEST)
        and not rule.lanes
        and progress.active >= MIN_MATRIX_SENDER_FRACTION * progress.size
        and should_use_matrix(adjacency.edges, adjacency.edge_count, progress.state)
        and has_integer_operands(adjacency.edges, progress.state, rule.addends)
    )


def _create_matrix_run(
    adjacency: Adjacency, progress: Progress, rule: PropagationRule
) -> MatrixRun:
    return MatrixRun(
        adjacency.edges,
        adjacency.edge_count,
        progress.state,
        progress.steps,
        rule.addends,
        hops={label: hops_of(label) for label in rule.offers if rule.count_hops},
        greatest=rule.choice == GREATEST,
    )


def _run_matrix_supersteps(
    adjacency: Adjacency,
    progress: Progress,
    rule: PropagationRule,
    max_steps: int | None,
) -> Generator[Progress, None, Progress]:
    """Run supersteps on the matrix backend.

    State blocks are checkpointed after each burst, but only converted to rows when read.
    """
    with _create_matrix_run(adjacency, progress, rule) as run:
        while True:
            for _ in range(_get_next_burst_size(progress, max_steps)):
                row_count, active_count = run.superstep()
                if not active_count:
                    break
            progress = Progress(run.state(), run.steps, row_count, active_count)
            should_fall_back = (
                run.steps >= MAX_SMALL_MATRIX_STEPS and row_count < MIN_ROWS_IN_PLACE
            )
            if should_fall_back or not _get_next_burst_size(progress, max_steps):
                break
            yield progress
        has_integer_ids = isinstance(progress.state.schema["id"].dataType, IntegralType)
        if rule.predecessor and has_integer_ids and not progress.active:
            run.find_predecessors(rule.predecessor)
        progress = replace(progress, state=stage(run.state()))
    yield progress
    return progress


def _is_large(adjacency: Adjacency, progress: Progress) -> bool:
    return max(adjacency.list_count, progress.size) >= MIN_ROWS_IN_PLACE


class _SuperstepRunner:
    """Builds a rule's superstep expressions once and applies them in bursts.

    While ``names_senders`` is set, a superstep reads only the adjacency lists of active vertices.
    The flag is cleared by the first superstep with too many active vertices for this pruning.
    """

    def __init__(self, adjacency: Adjacency, rule: PropagationRule) -> None:
        self._adjacency = adjacency
        self.names_senders = False
        self._keys = ["id", *rule.lanes]
        self._receivers = [receiver(), *rule.lanes]
        self._held = [
            *rule.offers,
            *(hops_of(label) for label in rule.offers if rule.count_hops),
        ]
        self._gathered = [own(name).alias(name) for name in self._held]
        self._updated, improvement_flags = [], []
        for label, message in rule.offers.items():
            current = F.col(label)
            candidate = F.col(f"_{label}_offer")
            hops_col = hops_of(label)
            is_improved = candidate.isNotNull() & (
                current.isNull() | rule.choice.replaces(candidate, current)
            )
            improvement_flags.append(is_improved)
            self._gathered.append(
                rule.choice.merge(edge_message(message)).alias(f"_{label}_offer")
            )
            self._updated.append(
                F.when(is_improved, candidate).otherwise(current).alias(label)
            )
            if rule.count_hops:
                updated_hops = F.when(is_improved, F.col("step")).otherwise(
                    F.col(hops_col)
                )
                self._updated.append(updated_hops.alias(hops_col))
        if rule.count_hops:
            # Use a column instead of a literal so the generated code is the same in every superstep.
            self._gathered.append((F.max("step") + 1).alias("step"))
            self._updated.append(F.col("step"))
        self._updated.append(reduce(operator.or_, improvement_flags).alias("active"))

        messages = {
            f"_{label}_offer": message for label, message in rule.offers.items()
        }
        step_cols = ["step"] if rule.count_hops else []
        self._news = {
            label: F.when(F.col(hops_of(label)) == F.col("step"), F.col(label))
            for label in rule.offers
            if rule.independent and rule.count_hops and len(messages) > 1
        }
        has_message = reduce(operator.or_, map(F.isnotnull, messages.values()))
        self._is_offer = F.isnotnull("edge") & has_message
        self._offered = [
            rule.choice.merge(message).alias(name) for name, message in messages.items()
        ]
        self._offered += [F.max(name).alias(name) for name in step_cols]
        self._paired = [F.max(name).alias(name) for name in (*self._held, *messages)]
        self._paired += [(F.max(name) + 1).alias(name) for name in step_cols]

    def on_everything(self, state: DataFrame, steps: int) -> DataFrame:
        """Run a burst that shuffles the full state along with the messages."""
        return self._adjacency.repeat(self.once, state, steps)

    def in_place(self, state: DataFrame, steps: int) -> DataFrame:
        """Run a burst that shuffles only messages and merges them into the co-partitioned state."""
        with self._adjacency.holding() as cache:
            for _ in range(steps - 1):
                state = cache(self._once_in_place(state))
            return self._adjacency.save(self._once_in_place(state))

    def on_changes(self, state: DataFrame, steps: int) -> DataFrame:
        """Run a burst that shuffles only changed rows and reads the rest in place."""
        adjacency, keys = self._adjacency, self._keys
        coalesced_cols = {
            name: F.coalesce(name, f"_resting.{name}") for name in self._held
        }
        previously_changed = own("active").isNotNull().alias("_changed")
        with adjacency.beside_lists(state, keys) as state:
            base_state = state.select(*keys, F.struct(*self._held).alias("_resting"))
            changes = state.filter("active")
            for _ in range(steps):
                aggregated = self._inboxes(changes, previously_changed).hint(
                    "shuffle_hash"
                )
                aggregated = aggregated.join(base_state, keys, "left").withColumns(
                    coalesced_cols
                )
                updated = aggregated.select(*keys, *self._updated, "_changed")
                changes = adjacency.defer(
                    updated.filter("active OR _changed").drop("_changed")
                )
            unchanged = state.join(changes.hint("shuffle_hash"), keys, "left_anti")
            return adjacency.save(unchanged.unionByName(changes))

    def once(self, state: DataFrame) -> DataFrame:
        """Build the query plan for one superstep over the full state."""
        return self._inboxes(state).select(*self._keys, *self._updated)

    def _once_in_place(self, state: DataFrame) -> DataFrame:
        messages = self._fan_out(state.filter("active").withColumns(self._news))
        aggregated = (
            messages.filter(self._is_offer)
            .groupBy(*self._receivers)
            .agg(*self._offered)
        )
        # Both sides and their union are partitioned by the keys, so this groupBy needs no shuffle.
        combined = aggregated.unionByName(
            state.drop("active"), allowMissingColumns=True
        )
        return (
            combined.groupBy(*self._keys)
            .agg(*self._paired)
            .select(*self._keys, *self._updated)
        )

    def _inboxes(self, state: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            self._fan_out(state)
            .groupBy(*self._receivers)
            .agg(*self._gathered, *extra_aggs)
        )

    def _fan_out(self, state: DataFrame) -> DataFrame:
        adjacency = self._adjacency
        if self.names_senders:
            adjacency = adjacency.leaving(state.filter("active"))
            self.names_senders = adjacency is not self._adjacency
        return adjacency.fan_out(state, "active")
