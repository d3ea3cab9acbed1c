"""Edge version history with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.changes import EDGE_KEY, UPSERT, is_valid_change
from edgeloom.operators.joins import lookup
from edgeloom.operators.sequences import build_consecutive_edges
from edgeloom.workspace import checkpoint


def build_edge_history(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, change_id, valid_from, valid_to)`` for each edge version.

    Versions come from the initial ``edges`` and each later upsert. A version is valid from
    ``valid_from`` (inclusive) until the edge's next change (exclusive); null means unbounded.
    Valid changes are deduplicated by edge key and timestamp, keeping the largest ``change_id``.
    """
    latest_change = F.max(F.struct("change_id", "kind", "weight")).alias("change")
    deduplicated = (
        changes.filter(is_valid_change())
        .groupBy(*EDGE_KEY, "changed_at")
        .agg(latest_change)
    )
    events = checkpoint(
        deduplicated.select(F.struct(*EDGE_KEY).alias("pair"), "changed_at", "change")
    )

    # Add a sentinel event per edge key that sorts last, so the current version stays open-ended.
    sentinels = events.select("pair").distinct()
    timeline = events.unionByName(sentinels, allowMissingColumns=True).withColumns(
        {"time": F.struct(F.isnull("change"), "changed_at"), "event": F.struct("*")}
    )
    transitions = build_consecutive_edges(timeline, "pair", "time", "event").toDF(
        "this", "next"
    )
    upsert_versions = transitions.filter(F.col("this.change.kind") == UPSERT).select(
        "this.pair.*",
        "this.change.weight",
        "this.change.change_id",
        F.col("this.changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
    )
    first_change_times = events.groupBy("pair.src", "pair.dst").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = lookup(
        edges.select(*EDGE_KEY, "weight"), first_change_times, EDGE_KEY, "left"
    )
    return upsert_versions.unionByName(initial_versions, allowMissingColumns=True)


def get_edges_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return ``(src, dst, weight)`` as of ``timestamp`` from a ``build_edge_history`` result."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select(*EDGE_KEY, "weight")
