"""Streaming jobs for messages that carry a ``payload`` to the vertex ``dst``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.propagation import propagate_value_updates
from edgeloom.sources.store import Store, Update
from edgeloom.streaming.sink import write_to_store
from edgeloom.workspace import checkpoint

MAX_DELAY = timedelta(hours=24)


def write_hourly_inboxes(
    messages: DataFrame, store_path: str, max_delay: timedelta = MAX_DELAY
) -> DataStreamWriter:
    """Aggregate messages by destination vertex and hourly UTC window of ``sent_at``.

    Messages with a null timestamp, or logged more than ``max_delay`` after ``sent_at``, are
    quarantined in ``set_aside``. Each message is counted or quarantined exactly once, however late
    its file arrives: there is no watermark, and processed ids are stored for deduplication.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        batch = _deduplicate_messages(batch, update.store)
        delay_micros = F.unix_micros("logged_at") - F.unix_micros("sent_at")
        is_on_time = delay_micros.isNotNull() & (
            delay_micros <= max_delay // timedelta(microseconds=1)
        )
        inboxes = batch.filter(is_on_time).select(
            F.col("dst").alias("id"),
            F.window("sent_at", "1 hour")["start"].alias("window_start"),
            F.lit(1).alias("messages"),
            F.col("payload").alias("min_payload"),
            F.col("payload").alias("max_payload"),
        )
        update.add("inboxes", _merge_inboxes(inboxes), _merge_inboxes)
        update.add("set_aside", batch.filter(~is_on_time))
        seen = batch.select("message_id", "logged_at")
        update.add("seen", seen, lambda df: df.sort("logged_at"))

    return write_to_store(messages, store_path, process_batch)


def read_hourly_inboxes(spark: SparkSession, store_path: str) -> DataFrame:
    """Read ``(id, window_start, messages, min_payload, max_payload)``, including open windows."""
    return _merge_inboxes(Store(spark, store_path).table("inboxes"))


def write_max_values(
    messages: DataFrame, vertices: DataFrame, adjacency: Adjacency, store_path: str
) -> DataStreamWriter:
    """Propagate payloads as candidate vertex maxima and store the converged ``values`` per batch.

    ``vertices`` provides the initial values. ``adjacency`` must stay open while the stream runs,
    to avoid repartitioning the edges for every batch.
    """

    def process_batch(batch: DataFrame, update: Update) -> None:
        candidates = batch.select(
            F.col("dst").alias("id"), F.col("payload").alias("value")
        )
        is_converged = "values" in update.store
        values = update.store.table("values") if is_converged else vertices
        update.replace(
            values=propagate_value_updates(adjacency, values, candidates, is_converged)
        )

    return write_to_store(messages, store_path, process_batch)


def _deduplicate_messages(batch: DataFrame, store: Store) -> DataFrame:
    """Deduplicate messages within the batch and against previous batches.

    Duplicates share the same ``logged_at``, so only the batch's time range is read from ``seen``.
    """
    batch = checkpoint(batch.distinct())
    if "seen" not in store:
        return batch
    bounds = batch.agg(
        *(F.unix_micros(agg_fn("logged_at")) for agg_fn in (F.min, F.max))
    ).first()
    in_range = F.col("logged_at").between(
        *(F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
    )
    seen = (
        store.table("seen")
        .filter(in_range | F.isnull("logged_at"))
        .toDF("seen_id", "seen_at")
    )
    is_duplicate = F.expr("message_id <=> seen_id AND logged_at <=> seen_at")
    return checkpoint(batch.join(seen, is_duplicate, "left_anti"))


def _merge_inboxes(inboxes: DataFrame) -> DataFrame:
    return inboxes.groupBy("id", "window_start").agg(
        F.sum("messages").alias("messages"),
        F.min("min_payload").alias("min_payload"),
        F.max("max_payload").alias("max_payload"),
    )
