"""A streaming sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.sources.store import Store, Update

# PySpark starts its callback server on the first ``foreachBatch`` call, which is not thread-safe.
_REGISTRATION_LOCK = threading.Lock()


def write_to_store(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, Update], None]
) -> DataStreamWriter:
    """Build an update from each batch with ``process_batch`` and commit it with the batch id.

    Spark replays a batch if the query stopped before checkpointing it. The committed batch id
    makes these replays idempotent.
    """
    store = Store(stream.sparkSession, path)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.notes.get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"{path}/progress is older than the tables beside it")
        if batch_id == last_committed_id:
            # Stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        update = Update(store)
        process_batch(batch, update)
        update.commit(batch=batch_id)

    with _REGISTRATION_LOCK:
        writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{path}/progress")


def catch_up(writer: DataStreamWriter, every: str | None = None) -> None:
    """Process all available input and stop, or keep running at the trigger interval ``every``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
