"""Temporary tables for jobs that need to limit the disk usage of intermediate data."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from edgeloom.sources.files import Folder
from edgeloom.workspace import new_shared_path, stage, write_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


class Scratch:
    """Context manager for temporary tables in the shared directory, which are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        parent, self._name = new_shared_path(spark, "scratch").rsplit("/", 1)
        self._parent = Folder(spark, parent)
        self._tables = 0
        self._removed = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._parent.remove(self._name)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary table, clean up its shuffle files, and read it back."""
        self._tables += 1
        with freeing_shuffles(df.sparkSession):
            return write_table(df, f"{self._parent.path}/{self._name}/{self._tables}")

    def keep_latest(self, count: int) -> None:
        """Delete all but the ``count`` most recently written tables."""
        while self._removed < self._tables - count:
            self._removed += 1
            self._parent.remove(f"{self._name}/{self._removed}")


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``Scratch.table``, but retain it until the application exits."""
    with freeing_shuffles(df.sparkSession):
        return stage(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files on query completion instead of waiting for garbage collection.

    The original session config is restored when the last active context across all threads exits.
    """
    with _lock:
        if not _writers[spark]:
            _original_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP)
            spark.conf.set(SHUFFLE_CLEANUP, "true")
        _writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _writers[spark] -= 1
            if not _writers[spark]:
                del _writers[spark]
                spark.conf.set(SHUFFLE_CLEANUP, _original_settings.pop(spark))
