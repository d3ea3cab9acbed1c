"""A Parquet table store with atomic multi-table commits.

New rows are always written to a new directory under ``tables/``. They become visible once a
versioned manifest under ``commits/`` references it, so a failed job leaves the last commit intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgeloom.sources.files import Folder

# Once a table has this many parts, the next append compacts it into a single part.
MAX_PARTS = 32

_COMMITS = "commits"


class Store:
    """The tables and metadata of the latest commit in a directory, which need not exist yet.

    Supports one writer at a time. A writer deletes its own files once neither of the last two
    commits references them. Files from earlier runs are never deleted; see ``unused_parts``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written: set[str] = set()
        self.version = self._latest_version()
        self._commit: dict[str, Any] = {"tables": {}, "notes": {}}
        if self.version:
            self._commit = json.loads(
                self._folder.read_text(_get_commit_path(self.version))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._commit["tables"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Progress metadata accumulated across commits."""
        return self._commit["notes"]

    def table(self, name: str) -> DataFrame:
        """Read a stored table."""
        if name not in self:
            raise KeyError(f"{self.path} holds no table {name!r}")
        entry = self._commit["tables"][name]
        paths = [f"{self._folder.path}/{part}" for part in entry["parts"]]
        return self._spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def with_stored(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored table, if it exists."""
        return self.table(name).unionByName(rows) if name in self else rows

    def part_count(self, name: str) -> int:
        """Return the number of parts in a table, one per contributing commit."""
        return len(self._commit["tables"][name]["parts"]) if name in self else 0

    def unused_parts(self) -> list[str]:
        """List unreferenced part directories, which are safe to delete while no job is running."""
        existing_parts = {f"tables/{name}" for name in self._folder.names("tables")}
        unused = existing_parts - _list_commit_files(self._commit, self.version)
        return [f"{self._folder.path}/{part}" for part in sorted(unused)]

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Atomically commit table overwrites, appends and the metadata in ``notes``."""
        tables = dict(self._commit["tables"])
        for name, rows in (replace or {}).items():
            tables[name] = self._write(name, rows, [])
        for name, rows in (append or {}).items():
            tables[name] = self._write(
                name, rows, tables[name]["parts"] if name in tables else []
            )
        if self._latest_version() != self.version:
            raise RuntimeError(f"another writer has committed to {self.path}")

        previous = self._commit
        commit = {"tables": tables, "notes": {**self.notes, **notes}}
        self._folder.publish_text(
            _get_commit_path(self.version + 1), json.dumps(commit)
        )
        self._commit, self.version = commit, self.version + 1
        self._written.add(_get_commit_path(self.version))

        in_use = _list_commit_files(commit, self.version) | _list_commit_files(
            previous, self.version - 1
        )
        for stale_path in self._written - in_use:
            self._folder.remove(stale_path)
        self._written &= in_use

    def _write(
        self, name: str, rows: DataFrame, existing_parts: list[str]
    ) -> dict[str, Any]:
        part = f"tables/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._folder.path}/{part}")
        self._written.add(part)
        return {"schema": rows.schema.jsonValue(), "parts": [*existing_parts, part]}

    def _latest_version(self) -> int:
        manifests = [
            name for name in self._folder.names(_COMMITS) if name.endswith(".json")
        ]
        return int(manifests[-1].removesuffix(".json")) if manifests else 0


@dataclass
class Update:
    """The pending writes of one batch to a store."""

    store: Store
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)

    def replace(self, **tables: DataFrame) -> None:
        """Queue an overwrite of the given tables."""
        self.replaced.update(tables)

    def add(
        self,
        name: str,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Queue an append, so that a batch writes only its new rows.

        A table with ``MAX_PARTS`` parts is compacted instead, applying ``compact_fn`` if given.
        """
        if self.store.part_count(name) < MAX_PARTS:
            self.appended[name] = rows
        else:
            all_rows = self.store.with_stored(name, rows)
            self.replaced[name] = compact_fn(all_rows) if compact_fn else all_rows

    def commit(self, **notes: Any) -> None:
        """Atomically commit the pending writes and ``notes``. No-op if both are empty."""
        if self.replaced or self.appended or notes:
            self.store.commit(self.replaced, self.appended, **notes)


def _get_commit_path(version: int) -> str:
    return f"{_COMMITS}/{version:012d}.json"


def _list_commit_files(commit: Mapping[str, Any], version: int) -> set[str]:
    parts = {part for table in commit["tables"].values() for part in table["parts"]}
    return parts | {_get_commit_path(version)}
