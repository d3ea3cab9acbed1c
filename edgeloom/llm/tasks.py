"""Helpers for running Python code on executors over small batches of text."""

from __future__ import annotations

import gc
import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from edgeloom.llm.arrays import texts_to_buffers, run_offsets
from edgeloom.llm.columns import unused_column_name
from edgeloom.sources.files import Folder
from edgeloom.workspace import new_shared_path

# Target bytes of text per slice. A single longer text is never split.
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def annotate(
    docs: DataFrame,
    compute: Callable[..., pa.StructArray],
    schema: str,
    inputs: Iterable[Column | str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``inputs``.

    The first input must be the text, which is passed as bytes with nulls replaced by empty values.
    No shuffle is needed, and columns outside ``inputs`` never leave the JVM.
    """
    ship_package(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _freeze_gc()
        for batch in batches:
            for columns in text_slices(batch.flatten(), slice_bytes):
                yield compute(*columns).cast(arrow_type)
        release_unused_memory()

    # Marked nondeterministic only to stop a filter on the result from evaluating the UDF twice.
    compute_udf = F.arrow_udf(run, output_schema).asNondeterministic()
    result_col = unused_column_name(docs)
    result_df = docs.withColumn(result_col, compute_udf(F.struct(*inputs))).drop(
        *output_schema.names
    )
    return result_df.select("*", f"{result_col}.*").drop(result_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors first."""

    def run(batches: Batches) -> Batches:
        _freeze_gc()
        return func(batches)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_slices(
    columns: list[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split ``columns`` into slices with about ``slice_bytes`` of text in the first column."""
    texts = columns[0].cast(pa.large_binary()).fill_null(b"")
    slice_offsets = run_offsets(texts_to_buffers(texts)[1][:-1] // slice_bytes)
    for start, end in zip(slice_offsets, slice_offsets[1:]):
        yield [column[start:end] for column in (texts, *columns[1:])]


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield the ``text_slices`` of each batch in order."""
    for batch in batches:
        yield from text_slices(batch.columns, slice_bytes)


def release_unused_memory() -> None:
    """Release unused memory that the allocators would otherwise retain, even on an idle worker."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files("edgeloom"), "edgeloom")
        folder = Folder(spark, new_shared_path(spark, "code"))
        name = f"edgeloom-{uuid.uuid4().hex}.zip"
        folder.publish_bytes(name, buffer.getvalue())
        folder.remove_at_exit(name)
        spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
        _shipped_contexts.add(spark.sparkContext)


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def published_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    fs, folder = resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


@cache
def _freeze_gc() -> None:
    """Exclude loaded modules from the garbage collection that workers run after every task."""
    gc.freeze()


def _add_sources(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
