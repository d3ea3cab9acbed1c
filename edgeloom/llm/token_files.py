"""Read and write a tokenized corpus as flat binary files that training jobs can memory-map.

The directory contains shards in ascending ``doc_id`` order. All numbers are little-endian::

    shard-00000.tokens    uint16 token ids, or uint32 if the vocabulary requires it
    shard-00000.offsets   uint64 start offset of each document, plus the final end offset
    shard-00000.docs      int64 document ids
    manifest/             Parquet, one row per shard; ``base`` is the shard's global token offset

The manifest is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from edgeloom.llm.arrays import sizes_to_offsets, run_offsets
from edgeloom.llm.scratch import freeing_shuffles
from edgeloom.llm.tasks import (
    Batches,
    slice_batches,
    resolve_filesystem,
    map_batches,
    published_file,
)
from edgeloom.llm.token_ids import id_columns, ids_schema
from edgeloom.llm.words import WordCache, Words
from edgeloom.sources.files import Folder
from edgeloom.workspace import write_table

_MANIFEST_SCHEMA = (
    "shard INT, id_bytes INT, n_docs LONG, n_null_ids LONG, n_tokens LONG"
)
_IDS_PER_BATCH = 1 << 21
_SPACING_PROBE = " It's  a\tprobe,\n\n42 times\r\n\u0301 over! "

# Each distinct word is tokenized once per slice, so larger slices are more efficient.
_SLICE_BYTES = 4 << 20

Encoder = Callable[[pa.LargeBinaryArray], tuple[np.ndarray, np.ndarray]]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, write the shards, and return the manifest.

    ``tokenizer_path`` is a Hugging Face ``tokenizers`` file; no special tokens are added. If the
    tokenizer discards whitespace, ``by_word`` produces the same ids several times faster by encoding
    each distinct word once. ``shards`` defaults to ``spark.sql.shuffle.partitions``.

    Null or empty texts produce only ``eos_id``. Null document ids sort first, ties are ordered by
    text, and duplicate rows are preserved. Empty input gives an empty manifest. Other columns are
    ignored. Raises ``FileExistsError`` if the output directory is not empty.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names("."):
        raise FileExistsError(f"{path} is not empty")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_bytes = _validate_id_width(Tokenizer.from_str(definition), eos_id, by_word)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    uri = folder.uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches, _SLICE_BYTES)
        if (first_slice := next(slices, None)) is not None:
            encoder = _load_encoder(broadcast_definition.value, by_word)
            manifest_row = _write_shard(
                uri, chain([first_slice], slices), encoder, eos_id, id_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_row], arrow_schema)

    n_partitions = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts_df = docs.select("text", F.col("doc_id").cast("long"))
    sorted_df = texts_df.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with freeing_shuffles(spark):
        shard_stats = (
            map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
            .toArrow()
            .sort_by("shard")
        )
    base_offsets = sizes_to_offsets(shard_stats["n_tokens"].to_numpy())[:-1]
    manifest_df = spark.createDataFrame(
        shard_stats.append_column("base", pa.array(base_offsets, pa.int64()))
    )
    return write_table(manifest_df.coalesce(1), f"{folder.path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read token files as ``(doc_id, start, n_tokens, token_ids)`` rows.

    ``start`` is the document's global token offset. If ``packed`` is set, ``token_ids`` is a single
    binary value of little-endian 32-bit integers.
    """
    folder = Folder(spark, path)
    schema = f"doc_id LONG, start LONG, {ids_schema(packed)}"
    uri = folder.uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            for columns in _read_shard(uri, shard, packed):
                yield pa.record_batch(columns).cast(arrow_schema)

    manifest_df = spark.read.parquet(f"{folder.path}/manifest")
    n_partitions = 1 + (manifest_df.agg(F.max("shard")).first()[0] or 0)
    return map_batches(
        manifest_df.repartitionById(n_partitions, F.col("shard")),
        read_partition,
        schema,
    )


def _validate_id_width(tokenizer: Tokenizer, eos_id: int, by_word: bool) -> int:
    """Validate ``eos_id`` and ``by_word`` support, and return the number of bytes per token id."""
    if not 0 <= eos_id < 1 << 31:
        raise ValueError(f"{eos_id} cannot be a token id")
    full_text_ids, *per_word_ids = _encode_all(
        tokenizer, [_SPACING_PROBE, *_SPACING_PROBE.split()]
    )
    if by_word and full_text_ids != list(chain.from_iterable(per_word_ids)):
        raise ValueError(
            "this tokenizer keeps white space, so it cannot encode word by word"
        )
    return 2 if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4


def _encode_all(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@lru_cache(maxsize=1)
def _load_encoder(definition: str, by_word: bool) -> Encoder:
    # Each task has one core; tokenizers would otherwise start a thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        cache = WordCache(lambda words: _encode_all(tokenizer, words))
        return lambda texts: cache.token_ids(Words.split(texts))

    def encode_texts(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        id_lists = _encode_all(
            tokenizer, [text.decode(errors="replace") for text in texts.tolist()]
        )
        return np.fromiter(chain.from_iterable(id_lists), np.int32), sizes_to_offsets(
            list(map(len, id_lists))
        )

    return encode_texts


def _file_name(shard: int, extension: str) -> str:
    return f"shard-{shard:05d}.{extension}"


def _write_shard(
    uri: str,
    slices: Iterator[list[pa.Array]],
    encoder: Encoder,
    eos_id: int,
    id_bytes: int,
) -> dict[str, int]:
    shard = TaskContext.get().partitionId()
    manifest_row = {
        "shard": shard,
        "id_bytes": id_bytes,
        "n_docs": 0,
        "n_null_ids": 0,
        "n_tokens": 0,
    }
    with (
        published_file(uri, _file_name(shard, "tokens")) as token_file,
        published_file(uri, _file_name(shard, "offsets")) as offset_file,
        published_file(uri, _file_name(shard, "docs")) as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for texts, doc_ids in slices:
            ids, offsets = encoder(texts)
            token_file.write(
                np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], eos_id)
            )
            offset_file.write(
                (manifest_row["n_tokens"] + np.cumsum(np.diff(offsets) + 1)).astype(
                    "<u8"
                )
            )
            doc_file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            manifest_row["n_docs"] += len(texts)
            manifest_row["n_null_ids"] += doc_ids.null_count
            manifest_row["n_tokens"] += len(ids) + len(texts)
    return manifest_row


def _read_shard(
    uri: str, shard: dict[str, int], packed: bool
) -> Iterator[dict[str, pa.Array]]:
    fs, folder = resolve_filesystem(uri)
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    open_file = pa.memory_map if is_local else fs.open_input_file
    with (
        open_file(f"{folder}/{_file_name(shard['shard'], 'tokens')}") as token_file,
        open_file(f"{folder}/{_file_name(shard['shard'], 'offsets')}") as offset_file,
        open_file(f"{folder}/{_file_name(shard['shard'], 'docs')}") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        is_null = np.arange(shard["n_docs"]) < shard["n_null_ids"]
        doc_ids = pa.array(np.frombuffer(doc_file.read_buffer(), "<i8"), mask=is_null)
        id_bytes = shard["id_bytes"]
        batch_offsets = run_offsets(offsets[:-1] // _IDS_PER_BATCH)
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            relative_offsets = offsets[start : end + 1] - offsets[start]
            token_file.seek(offsets[start] * id_bytes)
            ids = np.frombuffer(
                token_file.read_buffer(relative_offsets[-1] * id_bytes), f"<u{id_bytes}"
            )
            global_offsets = pa.array(shard["base"] + offsets[start:end])
            yield {
                "doc_id": doc_ids[start:end],
                "start": global_offsets,
                **id_columns(ids, relative_offsets, packed),
            }
