"""Detect benchmark contamination in training documents."""

from __future__ import annotations

import math
import pickle
import string
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    group_rows,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from edgeloom.llm.columns import (
    join_results,
    text_bytes,
    text_digest,
    unused_column_name,
)
from edgeloom.llm.scratch import settle
from edgeloom.llm.tasks import (
    Batches,
    annotate,
    resolve_filesystem,
    map_batches,
    published_file,
)
from edgeloom.llm.words import Words, build_normalization_table
from edgeloom.llm.wu_manber import PatternTable
from edgeloom.sources.files import Folder
from edgeloom.workspace import new_shared_path

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if byte not in _ALPHANUMERIC)
)
_HITS_SCHEMA = "n_words LONG, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"

# A task's last block is rarely full but still costs a full scan, so each task builds several.
_BLOCKS_PER_TASK = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a ``benchmark`` of ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every
    n-gram of ``window`` words in an item is a pattern; a shorter item is a single pattern.

    - ``n_words``: the number of words in the text.
    - ``hit_words``, ``n_hit``: the zero-based positions of matched words, and their count.
    - ``item_ids``: the ids of the matching items, as sorted, distinct strings.
    - ``contaminated``: at least one word, and at least ``min_hit_percent`` percent of them, match.

    Tasks index the benchmark in blocks of up to ``block_bytes`` plus one item and write them to
    the shared directory, which must be accessible to PyArrow. Each block requires one scan of the
    documents. With a single block, the documents are not shuffled.

    Null and empty texts have no words, in either input. Items with a null id can match but are
    omitted from ``item_ids``, duplicate items count once, and an empty benchmark matches nothing.
    Duplicate documents are preserved, document ids are ignored, and result columns overwrite
    existing columns of the same name.
    """
    first_block, *other_blocks = _write_blocks(benchmark, window, block_bytes)
    annotated = _scan_for_hits(docs, first_block)
    texts = docs.select(text_digest().alias("key"), "text")
    other_hits = [_materialize_hits(texts, block) for block in other_blocks]
    if other_hits:
        annotated = _merge_hits(annotated, reduce(DataFrame.union, other_hits))
    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return annotated.withColumns({"n_hit": n_hit, "contaminated": contaminated})


class BenchmarkIndex:
    """A pattern index over a block of benchmark items.

    Each pattern length has its own Wu-Manber table, because the shortest pattern in a table limits
    its maximum shift.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        words = Words.split(
            pa.array([text for _, text in items], pa.large_binary()),
            _NORMALIZATION_TABLE,
        )
        self._item_ids = np.array([item_id for item_id, _ in items], object)
        self._vocabulary = words.vocabulary
        self._tables = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            counts = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.bounds[item_indices], counts)
            patterns = sliding_window_view(words.codes, length)[starts]
            order, offsets = group_rows(*patterns.T)
            table = PatternTable(patterns[order[offsets[:-1]]])
            self._tables.append(
                (table, np.repeat(item_indices, counts)[order], offsets)
            )

    def hits(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = Words.split(texts, _NORMALIZATION_TABLE)
        vocab_mapping = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        token_ids = vocab_mapping[words.codes]
        is_hit = np.zeros(len(token_ids), bool)
        item_ids = defaultdict(set)
        for table, items, offsets in self._tables:
            starts, patterns = table.search(token_ids)
            text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            in_text = starts + table.length <= words.bounds[text_indices + 1]
            starts = starts[in_text]
            patterns = patterns[in_text]
            text_indices = text_indices[in_text]
            for position in range(table.length):
                is_hit[starts + position] = True
            order, group_offsets = group_rows(text_indices)
            for text_hits in np.split(order, group_offsets[1:])[:-1]:
                matched = np.unique(patterns[text_hits])
                matched_items = items[
                    concat_ranges(
                        offsets[matched], offsets[matched + 1] - offsets[matched]
                    )
                ]
                item_ids[text_indices[text_hits[0]]].update(
                    self._item_ids[np.unique(matched_items)]
                )

        positions = np.flatnonzero(is_hit)
        offsets = np.searchsorted(positions, words.bounds)
        sorted_ids = [
            sorted(item_ids[text_index] - {None}) for text_index in range(len(texts))
        ]
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                positions - np.repeat(words.bounds[:-1], np.diff(offsets)), offsets
            ),
            item_ids=pa.array(sorted_ids, pa.list_(pa.string())),
        )


def _write_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[str]:
    """Write the index blocks and return their URIs. The files are removed on application exit."""
    spark = benchmark.sparkSession
    path = new_shared_path(spark, "benchmark")
    parent, folder_name = path.rsplit("/", 1)
    folder_uri = Folder(spark, path).uri

    def write_indexes(batches: Batches) -> Batches:
        for items in _iter_blocks(batches, block_bytes):
            name = f"{uuid.uuid4().hex}.index"
            with published_file(folder_uri, name) as stream:
                pickle.dump(BenchmarkIndex(items, window), stream)
            yield pa.record_batch({"block": [f"{folder_uri}/{name}"]})

    df = benchmark.select(F.col("item_id").cast("string"), text_bytes().alias("text"))
    sizes = df.agg(*(F.sum(F.octet_length(name)) for name in df.columns)).first()
    num_tasks = math.ceil(
        sum(size or 0 for size in sizes) / max(1, _BLOCKS_PER_TASK * block_bytes)
    )
    # Add an empty placeholder item: it matches nothing but guarantees at least one block.
    df = df.union(spark.range(1, numPartitions=1).select(F.lit(None), F.lit(b"")))
    try:
        written = map_batches(
            df.repartition(max(1, num_tasks)), write_indexes, "block STRING"
        ).collect()
    finally:
        Folder(spark, parent).remove_at_exit(folder_name)
    return [row.block for row in written]


def _iter_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield a task's benchmark items in blocks of roughly ``block_bytes`` bytes."""
    items, size = [], 0
    for batch in batches:
        for item_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            items.append((item_id, text))
            size += len(text) + len(item_id or "")
            if size >= block_bytes:
                yield items
                items, size = [], 0
    if items:
        yield items


@lru_cache(maxsize=1)
def _load_index(block: str) -> BenchmarkIndex:
    filesystem, path = resolve_filesystem(block)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return pickle.loads(stream.read())


def _scan_for_hits(docs: DataFrame, block: str) -> DataFrame:
    return annotate(docs, lambda texts: _load_index(block).hits(texts), _HITS_SCHEMA)


def _materialize_hits(texts: DataFrame, block: str) -> DataFrame:
    hits = _scan_for_hits(texts, block).filter(F.size("hit_words") > 0)
    return settle(hits.select("key", "hit_words", "item_ids").distinct())


def _merge_hits(annotated: DataFrame, other_hits: DataFrame) -> DataFrame:
    """Merge the first block's hits with ``other_hits``, which has one row per text and block."""
    temp_col = unused_column_name(annotated)
    hit_cols = ("hit_words", "item_ids")
    hit_lists = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in hit_cols)
    )

    def union_hits(name: str) -> Column:
        return F.array_sort(
            F.array_union(name, F.coalesce(F.col(temp_col)[name], name))
        )

    joined = join_results(
        annotated,
        text_digest(),
        other_hits.groupBy("key").agg(hit_lists.alias(temp_col)),
    )
    return joined.withColumns({name: union_hits(name) for name in hit_cols}).drop(
        temp_col
    )
