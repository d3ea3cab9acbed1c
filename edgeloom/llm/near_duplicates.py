"""Near-duplicate document detection with MinHash LSH.

Exact duplicates are collapsed first. Texts that share a signature band are candidates, but
candidate pairs are never materialized as rows. Instead, candidates are partitioned into *blocks*
of bounded size, and each *block pair* (possibly a block with itself) is verified in a task that
returns only enough edges to connect similar texts. To avoid comparing all block pairs of a large
cluster, adjacent blocks are first compared in a ring; afterwards, only texts outside the connected
component are compared with the rest.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import texts_to_buffers, to_struct_array, texts_from_buffers
from edgeloom.llm.columns import join_results, row_key, text_digest, unused_column_name
from edgeloom.llm.minhash import Similarity
from edgeloom.llm.scratch import Scratch, settle
from edgeloom.llm.tasks import annotate
from edgeloom.operators.joins import lookup

# Target bytes of text per block. Each text counts as at least 1/1,000 of a block.
BLOCK_BYTES = 2 << 20
_TEXTS_PER_BLOCK = 1000

# Sized so that a slice's shingles stay in the CPU cache across all hash functions.
_SKETCH_BYTES = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per document.

    Documents are connected if they match under ``similarity``. There are no false positives, and
    the false negative rate is about its ``miss_probability``. ``component_id`` is the minimum ID in
    the connected component, and ``kept`` is true for the document with that ID.

    A text that is null or has no words has no shingles and matches nothing. A null ID is never the
    ``component_id`` of a group with a non-null ID. Rows with the same ID are distinguished by their
    text, and duplicate rows get the same result. Empty input gives an empty result; other columns
    are ignored.
    """
    return _find_components(docs, similarity, block_bytes).drop("key", "group")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, with all its columns, even if the input has
    duplicate rows or IDs.
    """
    representatives = _find_components(docs, similarity, block_bytes).filter("kept")
    ungrouped_key = F.when(F.col("group").isNull(), F.col("key"))
    keys = (
        representatives.groupBy("group", ungrouped_key)
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    key_column = unused_column_name(docs)
    distinct_docs = docs.withColumn(key_column, row_key()).dropDuplicates([key_column])
    return distinct_docs.join(keys.toDF(key_column), key_column, "left_semi").drop(
        key_column
    )


def groups_by_key(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(key, group)`` for each ``row_key``; ``group`` is null for texts with no words."""
    return (
        _find_components(docs, similarity, BLOCK_BYTES)
        .select("key", "group")
        .distinct()
    )


def _find_components(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    keyed = docs.select(row_key().alias("key"), text_digest().alias("digest"), "text")
    weight = F.greatest(
        F.octet_length("text") / block_bytes, F.lit(1 / _TEXTS_PER_BLOCK)
    )
    with_signatures = annotate(
        keyed.withColumn("weight", weight),
        partial(_compute_signatures, similarity),
        "n_shingles LONG, signature BINARY",
        slice_bytes=_SKETCH_BYTES,
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.table(with_signatures.drop("text"))
        texts = scratch.table(_deduplicate_texts(sketches))
        members = scratch.table(_find_shared_buckets(texts, similarity, scratch))
        candidate_sketches = scratch.table(
            texts.join(members.select("id").distinct(), "id", "left_semi")
        )
        candidate_docs = join_results(
            docs.select("doc_id", "text"), row_key(), candidate_sketches, "inner"
        )
        candidates = candidate_docs.select(
            "id", "text", "signature", "weight"
        ).dropDuplicates(["id"])
        matcher = _CandidateMatcher(scratch.table(candidates), similarity, scratch)
        grouped = texts.join(matcher.groups(members), "id", "left")
        grouped = grouped.select(
            "digest", "first", F.coalesce("group", "id").alias("group")
        )
        component_ids = grouped.groupBy("group").agg(F.min("first").alias("name"))
        labeled = lookup(
            sketches, lookup(grouped, component_ids, "group"), "digest", "left"
        )
        doc_id = F.col("key.doc_id")
        component_id = F.coalesce("name", doc_id)
        result_columns = [
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
        ]
        return settle(
            labeled.select(doc_id, "n_shingles", *result_columns, "key", "group")
        )


def _compute_signatures(
    similarity: Similarity, texts: pa.LargeBinaryArray
) -> pa.StructArray:
    shingle_counts, signatures = similarity.sketch(texts)
    offsets = np.arange(len(texts) + 1) * similarity.signature_bytes
    return to_struct_array(
        n_shingles=shingle_counts, signature=texts_from_buffers(signatures, offsets)
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Assign each distinct text an ID; ``first`` is its minimum doc ID and ``key`` joins to its source row."""
    aggregations = [F.min(name).alias(name) for name in ("key", "weight", "signature")]
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    texts = by_digest.agg(F.min("key.doc_id").alias("first"), *aggregations)
    return texts.withColumn("id", F.monotonically_increasing_id())


def _find_shared_buckets(
    texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return ``(id, bucket)`` memberships for LSH buckets that contain more than one text."""
    band_rows = similarity.band_rows
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_rows + 1, band_rows)
        )
        for band in range(similarity.bands)
    ]
    members = texts.select("id", F.explode(F.array(*buckets)).alias("bucket"))
    shared_buckets = scratch.table(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return lookup(members, shared_buckets, "bucket", "left_semi")


class _CandidateMatcher:
    """Clusters similar texts in ``candidates``, which has columns ``(id, text, signature, weight)``."""

    def __init__(
        self, candidates: DataFrame, similarity: Similarity, scratch: Scratch
    ) -> None:
        self._candidates = candidates
        self._similarity = similarity
        self._table = scratch.table

    def groups(self, members: DataFrame) -> DataFrame:
        """Return ``(id, group)`` once every pair of ``members`` in a bucket is connected or compared."""
        groups = self._candidates.select("id", F.col("id").alias("group"))
        previous_weight = math.inf
        while not (
            members := self._table(_find_unresolved_buckets(members, groups))
        ).isEmpty():
            assignments = members.groupBy("id", "group").agg(
                F.min("leader").alias("family")
            )
            assignments = assignments.withColumn(
                "loose", F.col("group") != F.col("family")
            )
            assignments = self._table(
                assignments.join(self._candidates.select("id", "weight"), "id")
            )
            unmerged_weights = (
                assignments.filter("loose")
                .groupBy("family")
                .agg(F.sum("weight").alias("weight"))
            )
            large_families = unmerged_weights.filter(F.col("weight") > 2)
            remaining_weight = large_families.agg(F.sum("weight")).first()[0]
            if not remaining_weight or remaining_weight > previous_weight / 2:
                return self._merge(groups, _pair_all_blocks(members, assignments))
            ring_pairs = _pair_adjacent_blocks(
                lookup(
                    assignments, large_families.select("family"), "family", "left_semi"
                )
            )
            groups = self._merge(groups, ring_pairs)
            previous_weight = remaining_weight
        return groups

    def _merge(self, groups: DataFrame, pair_members: DataFrame) -> DataFrame:
        """Verify the block pairs in ``pair_members`` (id, group, block, other) and merge matching groups."""
        pair_key = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        pair_texts = pair_members.withColumns(pair_key).join(self._candidates, "id")
        block_pairs = pair_texts.select(
            "low", "high", "block", "group", "text", "signature"
        ).groupBy(*pair_key)
        similarity = self._similarity
        edges = block_pairs.applyInArrow(
            lambda rows: _verify_block_pair(rows, similarity), "src LONG, dst LONG"
        )
        roots = self._roots(self._table(edges)).toDF("group", "root")
        with_roots = lookup(groups, roots, "group", "left")
        return self._table(
            with_roots.select("id", F.coalesce("root", "group").alias("group"))
        )

    def _roots(self, edges: DataFrame) -> DataFrame:
        """Rewrite edges from higher to lower group IDs to point at each connected component's minimum.

        This alternates the large-star and small-star steps of Kiveris et al. (2014), which need
        only aggregations and lookups and never increase the number of edges.
        """
        while True:
            neighbours = edges.union(edges.select("dst", "src")).groupBy("src")
            min_neighbours = neighbours.agg(
                F.min("dst").alias("least"), F.count("*").alias("n")
            )
            if min_neighbours.filter(
                (F.col("least") < F.col("src")) & (F.col("n") > 1)
            ).isEmpty():
                return edges
            local_minima = min_neighbours.select(
                F.col("src").alias("dst"), F.least("src", "least").alias("least")
            )
            large_star_edges = lookup(edges, local_minima, "dst").select(
                "src", F.col("least").alias("dst")
            )
            roots = large_star_edges.groupBy("src").agg(F.min("dst").alias("root"))
            redirected_edges = (
                lookup(large_star_edges, roots, "src")
                .filter("dst != root")
                .select("dst", "root")
            )
            edges = self._table(
                roots.union(redirected_edges).distinct().toDF("src", "dst")
            )


def _find_unresolved_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(id, bucket, group, leader)`` for multi-group buckets; ``leader`` is the largest group in each."""
    grouped = members.select("id", "bucket").join(groups, "id")
    group_sizes = grouped.groupBy("bucket", "group").count()
    leader = F.min_by("group", F.struct(-F.col("count"), "group")).alias("leader")
    leaders = (
        group_sizes.groupBy("bucket")
        .agg(leader, F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    return lookup(grouped, leaders.drop("parts"), "bucket")


def _assign_blocks(assignments: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition texts with the same ``keys`` into as many ``blocks`` as their total weight needs."""
    block_counts = assignments.groupBy(*keys).agg(
        F.ceil(F.sum("weight")).alias("blocks")
    )
    partitioned = lookup(assignments, block_counts, keys).withColumn(
        "place", F.pmod(F.xxhash64("id"), "blocks")
    )
    return partitioned.withColumn("block", F.xxhash64(*keys, "place"))


def _pair_adjacent_blocks(assignments: DataFrame) -> DataFrame:
    """Pair each block with the previous and next block of the same ``family``, forming a ring."""
    positions = (F.pmod(F.col("place") + step, "blocks") for step in (-1, 1))
    neighbours = F.array(*(F.xxhash64("family", position) for position in positions))
    other_block = F.explode(F.array_distinct(neighbours)).alias("other")
    return _assign_blocks(assignments, "family").select(
        "id", "group", "block", other_block
    )


def _pair_all_blocks(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pair blocks so that members outside a bucket's largest group are compared with the whole bucket."""
    blocks = _assign_blocks(assignments, "family", "loose").select("id", "block")
    block_members = members.join(blocks, "id").withColumn(
        "outside", F.col("group") != F.col("leader")
    )
    bucket_blocks = block_members.groupBy("bucket", F.col("block").alias("other"))
    join_flags = F.explode(
        F.array_distinct(F.array(F.lit(True), ~F.bool_or("outside")))
    )
    other_blocks = bucket_blocks.agg(join_flags.alias("outside"))
    pair_members = lookup(block_members, other_blocks, ["bucket", "outside"])
    return pair_members.select("id", "group", "block", "other").distinct()


def _verify_block_pair(rows: pa.Table, similarity: Similarity) -> pa.Table:
    in_low_block = rows["block"].to_numpy() == rows["low"][0].as_py()
    is_query = (
        in_low_block
        if in_low_block.all() or 2 * in_low_block.sum() <= len(rows)
        else ~in_low_block
    )
    rows = rows.take(np.argsort(~is_query, kind="stable"))
    texts, packed_signatures = (
        rows[name].cast(pa.large_binary()).combine_chunks()
        for name in ("text", "signature")
    )
    signatures = texts_to_buffers(packed_signatures)[0].reshape(len(rows), -1)
    groups = rows["group"].to_numpy()
    merged_groups = similarity.unite(texts, signatures, groups, int(is_query.sum()))
    src, src_indices = np.unique(groups[merged_groups != groups], return_index=True)
    return pa.table(
        {"src": src, "dst": merged_groups[merged_groups != groups][src_indices]}
    )
