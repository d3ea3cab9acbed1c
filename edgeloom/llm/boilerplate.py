"""Remove boilerplate lines shared across many sites, such as licences, menus and cookie notices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.columns import join_results, row_key
from edgeloom.llm.minhash import Similarity
from edgeloom.llm.near_duplicates import groups_by_key
from edgeloom.llm.scratch import Scratch, settle
from edgeloom.operators.joins import MAX_BROADCAST_ROWS, lookup, broadcast_if_small

WHITE_SPACE = " \t\n\v\f\r"

# A line whose estimate lies within this many standard errors of the threshold is counted exactly.
_SKETCH_MARGIN_STD_ERRORS = 6

# Word bigrams, unlike longer shingles, still match near-duplicates with edits on most lines.
_NEAR_DUPLICATE_SIMILARITY = Similarity(width=2)

# Shared lines are treated as the document body when they reach both thresholds. The byte minimum
# stops a few short notices from qualifying.
BODY_PERCENT, BODY_BYTES = 80, 400


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 3, sketch_bits: int = 10
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from every ``text``.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines and lines
    repeated only within one site are kept. Adds ``removed_lines`` with the zero-based numbers of
    the removed lines.

    Duplicating a document does not make its lines boilerplate: within a group of exact or near
    duplicates (80% word bigram overlap), only the first document containing a line contributes its
    site. A text is also left unchanged if removal would drop its body, meaning at least
    ``BODY_PERCENT`` percent of its bytes and at least ``BODY_BYTES`` bytes. A shorter text becomes
    empty if all its lines are removed.

    Null text stays null. Null sites are not counted, but their documents are still cleaned. Null
    ids, duplicate ids and duplicate rows are preserved. An existing ``removed_lines`` column is
    overwritten.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.table(_explode_lines(docs, site))
        frequent_lines = scratch.table(
            _find_frequent_lines(lines, min_sites, sketch_bits, scratch)
        )
        candidates = scratch.table(
            lookup(lines, broadcast_if_small(frequent_lines), "line")
        )
        boilerplate = scratch.table(
            _filter_frequent_after_dedup(docs, candidates, min_sites, scratch)
        )
        removals = settle(
            _get_lines_to_remove(
                lookup(candidates, broadcast_if_small(boilerplate), "line")
            )
        )
    # Broadcast the line numbers when there are few enough, to avoid shuffling the corpus.
    if removals.select(F.explode("removed_lines")).count() <= MAX_BROADCAST_ROWS:
        removals = F.broadcast(removals)
    removed = F.col("removed_lines")
    text = F.when(removed.isNull(), F.col("text")).otherwise(
        _remove_lines(F.col("text"), removed)
    )
    line_numbers = F.coalesce(removed, F.array().cast("array<int>"))
    return join_results(docs, row_key(), removals).withColumns(
        {"text": text, "removed_lines": line_numbers}
    )


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return ``(key, site, text_bytes, number, line, bytes)`` for each non-blank line.

    ``line`` is a hash of the trimmed line. Both byte counts include a line feed after every line.
    """
    text_bytes = (F.octet_length("text").cast("long") + 1).alias("text_bytes")
    keyed = docs.select(
        row_key().alias("key"), F.col(site).alias("site"), text_bytes, "text"
    )
    exploded = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = keyed.select("key", "site", "text_bytes", exploded)
    lines = lines.withColumn("bytes", F.octet_length("line") + 1)
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.col("line") != ""
    )
    return trimmed.withColumn("line", F.unhex(F.substring(F.sha2("line", 256), 1, 32)))


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Return the lines that appear on at least ``min_sites`` distinct sites.

    HyperLogLog sketches are merged before the shuffle, which keeps frequent lines cheap. Only
    lines with an estimate near the threshold need an exact count.
    """
    margin = max(
        1.0, _SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    hashed_site = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed_site, sketch_bits)).alias(
        "sites"
    )
    sites = F.col("sites")
    candidates = scratch.table(
        lines.groupBy("line").agg(estimate).filter(sites >= min_sites - margin)
    )
    above_margin = sites > min_sites + margin
    borderline = broadcast_if_small(candidates.filter(~above_margin))
    borderline_sites = lookup(
        lines.select("line", "site"), borderline, "line", "left_semi"
    )
    counts = borderline_sites.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        candidates.filter(above_margin)
        .union(counts.filter(sites >= min_sites))
        .select("line")
    )


def _filter_frequent_after_dedup(
    docs: DataFrame, candidates: DataFrame, min_sites: int, scratch: Scratch
) -> DataFrame:
    """Return candidate lines that still reach ``min_sites`` when each duplicate group counts once.

    Only documents that contain a candidate line are compared.
    """
    keys = broadcast_if_small(scratch.table(candidates.select("key").distinct()))
    matched_docs = scratch.table(
        join_results(docs.select("doc_id", "text"), row_key(), keys, "left_semi")
    )
    grouped = lookup(
        candidates.dropna(subset="site"),
        groups_by_key(matched_docs, _NEAR_DUPLICATE_SIMILARITY),
        "key",
    )
    first_site = F.min(F.struct("key.doc_id", "site"))["site"].alias("site")
    deduplicated = grouped.groupBy("line", "group").agg(first_site)
    counts = deduplicated.groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return counts.filter(F.col("sites") >= min_sites).select("line")


def _get_lines_to_remove(matches: DataFrame) -> DataFrame:
    """Return ``(key, removed_lines)``, skipping texts whose matched lines make up the body."""
    lines = F.array_sort(F.collect_set(F.struct("number", "bytes"))).alias("lines")
    matched_bytes = F.aggregate(
        "lines.bytes", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    is_body = (matched_bytes >= BODY_BYTES) & (
        100 * matched_bytes >= BODY_PERCENT * F.col("text_bytes")
    )
    texts = matches.groupBy("key", "text_bytes").agg(lines)
    return texts.filter(~is_body).select(
        "key", F.col("lines.number").alias("removed_lines")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text`` in linear time. ``line_numbers`` must be ascending."""

    def build_mask_segment(line_number: Column, index: Column) -> Column:
        gap = line_number - F.coalesce(F.get(line_numbers, index - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))

    def null_if_removed(line: Column, is_removed: Column) -> Column:
        return F.when(~is_removed.eqNullSafe(True), line)

    mask = F.flatten(F.transform(line_numbers, build_mask_segment))
    return F.array_join(F.zip_with(F.split(text, "\n"), mask, null_if_removed), "\n")
