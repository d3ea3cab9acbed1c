"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm import near_duplicates
from edgeloom.llm.minhash import Similarity
from edgeloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def compute_expected(rows, width):
    shingle_sets = [build_shingles(row[1], width) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged_group := groups[a] | groups[b]):
                groups[member] = merged_group
    results = Counter()
    for row, shingles, group in zip(rows, shingle_sets, groups):
        component_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        results[row[0], len(shingles), component_id, row[0] == component_id] += 1
    return results


def generate_numbered_words(start, count):
    return " ".join(f"n{i}" for i in range(start, start + count))


def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    similarity = Similarity(width=1)

    def count_retained_pairs(shift):
        texts = [
            generate_numbered_words(1000 * pair + offset, 90)
            for pair in range(300)
            for offset in (0, shift)
        ]
        _, signatures = similarity.sketch(pa.array(texts, pa.large_binary()))
        estimated_jaccard = np.mean(signatures[::2] == signatures[1::2])
        assert estimated_jaccard == pytest.approx((90 - shift) / (90 + shift), abs=0.02)
        pairs = zip(signatures[::2], signatures[1::2])
        return sum(
            len(similarity.survivors(left, right[None])) for left, right in pairs
        )

    assert count_retained_pairs(10) == 300
    assert count_retained_pairs(30) == 0


@pytest.mark.parametrize("width, block_bytes", [(2, 1 << 20), (5, 4000)])
def test_groups_match_brute_force_across_block_sizes(spark, width, block_bytes):
    texts = [
        *(
            replace_random_words(generate_text(7, 150), seed, seed % (24 // width))
            for seed in range(120)
        ),
        *(generate_numbered_words(5 * step, 60) for step in range(40)),
        *(
            generate_numbered_words(1000, 39 + width),
            generate_numbered_words(1000, 49 + width),
        ),
        *(
            generate_numbered_words(2000, 38 + width),
            generate_numbered_words(2000, 49 + width),
        ),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + index * 37 % 997, text) for index, text in enumerate(texts)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    groups_df = find_near_duplicates(docs_df, Similarity(width), block_bytes)
    assert collect_row_counts(groups_df, "*") == compute_expected(rows, width)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(0, 200)
    rows = [
        (1, text),
        (1, text),
        (1, text + " more"),
        (2, text),
        (None, text),
        (3, ""),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "alone"), (5, None), (5, None)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        [(1,), (3,), (4,), (5,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_large_group_is_split_into_tiles_with_bounded_replication(spark, monkeypatch):
    tile_assignments = []
    original_merge = near_duplicates._CandidateMatcher._merge

    def spy_on_merge(matcher, groups_df, tiles_df):
        tile_assignments.extend(tiles_df.collect())
        return original_merge(matcher, groups_df, tiles_df)

    monkeypatch.setattr(near_duplicates._CandidateMatcher, "_merge", spy_on_merge)
    rows = [
        (seed, replace_random_words(generate_text(0, 150), seed, 1))
        for seed in range(1200)
    ]
    groups_df = find_near_duplicates(
        create_documents_df(spark, rows), block_bytes=20_000
    )
    assert collect_row_counts(groups_df, "component_id") == {(0,): len(rows)}
    assert len(tile_assignments) <= 3 * len(rows)
    assert (
        max(Counter((row.block, row.other) for row in tile_assignments).values()) < 100
    )
