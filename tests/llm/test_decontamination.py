"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from edgeloom.llm.decontamination import BenchmarkIndex, find_contamination
from edgeloom.llm.wu_manber import PatternTable
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.support import table

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "n_hit", "item_ids", "contaminated")

BENCHMARK_ITEMS = [
    (10, generate_text(1, 30).upper().replace(" ", ", ")),
    (9, generate_text(1, 14)),
    (9, generate_text(1, 14)),
    (None, generate_text(2, 20)),
    (3, "ONE!"),
    (4, "la la"),
    (5, "漢字 🙂🙂"),
    (6, "left right"),
    (7, None),
    (8, "?!"),
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(13, len(item_words := split_words(item_text)))
        patterns = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in patterns:
                hit_positions.update(range(start, start + size))
                matched_ids.update([] if item_id is None else [str(item_id)])
    contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        len(hit_positions),
        tuple(sorted(matched_ids)),
        contaminated,
    )


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_pattern_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    words = rng.integers(0, 2 if length > 3 else 9, 3000)
    starts = rng.integers(0, 2900, 8)
    patterns = np.unique([words[start : start + length] for start in starts], axis=0)
    assert sorted(zip(*PatternTable(patterns).search(words))) == [
        (start, pattern_id)
        for start in range(len(words))
        for pattern_id, pattern in enumerate(patterns.tolist())
        if words[start : start + length].tolist() == pattern
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_hits_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)
    overlapping_texts = [
        f"{generate_text(20 + i, rng.randrange(400))} {generate_text(1, i)}"
        for i in range(30)
    ]
    boundary_cases = ["x left", "right x", "one" + " x" * 19, "one" + " x" * 20]
    rows = [*EDGE_CASE_ROWS, *enumerate(overlapping_texts + boundary_cases, 100)]
    docs_df = create_documents_df(spark, rows).coalesce(2)
    benchmark_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        with_conflicting_columns(docs_df), benchmark_df, block_bytes=block_bytes
    )
    assert collect_row_counts(result_df, *RESULT_COLUMNS, "key") == Counter(
        (row[0], *compute_expected(row[1], BENCHMARK_ITEMS), "own") for row in rows
    )


def test_benchmark_index_is_built_only_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        BenchmarkIndex, "__init__", lambda *_: pytest.fail("built outside a task")
    )
    docs_df = create_documents_df(spark, [(1, "left right")])
    benchmark_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=40)
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == {
        (1, *compute_expected("left right", BENCHMARK_ITEMS)): 1
    }


def test_empty_inputs_produce_no_hits(spark):
    empty_df = table(spark, [], BENCHMARK_SCHEMA)
    benchmark_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "one two")]), empty_df
    )
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == {
        (1, 2, (), 0, (), False): 1
    }
