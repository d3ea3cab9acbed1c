"""Tests for substring deduplication against a brute-force sliding-window index."""

import random
from collections import Counter

import pytest

from edgeloom.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    collect_row_counts,
    find_true_runs,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")


def compute_expected(rows, length):
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_id_by_window = {}
    for doc_id, text in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_id_by_window.setdefault(text[start : start + length], doc_id)
    results = Counter()
    for doc_id, text in encoded_docs:
        removed_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_id_by_window[text[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results[
            doc_id,
            len(text),
            sum(removed_mask),
            find_true_runs(removed_mask),
            kept_bytes,
        ] += 1
    return results


def test_matches_brute_force_on_edge_cases_duplicates_and_shared_passages(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    texts = [
        *(f"{i}{passage}{i}" for i in range(30)),
        passage[:49] + "!" + passage[1:],
        "." * 30 + passage[:25],
        passage[25:] + "," * 30,
        "é" * 25 + "a",
        "©" + "é" * 25,
        "x" * 300 + "la " * 40,
        "new " + generate_text(3, 40_000),
        *(replace_random_words(generate_text(4, 300), seed, 6) for seed in range(20)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    deduplicated_df = remove_repeated_substrings(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_row_counts(deduplicated_df, *RESULT_COLUMNS) == compute_expected(
        rows, 50
    )
    assert collect_row_counts(deduplicated_df, "key", "_added") == {
        ("own", "own"): len(rows)
    }


@pytest.mark.parametrize("length, alphabet", [(3, "abcdefghijklmnop"), (17, "ab")])
def test_matches_brute_force_on_random_repeats_across_small_blocks(
    spark, length, alphabet
):
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(80)]
    rows = [(rng.randrange(-30, 30), text) for text in texts]
    deduplicated_df = remove_repeated_substrings(
        create_documents_df(spark, rows), length, block_bytes=200
    )
    assert collect_row_counts(deduplicated_df, *RESULT_COLUMNS) == compute_expected(
        rows, length
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
