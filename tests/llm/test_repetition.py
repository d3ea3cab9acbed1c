"""Tests for repetition filters against a brute-force n-gram count."""

import random
import re
from collections import Counter

import pyarrow as pa

from edgeloom.llm.repetition import RepetitionLimits, evaluate_repetition, suffix_array
from edgeloom.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    find_true_runs,
    with_conflicting_columns,
)

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_covered_words repeat_spans"


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def flag_repeated_ngram_words(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    flags = [False] * len(words)
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            flags[start : start + ngram_size] = [True] * ngram_size
    return flags


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_metrics = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
    )
    return (
        *base_metrics,
        sum(flag_repeated_ngram_words(words, 3)),
        sum(flag_repeated_ngram_words(words, 10)),
        find_true_runs(flag_repeated_ngram_words(words, 10)),
    )


def generate_repetitive_texts(count):
    rng = random.Random(0)
    vocabularies = [["a ", "b "], ["a ", "b\n", "c ", "A "], ["a b c d ", "e\n", "\n"]]
    return [
        "".join(rng.choices(rng.choice(vocabularies), k=rng.randrange(60)))
        for _ in range(count)
    ]


def test_suffix_array_is_sorted_with_correct_lcp_lengths():
    words = Words.split(pa.array(generate_repetitive_texts(100), pa.large_binary()))
    suffix_starts, lcp_lengths = suffix_array(words)
    doc_indices = words.owners
    suffixes = [
        [doc_indices[i], *words.codes[i : words.bounds[doc_indices[i] + 1]]]
        for i in suffix_starts
    ]
    assert suffixes == sorted(suffixes)
    for previous, current, lcp_length in zip([[-1], *suffixes], suffixes, lcp_lengths):
        matches = [a == b for a, b in zip(previous, current)] + [False]
        assert lcp_length == max(0, matches.index(False) - 1)


def test_metrics_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_repetitive_texts(200), 100)]
    result_df = evaluate_repetition(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_row_counts(
        result_df, "doc_id", "`a.b`", *METRIC_COLUMNS.split()
    ) == Counter((row[0], "own", *compute_expected_metrics(row[1])) for row in rows)
    for text, longest_repeat in result_df.select("text", "longest_repeat").collect():
        assert longest_repeat == 0 or any(
            flag_repeated_ngram_words(split_words(text), longest_repeat)
        )
        assert not any(flag_repeated_ngram_words(split_words(text), longest_repeat + 1))


def test_limits_are_inclusive(spark):
    def build_text(num_repeated, num_unique):
        block = " ".join(f"r{i}" for i in range(num_repeated))
        return " ".join([block, *(f"s{i}" for i in range(num_unique)), block])

    texts = [
        build_text(0, 50),
        build_text(0, 49),
        build_text(15, 70),
        build_text(15, 69),
        build_text(20, 200),
        build_text(21, 200),
    ]
    rows = list(enumerate([*texts, build_text(26, 50), generate_text(0, 500), None]))
    result_df = evaluate_repetition(
        create_documents_df(spark, rows), RepetitionLimits(max_longest_repeat=20)
    )
    assert {row.doc_id for row in result_df.filter("kept").collect()} == {0, 2, 4, 7}
    assert {row.doc_id for row in result_df.filter("base_failed").collect()} == {
        1,
        6,
        8,
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(create_documents_df(spark, [])).collect() == []
