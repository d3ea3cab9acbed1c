"""Quality filters that measure within-document repetition using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    texts_to_buffers,
    to_list_array,
    merge_spans,
    run_offsets,
    segment_sums,
    stable_argsort,
    to_struct_array,
)
from edgeloom.llm.tasks import annotate
from edgeloom.llm.words import Words

# Characters that are common in markup and junk, and rare in prose.
SYMBOLS = b"#*$%&|<>"

# The base rule counts the words in repeats of at least this many words.
BASE_REPEAT_WORDS = 3

_METRICS_SCHEMA = """
    n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG,
    n_covered_words LONG, longest_repeat LONG, repeat_spans ARRAY<STRUCT<start: LONG, end: LONG>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filters.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeats of three or more words. In addition, at most ``max_covered_percent`` may be in
    repeats of ``long_repeat`` or more words, and no repeat may exceed ``max_longest_repeat`` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    long_repeat: int = 10
    max_covered_percent: int = 30
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` (within all limits) flags.

    Words are split on ASCII whitespace and are case-sensitive. A *repeat* is a word sequence that
    occurs at least twice in the same text. All occurrences count, including overlapping ones.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``, ``n_covered_words``: words in repeats of 3+ words and in long repeats.
    - ``repeat_spans``: merged long repeats, as zero-based word offsets with an exclusive ``end``.
    - ``longest_repeat``: length of the longest repeat, in words.

    Null or empty texts get 0 for every metric and fail the base rule. Limits are inclusive. Rows
    are evaluated independently, so duplicate rows are preserved and ids are ignored. Existing
    columns with the same name as an output column are replaced.
    """
    metrics_df = annotate(
        docs, partial(_compute_metrics, long_repeat=limits.long_repeat), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    long_repeats_ok = (
        100 * F.col("n_covered_words") <= limits.max_covered_percent * n_words
    ) & (F.col("longest_repeat") <= limits.max_longest_repeat)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & long_repeats_ok}
    )


def suffix_array(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word-level suffix array and longest common prefix (LCP) array of each text.

    Uses prefix doubling: tied suffixes are re-sorted on twice as many words each round. The ranks
    from every round are retained to compute the LCP values by binary lifting.
    """
    n_words = len(words.codes)
    text_indices = words.owners
    text_ends = words.bounds[1:][text_indices]
    suffixes = np.arange(n_words)
    positions = np.arange(n_words)
    ranks = np.zeros(n_words + 1, np.int32)
    sort_keys = text_indices * len(words.vocabulary) + words.codes
    levels = []
    while len(positions):
        order = stable_argsort(sort_keys)
        group_offsets = run_offsets(sort_keys[order])
        group_sizes = np.diff(group_offsets)
        group_starts = np.repeat(positions[group_offsets[:-1]], group_sizes)
        suffixes[positions] = suffixes[positions][order]
        ranks = ranks.copy()
        ranks[suffixes[positions]] = group_starts + 1
        depth = 1 << len(levels)
        levels.append(
            (depth, ranks, positions[positions != group_starts].astype(np.int32))
        )

        positions = positions[np.repeat(group_sizes > 1, group_sizes)]
        tied = suffixes[positions]
        next_ranks = ranks[
            np.where(tied + depth < text_ends[tied], tied + depth, n_words)
        ]
        sort_keys = ranks[tied].astype(np.int64) * (n_words + 1) + next_ranks

    lcp = np.zeros(n_words, np.int64)
    for depth, ranks, positions in reversed(levels):
        left = suffixes[positions - 1] + lcp[positions]
        right = suffixes[positions] + lcp[positions]
        in_bounds = np.maximum(left, right) < text_ends[suffixes[positions]]
        lcp[positions] += depth * (in_bounds & (ranks[left] == ranks[right]))
    return suffixes, lcp


def maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one.

    Suffixes that start with the same repeat form an LCP interval of the suffix array. Only the
    innermost interval around a suffix matters, since the enclosing ones represent its prefixes.
    An occurrence is maximal unless a longer repeat starts at the preceding word.
    """
    suffixes, lcp = suffix_array(words)
    lengths = np.zeros(len(suffixes), np.int64)
    lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]


def _compute_metrics(texts: pa.LargeBinaryArray, long_repeat: int) -> pa.StructArray:
    words = Words.split(texts)
    starts, lengths = maximal_repeats(words)
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    starts -= words.bounds[text_indices]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)

    def merge_repeats(min_length: int) -> tuple[np.ndarray, pa.ListArray]:
        mask = lengths >= min_length
        text_index, start, end = merge_spans(
            text_indices[mask], starts[mask], (starts + lengths)[mask]
        )
        offsets = np.searchsorted(text_index, np.arange(len(texts) + 1))
        return segment_sums(end - start, offsets), to_list_array(
            to_struct_array(start=start, end=end), offsets
        )

    vocab_bytes, vocab_offsets = texts_to_buffers(words.vocabulary)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return segment_sums(
            segment_sums(mask, vocab_offsets)[words.codes], words.bounds
        )

    n_covered_words, spans = merge_repeats(long_repeat)
    return to_struct_array(
        n_words=words.counts,
        word_chars=count_bytes(vocab_bytes & 0xC0 != 0x80),
        n_symbols=count_bytes(np.isin(vocab_bytes, list(SYMBOLS))),
        n_dup_lines=pa.array(
            [_count_duplicate_lines(text.as_py()) for text in texts], pa.int64()
        ),
        n_repeat_words=merge_repeats(BASE_REPEAT_WORDS)[0],
        n_covered_words=n_covered_words,
        longest_repeat=longest_repeat,
        repeat_spans=spans,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
