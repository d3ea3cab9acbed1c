"""A sharded, interpolated, modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Let ``u v`` be the two words before ``w``, ``D`` the discount for a count, and ``spare`` the
discount mass (the sum of the discounts) of a context::

    P(w | u v) = (count(u v w) - D + spare(u v) * P(w | v)) / count(u v *)
               = backoff(u v) * (lift(u v w) + P(w | v))

``P(w | v)`` and ``P(w)`` have the same form, but use continuation counts (the number of distinct
preceding words). The second form allows scoring a word with a single lookup in the shard of the
bigram ``v w``, which stores the lift, the continuation count, and the backoff weights that apply
to the *next* word.

The vocabulary is not pruned. Only a bounded cache of frequent words, which get short IDs, is
collected or broadcast. Any other word is identified by its 64-bit hash, and its statistics are
joined to the shards that reference it. All bigrams ending in such a word are co-located in one
shard, so ``P(w)`` is available even for an unseen bigram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    sizes_to_offsets,
    hash_to_bucket,
    concatenate,
    hash_rows,
    coalesce_tables,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    stable_argsort,
    sum_by_key,
)
from edgeloom.llm.exchange import (
    BUFFER_RECORDS,
    PACKET_SCHEMA,
    Exchange,
    Tables,
    map_shards,
    pack_shard,
)
from edgeloom.llm.scratch import Scratch
from edgeloom.llm.tasks import Batches, slice_batches, map_batches
from edgeloom.llm.words import Words, build_normalization_table
from edgeloom.operators.joins import lookup

# Special token IDs. Cached words take the following IDs, in descending order of frequency.
BEGIN, END, UNKNOWN = range(3)

# IDs in [0, _SHORT_ID_LIMIT) are reserved for the cache; all other IDs are hashes.
_SHORT_ID_LIMIT = 1 << 30

# Discounts for counts 0, 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_NORMALIZATION_TABLE = build_normalization_table(b'.,;:"()')
_SLICE_BYTES = 2 << 20
_COUNT_COLUMNS = ("n1", "n2", "n3", "n4", "pairs", "total", "before")


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the cached words, their IDs (``numbers``), and the corpus's distinct word count."""

    hashes: np.ndarray
    numbers: np.ndarray
    n_distinct: int

    @property
    def size(self) -> int:
        """The exclusive upper bound on cached word IDs."""
        return len(self.numbers) + UNKNOWN + 1

    def trigrams(self, texts: pa.LargeBinaryArray) -> list[np.ndarray]:
        """Return ``(text index, u, v, w)`` for BEGIN, each word and END, skipping texts with no words."""
        words = Words.split(texts, _NORMALIZATION_TABLE)
        hashes = words.vocabulary_hashes()
        indices, is_cached = search_sorted_keys(self.hashes, hashes)
        word_ids = np.where(is_hashed(hashes), hashes, ~hashes)
        word_ids[is_cached] = self.numbers[indices[is_cached]]
        offsets = sizes_to_offsets(words.counts + 4)
        padded = np.full(offsets[-1], BEGIN, np.int64)
        padded[concat_ranges(offsets[:-1] + 3, words.counts)] = word_ids[words.codes]
        padded[offsets[1:] - 1] = END
        sizes = np.where(words.counts > 0, words.counts + 2, 0)
        starts = concat_ranges(offsets[:-1], sizes)
        return [
            offsets_to_segment_ids(sizes_to_offsets(sizes)),
            padded[starts],
            padded[starts + 1],
            padded[starts + 2],
        ]


@dataclass(frozen=True)
class LowerOrders:
    """Statistics indexed by word ID: ``P(w)``, context total and context discount mass (``spare``)."""

    unigram: np.ndarray
    total: np.ndarray
    spare: np.ndarray
    discounts: np.ndarray

    def bigram(
        self, v: np.ndarray, w: np.ndarray, continuation_count: np.ndarray
    ) -> np.ndarray:
        """Return ``P(w | v)``, given the number of distinct words that precede ``v w``."""
        discounted_count = (
            continuation_count - self.discounts[np.minimum(continuation_count, 3)]
        )
        return (discounted_count + self.spare[v] * self.unigram[w]) / self.total[v]

    def backoff(self, v: np.ndarray) -> np.ndarray:
        """Return the backoff weight: ``P(w | v) / P(w)`` for any ``w`` that never follows ``v``."""
        return self.spare[v].astype(np.float64) / self.total[v]

    def extended(self, word_stats: np.ndarray) -> LowerOrders:
        """Return a copy with words appended, given as rows of ``P(w)``, totals and discount masses."""
        current_stats = (self.unigram, self.total, self.spare)
        return LowerOrders(*concatenate([current_stats, word_stats]), self.discounts)


@dataclass(frozen=True)
class TrigramModel:
    """A trained model, stored as one packet per shard in ``words`` (word hash, statistics),
    ``lifts`` (v, w, continuation count; u, lift) and ``backoffs`` (u, v, backoff weight).
    """

    vocabulary: Broadcast
    lower_orders: Broadcast
    words: DataFrame
    lifts: DataFrame
    backoffs: DataFrame
    shards: int


def train(
    corpus: DataFrame, model_scratch: Scratch, cached_words: int = 1 << 20
) -> TrigramModel:
    """Train on all trigrams in ``corpus.text``. The model is valid while ``model_scratch`` is open.

    Text is tokenized on whitespace and basic punctuation, with A-Z lowercased. At most
    ``cached_words`` words are broadcast; this limit does not affect the probabilities. Texts with
    no words are skipped, and an empty corpus yields a uniform distribution.
    """
    if not 0 <= cached_words < _SHORT_ID_LIMIT - UNKNOWN:
        raise ValueError(
            f"cached_words must be from 0 to below {_SHORT_ID_LIMIT - UNKNOWN}"
        )
    spark = corpus.sparkSession
    with Scratch(spark) as scratch:
        with Scratch(spark) as input_scratch:
            texts = input_scratch.table(corpus.select("text"))
            vocabulary, n_words = _build_vocabulary(texts, cached_words, input_scratch)
            broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
            exchange = Exchange.sized(spark, n_words)
            counts = scratch.table(
                _count_trigrams(texts, broadcast_vocabulary, exchange)
            )
        discounts = _trigram_discounts(counts)
        lifts = model_scratch.table(_lifts(counts, discounts, exchange))
        backoffs = model_scratch.table(_backoffs(counts, discounts))
    with Scratch(spark) as scratch:
        shard_counts = scratch.table(_aggregate_word_counts(lifts))
        word_stats, cache = _lower_orders(shard_counts, vocabulary, scratch)
        words = model_scratch.table(
            _pack_hashed_words(shard_counts, word_stats, exchange)
        )
    lower_orders = spark.sparkContext.broadcast(cache)
    return TrigramModel(
        broadcast_vocabulary, lower_orders, words, lifts, backoffs, exchange.shards
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array(FALLBACK_DISCOUNTS)


def is_hashed(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the IDs that are hashes, i.e. belong to uncached words."""
    return word_ids.view(np.uint64) >= _SHORT_ID_LIMIT


def get_shard(v: np.ndarray, w: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard that stores each bigram ``v w``, and the statistics of ``w`` if it is uncached."""
    return hash_to_bucket(hash_rows(np.where(is_hashed(w), UNKNOWN, v), w), num_shards)


def search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in the ascending ``keys``, and whether it was found."""
    order = np.argsort(queries)
    indices = np.empty(len(queries), np.int64)
    indices[order] = np.searchsorted(keys, queries[order])
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return indices, found


def trigram_slices(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[list[np.ndarray]]:
    """Yield ``(u, v, w, ...)`` from batches of a text column followed by pass-through integer columns."""
    for texts, *extra_columns in slice_batches(batches, _SLICE_BYTES):
        text_indices, *trigrams = vocabulary.trigrams(texts)
        yield [
            *trigrams,
            *(column.to_numpy()[text_indices] for column in extra_columns),
        ]


def _build_vocabulary(
    texts: DataFrame, limit: int, scratch: Scratch
) -> tuple[Vocabulary, int]:
    """Return a vocabulary caching up to ``limit`` most frequent words, and the total token count."""

    def count_slices(batches: Batches) -> Tables:
        for (text_slice,) in slice_batches(batches, _SLICE_BYTES):
            words = Words.split(text_slice, _NORMALIZATION_TABLE)
            yield [words.vocabulary_hashes(), np.bincount(words.codes)]

    def count_words(batches: Batches) -> Batches:
        for chunk in coalesce_tables(count_slices(batches), 2 * BUFFER_RECORDS):
            yield pa.record_batch(sum_by_key(*chunk), ["word", "n"])

    partial_counts = map_batches(texts, count_words, "word LONG, n LONG")
    counts = scratch.table(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct word frequencies.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies, words_per_frequency = (
        column.to_numpy() for column in histogram.columns
    )
    frequency_cutoff = int(
        frequencies[np.cumsum(words_per_frequency) > limit].max(initial=0)
    )
    frequent_words = counts.filter(F.col("n") > frequency_cutoff).toArrow()
    ranked_hashes = frequent_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    )["word"].to_numpy()
    order = np.argsort(ranked_hashes).astype(np.int32)
    vocabulary = Vocabulary(
        ranked_hashes[order], order + UNKNOWN + 1, int(words_per_frequency.sum())
    )
    return vocabulary, int(frequencies @ words_per_frequency)


def _argsort_ngrams(*columns: np.ndarray) -> np.ndarray:
    """Return indices that sort n-grams lexicographically: cached words by ID, then others by hash."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        ranks = column[order]
        hashed = is_hashed(ranks)
        ranks[hashed] = (
            _SHORT_ID_LIMIT + np.unique(ranks[hashed], return_inverse=True)[1]
        )
        order = order[stable_argsort(ranks)]
    return order


def _sum_trigram_counts(
    u: np.ndarray, v: np.ndarray, w: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted distinct trigrams and the total count of each."""
    order = _argsort_ngrams(u, v, w)
    trigrams = [u[order], v[order], w[order]]
    starts = run_offsets(*trigrams)[:-1]
    return [
        *(column[starts] for column in trigrams),
        np.add.reduceat(counts[order], starts),
    ]


def _count_trigrams(
    texts: DataFrame, vocabulary: Broadcast, exchange: Exchange
) -> DataFrame:
    """Count trigrams into one ``(u, v, w, count)`` packet per shard, partitioned by context ``u v``."""

    def emit_partial_counts(batches: Batches) -> Batches:
        for chunk in coalesce_tables(
            trigram_slices(batches, vocabulary.value), BUFFER_RECORDS
        ):
            u, v, w = (word_ids[chunk[2] != BEGIN] for word_ids in chunk)
            u, v, w, counts = _sum_trigram_counts(u, v, w, np.ones(len(w), np.int64))
            yield exchange.deal(get_shard(u, v, exchange.shards), u, v, w, counts)

    def merge_counts(shard: int, tables: Tables) -> Batches:
        totals = [np.zeros(0, np.int64)] * 4
        for chunk in coalesce_tables(tables, BUFFER_RECORDS):
            totals = _sum_trigram_counts(*concatenate([totals, chunk]))
        yield pack_shard(shard, *totals)

    return exchange.gather(
        map_batches(texts, emit_partial_counts, PACKET_SCHEMA),
        merge_counts,
        PACKET_SCHEMA,
    )


def _trigram_discounts(trigram_counts: DataFrame) -> np.ndarray:
    def build_histogram(_: int, tables: Tables) -> Batches:
        for *_, counts in tables:
            histogram = np.bincount(np.minimum(counts, 5), minlength=6)
            yield pa.record_batch({f"n{k}": histogram[k : k + 1] for k in range(1, 5)})

    histograms = map_shards(
        trigram_counts, build_histogram, "n1 LONG, n2 LONG, n3 LONG, n4 LONG"
    )
    return estimate_discounts(
        *histograms.agg(*map(_sum_or_zero, histograms.columns)).first()
    )


def _context_masses(
    u: np.ndarray, v: np.ndarray, counts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context offsets, the discount per trigram, and the discount mass per context."""
    offsets = run_offsets(u, v)
    discount = discounts[np.minimum(counts, 3)]
    return offsets, discount, np.add.reduceat(discount, offsets[:-1])


def _lifts(
    trigram_counts: DataFrame, discounts: np.ndarray, exchange: Exchange
) -> DataFrame:
    def emit_lifts(_: int, tables: Tables) -> Batches:
        for u, v, w, counts in tables:
            offsets, discount, discount_mass = _context_masses(u, v, counts, discounts)
            lift = _float_to_bits(
                (counts - discount) / np.repeat(discount_mass, np.diff(offsets))
            )
            yield exchange.deal(get_shard(v, w, exchange.shards), u, v, w, lift)

    def pack_lifts(shard: int, tables: Tables) -> Batches:
        u, v, w, lift = concatenate(tables)
        order = _argsort_ngrams(v, w, u)
        offsets = run_offsets(v[order], w[order])
        first_indices = order[offsets[:-1]]
        yield pack_shard(
            shard,
            v[first_indices],
            w[first_indices],
            np.diff(offsets),
            u[order],
            lift[order],
        )

    return exchange.gather(
        map_shards(trigram_counts, emit_lifts, PACKET_SCHEMA), pack_lifts, PACKET_SCHEMA
    )


def _backoffs(trigram_counts: DataFrame, discounts: np.ndarray) -> DataFrame:
    def pack_backoffs(shard: int, tables: Tables) -> Batches:
        for u, v, _, counts in tables:
            offsets, _, discount_mass = _context_masses(u, v, counts, discounts)
            starts = offsets[:-1]
            backoff = discount_mass / np.add.reduceat(counts, starts)
            yield pack_shard(shard, u[starts], v[starts], _float_to_bits(backoff))

    return map_shards(trigram_counts, pack_backoffs, PACKET_SCHEMA)


def _aggregate_word_counts(lifts: DataFrame) -> DataFrame:
    """Aggregate counts per shard and word, over the bigrams that start or end with the word."""
    column_names = ["shard", "word", *_COUNT_COLUMNS]

    def aggregate_shard(shard: int, tables: Tables) -> Batches:
        for v, w, counts, u, _ in tables:
            word_ids, codes = np.unique(
                np.concatenate([v, w, u[is_hashed(u)]]), return_inverse=True
            )
            v, w, _ = np.split(codes, [len(counts), 2 * len(counts)])
            codes_by_column = [
                *(v[counts == k] for k in range(1, 5)),
                v,
                np.repeat(v, counts),
                w,
            ]
            sums = [
                np.bincount(column_codes, minlength=len(word_ids))
                for column_codes in codes_by_column
            ]
            yield pa.record_batch(
                [np.full(len(word_ids), shard), word_ids, *sums], column_names
            )

    return map_shards(
        lifts, aggregate_shard, ", ".join(f"{name} LONG" for name in column_names)
    )


def _lower_orders(
    shard_counts: DataFrame, vocabulary: Vocabulary, scratch: Scratch
) -> tuple[DataFrame, LowerOrders]:
    """Return ``(word, unigram, total, spare)`` for all words, and ``LowerOrders`` for cached words."""
    word_counts = scratch.table(
        shard_counts.groupBy("word").agg(*map(_sum_or_zero, _COUNT_COLUMNS))
    )
    discounts = estimate_discounts(
        *word_counts.agg(*map(_sum_or_zero, _COUNT_COLUMNS[:4])).first()
    )
    _, d1, d2, d3_plus = discounts.tolist()
    n1, n2 = F.col("n1"), F.col("n2")
    discount_mass = d1 * n1 + d2 * n2 + d3_plus * (F.col("pairs") - n1 - n2)
    unigram, unseen_prob = _unigram_probability(word_counts, vocabulary.n_distinct)
    word_stats = word_counts.select(
        "word",
        unigram.alias("unigram"),
        F.greatest("total", F.lit(1)).alias("total"),
        F.when(F.col("total") > 0, discount_mass).otherwise(1.0).alias("spare"),
    )
    cached_stats = word_stats.filter(
        F.col("word").between(0, vocabulary.size - 1)
    ).toArrow()
    word_ids, *values = (column.to_numpy() for column in cached_stats.columns)
    cache = np.ones((3, vocabulary.size), np.float32)
    cache[0] = unseen_prob
    cache[:, word_ids] = values
    return word_stats, LowerOrders(*cache, discounts)


def _unigram_probability(
    word_counts: DataFrame, n_distinct: int
) -> tuple[Column, float]:
    """Return an expression for ``P(w)`` and the probability of an unseen word. The discount mass is
    distributed uniformly over all words plus the END and UNKNOWN tokens.
    """
    continuation_count = F.col("before")
    uniform_prob = 1 / (n_distinct + 2)
    conditions = [
        *(continuation_count == k for k in range(1, 5)),
        continuation_count > 2,
    ]
    n1, n2, n3, n4, n3_plus, total = word_counts.agg(
        *map(F.count_if, conditions), _sum_or_zero("before")
    ).first()
    if not total:
        return F.lit(uniform_prob), uniform_prob
    _, d1, d2, d3_plus = discounts = estimate_discounts(n1, n2, n3, n4).tolist()
    unseen_prob = (d1 * n1 + d2 * n2 + d3_plus * n3_plus) * uniform_prob / total
    discount = F.get(
        F.lit(discounts), F.least(continuation_count, F.lit(3)).cast("int")
    )
    return (continuation_count - discount) / total + unseen_prob, unseen_prob


def _pack_hashed_words(
    shard_counts: DataFrame, word_stats: DataFrame, exchange: Exchange
) -> DataFrame:
    """Pack uncached words and their statistics into one packet for each shard that references them."""

    def emit_stats(batches: Batches) -> Batches:
        tables = ([column.to_numpy() for column in batch.columns] for batch in batches)
        for shard_ids, word_ids, *values in coalesce_tables(tables, BUFFER_RECORDS):
            yield exchange.deal(shard_ids, word_ids, *map(_float_to_bits, values))

    def pack_stats(shard: int, tables: Tables) -> Batches:
        word_ids, *values = concatenate(tables)
        order = np.argsort(word_ids)
        yield pack_shard(
            shard, word_ids[order], np.concatenate([column[order] for column in values])
        )

    hashed_words = shard_counts.filter(
        ~F.col("word").between(0, _SHORT_ID_LIMIT - 1)
    ).select("shard", "word")
    hashed_stats = lookup(hashed_words, word_stats, "word").select(
        "shard", *word_stats.columns
    )
    return exchange.gather(
        map_batches(hashed_stats, emit_stats, PACKET_SCHEMA), pack_stats, PACKET_SCHEMA
    )


def _float_to_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).view(np.int32)


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)
