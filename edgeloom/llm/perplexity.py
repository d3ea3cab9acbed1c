"""Perplexity-based quality filtering with a trigram language model trained on trusted text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm import kneser_ney
from edgeloom.llm.arrays import (
    sizes_to_offsets,
    hash_to_bucket,
    coalesce_tables,
    offsets_to_segment_ids,
    run_offsets,
    sum_by_key,
)
from edgeloom.llm.exchange import BUFFER_RECORDS, PACKET_SCHEMA, Exchange, Tables
from edgeloom.llm.kneser_ney import (
    BEGIN,
    UNKNOWN,
    LowerOrders,
    TrigramModel,
    search_sorted_keys,
    is_hashed,
    get_shard,
    trigram_slices,
)
from edgeloom.llm.scratch import Scratch, settle
from edgeloom.llm.tasks import Batches, map_batches
from edgeloom.operators.joins import lookup

# Log-probabilities are summed in fixed point so that results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-20

# Thresholds are rounded up to this many steps per unit of log-perplexity.
THRESHOLD_STEPS = 1000

# To mitigate skew, a shard is replicated if its lookup count is far above average or exceeds this
# limit. Load is estimated from a sample of the documents and only affects the execution plan.
MAX_LOOKUPS_PER_REPLICA = 10_000_000
_SAMPLE_FRACTION = 0.02


def classify_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    keep_quantile: float = 0.87,
    cached_words: int = 1 << 20,
    passes: int = 4,
) -> DataFrame:
    """Score ``docs`` with a model trained on all texts in ``trusted_docs``.

    Returns ``(doc_id, lang, perplexity, threshold, kept)``. Each language's ``threshold`` is the
    ``keep_quantile`` of its documents' perplexities. Documents at or below the threshold are kept,
    so ties get the same result. Every training word has its own counts; ``cached_words`` only
    limits how many are broadcast.

    A text that is null or has no words gets a null perplexity, is excluded from the quantile and
    is not kept. A null ``lang`` forms its own group. Duplicate rows and null or duplicate ids are
    all scored, empty input gives an empty result, and other columns are ignored.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    keyed = docs.select(
        "doc_id", "lang", "text", F.xxhash64("doc_id", "text").alias("key")
    )
    with Scratch(docs.sparkSession) as scratch:
        model = kneser_ney.train(trusted_docs, scratch, cached_words)
        perplexities = compute_perplexities(
            keyed.select("text", "key"), model, scratch, passes
        )
        scored = settle(
            lookup(keyed.drop("text"), perplexities, "key", "left").drop("key")
        )
    scored = scored.withColumn("language", F.struct("lang"))
    joined = lookup(
        scored, _compute_thresholds(scored, keep_quantile), "language", "left"
    ).drop("language")
    return joined.withColumn(
        "kept", (F.col("perplexity") <= F.col("threshold")).eqNullSafe(True)
    )


def compute_perplexities(
    texts: DataFrame, model: TrigramModel, scratch: Scratch, passes: int
) -> DataFrame:
    """Return ``(key, perplexity)`` for ``(text, key)`` rows, counting the end token as a word.

    Each word needs a lookup in one model shard. Shards are queried in ``passes`` sequential
    groups: each pass rereads the texts but writes only its own lookups to disk.
    """
    replicas = _count_replicas(texts, model)
    pass_ids = np.arange(model.shards) % passes
    partial_sums = [
        scratch.table(
            _query_shards(texts, model, np.where(pass_ids == pass_id, replicas, 0))
        )
        for pass_id in np.unique(pass_ids)
    ]
    perplexity = F.exp(F.sum("surprise") * _FIXED_POINT_UNIT / F.sum("n_scored")).alias(
        "perplexity"
    )
    return reduce(DataFrame.union, partial_sums).groupBy("key").agg(perplexity)


class _ModelShard:
    """One model partition: the trigrams ending in a subset of bigrams, and those bigrams' backoffs.

    Hashed words get shard-local ids after the cached words, so that two ids fit in one key.
    """

    def __init__(self, lower_orders: LowerOrders) -> None:
        empty = np.zeros(0, np.int64)
        self._lower_orders = lower_orders
        self._n_cached = len(lower_orders.unigram)
        self._hashed = empty
        self._take_lifts(*[empty] * 5)
        self._take_backoffs(*[empty] * 3)

    def questions_in(self, tables: Tables) -> Tables:
        """Load the model tables and yield the remaining tables of lookup requests.

        Model tables arrive first and are identified by their column count.
        """
        loaders = {2: self._take_words, 3: self._take_backoffs, 5: self._take_lifts}
        for table in tables:
            if len(table) in loaders:
                loaders[len(table)](*table)
            else:
                yield table

    def surprise(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each word's contribution to the negative log-likelihood of its text.

        Each word's backoff weight is applied in advance for the next word. The weight of ``v`` is
        therefore divided out, which leaves just ``P(w)`` for an unseen bigram, whether or not this
        shard contains ``v``.
        """
        lower, (u, v, w) = self._lower_orders, map(self._numbered, (u, v, w))
        bigrams = _pack_key(v, w)
        indices, seen = search_sorted_keys(self._pairs, bigrams)
        continuation_counts = np.zeros(len(w), np.int64)
        lift = np.zeros(len(w))
        backoff = lower.backoff(w)
        continuation_counts[seen] = self._before[indices[seen]]
        lift[seen] = _look_up(
            self._trigrams, self._lifts, _pack_key(indices[seen], u[seen]), 0
        )
        factor = np.where(
            w == BEGIN,
            1,
            (lift + lower.bigram(v, w, continuation_counts)) / lower.backoff(v),
        )
        return -np.log(
            factor * backoff * _look_up(self._contexts, self._backoffs, bigrams, 1)
        )

    def _numbered(self, words: np.ndarray) -> np.ndarray:
        local_ids = words.copy()
        hashed = np.flatnonzero(is_hashed(words))
        indices, known = search_sorted_keys(self._hashed, words[hashed])
        local_ids[hashed] = np.where(known, self._n_cached + indices, UNKNOWN)
        return local_ids

    def _take_words(self, words: np.ndarray, word_stats: np.ndarray) -> None:
        self._hashed = words
        self._lower_orders = self._lower_orders.extended(
            _bits_to_float(word_stats).reshape(3, -1)
        )

    def _take_lifts(
        self,
        v: np.ndarray,
        w: np.ndarray,
        continuation_counts: np.ndarray,
        u: np.ndarray,
        lifts: np.ndarray,
    ) -> None:
        self._pairs, self._before = (
            _pack_key(self._numbered(v), self._numbered(w)),
            continuation_counts,
        )
        self._trigrams = _pack_key(
            offsets_to_segment_ids(sizes_to_offsets(continuation_counts)),
            self._numbered(u),
        )
        self._lifts = _bits_to_float(lifts)

    def _take_backoffs(
        self, u: np.ndarray, v: np.ndarray, backoffs: np.ndarray
    ) -> None:
        self._contexts = _pack_key(self._numbered(u), self._numbered(v))
        self._backoffs = _bits_to_float(backoffs)


def _pack_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _bits_to_float(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.int32).view(np.float32)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    indices, found = search_sorted_keys(keys, query_keys)
    result = np.full(len(query_keys), default, values.dtype)
    result[found] = values[indices[found]]
    return result


def _count_replicas(texts: DataFrame, model: TrigramModel) -> np.ndarray:
    """Return the number of replicas each shard needs for its estimated lookup load."""
    vocabulary = model.vocabulary
    n_shards = model.shards

    def count_lookups(batches: Batches) -> Batches:
        for _, v, w in coalesce_tables(
            trigram_slices(batches, vocabulary.value), BUFFER_RECORDS
        ):
            shard_counts = np.unique(get_shard(v, w, n_shards), return_counts=True)
            yield pa.record_batch(list(shard_counts), ["shard", "n"])

    sample = texts.select("text").sample(_SAMPLE_FRACTION, seed=0)
    counts = (
        map_batches(sample, count_lookups, "shard LONG, n LONG")
        .groupBy("shard")
        .sum("n")
        .toArrow()
    )
    load = np.zeros(n_shards)
    load[counts[0].to_numpy()] = counts[1].to_numpy() / _SAMPLE_FRACTION
    replica_capacity = min(1 + 2 * load.mean(), MAX_LOOKUPS_PER_REPLICA)
    return np.maximum(1, np.ceil(load / replica_capacity)).astype(np.int64)


def _query_shards(
    texts: DataFrame, model: TrigramModel, replicas: np.ndarray
) -> DataFrame:
    """Return ``(key, surprise, n_scored)`` summed over the shards with nonzero ``replicas``."""
    vocabulary = model.vocabulary
    lower_orders = model.lower_orders
    n_shards = model.shards
    task_offsets = sizes_to_offsets(replicas)
    exchange = Exchange(int(task_offsets[-1]))

    def route_lookups(batches: Batches) -> Iterator[list[np.ndarray]]:
        for u, v, w, keys in trigram_slices(batches, vocabulary.value):
            shard = get_shard(v, w, n_shards)
            active = np.flatnonzero(replicas[shard])
            shard, keys = shard[active], keys[active]
            yield [
                task_offsets[shard] + hash_to_bucket(keys, replicas[shard]),
                keys,
                u[active],
                v[active],
                w[active],
            ]

    def send_lookups(batches: Batches) -> Batches:
        for chunk in coalesce_tables(route_lookups(batches), BUFFER_RECORDS):
            yield exchange.deal(*chunk)

    def score_trigrams(_: int, tables: Tables) -> Batches:
        shard = _ModelShard(lower_orders.value)
        for keys, u, v, w in coalesce_tables(
            shard.questions_in(tables), BUFFER_RECORDS // 2
        ):
            quantized_scores = np.rint(
                shard.surprise(u, v, w) / _FIXED_POINT_UNIT
            ).astype(np.int64)
            sums = sum_by_key(keys, quantized_scores, (w != BEGIN).astype(np.int64))
            yield exchange.deal(hash_to_bucket(sums[0], exchange.shards), *sums)

    def aggregate_scores(_: int, tables: Tables) -> Batches:
        for chunk in coalesce_tables(tables, BUFFER_RECORDS):
            yield pa.record_batch(sum_by_key(*chunk), ["key", "surprise", "n_scored"])

    shard_ids = pa.array(offsets_to_segment_ids(task_offsets), pa.int32())
    routes = pa.table(
        {"shard": shard_ids, "task": np.arange(len(shard_ids), dtype=np.int32)}
    )
    routes_df = F.broadcast(texts.sparkSession.createDataFrame(routes))
    model_packets = [
        part.join(routes_df, "shard").select(F.col("task").alias("shard"), "packet")
        for part in (model.words, model.lifts, model.backoffs)
    ]
    scores = exchange.gather(
        map_batches(texts, send_lookups, PACKET_SCHEMA),
        score_trigrams,
        PACKET_SCHEMA,
        model_packets,
    )
    return exchange.gather(
        scores, aggregate_scores, "key LONG, surprise LONG, n_scored LONG"
    )


def _compute_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Return ``(language, threshold)``. The percentile keeps one counter per step and is partially
    aggregated before the shuffle, so no task sorts all rows of a language.
    """
    binned = scored.withColumn(
        "step", F.floor(F.log("perplexity") * THRESHOLD_STEPS) + 1
    )
    step = F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)")
    return binned.groupBy("language").agg(
        F.exp(step / THRESHOLD_STEPS).alias("threshold")
    )
