"""Shingling, MinHash signatures and similarity checks for small batches of texts.

Candidates are checked as in BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are
compared one batch at a time, a pair is pruned as soon as it is almost certainly below the
threshold, and the remaining pairs are verified by exact Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from edgeloom.llm.arrays import (
    sizes_to_offsets,
    hash_rows,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from edgeloom.llm.words import Words, build_normalization_table

_NORMALIZATION_TABLE = build_normalization_table()
_GRID_SIZE = 2000


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    Text is tokenized on ASCII whitespace, with A-Z lowercased; a text shorter than ``width`` words
    is a single shingle. A signature stores one byte per MinHash value, and has enough LSH bands of
    ``band_rows`` rows that a pair at the threshold is missed with at most ``miss_probability``.
    After each ``batch`` of bytes, a pair is pruned if its probability of matching is below that.
    """

    width: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch: int = 32

    def __post_init__(self) -> None:
        if not (
            self.width > 0 and 0 < self.percent < 100 and 0 < self.miss_probability < 1
        ):
            raise ValueError("width, percent or miss_probability is out of range")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))

    @cached_property
    def signature_bytes(self) -> int:
        """The signature length needed to cover all bands, rounded up to a multiple of ``batch``."""
        return math.ceil(self.bands * self.band_rows / self.batch) * self.batch

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching bytes to avoid pruning, after each batch.

        Assumes a uniform prior on similarity. Bytes of different MinHash values collide with
        probability 1/256.
        """
        similarity = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
        match_prob = similarity + (1 - similarity) / 256
        min_matches = []
        for num_compared in range(self.batch, self.signature_bytes + 1, self.batch):
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            similar_prob = density[:, 100 * similarity >= self.percent].sum(
                axis=1
            ) / density.sum(axis=1)
            min_matches.append(int(np.argmax(similar_prob >= self.miss_probability)))
        return min_matches

    def sketch(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its MinHash signature as a row of bytes."""
        words = Words.split(texts, _NORMALIZATION_TABLE)
        shingles, offsets = self._shingles(words)
        word_hashes = np.append(words.vocabulary_hashes(), 0)
        shingle_hashes = hash_rows(*(word_hashes[codes] for codes in shingles)).astype(
            np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(shingle_hashes)
        minhashes = np.empty((self.signature_bytes, len(non_empty)), np.uint32)
        multipliers = (
            hash_rows(np.arange(1, self.signature_bytes + 1)).astype(np.uint32) | 1
        )
        for multiplier, minhash_row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(shingle_hashes, multiplier, out=permuted),
                starts,
                out=minhash_row,
            )
        signatures = np.zeros((len(texts), self.signature_bytes), np.uint8)
        signatures[non_empty] = minhashes.T.astype(np.uint8)
        return np.diff(_deduplicate_shingles(shingles, offsets)[1]), signatures

    def survivors(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of ``candidates`` that pass every pruning step against ``signature``."""
        remaining = np.arange(len(candidates))
        matches = np.zeros(len(candidates), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            batch_slice = slice(step * self.batch, (step + 1) * self.batch)
            matches += (
                candidates[remaining, batch_slice] == signature[batch_slice]
            ).sum(axis=1)
            remaining = remaining[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(remaining):
                break
        return remaining

    def unite(
        self,
        texts: pa.LargeBinaryArray,
        signatures: np.ndarray,
        groups: np.ndarray,
        num_queries: int,
    ) -> np.ndarray:
        """Merge the ``groups`` of similar texts and return each text's minimum connected group ID.

        The first ``num_queries`` texts are compared with the rest, or with each other if there are
        no others. Already connected texts are skipped, so near-duplicates need about one comparison
        each. Shingle sets are built lazily, once a candidate passes pruning.
        """
        get_shingle_sets = cache(
            lambda: _ShingleSets(
                *self._shingles(Words.split(texts, _NORMALIZATION_TABLE))
            )
        )
        band_bytes = signatures[:, : self.bands * self.band_rows].reshape(
            -1, self.band_rows
        )
        band_hashes = hash_rows(*band_bytes.T).reshape(len(texts), -1)
        groups = groups.copy()
        for query in range(num_queries):
            start = num_queries if num_queries < len(texts) else query + 1
            candidates = start + np.flatnonzero(groups[start:] != groups[query])
            candidates = candidates[
                (band_hashes[candidates] == band_hashes[query]).any(axis=1)
            ]
            if len(candidates):
                candidates = candidates[
                    self.survivors(signatures[query], signatures[candidates])
                ]
            if len(candidates):
                candidates = candidates[
                    get_shingle_sets().alike(query, candidates, self.percent)
                ]
                merged = np.unique(groups[np.append(candidates, query)])
                groups[np.isin(groups, merged)] = merged[0]
        return groups

    def _shingles(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one column of word codes per shingle position, and each text's offsets into them."""
        sizes = np.where(
            words.counts > 0, np.maximum(1, words.counts - self.width + 1), 0
        )
        starts = concat_ranges(words.bounds[:-1], sizes)
        ends = np.repeat(words.bounds[1:], sizes)
        codes = np.append(words.codes, len(words.vocabulary))
        positions = (starts + offset for offset in range(self.width))
        return [
            codes[np.where(indices < ends, indices, -1)] for indices in positions
        ], sizes_to_offsets(sizes)


class _ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are not hashed, so they cannot collide."""

    def __init__(self, shingles: list[np.ndarray], offsets: np.ndarray) -> None:
        shingle_ids, self._bounds = _deduplicate_shingles(shingles, offsets)
        encoded = pa.array(shingle_ids).dictionary_encode()
        self._members, self._sizes = encoded.indices.to_numpy(), np.diff(self._bounds)
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def alike(
        self, query: int, candidates: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        query_shingles = self._members[self._bounds[query] : self._bounds[query + 1]]
        sizes = self._sizes[candidates]
        self._marked[query_shingles] = True
        in_query = self._marked[
            self._members[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marked[query_shingles] = False
        intersection_sizes = segment_sums(in_query, sizes_to_offsets(sizes))
        return 100 * intersection_sizes >= threshold_percent * (
            len(query_shingles) + sizes - intersection_sizes
        )


def _deduplicate_shingles(
    shingles: list[np.ndarray], offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of each text's distinct shingles, and each text's offsets into them."""
    num_texts = len(offsets) - 1
    shingle_ids = np.zeros(offsets[-1], np.int64)
    id_limit = 1
    for codes in shingles:
        radix = int(codes.max(initial=0)) + 1
        if num_texts * id_limit * radix >= 1 << 62:
            unique_ids, shingle_ids = np.unique(shingle_ids, return_inverse=True)
            id_limit = len(unique_ids)
        shingle_ids = shingle_ids * radix + codes
        id_limit = id_limit * radix
    keys = np.sort(offsets_to_segment_ids(offsets) * id_limit + shingle_ids)
    keys = keys[run_offsets(keys)[:-1]]
    base_keys = np.arange(num_texts + 1) * id_limit
    offsets = np.searchsorted(keys, base_keys)
    return keys - np.repeat(base_keys[:-1], np.diff(offsets)), offsets
