"""Vectorized word splitting for text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from edgeloom.llm.arrays import (
    sizes_to_offsets,
    texts_to_buffers,
    offsets_to_segment_ids,
    texts_from_buffers,
)


def build_normalization_table(separators: bytes = b"") -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.LargeBinaryArray, bounds: np.ndarray) -> Words:
        """Dictionary-encode words that are already split."""
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds)

    @classmethod
    def split(
        cls, texts: pa.LargeBinaryArray, translation_table: bytes | None = None
    ) -> Words:
        """Split on ASCII whitespace, after applying the optional byte ``translation_table``."""
        if translation_table:
            texts = translate(texts, translation_table)
        word_lists = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        words = word_lists.values.view(pa.large_binary())
        non_empty = pc.binary_length(words).to_numpy() > 0
        return cls.of(
            words.filter(non_empty),
            sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary)).view(np.int64)


def translate(
    texts: pa.LargeBinaryArray, translation_table: bytes
) -> pa.LargeBinaryArray:
    """Map every byte through a 256-entry translation table."""
    data, offsets = texts_to_buffers(texts)
    return texts_from_buffers(data.tobytes().translate(translation_table), offsets)


class WordCache:
    """Encodes words as token ids, caching up to ``max_bytes`` of words and their ids.

    When full, it evicts the newer half, since the older half holds the frequent words.
    """

    _WORDS_PER_CALL = 10_000

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 48 << 20,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def token_ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.vocabulary.take(misses))
        encoded = self._ids.take(cache_indices).take(words.codes)
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _learn(self, new_words: pa.LargeBinaryArray) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(new_words), self._WORDS_PER_CALL):
            batch = new_words[start : start + self._WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            ids = self._encode([word.decode(errors="replace") for word in batch])
            id_arrays.append(pa.array(ids, self._ids.type))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays(id_arrays)
