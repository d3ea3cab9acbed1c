"""The toxicity grammar's lexicon, with support for learning abusive terms from labelled texts."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import run_offsets
from edgeloom.llm.tasks import Batches, slice_batches, map_batches
from edgeloom.llm.toxic_grammar import ALPHABET, SEED_INSULTS, WORD_CLASSES
from edgeloom.llm.words import Words, build_normalization_table, translate

# An entry ending in "*" is a stem of one of these lengths and matches longer words by prefix.
STEM_LENGTHS = (8, 7, 6, 5, 4)

# Weights are log ratios of a word's frequency in toxic versus clean texts. Violent words and seeds
# absent from the labelled data get DEFAULT_WEIGHT. Words below MIN_WEIGHT are not abusive.
DEFAULT_WEIGHT = 5.0
MIN_WEIGHT = 3.0

# Minimum log-likelihood ratio for an entry. Each text contributes at most three forms of the entry.
MIN_EVIDENCE = 12.0
_VOTES_PER_TEXT = 3

# Longer texts are downweighted so that a few long documents cannot dominate the lexicon.
_FULL_WEIGHT_BYTES = 4000

SLICE_BYTES = 2 << 20

ABUSE, VIOLENCE, QUOTE, STOP = map(
    ALPHABET.index, ("abuse", "violence", "quote", "stop")
)

_CLAUSE_DELIMITERS = b".!?;\n"
_IGNORED_PUNCTUATION = bytes(
    char
    for char in string.punctuation.encode()
    if char not in _CLAUSE_DELIMITERS + b"\"'"
)
_NORMALIZATION_TABLE = build_normalization_table(_IGNORED_PUNCTUATION).translate(
    bytes.maketrans(_CLAUSE_DELIMITERS, b"." * len(_CLAUSE_DELIMITERS))
)
_REPLACEMENTS = {
    "’": "'",
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    '"': ' " ',
    ".": " . ",
}


def tokenize(texts: pa.LargeBinaryArray) -> tuple[Words, pa.Array]:
    """Return the tokens (words, quotes and clause delimiters) and their lowercased vocabulary.

    A clause delimiter is appended to every text.
    """
    normalized_texts = []
    for text in translate(texts, _NORMALIZATION_TABLE).to_numpy(zero_copy_only=False):
        for old, new in _REPLACEMENTS.items():
            text = text.replace(old.encode(), new.encode())
        normalized_texts.append(text + b" .")
    words = Words.split(pa.array(normalized_texts, pa.large_binary()))
    return words, pc.utf8_lower(words.vocabulary.view(pa.large_string()))


class Lexicon:
    """Maps words to a class and weight, using the longest match among ``abusive`` entries."""

    def __init__(self, abusive: Mapping[str, float]) -> None:
        self.abusive = dict(abusive)
        classes = dict.fromkeys(abusive, ABUSE)
        for name, members in WORD_CLASSES.items():
            classes.update(dict.fromkeys(members.split(), ALPHABET.index(name)))
        self.entries = pa.array(list(classes), pa.large_string())
        # The trailing element is the default for out-of-vocabulary words (index -1).
        self._symbols = np.array([*classes.values(), ALPHABET.index("word")], np.uint8)
        weights = np.array(
            [*(abusive.get(entry, DEFAULT_WEIGHT) for entry in classes), 0]
        )
        self._weights = weights * np.isin(self._symbols, (ABUSE, VIOLENCE))

    def match(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word's lexicon entry, or -1 if there is no match."""
        matches = [
            pc.index_in(forms, self.entries)
            for forms in _iter_words_and_stems(vocabulary)
        ]
        return pc.coalesce(*matches).fill_null(-1).to_numpy()

    def classify(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ``ALPHABET`` index and weight."""
        entry_indices = self.match(vocabulary)
        return self._symbols[entry_indices], self._weights[entry_indices]


def seed_lexicon() -> Lexicon:
    """Build the default lexicon, which requires no labelled data."""
    return Lexicon(dict.fromkeys(SEED_INSULTS, DEFAULT_WEIGHT))


def learn_lexicon(examples: DataFrame, max_entries: int) -> Lexicon:
    """Extend the seeds with up to ``max_entries`` words and stems from ``(text, toxic)`` examples.

    Candidates are selected by their vote counts, then weighted using only the words for which they
    are the longest match. This drops short stems that appear abusive only because of a longer one.
    """
    n_bytes = F.octet_length("text")
    sample_weight = _FULL_WEIGHT_BYTES / F.greatest(n_bytes, F.lit(_FULL_WEIGHT_BYTES))
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(n_bytes * sample_weight)).collect()
    )
    if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
        return seed_lexicon()
    toxic_prior = bytes_by_label[True] / (bytes_by_label[True] + bytes_by_label[False])
    toxic, clean = F.col("toxic"), F.col("clean")
    weight = F.log1p(toxic / toxic_prior) - F.log1p(clean / (1 - toxic_prior))

    def aggregate_counts(count_func: Callable[[Batches], Batches]) -> DataFrame:
        weighted_df = examples.select("text", "toxic", sample_weight)
        partial_counts_df = map_batches(
            weighted_df, count_func, "entry STRING, toxic DOUBLE, clean DOUBLE"
        )
        return partial_counts_df.groupBy("entry").agg(
            F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
        )

    votes = toxic + clean
    llr = _log_likelihood_term(toxic, votes * toxic_prior) + _log_likelihood_term(
        clean, votes * (1 - toxic_prior)
    )
    candidates_df = aggregate_counts(_count_votes).filter(
        (weight >= MIN_WEIGHT) & (llr >= MIN_EVIDENCE)
    )
    top_candidates = (
        candidates_df.orderBy(llr.desc(), "entry").limit(max_entries).collect()
    )
    candidate_lexicon = Lexicon(
        dict.fromkeys(
            [*SEED_INSULTS, *(row.entry for row in top_candidates)], DEFAULT_WEIGHT
        )
    )
    match_counts_df = aggregate_counts(
        lambda batches: _count_matches(batches, candidate_lexicon)
    )
    weights = seed_lexicon().abusive | dict(
        match_counts_df.select("entry", weight).collect()
    )
    return Lexicon(
        {
            e: weights[e]
            for e in candidate_lexicon.abusive
            if weights.get(e, -math.inf) >= MIN_WEIGHT
        }
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)


def _iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems from longest to shortest (null if a word is too short)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, 1 << 40, "*")
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _count_votes(batches: Batches) -> Batches:
    for texts, labels, sample_weights in slice_batches(batches, 2 * SLICE_BYTES):
        words, vocabulary = tokenize(texts)
        distinct_pairs, _ = _unique_counts(words.owners * len(vocabulary) + words.codes)
        text_indices, codes = np.divmod(distinct_pairs, len(vocabulary))
        for entries in _iter_words_and_stems(vocabulary):
            encoded = entries.dictionary_encode(null_encoding="encode")
            n_entries = len(encoded.dictionary)
            keys, form_counts = _unique_counts(
                text_indices * n_entries + encoded.indices.to_numpy()[codes]
            )
            is_toxic = labels.to_numpy(zero_copy_only=False)[keys // n_entries]
            votes = (
                np.minimum(form_counts, _VOTES_PER_TEXT)
                * sample_weights.to_numpy()[keys // n_entries]
            )
            yield _aggregate_votes(
                encoded.dictionary, keys % n_entries, votes, is_toxic
            )


def _count_matches(batches: Batches, lexicon: Lexicon) -> Batches:
    for texts, labels, sample_weights in slice_batches(batches, SLICE_BYTES):
        words, vocabulary = tokenize(texts)
        entry_indices = lexicon.match(vocabulary)[words.codes]
        text_indices = words.owners[entry_indices >= 0]
        is_toxic = labels.to_numpy(zero_copy_only=False)[text_indices]
        yield _aggregate_votes(
            lexicon.entries,
            entry_indices[entry_indices >= 0],
            sample_weights.to_numpy()[text_indices],
            is_toxic,
        )


def _unique_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _aggregate_votes(
    entries: pa.Array,
    entry_indices: np.ndarray,
    votes: np.ndarray,
    is_toxic: np.ndarray,
) -> pa.RecordBatch:
    toxic, clean = (
        np.bincount(entry_indices, votes * mask, len(entries)).astype(np.float64)
        for mask in (is_toxic, ~is_toxic)
    )
    batch = pa.record_batch(
        {"entry": entries.cast(pa.string()), "toxic": toxic, "clean": clean}
    )
    return batch.filter(toxic + clean > 0).drop_null()
