"""Document toxicity scoring based on clauses matched by a weighted finite-state grammar."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import hash_rows, segment_sums, to_struct_array
from edgeloom.llm.scratch import Scratch
from edgeloom.llm.tasks import annotate
from edgeloom.llm.toxic_grammar import Grammar
from edgeloom.llm.toxic_lexicon import (
    QUOTE,
    SLICE_BYTES,
    STOP,
    Lexicon,
    learn_lexicon,
    seed_lexicon,
    tokenize,
)

_CLAUSE_TYPE = pa.struct(
    {"clause": pa.int32(), "pattern": pa.string(), "score": pa.float64()}
)
_MATCHES_SCHEMA = (
    "n_words LONG, clauses ARRAY<STRUCT<clause: INT, pattern: STRING, score: DOUBLE>>"
)

# Regularization strength toward the default calibration, and the maximum Newton iterations.
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, grammar and calibration weights used to score toxicity.

    A text's log-odds are the dot product of ``calibration`` and (1, log1p(amount), log1p(density)),
    where amount is the sum of its clause scores and density is that sum per 100 words.
    """

    lexicon: Lexicon = field(default_factory=seed_lexicon)
    grammar: Grammar = Grammar()
    calibration: tuple[float, float, float] = (-6.0, 2.5, 0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, ``n_words``, and the matched ``clauses``.

    Clauses are delimited by ``. ! ? ;`` and line feeds. Each match holds the zero-based clause
    index, the pattern (such as ``insult`` or ``reported threat``) and a score. Needs no shuffle.

    Null or empty texts have no clauses and get the minimum score. Scores depend only on the text,
    so identical texts score the same. Duplicate rows are preserved, and existing columns with the
    same name as an output column are overwritten.
    """
    matched = _with_clause_matches(docs, model)
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.calibration, _calibration_features())
    )
    return matched.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 5_000,
    grammar: Grammar = Grammar(),
) -> ToxicityModel:
    """Fit the abusive-word lexicon and calibration on ``labels``, rows of ``(doc_id, toxic)``.

    Samples up to ``max_examples`` labelled documents by hash, then removes exact duplicates and
    most near-duplicates. Adds at most ``max_entries`` words and stems to the lexicon.

    Label rows containing nulls are ignored, and an id is toxic if any of its labels is true. Unless
    there are both toxic and clean examples, only the seed lexicon is used.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    labelled = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(text, "toxic")
    )
    by_minhash = annotate(labelled, _compute_minhash, "family LONG").groupBy("family")
    deduped = by_minhash.agg(F.max(F.struct("text", "toxic")).alias("example")).select(
        "example.*"
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.table(deduped)
        model = ToxicityModel(learn_lexicon(examples, max_entries), grammar)
        training_df = _with_clause_matches(examples, model).select(
            *_calibration_features(), F.col("toxic").cast("double")
        )
        table = (
            training_df.toDF("bias", "amount", "density", "toxic")
            .limit(max_examples)
            .toArrow()
        )
    *features, targets = (column.to_numpy() for column in table.columns)
    return replace(
        model, calibration=_calibrate(np.stack(features, 1), targets, model.calibration)
    )


def _with_clause_matches(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    valid_text = F.make_valid_utf8("text")
    return annotate(
        docs, partial(_match_clauses, model), _MATCHES_SCHEMA, [valid_text], SLICE_BYTES
    )


def _match_clauses(model: ToxicityModel, texts: pa.LargeBinaryArray) -> pa.StructArray:
    """Run the grammar on clauses that contain a weighted word; all others would score 0."""
    words, vocabulary = tokenize(texts)
    symbols, weights = (
        values[words.codes] for values in model.lexicon.classify(vocabulary)
    )
    offsets = np.concatenate([[0], np.flatnonzero(symbols == STOP) + 1])
    first_clause_ids = np.searchsorted(offsets, words.bounds)
    candidate_ids = np.unique(
        np.searchsorted(offsets, np.flatnonzero(weights), side="right") - 1
    )
    text_ids = np.searchsorted(first_clause_ids, candidate_ids, side="right") - 1
    matches = [[] for _ in range(len(texts))]
    for clause_id, text_id in zip(candidate_ids, text_ids):
        span = slice(offsets[clause_id], offsets[clause_id + 1])
        pattern, score = model.grammar.read(
            symbols[span].tolist(), weights[span].tolist()
        )
        if score:
            matches[text_id].append(
                (clause_id - first_clause_ids[text_id], pattern, score)
            )
    n_words = segment_sums((symbols != STOP) & (symbols != QUOTE), words.bounds)
    return to_struct_array(
        n_words=n_words, clauses=pa.array(matches, pa.list_(_CLAUSE_TYPE))
    )


def _calibration_features() -> list[Column]:
    total = F.aggregate("clauses.score", F.lit(0.0), lambda acc, score: acc + score)
    return [
        F.lit(1.0),
        F.log1p(total),
        F.log1p(100 * total / F.greatest("n_words", F.lit(1))),
    ]


def _compute_minhash(texts: pa.LargeBinaryArray) -> pa.StructArray:
    """Compute each text's MinHash over 8-token shingles; near-duplicates usually share it."""
    words, _ = tokenize(texts)
    hashes = words.vocabulary_hashes()[words.codes]
    starts = words.bounds[:-1][words.owners]
    positions = np.arange(len(hashes)) - starts
    lengths = words.counts[words.owners]
    shingle_hashes = hash_rows(
        *(hashes[starts + (positions + i) % lengths] for i in range(8))
    )
    return to_struct_array(
        family=np.minimum.reduceat(shingle_hashes, words.bounds[:-1])
    )


def _calibrate(
    features: np.ndarray, targets: np.ndarray, prior_mean: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior, using bounded Newton steps."""
    weights = np.array(prior_mean)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - targets) + _PRIOR_STRENGTH * (
            weights - prior_mean
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(weights)), gradient
        )
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.round(6).tolist())
