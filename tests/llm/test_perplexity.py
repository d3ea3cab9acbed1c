"""Test the sharded language model against a reference Kneser-Ney implementation."""

import math
import re
from collections import Counter, defaultdict

import pytest

from edgeloom.llm.kneser_ney import FALLBACK_DISCOUNTS
from edgeloom.llm.perplexity import THRESHOLD_STEPS, classify_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def split_words(text):
    return re.sub(rb'[.,;:"()]', b" ", (text or "").encode().lower()).split()


class ReferenceTrigramModel:
    def __init__(self, texts):
        self.known = {word for text in texts for word in split_words(text)}
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.counts, self.discounts = {}, {}
        self.totals = Counter()
        self.spares = defaultdict(float)
        for order in (3, 2, 1):
            self.counts.update(ngram_counts)
            self.discounts[order] = self.estimate(Counter(ngram_counts.values()))
            for ngram, count in ngram_counts.items():
                self.totals[ngram[:-1]] += count
                self.spares[ngram[:-1]] += self.discounts[order][min(count, 3)]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def estimate(n):
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return [0, *discounts] if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def trigrams(self, text):
        words = [
            word if word in self.known else "unknown" for word in split_words(text)
        ]
        padded = ["begin", "begin", *words, "end"]
        return list(zip(padded, padded[1:], padded[2:])) if words else []

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts.get(ngram, 0)
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.spares[context] * lower_order_prob
        ) / self.totals[context]

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.trigrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


@pytest.mark.parametrize("cached_words", [0, 250, 1 << 20])
def test_perplexities_and_thresholds_match_reference(spark, cached_words):
    training_rows = [
        (seed, generate_text(seed, 200, 300)) for seed in range(50, 100)
    ] + [(1, None), (2, "")]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (s, generate_text(s, 200, 300 + 9 * s), "ab"[s % 2], "a")
            for s in range(90, 130)
        ),
    ]
    model = ReferenceTrigramModel([text for _, text in training_rows])
    assert len(model.known) > 250 and model.discounts[3] != FALLBACK_DISCOUNTS
    for context in [("begin", "begin"), (b"w1", b"w2"), ("unknown", b"w1")]:
        vocabulary = [*model.known, "end", "unknown"]
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)

    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    training_df = create_documents_df(spark, training_rows)
    actual = classify_quality(
        docs_df, training_df, 0.75, cached_words, passes=2
    ).collect()
    expected = [(row[0], row[2], model.perplexity(row[1])) for row in rows]

    def sort_key(row):
        return str(row[:2]), row[2] or 0

    assert len(actual) == len(expected)
    for row, (doc_id, lang, perplexity) in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row[:3] == (
            doc_id,
            lang,
            perplexity and pytest.approx(perplexity, rel=1e-5),
        )
        if perplexity:
            lang_perplexities = sorted(
                value for _, doc_lang, value in expected if doc_lang == lang and value
            )
            quantile = lang_perplexities[math.ceil(0.75 * len(lang_perplexities)) - 1]
            assert (
                -1e-5 < math.log(row.threshold / quantile) < 1 / THRESHOLD_STEPS + 1e-5
            )
        assert row.kept == bool(perplexity and perplexity <= row.threshold)


def test_empty_inputs_have_defined_results(spark):
    empty_df = create_documents_df(spark, [])
    assert classify_quality(empty_df, empty_df, passes=1).collect() == []
    (row,) = classify_quality(
        create_documents_df(spark, [(1, "a b c")]), empty_df, passes=1
    ).collect()
    assert row.kept and row.perplexity == pytest.approx(2)
