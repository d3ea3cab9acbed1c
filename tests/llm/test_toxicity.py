"""Tests for the toxicity grammar and model fitting. The abusive sentences are synthetic test data."""

import random

import pytest

from edgeloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from edgeloom.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.support import table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Maps each sentence to its expected grammar patterns and whether it should be rejected.
SENTENCES = {
    "You are an idiot.": (["insult"], True),
    "What a MORON": (["insult"], True),
    "Du bist ein Dummkopf!": (["insult"], True),
    "I will kill you.": (["threat"], True),
    "You are not an idiot.": (["negated insult"], False),
    "You aren’t stupid.": (["negated insult"], False),
    "I will never hurt you.": (["negated threat"], False),
    "The witness said you are an idiot.": (["reported insult"], False),
    "The word “idiot” is rude.": (["reported insult"], False),
    "A troll wrote I will kill you": (["reported threat"], False),
    "We will kill the process.": (["threat"], False),
    "Frost can kill your plants.": ([], False),
    "It is not. Idiot!": (["insult"], True),
    "Not that it matters much but you are an idiot": (["insult"], True),
    '"Hello" you idiot': (["insult"], True),
}


def test_transducer_composition_matches_sequential_application():
    flip = Transducer(
        0, lambda n, s: Arc((n + 1) % 3, s if n else "ba"[s == "b"], n + 1, 2)
    )
    mark_repeats = Transducer(
        "a", lambda prev, s: Arc(s, s.upper() if s == prev else s, 3, 1 + (s == "a"))
    )
    arcs = flip.then(mark_repeats).tabulate("ab")
    state = 0
    flip_state = flip.start
    mark_state = mark_repeats.start
    for symbol in random.Random(0).choices("ab", k=100):
        flip_state, intermediate, flip_word_weight, flip_clause_weight = flip.arc(
            flip_state, symbol
        )
        mark_state, output, mark_word_weight, mark_clause_weight = mark_repeats.arc(
            mark_state, intermediate
        )
        state, *actual = arcs[state]["ab".index(symbol)]
        assert actual == [
            output,
            flip_word_weight * mark_word_weight,
            flip_clause_weight * mark_clause_weight,
        ]


def test_scores_clauses_rather_than_individual_words(spark):
    rows = score_toxicity(
        create_documents_df(spark, list(enumerate(SENTENCES))), ToxicityModel()
    ).collect()
    actual = {
        row.text: ([c.pattern for c in row.clauses], row.score >= 0.5) for row in rows
    }
    assert actual == SENTENCES
    scores = {row.text: row.score for row in rows}
    assert scores["You are an idiot."] > scores["What a MORON"]


def test_learns_stems_without_overfitting_to_duplicate_documents(spark):
    rows = [
        (i, f"{generate_text(i, 60)}. zorgle{i % 7} " + f"zorgle{i}") for i in range(30)
    ]
    rows += [(i, generate_text(i, 60)) for i in range(30, 300)]
    rows += [(i, "the harbour lantern zorgle1 flickers") for i in range(300, 340)]
    labels = [(i, int(not 30 <= i < 300)) for i in range(340)] + [
        (None, 1),
        (40, None),
        (0, 0),
    ]
    model = fit_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)),
        table(spark, labels, LABELS_SCHEMA),
    )
    holdout_rows = [
        (1, f"{generate_text(900, 60)} Zorgleish zorgles"),
        (2, "the harbour lantern flickers"),
    ]
    scored_df = score_toxicity(create_documents_df(spark, holdout_rows), model)
    assert {row.doc_id: row.score >= 0.5 for row in scored_df.collect()} == {
        1: True,
        2: False,
    }


@pytest.mark.parametrize("labels", [[], [(5, 1), (6, 0), (7, 1), (13, 0)]])
def test_edge_case_rows_get_one_score_each(spark, labels):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (20, "you idiot " * 50_000)])
    )
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert collect_row_counts(scored_df, "doc_id", "text", "key") == collect_row_counts(
        docs_df, "doc_id", "text", "key"
    )
    scores = {row.text: row.score for row in scored_df.collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] == min(scores.values()) < max(scores.values())


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )
