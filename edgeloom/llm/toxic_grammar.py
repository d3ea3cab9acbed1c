"""A grammar for scoring clause toxicity, composed of one finite-state transducer per pattern.

The input is a sequence of word classes. Abusive words score highest when they target someone, and
low when negated or in reported speech. Violent words score only as part of a threat.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from edgeloom.llm.transducers import Arc, Transducer

ALPHABET = (
    "word",
    "abuse",
    "violence",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
    "stop",
)

# Closed word classes for English, German, French and Spanish.
WORD_CLASSES = {
    "violence": """
        kill murder hurt beat shoot stab strangle punch burn
        töten umbringen erschießen verprügeln tuer frapper égorger matar golpear apuñalar
    """,
    "intent": """
        will i'll we'll shall gonna going should werde werden wirst vais allons voy vamos
    """,
    "target": """
        you you're your yourself him her them du dich dir dein deine euch
        tu toi te vous tú ti eres usted vosotros
    """,
    "negation": """
        not never no nobody isn't aren't wasn't don't doesn't didn't won't wouldn't
        nicht nie niemals kein keine pas jamais nunca
    """,
    "report": """
        said says wrote writes called claimed claims quoted shouted reported
        sagte schrieb nannte disait déclaré écrit dijo escribió llamó
    """,
    "quote": '"',
    "stop": ".",
}

# Abusive words that seed the lexicon before training on labelled data.
SEED_INSULTS = """
    idiot idiots moron morons imbecile cretin scumbag bastard asshole dumbass stupid
    dummkopf arschloch vollidiot connard abruti crétin imbécile idiota imbécil estúpido gilipollas
""".split()

# Scope of a negation or an intent marker, as a number of following words.
NEGATION_REACH = 3
INTENT_REACH = 4

_PATTERN_NAMES = ("insult", "threat")


@dataclass(frozen=True)
class Grammar:
    """A toxicity grammar, configured by each pattern's word or clause score multiplier."""

    heaped: float = 1.25
    aimed: float = 1.5
    aimless_threat: float = 0.2
    negated: float = 0.15
    reported: float = 0.25

    @cached_property
    def table(self) -> list[list[Arc]]:
        """Transition table of the five composed transducers, by state and ``ALPHABET`` index."""
        cascade = [
            Transducer(False, self._insult),
            Transducer(0, self._threat),
            Transducer((False, False), self._target),
            Transducer(0, self._negation),
            Transducer((False, False), self._reported_speech),
        ]
        return reduce(Transducer.then, cascade).tabulate(ALPHABET)

    def read(
        self, symbols: Iterable[int], weights: Iterable[float]
    ) -> tuple[str, float]:
        """Return a clause's matched patterns and toxicity score.

        ``symbols`` must end with a stop symbol. ``weights`` holds each word's base weight.
        """
        table = self.table
        state = 0
        score = 0.0
        multiplier = 1.0
        patterns = {}
        for symbol, weight in zip(symbols, weights):
            state, output, word_factor, clause_factor = table[state][symbol]
            multiplier *= clause_factor
            if weight * word_factor:
                score += weight * word_factor
                patterns[output] = None
        return ", ".join(patterns), score * multiplier

    def _insult(self, after_abuse: bool, symbol: str) -> Arc:
        if symbol == "abuse":
            return Arc(True, "insult", self.heaped if after_abuse else 1.0)
        return Arc(False, symbol)

    def _threat(self, remaining_scope: int, symbol: str) -> Arc:
        if symbol == "violence":
            return (
                Arc(remaining_scope, "threat")
                if remaining_scope
                else Arc(0, "word", 0.0)
            )
        return Arc(
            INTENT_REACH if symbol == "intent" else max(remaining_scope - 1, 0), symbol
        )

    def _target(self, state: tuple[bool, bool], symbol: str) -> Arc:
        has_target, has_insult = state
        if symbol == "stop":
            factor = (
                self.aimed if has_target else 1.0 if has_insult else self.aimless_threat
            )
            return Arc((False, False), symbol, clause=factor)
        return Arc(
            (has_target or symbol == "target", has_insult or symbol == "insult"), symbol
        )

    def _negation(self, remaining_scope: int, symbol: str) -> Arc:
        if remaining_scope and symbol in _PATTERN_NAMES:
            return Arc(remaining_scope, f"negated {symbol}", self.negated)
        return Arc(
            NEGATION_REACH if symbol == "negation" else max(remaining_scope - 1, 0),
            symbol,
        )

    def _reported_speech(self, state: tuple[bool, bool], symbol: str) -> Arc:
        is_reported, in_quotes = state
        if (is_reported or in_quotes) and symbol.endswith(_PATTERN_NAMES):
            return Arc(state, f"reported {symbol}", self.reported)
        return Arc(
            (is_reported or symbol == "report", in_quotes != (symbol == "quote")),
            symbol,
        )
