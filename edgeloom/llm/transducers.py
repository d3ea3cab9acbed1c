"""Deterministic weighted finite-state transducers that emit one symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and a weight.

    The weight is a pair of factors that scale the evidence for the current ``word`` and for the
    whole ``clause``. Weights are multiplied component-wise.
    """

    state: Hashable
    output: str
    word: float = 1.0
    clause: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function that maps a state and input symbol to an arc."""

    start: Hashable
    arc: Callable[[Hashable, str], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which takes this transducer's output as its input."""

        def composed_arc(state: tuple[Hashable, Hashable], symbol: str) -> Arc:
            a = self.arc(state[0], symbol)
            b = other.arc(state[1], a.output)
            return Arc(
                (a.state, b.state), b.output, a.word * b.word, a.clause * b.clause
            )

        return Transducer((self.start, other.start), composed_arc)

    def tabulate(self, alphabet: Iterable[str]) -> list[list[Arc]]:
        """Build the transition table for all reachable states.

        The table is indexed by state id, then symbol index. The start state has id 0.
        """
        symbols = list(alphabet)
        state_ids = {self.start: 0}
        states = [self.start]
        table = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in symbols]
            for arc in arcs:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            table.append([arc._replace(state=state_ids[arc.state]) for arc in arcs])
        return table
