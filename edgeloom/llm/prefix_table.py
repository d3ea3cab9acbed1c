"""Byte-pair encoding by dynamic programming over prefixes, without running merges on the text.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding their concatenation yields the same two tokens. Each prefix of a text therefore has exactly
one last token: the vocabulary match that is compatible with the last token of the preceding prefix.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class _MergeState(NamedTuple):
    """The first and last symbols of a partially merged token, and the score of its next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """Tokenizes text as BPE merging would: highest ``scores`` first, leftmost on ties."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._phases: dict[str, list[_MergeState]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in {*scores, *"".join(scores)}:
            if states := self._formation(piece):
                self._phases[piece] = states
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        # The extra empty entry (index -1) is a sentinel for the start of the text.
        last_pieces = [""] * (len(text) + 1)
        compatible = self.compatible
        for end, piece in self._automaton.iter(text):
            if not last_pieces[end]:
                previous = last_pieces[end - len(piece)]
                if not previous or compatible(previous, piece):
                    last_pieces[end] = piece

        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(last_pieces[end] or text[end])
            end -= len(pieces[-1])
        return pieces[::-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left_states = iter(self._phases[left])
        right_states = iter(self._phases[right])
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, -math.inf
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == -math.inf:
                return True
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_states)
            else:
                right_state = next(right_states)

    def _formation(self, piece: str) -> list[_MergeState]:
        """Return the merge states that build ``piece``, or an empty list if it is unreachable."""
        symbols, states = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return []
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*states, _MergeState(piece, piece, -math.inf)]
