"""Greedy longest-match parsing of texts into substrings of a reference, via a suffix automaton."""

from typing import NamedTuple

import numpy as np


class PhraseTable(NamedTuple):
    """A suffix automaton in which a missing transition starts a new phrase.

    ``alphabet`` maps each byte to a column of the flattened transition table ``moves``, and a state
    is the offset of its row. Each entry is twice the next state, plus one if the byte starts a
    phrase. Row 0 has no active phrase: it is the initial state, and the target for bytes that do
    not occur in the reference text.
    """

    alphabet: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "PhraseTable":
        symbols = sorted(set(reference))
        alphabet = np.zeros(256, np.int32)
        alphabet[symbols] = np.arange(1, len(symbols) + 1)
        states = _build_transitions(alphabet[list(reference)].tolist())
        table = np.zeros((len(states) + 1, len(symbols) + 1), np.int32)
        for row, transitions in zip(table[1:], states, strict=True):
            for symbol, target in transitions.items():
                row[symbol] = target + 1
        starts_phrase = table == 0
        moves = (
            np.where(starts_phrase, table[1], table) * (2 * table.shape[1])
            + starts_phrase
        )
        return cls(alphabet, moves.ravel())

    def parse(
        self, columns: list[np.ndarray], num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse a batch of texts and return the phrase count and final state of each.

        Texts must be sorted longest first. Column i holds byte i of every text that is long enough.
        """
        states, phrase_counts = np.zeros((2, num_texts), np.int32)
        for column in columns:
            move = self.moves.take(states[: len(column)] + self.alphabet.take(column))
            phrase_counts[: len(column)] += move & 1
            np.right_shift(move, 1, out=states[: len(column)])
        return phrase_counts, states

    def repair(
        self,
        continuations: dict[int, memoryview],
        phrase_counts: np.ndarray,
        states: np.ndarray,
    ) -> None:
        """Correct the :meth:`parse` result in place for each text that continues the previous one.

        Replays the text from both the previous text's final state and the initial state until the
        two parses converge, which usually takes a phrase or two.
        """
        moves = memoryview(self.moves)
        alphabet = self.alphabet.tolist()
        for index, text in continuations.items():
            state = int(states[index - 1])
            old_state = 0
            delta = 0
            for byte in text:
                if state == old_state:
                    break
                new = moves[state + alphabet[byte]]
                old = moves[old_state + alphabet[byte]]
                state = new >> 1
                old_state = old >> 1
                delta = delta + (new & 1) - (old & 1)
            else:
                states[index] = state
            phrase_counts[index] += delta


def _build_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions with the online algorithm (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_len, last = [-1], [0], 0

    def add_state(edges: dict[int, int], link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(link)
        max_len.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_len[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_len[target] > max_len[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_len[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
