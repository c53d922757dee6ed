"""A generalised suffix automaton (Blumer et al., 1987) over sequences of word ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring (contiguous run of words) of the input sequences.

    Each state represents the substrings that share the same set of end positions. State 0 is the
    initial state and represents the empty string.

    Attributes:
        longest: Length of the longest substring in each state.
        link: Suffix link of each state: the state of its longest suffix with more end positions.
        ends: For each state, a map from sequence index to the exclusive end positions of the
            state's substrings in that sequence.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        self.ends: list[dict[int, list[int]]] = [{} for _ in self.link]
        for sequence_idx, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                for suffix in self.suffixes(state):
                    self.ends[suffix].setdefault(sequence_idx, []).append(end)

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self._moves[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self._moves[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and each state along its suffix links, excluding the initial state."""
        while state:
            yield state
            state = self.link[state]

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target state if it also holds longer substrings.
        """
        target = self._moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.longest[state] + 1, self.link[target], dict(self._moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self._moves.append(transitions)
        return len(self.link) - 1
