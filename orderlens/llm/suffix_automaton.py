"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """An automaton in which each state represents all substrings with the same end positions.

    A state's suffix link points to the longest suffix of those substrings that belongs to a different state.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for seq_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != _ROOT:
                    self._ends[state].append((seq_index, end))
                    state = self._link[state]

        self._whole: list[list[int]] = [[] for _ in self._moves]
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            full_matches = [
                seq_index
                for seq_index, end in self._ends[state]
                if end == len(sequences[seq_index]) == self._longest[state]
            ]
            self._whole[state] = full_matches + self._whole[self._link[state]]

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._new_state(self._longest[state] + 1, _ROOT, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring that ends at each input token."""
        transitions, state, length = self._moves, _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def ends(self, state: int) -> list[tuple[int, int]]:
        """Return the (sequence index, exclusive end position) of each occurrence of the state's substrings."""
        return self._ends[state]

    def whole_sequences(self, state: int) -> list[int]:
        """Return the indices of the sequences that are suffixes of the state's longest substring."""
        return self._whole[state]
