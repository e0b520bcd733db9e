"""A generalized suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built incrementally, in time and space linear in the total token count.

    Each state represents the substrings that share the same set of end positions. `length` holds
    the length of its longest substring. `link` holds its suffix link, which points to the state of
    the longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        link = self.link
        length = self.length
        state, match_length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def window_states(self, sequence: Sequence[int], window_size: int) -> Iterator[int]:
        """Yield the state of each sliding window over a sequence the automaton was built from."""
        state = ROOT
        for count, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= window_size:
                state = self.link[state]
            if count >= window_size:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._state_after(last, token)
        new_state = self._add_state({}, ROOT, self.length[last] + 1)
        while last >= ROOT and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= ROOT:
            self.link[new_state] = self._state_after(last, token)
        return new_state

    def _state_after(self, state: int, token: int) -> int:
        """Return the state whose longest substring is `state`'s plus `token`, cloning if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
