"""A generalised suffix automaton over word sequences (Blumer et al., 1985).

The automaton has at most two states per indexed word. While scanning a text word by word, it tracks
the longest suffix that occurs in any item, in amortised constant time per word.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import reduce

ROOT = 0


class SuffixAutomaton:
    """Matches *windows* of the indexed items: n-grams of `window` words, or whole shorter items.

    A window is identified by its state, and `items_of` maps that state to the items containing it.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int
    ) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [ROOT], [0]
        self._window = window
        end_states = [reduce(self._extend, words, ROOT) for _, words in items]
        self.items_of: dict[int, set[Hashable]] = defaultdict(set)
        for (item_id, words), end_state in zip(items, end_states):
            if 0 < len(words) < window:
                self.items_of[end_state].add(item_id)

        # For each suffix-link chain, precompute its full-window state and longest whole short item.
        self._full, self._short = [ROOT] * len(self._next), [ROOT] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            suffix = self._link[state]
            self._full[state] = (
                state if self._longest[suffix] < window else self._full[suffix]
            )
            self._short[state] = (
                state if state in self.items_of else self._short[suffix]
            )
        for item_id, words in items:
            for _, length, state in self.windows_in(words):
                if length == window:
                    self.items_of[state].add(item_id)

    def windows_in(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the exclusive end position, length and state of each window found in `words`."""
        transitions = self._next
        link = self._link
        max_length = self._longest
        short_items = self._short
        state, match_length = ROOT, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = max_length[state]
            state = transitions[state].get(word, ROOT)
            match_length = match_length + 1 if state else 0
            if match_length >= self._window:
                yield end, self._window, self._full[state]
            item_state = short_items[state]
            while item_state:
                if max_length[item_state] <= match_length:
                    yield end, max_length[item_state], item_state
                item_state = short_items[link[item_state]]

    def _extend(self, last_state: int, word: int) -> int:
        """Append `word` to the sequence ending at `last_state` and return the new end state."""
        if word in self._next[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while word not in self._next[state]:
            self._next[state][word] = new_state
            if state == ROOT:
                return new_state
            state = self._link[state]
        self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor whose maximum length is one word longer, cloning it if needed."""
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._next) - 1
