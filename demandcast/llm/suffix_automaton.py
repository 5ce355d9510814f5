"""A suffix automaton over several word sequences, and the matches of a text against it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of words that occurs in one of the added sequences.

    A state stands for all runs that end at the same places. ``length`` is its
    longest run and ``parent`` the state of the longest suffix that also ends
    elsewhere.
    """

    def __init__(self):
        self.after: list[dict] = [{}]
        self.parent = [-1]
        self.length = [0]

    def _state(self, length: int, parent: int, after: dict) -> int:
        self.after.append(after)
        self.parent.append(parent)
        self.length.append(length)
        return len(self.length) - 1

    def _child(self, state: int, word) -> int:
        """The state after ``word`` whose longest run is that of ``state`` and the word; it is split off if needed."""
        child = self.after[state][word]
        if self.length[child] == self.length[state] + 1:
            return child
        split = self._state(self.length[state] + 1, self.parent[child], dict(self.after[child]))
        self.parent[child] = split
        while state >= 0 and self.after[state].get(word) == child:
            self.after[state][word] = split
            state = self.parent[state]
        return split

    def add(self, words: Sequence) -> None:
        last = 0
        for word in words:
            if word in self.after[last]:
                last = self._child(last, word)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in self.after[state]:
                self.after[state][word] = new
                state = self.parent[state]
            if state >= 0:
                self.parent[new] = self._child(state, word)
            last = new

    def matches(self, words: Sequence) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.after[state]:
                state = self.parent[state]
                length = self.length[state]
            if word in self.after[state]:
                state = self.after[state][word]
                length += 1
            yield state, length


class PassageMatcher:
    """Finds where a text repeats ``window`` consecutive words of an item, or all words of a shorter item."""

    def __init__(self, items: Sequence[tuple[str, Sequence]], window: int):
        self.window = window
        self.automaton = SuffixAutomaton()
        for _, words in items:
            self.automaton.add(words)
        self.owners = defaultdict(set)  # by the state of a whole window
        self.short = defaultdict(dict)  # by the state of a whole short item: its length and owners
        for item, words in items:
            for state, length in self.automaton.matches(words):
                if length >= window:
                    self.owners[self._window_state(state)].add(item)
            if 0 < len(words) < window:
                self.short[state].setdefault(len(words), set()).add(item)
        self.shortest = min([window, *(n for x in self.short.values() for n in x)])

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run that ends in ``state``."""
        while self.automaton.length[self.automaton.parent[state]] >= self.window:
            state = self.automaton.parent[state]
        return state

    def find(self, words: Sequence, offset: int, spans: list[list[int]], items: set[str]) -> None:
        """Add what ``words`` repeats: (start, end) word positions from ``offset`` on, joined where they touch, and items."""
        for end, (state, length) in enumerate(self.automaton.matches(words), offset + 1):
            reach = 0
            if length >= self.window:
                reach = length
                items |= self.owners[self._window_state(state)]
            if self.short:
                while state > 0:
                    for n, owners in self.short.get(state, {}).items():
                        if n <= length:
                            reach = max(reach, n)
                            items |= owners
                    state = self.automaton.parent[state]
            if reach:
                start = end - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
