"""A word-level generalised suffix automaton that accepts every contiguous word sequence in a set of items.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis", JACM 1987.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

ROOT = 0


class Matches(NamedTuple):
    """Length of the longest match ending in a window, word ranges of matched windows, and the items containing them."""

    longest: int
    ranges: list[tuple[int, int]]
    items: set[Hashable]


class SuffixAutomaton:
    """Finds the items' windows in a text in a single pass, in time independent of the number of items.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. The automaton has at
    most two states per indexed word.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[bytes]]], window: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [ROOT]
        self._length = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        # Window index: state -> window length -> item IDs.
        self._windows: dict[int, dict[int, list[Hashable]]] = defaultdict(dict)
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self._shortest_window = min([window, *(len(words) for _, words in items)])

        # For each state, the first state with a window along its suffix link chain, or the root if there is none.
        self._nearest_window = [ROOT] * len(self._link)
        for state in sorted(range(len(self._link)), key=self._length.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._windows
                else self._nearest_window[self._link[state]]
            )

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Return the state for the longest sequence of ``last`` plus ``word``. An earlier item may have created it."""
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state(self._length[last] + 1, ROOT, {})
        while word not in self._moves[last]:
            self._moves[last][word] = new_state
            if last == ROOT:
                return new_state
            last = self._link[last]
        self._link[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the target of the transition on ``word``, cloning it if it also represents longer sequences."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[bytes], size: int
    ) -> None:
        state = ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._length[self._link[state]] >= size:
                state = self._link[state]
            if end >= size:
                self._windows[state].setdefault(size, []).append(item_id)

    def scan(self, words: Iterable[bytes]) -> Matches:
        """Track the longest match ending at each word and collect the windows that are suffixes of that match."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        shortest_window = self._shortest_window
        state, match_length, longest = ROOT, 0, 0
        ranges, matched_windows = [], set()
        for end, word in enumerate(words, 1):
            while word not in transitions[state]:
                if state == ROOT:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            else:
                state = transitions[state][word]
                match_length += 1
                if match_length >= shortest_window and (
                    windows := self._windows_ending(state, match_length)
                ):
                    longest = max(longest, match_length)
                    matched_windows.update(windows)
                    ranges.append((end - max(size for _, size in windows), end))
        return Matches(
            longest,
            ranges,
            {
                item_id
                for state, size in matched_windows
                for item_id in self._windows[state][size]
            },
        )

    def _windows_ending(self, state: int, match_length: int) -> list[tuple[int, int]]:
        windows = []
        while (state := self._nearest_window[state]) != ROOT:
            windows += [
                (state, size) for size in self._windows[state] if size <= match_length
            ]
            state = self._link[state]
        return windows
