"""A suffix automaton over sequences of integers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every run of items that occurs in the sequences added so far.

    It has at most two states per added item.
    """

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.suffix = [-1]
        self.length = [0]

    def _state(self, steps: dict[int, int], suffix: int, length: int) -> int:
        self.steps.append(steps)
        self.suffix.append(suffix)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, parent: int, item: int) -> int:
        """The state for ``parent`` followed by ``item``, with exactly that length."""
        steps, suffix, length = self.steps, self.suffix, self.length
        target = steps[parent][item]
        if length[target] == length[parent] + 1:
            return target
        copy = self._state(dict(steps[target]), suffix[target], length[parent] + 1)
        suffix[target] = copy
        while parent >= 0 and steps[parent].get(item) == target:
            steps[parent][item] = copy
            parent = suffix[parent]
        return copy

    def add(self, items: Iterable[int]) -> None:
        steps, suffix, length = self.steps, self.suffix, self.length
        last = 0
        for item in items:
            if item in steps[last]:
                last = self._split(last, item)
                continue
            state = self._state({}, 0, length[last] + 1)
            parent = last
            while parent >= 0 and item not in steps[parent]:
                steps[parent][item] = state
                parent = suffix[parent]
            if parent >= 0:
                suffix[state] = self._split(parent, item)
            last = state

    def matches(self, items: Iterable[int]) -> Iterator[int]:
        """For each item, the length of the longest known run that ends there."""
        steps, suffix, length = self.steps, self.suffix, self.length
        state = known = 0
        for item in items:
            while state and item not in steps[state]:
                state = suffix[state]
                known = length[state]
            if item in steps[state]:
                state = steps[state][item]
                known += 1
            yield known
