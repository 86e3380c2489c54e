"""Probabilistic automata inferred from example strings by merging prefix-tree states."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, sqrt


@dataclass(frozen=True)
class Automaton:
    """States with transition and end probabilities, and the lengths of the examples."""

    step: tuple[dict[str, tuple[int, float]], ...]  # symbol -> (next state, log probability)
    end: tuple[float, ...]  # log probability of ending here
    lengths: range

    def prefixes(self, text: str, start: int = 0) -> Iterator[tuple[int, float]]:
        """Ends and log probabilities of the strings from ``start`` on that the automaton can produce."""
        state, total = 0, 0.0
        for end in range(start + 1, min(len(text), start + self.lengths[-1]) + 1):
            found = self.step[state].get(text[end - 1])
            if found is None:
                return
            state, total = found[0], total + found[1]
            if end - start in self.lengths and self.end[state] > float("-inf"):
                yield end, total + self.end[state]

    def log_likelihood(self, text: str) -> float | None:
        """Log probability of the string, or None if the automaton can't produce it."""
        return next((likely for end, likely in self.prefixes(text) if end == len(text)), None)


class _Tree:
    """A prefix tree of counts whose states can be merged."""

    def __init__(self, examples: list[str], confidence: float):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [defaultdict(int)]
        self.ends = [0]
        self.total = [0]
        self.bound = sqrt(0.5 * log(2 / confidence))
        for text in examples:
            state = 0
            for symbol in text:
                self.total[state] += 1
                self.seen[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append(defaultdict(int))
                    self.ends.append(0)
                    self.total.append(0)
                state = self.next[state][symbol]
            self.total[state] += 1
            self.ends[state] += 1

    def compatible(self, a: int, b: int) -> bool:
        """Whether the frequencies of both states and all that follows them agree (Hoeffding bound)."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.total[a], self.total[b]
            if not n or not m:
                continue
            most = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(symbol, 0) / n - self.seen[b].get(symbol, 0) / m) > most:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the subtree of ``state`` to ``into``."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.total[into] += self.total[state]
            self.ends[into] += self.ends[state]
            for symbol, count in self.seen[state].items():
                self.seen[into][symbol] += count
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], self.next[state][symbol]))
                else:
                    self.next[into][symbol] = self.next[state][symbol]


def infer_automaton(examples: list[str], confidence: float = 0.05) -> Automaton:
    """Merge compatible states of the examples' prefix tree.

    States next to a final one are taken in breadth-first order. Each is merged
    into the latest final state that it agrees with, or becomes final itself.
    """
    tree = _Tree(examples, confidence)
    final = [0]

    def undecided() -> tuple[int, str] | None:
        return next(((f, s) for f in final for s in sorted(tree.next[f]) if tree.next[f][s] not in final), None)

    while (found := undecided()) is not None:
        state, symbol = found
        target = tree.next[state][symbol]
        same = next((f for f in reversed(final) if tree.compatible(f, target)), None)
        if same is None:
            final.append(target)
        else:
            tree.next[state][symbol] = same
            tree.fold(same, target)
    number = {state: i for i, state in enumerate(final)}
    steps, ends = [], []
    for state in final:
        total = tree.total[state]
        steps.append({s: (number[t], log(tree.seen[state][s] / total)) for s, t in tree.next[state].items()})
        ends.append(log(tree.ends[state] / total) if tree.ends[state] else float("-inf"))
    sizes = [len(text) for text in examples]
    return Automaton(tuple(steps), tuple(ends), range(min(sizes), max(sizes) + 1))
