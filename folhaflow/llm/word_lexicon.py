"""A lexicon of words and their token ids as a minimal acyclic transducer.

Words share their beginnings and their endings: states with the same
continuations are one state. Every arc carries a number, and the numbers along
a word add up to its place in the table of id sequences. The whole lexicon is
one vector of integers, so a worker can memory-map it from a file.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class _State:
    __slots__ = ("arcs", "final", "number", "words")

    def __init__(self):
        self.arcs: dict[int, _State] = {}
        self.final = False
        self.number = -1
        self.words = 0


def _freeze(depth: int, path: list[_State], known: dict[tuple, _State]) -> None:
    """Replace the states of ``path`` below ``depth`` by equal ones seen before."""
    while len(path) > depth + 1:
        last = path.pop()
        arcs = tuple((byte, target.number) for byte, target in last.arcs.items())
        same = known.get((last.final, arcs))
        if same is None:
            last.number = len(known) + 1
            last.words = last.final + sum(target.words for target in last.arcs.values())
            same = known[last.final, arcs] = last
        parent = path[-1]
        parent.arcs[next(reversed(parent.arcs))] = same


def compile_lexicon(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> np.ndarray:
    """The lexicon of ``words``, which are distinct and in ascending order, with the ids of each.

    The vector holds four lengths, then the parts: arc keys (state * 256 + byte,
    ascending), arc targets with arc numbers, final states, where the ids of each
    word begin, and the ids. An empty list of words gives a lexicon without arcs.
    """
    root = _State()
    path, known, before = [root], {}, b""
    for word in words:
        shared = 0
        while shared < min(len(before), len(word)) and before[shared] == word[shared]:
            shared += 1
        _freeze(shared, path, known)
        for byte in word[shared:]:
            state = _State()
            path[-1].arcs[byte] = state
            path.append(state)
        path[-1].final = True
        before = word
    _freeze(0, path, known)
    root.number = 0

    arcs = []
    for state in [root, *known.values()]:
        skipped = int(state.final)
        for byte, target in state.arcs.items():
            arcs.append((state.number << 8 | byte, target.number << 32 | skipped))
            skipped += target.words
    arcs = np.array(sorted(arcs), dtype=np.int64).reshape(-1, 2)
    final = np.array([s.final for s in [root, *known.values()]], dtype=np.int64)
    starts = np.cumsum([0, *map(len, ids)])
    flat = np.array([i for one in ids for i in one], dtype=np.int64)
    sizes = [len(arcs), len(final), len(starts), len(flat)]
    return np.concatenate([sizes, arcs[:, 0], arcs[:, 1], final, starts, flat]).astype(np.int64)


class Lexicon:
    """Looks up many words at once in a compiled (and possibly memory-mapped) lexicon."""

    def __init__(self, vector: np.ndarray):
        arcs, states, starts, ids = (int(n) for n in vector[:4])
        cuts = np.cumsum([4, arcs, arcs, states, starts, ids])
        self.keys, self.arcs, self.final, self.starts, self.ids = (
            vector[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        )

    def numbers(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Place of each word in the table of ids, -1 for words that are not in the lexicon.

        Word i is ``data[starts[i] : starts[i] + lengths[i]]``. All words take
        their next step together, so the work in Python depends on the longest
        word that is still on a path, not on the number of words.
        """
        found = np.full(len(starts), -1, dtype=np.int64)
        if not len(self.keys):
            return found
        row = np.flatnonzero(lengths > 0)
        state, total = np.zeros(len(row), dtype=np.int64), np.zeros(len(row), dtype=np.int64)
        step = 0
        while len(row):
            key = state << 8 | data[starts[row] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[at] == key
            row, arc = row[on], self.arcs[at[on]]
            state, total = arc >> 32, total[on] + (arc & 0xFFFFFFFF)
            step += 1
            ended = lengths[row] == step
            complete = ended & (self.final[state] == 1)
            found[row[complete]] = total[complete]
            row, state, total = row[~ended], state[~ended], total[~ended]
        return found
