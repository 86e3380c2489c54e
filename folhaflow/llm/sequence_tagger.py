"""Linear-chain conditional random field over word features, in numpy."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Hashed feature weights, and features per word. The last row stays zero and pads.
_ROWS, _FEATURES = 1 << 17, 9


def shape(word: str) -> str:
    """The word with digits as 9, capitals as X and small letters as x; other characters stay."""
    plain = word.rstrip(".,")
    if plain.isalpha() and plain[1:].islower():
        return ("X" if plain[0].isupper() else "x") + "x" * (len(plain) - 1) + word[len(plain) :]
    return re.sub(r"[^\W\d_]", lambda m: "X" if m[0].isupper() else "x", re.sub(r"\d", "9", word))


#: Checksums of the marks for a word itself, the word before and the word after.
_PLACES = [zlib.crc32(place) for place in (b"0", b"-", b"+")]


def _rows(name: str) -> tuple[int, ...]:
    """Feature rows of a name in each place."""
    data = name.encode("utf-8", "replace")
    return tuple(zlib.crc32(data, place) % (_ROWS - 1) for place in _PLACES)


@lru_cache(maxsize=1 << 16)
def _form_rows(form: str) -> tuple[str, tuple[int, ...], tuple[int, ...]]:
    short = re.sub(r"(.)\1+", r"\1", form)
    return short, _rows(f"shape={form}"), _rows(f"short={short}")


@lru_cache(maxsize=1 << 16)
def _word_features(word: str) -> tuple[int, ...]:
    word = word[:64]
    form = shape(word)
    short, a, b = _form_rows(form)
    c = _rows(f"word={short if '9' in form else word.lower().strip('.,;:()')}")
    return a[0], b[0], c[0], a[1], b[1], c[1], a[2], b[2], c[2]


def features(words: Sequence[str]) -> np.ndarray:
    """Feature rows of each word: its own shape, and those of its neighbours."""
    own = np.array([_word_features(word) for word in words], dtype=np.int32).reshape(-1, 9)
    out = np.full((len(words), _FEATURES), _ROWS - 1, dtype=np.int32)
    out[:, :3] = own[:, :3]
    out[1:, 3:6] = own[:-1, 3:6]
    out[:-1, 6:] = own[1:, 6:]
    return out


@dataclass(frozen=True)
class Tagger:
    labels: tuple[str, ...]
    weights: np.ndarray  # feature row x label
    steps: np.ndarray  # label x next label

    def decode(self, sequences: list[np.ndarray], max_cells: int = 1 << 18) -> list[np.ndarray]:
        """The likeliest labels of each sequence of feature rows, many sequences at a time."""
        out: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while order:
            longest = len(sequences[order[-1]])
            group = order[-max(1, max_cells // max(1, longest)) :]
            del order[-len(group) :]
            for i, path in zip(group, self._viterbi([sequences[i] for i in group]), strict=True):
                out[i] = path
        return out

    def _viterbi(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        rows, lengths = _padded(sequences)
        if not rows.shape[1]:
            return [np.empty(0, dtype=np.int64) for _ in sequences]
        paths = self._best_paths(self.weights[rows].sum(axis=2).transpose(1, 2, 0), lengths)
        return [path[:n] for path, n in zip(paths.T.astype(np.int64), lengths, strict=True)]

    def _best_paths(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Labels by word and sequence, from scores by word, label and sequence."""
        scores = np.ascontiguousarray(scores)
        best, back = scores[0].copy(), np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, len(scores)):
            top = best[0] + self.steps[0][:, None]
            for label in range(1, len(self.labels)):
                through = best[label] + self.steps[label][:, None]
                back[t][through > top] = label
                np.maximum(top, through, out=top)
            best = np.where(t < lengths, top + scores[t], best)
        label, each = best.argmax(axis=0), np.arange(len(lengths))
        paths = np.zeros((len(scores), len(lengths)), dtype=np.int8)
        for t in range(len(scores) - 1, -1, -1):
            paths[t] = label
            label = np.where(t < lengths, back[t, label, each], label)
        return paths

    def tag(self, texts: list[list[str]], core: int = 128, context: int = 16, together: int = 1024) -> list[np.ndarray]:
        """The likeliest label of every word of each text.

        Long texts are decoded in pieces of ``core`` words, with ``context`` more words on
        both sides, and ``together`` pieces at a time.
        """
        numbers: dict[str, int] = {}
        words = np.array([numbers.setdefault(word, len(numbers)) for text in texts for word in text], dtype=np.int64)
        sizes = np.array([len(text) for text in texts], dtype=np.int64)
        ends = np.cumsum(sizes)
        labels = np.zeros(len(words), dtype=np.int8)
        if len(words):
            rows = np.array([_word_features(word) for word in numbers], dtype=np.int32)
            own, before, after = (self.weights[rows[:, i : i + 3]].sum(axis=1) for i in (0, 3, 6))
            inner = np.ones(len(words), dtype=bool)
            inner[(ends - sizes)[sizes > 0]] = False  # a text's first word has none before it
            inner = np.flatnonzero(inner)
            scores = own[words]
            scores[inner] += before[words[inner - 1]]
            scores[inner - 1] += after[words[inner]]
            pieces = -(-sizes // core)
            text = np.repeat(np.arange(len(texts)), pieces)
            start = (ends - sizes)[text] + core * (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text])
            first = np.maximum(start - context, (ends - sizes)[text])
            lengths = np.minimum(start + core + context, ends[text]) - first
            order = np.argsort(lengths)
            for i in range(0, len(order), together):
                group = order[i : i + together]
                place = first[group] + np.arange(lengths[group].max())[:, None]
                found = self._best_paths(scores[np.minimum(place, len(words) - 1)].transpose(0, 2, 1), lengths[group])
                kept = (place >= start[group]) & (place < np.minimum(start + core, ends[text])[group])
                labels[place[kept]] = found[kept]
        return np.split(labels, ends[:-1]) if texts else []


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    rows = np.full((len(sequences), lengths.max(initial=0), _FEATURES), _ROWS - 1, dtype=np.int32)
    for i, sequence in enumerate(sequences):
        rows[i, : len(sequence)] = sequence
    return rows, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_tagger(
    labelled: list[tuple[Sequence[str], Sequence[str]]], rounds: int = 60, rate: float = 0.3, decay: float = 1e-3
) -> Tagger:
    """Fit the field to labelled word sequences by adaptive gradient steps on their log likelihood.

    The table is small by design: it is held in memory, and each round uses all of it.
    """
    labels = tuple(sorted({label for _, tags in labelled for label in tags}))
    number = {label: i for i, label in enumerate(labels)}
    rows, lengths = _padded([features(words) for words, _ in labelled])
    size, longest, count = len(rows), rows.shape[1], len(labels)
    inside = np.arange(longest) < lengths[:, None]
    truth = np.zeros((size, longest, count))
    for i, (_, tags) in enumerate(labelled):
        truth[i, np.arange(len(tags)), [number[t] for t in tags]] = 1
    true_steps = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])

    weights, steps = np.zeros((_ROWS, count)), np.zeros((count, count))
    squares = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]
    for _ in range(rounds):
        scores = weights[rows].sum(axis=2)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            reached = _log_sum(forward[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
            forward[:, t] = np.where(inside[:, t, None], reached, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = _log_sum(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(inside[:, t + 1, None], ahead, 0)
        whole = _log_sum(forward[:, -1], axis=1)
        chance = np.exp(forward + backward - whole[:, None, None]) * inside[:, :, None]
        pairs = np.exp(
            forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None, :] - whole[:, None, None, None]
        ) * inside[:, 1:, None, None]
        wrong = np.repeat((truth - chance)[:, :, None, :], _FEATURES, axis=2).reshape(-1, count)
        slope = np.stack([np.bincount(rows.reshape(-1), part, _ROWS) for part in wrong.T], axis=1)
        slope[-1] = 0
        for value, gradient, seen in (
            (weights, slope - decay * weights, squares[0]),
            (steps, true_steps - pairs.sum(axis=(0, 1)) - decay * steps, squares[1]),
        ):
            seen += gradient**2
            value += rate * gradient / np.sqrt(seen)
    return Tagger(labels, weights.astype(np.float32), steps.astype(np.float32))
