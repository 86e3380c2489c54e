"""Hashes of words and word shingles, computed on Arrow text buffers.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z. The functions work on whole blocks of texts with numpy, so no Python
code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32

#: Odd multipliers: of the bytes in a word, its inverse modulo 2**64, of the words in a shingle.
_BYTE_FACTOR = 0x9E3779B97F4A7C15
_BYTE_INVERSE = pow(_BYTE_FACTOR, -1, 1 << 64)
_WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)

#: Text bytes hashed at once; bounds the temporary arrays.
_BLOCK_BYTES = 2 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_POWERS = [_powers(_BYTE_FACTOR, 1 << 16), _powers(_BYTE_INVERSE, 1 << 16)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the offsets of each text; a NULL text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data, offsets


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjacent texts, and where each text's words begin and end."""
    inside = _WORD[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    if len(data) >= len(_POWERS[0]):
        size = 1 << int(len(data)).bit_length()
        _POWERS[:] = _powers(_BYTE_FACTOR, size), _powers(_BYTE_INVERSE, size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * _POWERS[0][: len(data)], out=sums[1:])
    # Dividing by the power at the start makes the hash independent of the position.
    return mix((sums[ends] - sums[starts]) * _POWERS[1][starts]), np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The 64-bit hashes of each text's words, in order."""
    data, offsets = _text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, side="right")) - 1
        last = max(first + 1, min(last, len(texts)))
        begin = offsets[first]
        hashes, cuts = _hash_words(data[begin : offsets[last]], offsets[first : last + 1] - begin)
        for i in range(last - first):
            yield hashes[cuts[i] : cuts[i + 1]]
        first = last


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        total *= _WORD_FACTOR
        total += words[k : len(words) - size + 1 + k]
    return np.unique(mix(total))
