"""Words and word shingles of raw UTF-8 text as 64-bit numbers, for tasks that work on Arrow batches.

A word is a run of bytes outside space and 0x09-0x0D; A-Z count as a-z. Neither needs decoding: in UTF-8 all bytes of
other characters are 0x80 or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IS_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit (a bijection for each seed)."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_POWERS = np.cumprod(np.full(1 << 16, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(1 << 16, pow(int(_BASE), -1, 1 << 64), np.uint64))


def _grow(size: int) -> None:
    """Keep powers of the base, and of its inverse modulo 2**64, for every byte position in use."""
    global _POWERS, _INVERSES
    while len(_POWERS) <= size:
        _POWERS = np.concatenate([_POWERS, _POWERS * _POWERS[-1]])
        _INVERSES = np.concatenate([_INVERSES, _INVERSES * _INVERSES[-1]])


def text_words(data: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word in ``data``; no word reaches over an end of a document."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    _grow(n + 1)
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = doc_ends[doc_ends < n]
    starts[cuts] = inside[cuts]
    first = np.flatnonzero(starts)
    ends = np.ones(n, bool)
    ends[:-1] = starts[1:] | ~inside[1:]
    last = np.flatnonzero(ends & inside) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _POWERS[:n], out=sums[1:])
    return mix((sums[last] - sums[first]) * _INVERSES[first]), first, last


def column_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each row of a binary column: its words' hashes, first bytes and end bytes within the row's text."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, first, last = text_words(data, offsets)
    at = np.searchsorted(first, offsets)
    for k in range(len(column)):
        a, b = at[k], at[k + 1]
        yield hashes[a:b], first[a:b] - offsets[k], last[a:b] - offsets[k]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in text order; a shorter text is one shingle, no word is none."""
    n = len(words)
    if n == 0:
        return words
    width = min(n, size)
    count = n - width + 1
    total = np.full(count, np.uint64(width))
    for k in range(width):
        total = total * _BASE + words[k : k + count]
        total ^= total >> np.uint64(29)
    return mix(total)
