"""Hash the words and word shingles of many texts at once with numpy.

A text's words are runs of bytes outside a separator set. A word's 64-bit
value is a polynomial over its bytes, read off running sums, so the cost is a
few array passes whatever the number of words; a shingle mixes the values of
its words in order.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np

SPACES = bytes([0x20, *range(0x09, 0x0E)])

# Bytes of text hashed together; each takes some 50 bytes of working memory.
BLOCK = 1 << 18

_WORD_BASE = 0x9E3779B97F4A7C15 | 5
_SHINGLE_BASE = 0xC2B2AE3D27D4EB4F


@functools.cache
def _byte_values(fold: bool) -> np.ndarray:
    """A random odd-free 64-bit value for each byte, with A-Z folded onto a-z if asked for."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values


# Only the latest sizes are kept, as a very long text needs very many.
@functools.lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit permutation of ``x``, another one for each seed."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _words(data: np.ndarray, separators: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its 64-bit value."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside[data], [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    size = 2 * BLOCK
    while size < len(data) + 1:
        size *= 2
    with np.errstate(over="ignore"):
        up, down = _powers(_WORD_BASE, size), _powers(pow(_WORD_BASE, -1, 2**64), size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values(fold)[data] * up[:len(data)])])
        return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes, separators: bytes = SPACES) -> np.ndarray:
    """The 64-bit value of each word of ``text`` in order; A-Z count as a-z."""
    return _words(np.frombuffer(text, np.uint8), separators)[1]


def run_values(words: np.ndarray, width: int) -> np.ndarray:
    """The value of the ``width`` words from each position on."""
    n = max(len(words) - width + 1, 0)
    with np.errstate(over="ignore"):
        total = np.full(n, width, np.uint64)
        for i in range(width):
            total = total * np.uint64(_SHINGLE_BASE) + words[i:i + n]
        return mix(total)


def word_blocks(texts: Sequence[str | None], separators: bytes = SPACES, size: int = BLOCK, fold: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word values of texts hashed together, about ``size`` bytes at a time, and where each text's words start and end.

    A-Z count as a-z unless ``fold`` is off.
    """
    group: list[bytes] = []
    held = 0
    for i, text in enumerate(texts):
        group.append((text or "").encode("utf-8", "replace"))
        held += len(group[-1])
        if held >= size or i + 1 == len(texts):
            starts, words = _words(np.frombuffer(b"\n".join(group), np.uint8), separators, fold)
            ends = np.cumsum([len(x) + 1 for x in group])
            yield words, np.concatenate([[0], np.searchsorted(starts, ends)])
            group, held = [], 0


def word_lists(texts: Sequence[str | None], separators: bytes = SPACES, block: int = BLOCK) -> Iterator[np.ndarray]:
    """The values of each text's words, in order."""
    for words, at in word_blocks(texts, separators, block):
        for a, b in zip(at[:-1], at[1:]):
            yield words[a:b]


def shingle_sets(texts: Sequence[str | None], width: int, separators: bytes = SPACES, block: int = BLOCK) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``width`` consecutive words, ascending.

    A text with fewer words is one shingle, one without words has none.
    """
    for words, at in word_blocks(texts, separators, block):
        values = run_values(words, width)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(values[a:b - width + 1]) if b - a >= width else run_values(words[a:b], b - a) if b > a else words[:0]
