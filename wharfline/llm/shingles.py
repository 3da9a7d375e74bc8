"""Sets of word shingles as sorted 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
All words of a slice of texts are hashed at once: every byte stands for a
random 64-bit value, a word's hash is the polynomial of its values, and
running sums over the slice give every word in a few passes over the bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wharfline.llm.batches import text_bytes

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20_250_106).integers(1, 2**64, 256, np.uint64, endpoint=False)
_VALUES[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    np.multiply.accumulate(np.full(max(n - 1, 0), base, np.uint64), out=out[1:])
    return out


def word_spans(body: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end in ``body``; a text's edge ends a word."""
    space = np.ones(len(body) + 1, bool)
    space[:-1] = _SPACE[body]
    edge = np.zeros(len(body) + 1, bool)
    edge[starts] = True
    before = np.ones(len(body) + 1, bool)
    before[1:] = space[:-1]
    return np.flatnonzero(~space & (before | edge)), np.flatnonzero(~before & (space | edge))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin (one entry more than texts)."""
    body, starts = text_bytes(column)
    begin, end = word_spans(body, starts)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_VALUES[body] * _powers(_BASE, len(body)), out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(body) + 1)[begin])
    return hashes, np.searchsorted(begin, starts)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted. A text with fewer words has one, without words none."""
    words, starts = word_hashes(column)
    n = max(len(words) - size + 1, 0)
    shingles = np.zeros(n, np.uint64)
    for k in range(size):
        shingles = mix(shingles + words[k : k + n] + np.uint64(k + 1))
    out = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(shingles[a : b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole + words[k : k + 1])
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
