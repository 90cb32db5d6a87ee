"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A to Z lower-cased. As those are single bytes in
UTF-8, everything works on the column's own buffer without decoding a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd random multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes hashed at once; the powers below are held for so many positions.
SPAN = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(BASE, SPAN), _powers(INVERSE, SPAN)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a bijection, so nothing collides here)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) and the n + 1 bounds between them."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the n + 1 word bounds of the texts."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = np.unique(bounds[1:-1])
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the n + 1 word bounds of the texts."""
    data, bounds = text_bytes(texts)
    starts, ends, words = word_spans(data, bounds)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, "right")))
        part = data[starts[i]:ends[j - 1]]
        up, down = (_UP, _DOWN) if len(part) <= SPAN else (_powers(BASE, len(part)), _powers(INVERSE, len(part)))
        lower = part + ((part >= 65) & (part <= 90)).astype(np.uint8) * np.uint8(32)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        a, b = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = mix((sums[b] - sums[a]) * down[a])
        i = j
    return out, words


def _fold(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for every run of ``k`` consecutive words."""
    n = len(words) - k + 1
    acc = words[:n]
    for i in range(1, k):
        acc = mix(acc * np.uint64(BASE) + words[i:i + n])
    return acc ^ np.uint64(k)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``k``-word shingles.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    words, bounds = word_hashes(texts)
    runs = _fold(words, k) if len(words) >= k else words[:0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= k:
            yield np.unique(runs[a:b - k + 1])
        else:
            yield _fold(words[a:b], b - a) if b > a else words[:0]
