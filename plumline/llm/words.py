"""Word hashes of whole columns of texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd base of the rolling polynomial modulo 2^64, and its inverse.
BASE = 0x100000001B3
INVERSE = pow(BASE, -1, 2**64)
CHUNK_BYTES = 2_000_000
_BYTES = np.arange(256)
BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows that hold about ``most`` bytes (or one longer text), with their start."""
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size, dtype=np.int64)
    start = 0
    while start < len(column):
        limit = (ends[start - 1] if start else 0) + most
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield start, column.slice(start, stop - start)
        start = stop


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, each text's first byte, and the first byte and end of each word."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    if offsets[0] == offsets[-1]:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint8), offsets - offsets[0], none, none
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ink = ~BLANK[data]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts = ink & np.r_[True, ~ink[:-1]]
    starts[borders] = ink[borders]
    ends = ink & np.r_[~ink[1:], True]
    ends[borders - 1] = ink[borders - 1]
    return data, offsets, np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of all words in lower case (A to Z only)."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(data), BASE, np.uint64))
        sums = np.r_[np.uint64(0), np.cumsum(LOWER[data] * powers)]
        back = np.cumprod(np.full(len(data), INVERSE, np.uint64))
        return mix((sums[end] - sums[start]) * back[start])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case (A to Z only), and the number of words of each text."""
    data, offsets, start, end = word_spans(texts)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    return span_hashes(data, start, end), np.diff(np.searchsorted(start, offsets))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    whole = (at + size <= ends) | (at == ends - np.repeat(counts, counts))
    at, ends = at[whole], ends[whole]
    total = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            inside = at + k < ends
            word = np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
            total = mix(total * np.uint64(BASE) + word + np.uint64(k + 1))
    return total, np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
