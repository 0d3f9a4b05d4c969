"""Numpy views of text columns: UTF-8 bytes, word hashes and shingle hashes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32
#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

BASE = 0x9E3779B97F4A7C15
#: Bytes whose word hashes are worked out at a time, so that the 8-byte intermediates stay small.
WINDOW = 1 << 18


def runs(column: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Whole texts of about ``limit`` bytes together: their rows, their bytes and where each text begins.

    Nulls count as empty texts. A text longer than the limit makes a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = np.frombuffer(starts, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield slice(row, end), data[at[row]: at[end]], at[row: end + 1] - at[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def spans(data: np.ndarray, at: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches between ``gap`` bytes begin and end, over all texts of a run."""
    inside = np.concatenate([~gap[data], [False]])
    edges = inside.copy()
    edges[1:] &= ~inside[:-1]
    edges[at] = inside[at]
    starts = np.flatnonzero(edges)
    edges = inside[:-1].copy()
    edges &= ~inside[1:]
    last = at[1:][at[1:] > 0] - 1
    edges[last] = inside[last]
    return starts, np.flatnonzero(edges) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans must follow each other."""
    hashes = np.empty(len(starts), np.uint64)
    span = 0
    while span < len(starts):
        begin = starts[span]
        stop = max(span + 1, int(np.searchsorted(ends, begin + WINDOW, side="right")))
        window = data[begin: ends[stop - 1]]
        size = max(WINDOW, 1 << len(window).bit_length())
        sums = np.zeros(len(window) + 1, np.uint64)
        np.cumsum((window + np.uint64(1)) * powers(BASE, size)[: len(window)], out=sums[1:])
        a, b = starts[span:stop] - begin, ends[span:stop] - begin
        hashes[span:stop] = (sums[b] - sums[a]) * powers(pow(BASE, -1, 2**64), size)[a]
        span = stop
    return mix(hashes)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the space-separated words of all texts in a run, A-Z lower-cased, and each text's first word."""
    data = LOWER[data]
    starts, ends = spans(data, at, SPACE)
    return span_hashes(data, starts, ends), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words of each text, and each text's first shingle.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(n_words - length + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(first[:-1] - begin[:-1], counts) + np.arange(begin[-1])
    stop = np.repeat(first[1:], counts)
    out = np.zeros(len(start), np.uint64)
    for i in range(length):
        word = words[np.minimum(start + i, len(words) - 1)] * np.uint64(pow(BASE, i + 1, 2**64))
        out += np.where(start + i < stop, word, np.uint64(0))
    return mix(out), begin


def distinct(values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and where each text's begin."""
    values = values.copy()
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        values[a:b].sort()
    new = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    new[begin[:-1][np.diff(begin) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new, dtype=np.int64)])[begin]
