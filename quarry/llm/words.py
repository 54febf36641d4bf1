"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return, with A-Z lower-cased. The functions work on
the bytes of a whole Arrow column, a few hundred kilobytes at a time, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, their UTF-8 bytes, byte offsets of the rows).

    A run holds about ``SLICE_BYTES``, or one longer text. Nulls are empty texts.
    """
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each row's first word."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    starts = np.flatnonzero(inside[:-1] & (edge[:-1] | ~np.concatenate(([False], inside[:-2])))) if len(data) else np.zeros(0, dtype=np.int64)
    ends = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1 if len(data) else starts
    return starts, ends, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the index of each row's first word (one more at the end)."""
    starts, ends, firsts = word_spans(data, rows)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), firsts
    lengths = ends - starts
    letters = _LOWER[data[~_SPACE[data]]]
    at = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    return mix(np.add.reduceat((letters + np.uint64(1)) * powers[place], at)), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in a row, and each row's first run.

    A row with fewer words has one run, all its words; a row without words has none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    start = np.arange(at[-1]) - np.repeat(at[:-1] - firsts[:-1], runs)
    short = np.repeat(counts < size, runs)
    last = np.repeat(firsts[1:], runs)
    total = np.zeros(len(start), dtype=np.uint64)
    for k in range(size):
        place = start + k
        if short.any():
            word = np.where(place < last, words[np.minimum(place, len(words) - 1)], np.uint64(k))
        else:
            word = words[place]
        total = mix(total * _BASE + word)
    return total, at
