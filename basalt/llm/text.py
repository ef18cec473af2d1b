"""Vectorised scanning of text columns inside Arrow tasks.

Texts are read as UTF-8 bytes, several rows at a time.  A prefix sum of keyed
bytes gives the 64-bit polynomial digest of any slice of the bytes with two
look-ups, which is what word, shingle and passage digests are built from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_KEYS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes other than the space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def byte_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of rows holding about ``size`` bytes.

    Row ``first + i`` is ``bytes[bounds[i]:bounds[i + 1]]``.  NULL reads as
    empty.  A text is never divided: one longer than ``size`` comes alone.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
        row = stop


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Digests:
    """Polynomial digests of any slices of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(18, int(len(data)).bit_length())
        self._ups, self._downs = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_KEYS[data] * self._ups[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._downs[starts]

    def grams(self, length: int) -> np.ndarray:
        """The digest of the ``length`` bytes from each position on."""
        count = len(self._sums) - length
        return (self._sums[length:] - self._sums[:-length]) * self._downs[:count] if count > 0 else self._sums[:0]


def first_of_each(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first of each distinct digest, and for every digest its place among those."""
    place, distinct = pd.factorize(digests)
    first = np.empty(len(distinct), np.int64)
    first[place[::-1]] = np.arange(len(digests) - 1, -1, -1)
    return first, place


def word_bounds(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NOT_SPACE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word.

    A word is a maximal run of bytes marked in ``is_word``; it never crosses texts.
    """
    edge = np.zeros(len(data) + 2, dtype=bool)
    edge[1:-1] = is_word[data]
    starts, ends = edge[1:-1] & ~edge[:-2], edge[1:-1] & ~edge[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] = edge[inner + 1]
    ends[inner - 1] = edge[inner]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, bounds)


def spaced_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the parts of all texts, and for each text the index of its first part.

    Parts lie end to end and leave nothing out: a word goes together with a
    space right in front of it, and other white space makes parts of its own.
    """
    starts, ends, _ = word_bounds(data, bounds)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    spaced = ~cut[starts] & (data[starts - 1] == 32)
    cut[starts - spaced] = True
    cut[ends] = True
    places = np.flatnonzero(cut)
    return places[:-1], places[1:], np.searchsorted(places[:-1], bounds)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each word ``data[starts[i]:ends[i]]`` its place among the distinct words, and those words.

    Words are compared byte by byte, so different ones never fall together.
    They must be given in order and must not overlap.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
