"""Vectorised hashing of the words and characters of many texts at once.

Texts are joined into slabs that fit a processor cache, so numpy works on arrays
long enough to be quick and memory stays bounded however many texts a task holds.  Any run of bytes
hashes in constant time from prefix sums of a polynomial in 64-bit arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLAB_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_WORD = ~np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * SLAB_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        if n > 2 * SLAB_BYTES:  # a single huge text: don't keep its tables
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def slabs(texts: Sequence[bytes], size: int = SLAB_BYTES) -> Iterator[Sequence[bytes]]:
    """Consecutive groups of texts, each of about ``size`` bytes or one longer text."""
    first = held = 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > size:
            yield texts[first:i]
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield texts[first:]


class Slab:
    """Texts joined by line breaks, with the bounds of texts and words.

    ``starts`` and ``ends`` are the byte bounds of every word.  The words of text
    ``i`` are numbers ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: np.ndarray = WHITESPACE):
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.array([len(t) for t in texts], np.int64)
        self.text_starts = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
        self.text_ends = self.text_starts[:-1] + lengths
        between = separators[self.data]
        edges = np.flatnonzero(between[1:] != between[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        power, self._inverse = powers(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power[: len(self.data)], out=self._sums[1:])

    def hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the byte runs ``first`` to ``last``, wherever they stand."""
        return mix((self._sums[last] - self._sums[first]) * self._inverse[first])

    def words(self) -> np.ndarray:
        return self.hash(self.starts, self.ends)


def utf8(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 bytes of texts; NULL counts as empty."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def segment_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum of ``values[first:last]`` for each pair of bounds; empty runs give 0."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[last] - sums[first]
