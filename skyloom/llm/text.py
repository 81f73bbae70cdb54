"""Vectorised word and line handling shared by the operators that run in Arrow batches.

A word is a longest run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Words, lines and runs of words are compared by 64-bit hashes that are the same
in every process; all work is numpy over the texts' joined UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, so that a task's memory
#: depends on the longest single text and not on the size of an Arrow batch.
GROUP_BYTES = 500_000

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Byte ranges are hashed as polynomials modulo a prime at two random points.
_PRIME = 2**31 - 1
_POINTS = [int(x) for x in np.random.default_rng(20240229).integers(2**30, _PRIME, 2)]
#: Up to this many bytes, sums of a polynomial's terms stay below 2^64 without being reduced.
_UNREDUCED = 1 << 24



def groups(texts: list[bytes], limit: int = GROUP_BYTES) -> Iterator[slice]:
    """Slices of neighbouring texts of at most ``limit`` bytes, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, modulo 2^64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime; numpy divides by a constant much faster than it takes remainders."""
    return x - x // np.uint64(_PRIME) * np.uint64(_PRIME)


@lru_cache(maxsize=4)
def _prime_powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo the prime, four bytes each; ``size`` is a power of two."""
    out = np.ones(size, np.uint32)
    done = 1
    while done < size:
        out[done:2 * done] = _modulo(out[:done] * np.uint64(pow(base, done, _PRIME)))
        done *= 2
    return out


class Joined:
    """Some texts as one byte array, each followed by a line feed."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.lengths + 1)
        self.starts = self.ends - self.lengths - 1
        self.space = _IS_SPACE[self.bytes]
        values = (_LOWER[self.bytes] if lower else self.bytes).astype(np.uint64) + np.uint64(1)
        n = 1 << max(GROUP_BYTES.bit_length(), len(self.bytes).bit_length())
        self._inverse = [_prime_powers(pow(x, -1, _PRIME), n) for x in _POINTS]
        self._sums = []
        for x in _POINTS:
            terms = values * _prime_powers(x, n)[:len(values)]
            self._sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms if len(terms) <= _UNREDUCED else _modulo(terms))]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range: of its bytes and its length."""
        high, low = (_modulo(_modulo(sums[ends] - sums[starts]) * inverse[starts]) for sums, inverse in zip(self._sums, self._inverse))
        return mix((high << np.uint64(31) | low) + (ends - starts).astype(np.uint64) * _ODD)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        edge = np.flatnonzero(np.diff(self.space, prepend=True))
        return edge[::2], edge[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every line; lines end at line feeds only."""
        ends = np.flatnonzero(self.bytes == 10)
        return np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends, ends

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The position of the text that holds each byte position."""
        return np.searchsorted(self.ends, at, side="right")

    def count(self, flags: np.ndarray) -> np.ndarray:
        """The number of flagged bytes of each text."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.ends] - sums[self.starts]


def word_runs(joined: Joined, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words of a text, and the position of its text.

    A text with fewer words gives its whole word sequence as one run; a text
    without words gives none.
    """
    starts, ends = joined.words()
    own, text_of = joined.hashes(starts, ends), joined.text_of(starts)
    counts = np.bincount(text_of, minlength=len(joined.lengths))
    first = np.cumsum(counts) - counts
    index = np.arange(len(own)) - first[text_of]
    at = np.flatnonzero((index + size <= counts[text_of]) | (index == 0))
    stop = (first + counts)[text_of[at]]
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < stop
        out = out * _ODD + np.where(inside, own[np.minimum(at + k, len(own) - 1)], np.uint64(k))
    return mix(out), text_of[at]
