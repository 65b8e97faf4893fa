"""NumPy and Arrow helpers that the corpus operators share inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of array work takes; a longer document is a step of its own.
BLOCK_BYTES = 4_000_000

_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 2**64)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each block holds about ``limit`` bytes of text (one row at least).

    Arrow would keep the memory of batches that are done for later ones.  Spark's Python processes outlive their tasks, so it is
    given back: it would be missing in the next steps of a job.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def take_ranges(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``flat[s:s + n]`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in one array, and where each text starts (with the end)."""
    ends = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=ends[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), ends


def fold_case(text: str) -> str:
    """Lower case that keeps every character's position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


@lru_cache(1)
def _word_characters() -> np.ndarray:
    """For each code point, whether it is a letter, mark or number."""
    return np.fromiter((unicodedata.category(chr(i))[0] in "LMN" for i in range(0x110000)), bool, 0x110000)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, _PRIME, np.uint64), np.full(size, _INVERSE, np.uint64)
    for s in steps:
        s[0] = 1
        np.cumprod(s, out=s)
    return steps


class Words:
    """The words of several texts (runs of letters, marks and numbers, case folded) as arrays.

    ``start`` and ``end`` are code-point positions in the joined texts, ``text`` is the index of
    each word's text and ``bounds`` where each text's words begin.  ``hash()`` gives one 64-bit
    hash per word or per prefix of it; equal strings have equal hashes in any text.
    """

    def __init__(self, texts: list[str]):
        points, self.text_starts = code_points([fold_case(t) for t in texts])
        n = len(points)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = _word_characters()[points]
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        cuts = self.text_starts[1:-1]
        cut = cuts[(cuts > 0) & (cuts < n)]
        cut = cut[inside[cut] & inside[cut + 1]]
        begins[cut] = stops[cut] = True
        self.start, self.end = np.flatnonzero(begins[:n]), np.flatnonzero(stops)
        self.bounds = np.searchsorted(self.start, self.text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        powers, self._inverse = _powers(1 << max(20, int(n).bit_length()))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._sums[1:])

    def hash(self, first: int | None = None) -> np.ndarray:
        """Hashes of whole words, or of their first ``first`` characters where they have more."""
        end = self.end if first is None else np.minimum(self.end, self.start + first)
        return mix((self._sums[end] - self._sums[self.start]) * self._inverse[self.start])
