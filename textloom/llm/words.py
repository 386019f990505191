"""Vectorised words of many texts at once, on the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time; a longer text is handled by itself.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Which bytes belong to words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[128:] = True
for _first, _last in ("az", "AZ", "09"):
    LETTERS_AND_DIGITS[ord(_first):ord(_last) + 1] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that every bit depends on all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=8)
def _power_table(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1; tables have few sizes, so they are kept."""
    return _power_table(base, max(2 * SLICE_BYTES, 1 << n.bit_length()))[:n]


def run_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``starts[i]:stops[i]`` of a sequence of hashes."""
    n = len(hashes) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(hashes * _powers(_BASE, n)[:-1], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * _powers(_INVERSE, n)[starts])


class Words:
    """The words of a run of texts: byte positions, and which text each belongs to.

    ``first[i]`` is the number of the first word of text ``i``; ``first`` has
    one entry more than there are texts.  ``text_starts`` holds the byte at
    which each text starts.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, word_bytes: np.ndarray, lower: bool):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data = data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        borders = ends[:-1]
        opens[borders] = inside[borders]
        self.starts = np.flatnonzero(opens)
        closes = ~inside
        closes[borders] = True
        stops = np.flatnonzero(closes)
        self.stops = stops[np.searchsorted(stops, self.starts, "right")] if len(self.starts) else self.starts
        self.text_starts = np.concatenate([[0], ends])[:-1]
        self.first = np.searchsorted(self.starts, np.append(self.text_starts, ends[-1]))
        self._sums = None

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        if self._sums is None:
            n = len(self.data) + 1
            self._sums = np.zeros(n, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * _powers(_BASE, n)[:-1], out=self._sums[1:])
            self._shift = _powers(_INVERSE, n)
        stops = self.stops if prefix is None else np.minimum(self.stops, self.starts + prefix)
        return mixed((self._sums[stops] - self._sums[self.starts]) * self._shift[self.starts])


def sliced_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False,
                 ) -> Iterator[tuple[int, Words]]:
    """``(number of the first text, its Words)`` for consecutive runs of texts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield at, Words(data[offsets[at]:offsets[to]], offsets[at + 1:to + 1] - offsets[at], word_bytes, lower)
        at = to
