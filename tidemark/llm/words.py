"""Words, lines and word n-grams of Arrow text columns, found and hashed with numpy.

Words are maximal runs of bytes other than ASCII white space, so any UTF-8 text
can be cut without decoding it.  A span of bytes is hashed as a polynomial over
the integers modulo 2**64 whose coefficients are random per byte value; prefix
sums give the hash of every span of a text at a fixed cost each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# Bytes of text handled at once; a longer text is handled alone and whole.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STRIDE = 4096
_COEFFICIENTS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _power(base: int, at: np.ndarray) -> np.ndarray:
    """``base ** at`` for an array of exponents."""
    if not len(at):
        return np.empty(0, np.uint64)
    high = _powers(pow(base, _STRIDE, 1 << 64), int(at.max()) // _STRIDE + 1)
    return high[at // _STRIDE] * _powers(base, _STRIDE)[at % _STRIDE]


class Texts:
    """The texts of one column, end to end as bytes; a null text is empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
        self.raw = _LOWER[raw] if lower else raw
        self.starts = at - at[0]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.starts])

    def _spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.starts[(self.starts > 0) & (self.starts < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order; no word crosses from one text into the next."""
        return self._spans(~_IS_SPACE[self.raw])

    def runs(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run of bytes that ``wanted``, a flag per byte value, names."""
        return self._spans(wanted[self.raw])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every line that is not empty."""
        return self._spans(self.raw != ord("\n"))

    def owners(self, begin: np.ndarray) -> np.ndarray:
        """``owners(b)[i]`` to ``owners(b)[i + 1]`` are the spans of text ``i``."""
        return np.searchsorted(begin, self.starts)

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes."""
        if self._sums is None:
            n = len(self.raw)
            high = _powers(pow(_BASE, _STRIDE, 1 << 64), n // _STRIDE + 1)
            powers = np.multiply.outer(high, _powers(_BASE, _STRIDE)).ravel()[:n]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_COEFFICIENTS[self.raw] * powers, dtype=np.uint64)))
        return mix((self._sums[end] - self._sums[begin]) * _power(_INVERSE, begin))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbours; the last ``size - 1`` places have none."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes, A-Z lower-cased.

    A text of fewer words has one shingle, all of its words; one without words has none.
    """
    texts = Texts(column, lower=True)
    begin, end = texts.words()
    words, own = texts.hashes(begin, end), texts.owners(begin)
    runs = windows(words, size)
    return [
        np.unique(runs[a : b - size + 1]) if b - a >= size else windows(words[a:b], b - a) if b > a else words[:0]
        for a, b in zip(own.tolist(), own[1:].tolist())
    ]
