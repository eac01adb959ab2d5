"""Words of an Arrow text column as flat arrays, hashed without a Python loop.

Functions here run inside tasks: they take a batch of texts as one run of
UTF-8 bytes and give the start, end, document and 64-bit hash of every word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step of array work takes at once; a longer text is a step of its own.
STEP_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_tables: dict[str, np.ndarray] = {}


def text_steps(batches: Iterable[pa.RecordBatch], column: str = "text",
               step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``step_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + step_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts (or binary values) as one byte array, and the offsets where each begins and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, different ones stay different."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    name = "inverse" if inverse else "base"
    if name not in _tables or len(_tables[name]) < n:
        table = np.full(max(n, STEP_BYTES + 1), _INVERSE if inverse else _BASE, np.uint64)
        table[0] = 1
        _tables[name] = np.cumprod(table)
    return _tables[name][:n]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch follows, see :func:`stretch_hashes`."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the symbols from each start to each end that doesn't depend on where they stand."""
    return (sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts]


class Words:
    """Words of a batch of texts: ``start``, ``end``, ``doc`` (row of the batch) and ``hash``.

    A word is a maximal run of bytes that ``is_word`` (256 flags) marks; ASCII
    capitals count as small letters. Words never cross texts.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray):
        data, self.offsets = flat_bytes(texts)
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        self.data = fold[data]
        inside = is_word[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[self.offsets] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[self.offsets] = False
        self.start = np.flatnonzero(inside & ~before[:-1])
        self.end = np.flatnonzero(inside & ~after[1:]) + 1
        self.doc = np.searchsorted(self.offsets, self.start, "right") - 1
        sums = prefix_sums(mix(np.arange(1, 257))[self.data])
        self.hash = mix(stretch_hashes(sums, self.start, self.end))
        self.bounds = np.searchsorted(self.doc, np.arange(len(texts) + 1))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words inside one text."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.doc[:n] == self.doc[length - 1:])
        total = np.zeros(n, np.uint64)
        for i, factor in enumerate(powers(length + 1)[1:]):
            total += self.hash[i:i + n] * factor
        return first, mix(total[first])

    def text(self, first: int, length: int) -> bytes:
        """The folded words from ``first`` on, joined by single spaces."""
        return b" ".join(self.data[s:e].tobytes()
                         for s, e in zip(self.start[first:first + length], self.end[first:first + length]))


def space_separated() -> np.ndarray:
    """Flags for words parted by the space and the control characters from tab to carriage return."""
    flags = np.ones(256, bool)
    flags[[9, 10, 11, 12, 13, 32]] = False
    return flags


def letters_and_digits() -> np.ndarray:
    """Flags for words of ASCII letters and digits and all non-ASCII characters."""
    flags = np.zeros(256, bool)
    flags[48:58] = flags[65:91] = flags[97:123] = flags[128:] = True
    return flags
