"""Hash the words of whole Arrow batches at once.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A word's hash is a polynomial in its bytes.  One running sum over a block of
texts gives the hash of any stretch of bytes in it, so whole words, their
beginnings and their endings cost a subtraction each, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES, BLOCK_ROWS = 1 << 20, 2048

_random = np.random.default_rng(20240229)
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    rows: slice
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of other byte ranges of the same texts."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        global _DOWN
        if len(_DOWN) < len(self.sums):
            _DOWN = _powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * _DOWN[starts])


def word_blocks(texts: pa.Array) -> Iterator[Words]:
    """The words of a string column (null: no words), in blocks of about a megabyte of text."""
    global _UP
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1), at + BLOCK_ROWS)
        raw = data[offsets[at] : offsets[to]]
        bounds = offsets[at : to + 1] - offsets[at]
        if len(_UP) < len(raw):
            _UP = _powers(_BASE, max(len(raw), BLOCK_BYTES))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LETTER[raw] * _UP[: len(raw)], out=sums[1:])
        space = np.ones(len(raw) + 1, bool)
        space[:-1] = _SPACE[raw]
        begins = ~space[:-1]
        before = np.ones(len(raw), bool)
        before[1:] = space[: len(raw)][:-1]
        inner = bounds[bounds < len(raw)]
        before[inner] = True
        starts = np.flatnonzero(begins & before)
        last = np.zeros(len(raw) + 1, bool)
        last[inner[inner > 0]] = True
        ends = np.flatnonzero(begins & (space[1:] | last[1:])) + 1
        yield Words(slice(at, to), np.searchsorted(starts, bounds), starts, ends, sums)
        at = to


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one run, all of them; a text without words has none.
    """
    hashes = words.hashes()
    runs = ngrams(hashes, size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield ngrams(hashes[a:b], b - a)[:1]
        else:
            yield runs[:0]


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive word hashes, runs over text ends included."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)
