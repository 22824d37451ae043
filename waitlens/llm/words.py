"""Hashes of the words of whole texts, computed for many documents at once.

A run of texts is one UTF-8 byte array in which ``A-Z`` count as ``a-z``. The
hash of any stretch of bytes comes from running sums of a polynomial, so words,
affixes and character n-grams cost a few array passes and no Python object
each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at once; runs are cut between documents.
BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words in the sense "anything but space and \x09-\x0D".
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words in the sense "letters and digits" (all of UTF-8 beyond ASCII counts).
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_tables: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of BASE and of INVERSE, at least ``n`` of each; the usual size is kept."""
    if _tables and len(_tables[0]) >= n:
        return _tables
    made = []
    for factor in (BASE, INVERSE):
        table = np.full(max(n, BLOCK_BYTES + (1 << 17)), factor, np.uint64)
        table[0] = 1
        made.append(np.cumprod(table))
    if not _tables:
        _tables.extend(made)
    return made


def blocks(texts: Sequence[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in consecutive runs of about ``block_bytes``; null is empty."""
    size, run = 0, []
    for text in texts:
        data = text.encode("utf-8", "replace") if text else b""
        if run and size + len(data) > block_bytes:
            yield run
            size, run = 0, []
        run.append(data)
        size += len(data) + 1
    if run:
        yield run


class Words:
    """Words of a run of documents, in text order.

    ``starts`` and ``stops`` delimit them in ``data``; those of document ``i``
    are ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, run: Sequence[bytes], letters: np.ndarray = UNSPACED):
        self.data = np.frombuffer(b" ".join([b"", *run, b""]), dtype=np.uint8)
        inside = letters[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.stops = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, np.cumsum([1] + [len(x) + 1 for x in run]))

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        up, down = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWER[self.data].astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=sums[1:])
        return sums, down

    def hash(self, start: np.ndarray, stop: np.ndarray, kind: int = 0) -> np.ndarray:
        """Hashes of the stretches ``data[start:stop]``; each ``kind`` has its own."""
        sums, down = self._sums
        return mix((sums[stop] - sums[start]) * down[start] + np.uint64(kind * BASE % (1 << 64)))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash(self.starts, self.stops)

    def owners(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in text order; of fewer words, one run of them all."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i : len(words) - n + 1 + i]
    return mix(total)
