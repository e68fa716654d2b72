"""Words, spans and their hashes for many texts at once, with numpy.

A column of texts is read as one UTF-8 buffer.  Every span of it can be hashed
in constant time from prefix sums of a polynomial modulo 2**64 with random
byte values, so a batch of texts costs a few passes over its bytes.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text has no bytes and no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in runs of about this many bytes, to keep arrays small.
RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240229)
_EXACT = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` places."""
    if len(_powers[0]) < n:
        size = max(n, RUN_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    return h


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a column of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


class Run:
    """Some consecutive texts: ``data`` holds their bytes, ``offsets`` their limits, ``first`` the index of the first."""

    def __init__(self, first: int, offsets: np.ndarray, data: np.ndarray, fold_case: bool):
        self.first, self.offsets, self.data = first, offsets, data
        forward, self._back = _power_tables(len(data) + 1)
        values = (_FOLDED if fold_case else _EXACT)[data]
        values *= forward[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def rolling(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position of the buffer, text limits ignored."""
        n = max(0, len(self.data) - length + 1)
        return mixed((self._sums[length : length + n] - self._sums[:n]) * self._back[:n])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the number of words before it (one more entry at the end)."""
        inside = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside
        starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
        after = np.append(inside[1:], False) if len(inside) else inside
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def runs(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> Iterator[Run]:
    """The texts in runs of about ``RUN_BYTES``; A-Z hash as a-z if ``fold_case``."""
    offsets, data = utf8(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield Run(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]], fold_case)
        first = last


def word_grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from every position of a word-hash array, text limits ignored."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out += words[k : k + count] * _PLACES[k]
    return mixed(out)


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> pa.Array:
    """Words of a byte buffer joined by single spaces; text ``i`` takes the words ``limits[i]`` to ``limits[i + 1]``."""
    sizes = ends - starts + 1
    at = np.append(0, np.cumsum(sizes))
    source = np.arange(at[-1]) - np.repeat(at[:-1] - starts, sizes)
    out = np.append(data, np.uint8(0x20))[np.minimum(source, len(data))]
    out[at[1:] - 1] = 0x20
    filled = np.diff(limits) > 0
    out = np.delete(out, at[limits[1:][filled]] - 1)
    offsets = at[limits] - np.append(0, np.cumsum(filled))
    return pa.Array.from_buffers(pa.large_string(), len(filled), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
