"""Repeated strings of one length, found by backward extension on a Burrows-Wheeler transform.

The suffixes of a buffer are ordered by their first ``length`` bytes.  From the
intervals of short strings, each step puts every known string in front of every
other: the rows of an interval that a string precedes move, by the last-to-first
mapping, to the interval of the joined string.  Breadth first, all strings of
one length are known before any longer one, so the mapping over that length is
the same for all, and lengths double until the wanted one.  Intervals with a
single row can't lead to a repeated string and are dropped at once.
"""

from __future__ import annotations

import numpy as np

# Ends a piece of text in a buffer; never part of UTF-8.
SEPARATOR = 0xFF


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``text`` by the ``length`` bytes that start there; equal ones in any order.

    Prefix doubling: ranks by the first 8 bytes, then by twice as many, where
    only positions that still share their rank are sorted again.
    """
    n = len(text)
    padded = np.append(text, np.full(8, SEPARATOR, np.uint8))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key)
    key = key[order]
    first = np.ones(n, bool)
    first[1:] = key[1:] != key[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    known = 8
    while known < length:
        step = min(known, length - known)
        single = first & np.append(first[1:], True)
        slots = np.flatnonzero(~single)
        if not len(slots):
            break
        rows = order[slots]
        ahead = rows + step
        key = (rank[rows] << 32) | np.where(ahead < n, rank[np.minimum(ahead, n - 1)], n)
        by = np.argsort(key)
        key = key[by]
        order[slots] = rows[by]
        fresh = np.ones(len(slots), bool)
        fresh[1:] = key[1:] != key[:-1]
        first[slots] = fresh
        rank[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        known += step
    return order


def _repeats(rows: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose keys equal those of a neighbour, and whether each begins an interval."""
    first = np.ones(len(rows) + 1, bool)
    first[1:-1] = False
    for key in keys:
        first[1:-1] |= key[1:] != key[:-1]
    keep = ~(first[:-1] & first[1:])
    return rows[keep], first[:-1][keep]


def repeated(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of strings of ``length`` bytes that occur twice or more.

    Returns their positions, grouped by string, and for each whether it is the
    first of its group.  Strings that hold a separator don't count.
    """
    n = len(text)
    order = suffix_order(text, length)
    row_of = np.empty(n, np.int32)
    row_of[order] = np.arange(n, dtype=np.int32)
    single = text != SEPARATOR
    # Strings of up to 7 bytes are told apart by one number.
    digits = f"{length:b}"
    known = int(digits[:3], 2)
    whole, key = np.zeros(n, bool), np.zeros(n, np.uint64)
    if n >= known:
        whole[: n - known + 1] = True
    for k in range(min(n, known)):
        whole[: n - k] &= single[k:]
        key[: n - k] |= text[k:].astype(np.uint64) << np.uint64(8 * k)

    def to_front(step: int, valid: np.ndarray) -> np.ndarray:
        """For each row, that of the suffix which starts ``step`` bytes earlier; -1 if a separator lies between."""
        at = np.maximum(order - step, 0)
        return np.where((order >= step) & valid[at], row_of[at], np.int32(-1))

    def numbered(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        interval = np.zeros(n, np.int32)
        interval[rows] = np.cumsum(first, dtype=np.int32)
        return interval

    rows = np.flatnonzero(whole[order]).astype(np.int32)
    rows, first = _repeats(rows, key[order[rows]])
    interval, mapping = numbered(rows, first), to_front(known, whole)
    byte, byte_mapping = text[order].astype(np.int16) + 1, to_front(1, single)
    behind = np.zeros(n, np.int32)
    # Each further binary digit of the length doubles the known one, and a 1 adds a byte.
    for digit in digits[3:]:
        for double in (True, False)[: 1 + int(digit)]:
            lead, front = (interval, mapping) if double else (byte, byte_mapping)
            moved = front[rows]
            fits = moved >= 0
            moved = moved[fits]
            behind[moved] = interval[rows[fits]]
            rows = np.flatnonzero(behind).astype(np.int32) if len(moved) > n >> 4 else np.sort(moved)
            after = behind[rows]
            behind[rows] = 0
            often = lead[rows] > 0
            rows, after = rows[often], after[often]
            rows, first = _repeats(rows, after, lead[rows])
            interval, far = numbered(rows, first), mapping[rows]
            mapping = np.full(n, -1, np.int32)
            mapping[rows] = np.where(far >= 0, front[far], -1)
    return order[rows], first
