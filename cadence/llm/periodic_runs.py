"""Passages that go on repeating themselves: all maximal runs of each text's words.

A run is a stretch of words that equals itself shifted by its period, such as a
menu pasted three times or a sentence in a loop.  Each run is found by seed and
extend on diagonals.  A run of period q matches itself at lag q over at least q
words, so some seed, a gram of ``b`` words that starts at a multiple of ``b``,
lies inside that overlap whenever q >= 2b.  Seeds are paired with the other
occurrences of their gram at lags from 2b to 4b, for b = 2, 4, 8 and so on.  A
text of n words thus has at most 2n pairs for each b, however repetitive it is.

Along one lag, a seed that begins where the matches so far reach is covered and
is not extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.llm import tokens

LEAST_WORDS = 12
FOUND = "runs array<struct<start: long, length: long, period: long>>, n_words long, collapsed string"


def _named(keys: np.ndarray) -> np.ndarray:
    """A number for each key that occurs twice or more, and -1 for the others."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(counts[which] > 1, which, -1)


def _seed_pairs(names: np.ndarray, b: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place), sorted, of each seed of ``b`` words that occurs again at a lag from ``low`` to below ``high``."""
    width = len(names) + 1
    live = np.flatnonzero(names >= 0)
    places = np.sort(names[live] * width + live)
    seeds = live[live % b == 0]
    base = names[seeds] * width + seeds
    room = width - 1 - seeds
    first = np.searchsorted(places, base + np.minimum(low, room))
    count = np.searchsorted(places, base + np.minimum(high, room)) - first
    again = np.arange(count.sum()) + np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count)
    seed = np.repeat(seeds, count)
    pairs = np.sort((places[again] % width - seed) * width + seed)
    return pairs // width, pairs % width


def maximal_runs(words: np.ndarray, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs of at least ``least_words`` (6 or more) words and two periods.

    ``words`` are numbers that are equal for equal words of one text, and
    differ between texts.  Runs are sorted by start, then period.
    """
    n = len(words)
    # Names of the grams of b words from each place; the place after the end matches nothing.
    names = {1: np.append(_named(words), -1)}
    found = [np.zeros((3, 0), np.int64)]
    b, low = 2, 1
    while low <= n // 2 and (names[b // 2] >= 0).any():
        half = names[b // 2]
        names[b] = np.full(n + 1, -1)
        pairs = np.flatnonzero((half[: n - b // 2] >= 0) & (half[b // 2 : n] >= 0))
        names[b][pairs] = _named(half[pairs] * (n + 1) + half[pairs + b // 2])
        lag, seed = _seed_pairs(names[b], b, low, 4 * b)
        # Seeds next to each other on a lag lie in one match: the first and the last of them are extended.
        begins = np.append(True, (np.diff(lag) != 0) | (np.diff(seed) != b))[: len(lag)]
        lag, start = lag[begins], seed[begins]
        end = seed[np.append(begins[1:], True)[: len(seed)]] + b
        c = b // 2
        while c:
            more = (names[c][np.minimum(end + lag, n)] >= 0) & (names[c][np.minimum(end, n)] == names[c][np.minimum(end + lag, n)])
            end = end + c * more
            before = np.maximum(start - c, 0)
            more = (start >= c) & (names[c][before] >= 0) & (names[c][before] == names[c][before + lag])
            start = start - c * more
            c //= 2
        long = end - start + lag >= np.maximum(least_words, 2 * lag)
        found.append(np.stack([start, end + lag, lag])[:, long])
        b, low = 2 * b, 4 * b
    start, end, period = np.concatenate(found, axis=1)
    # A stretch of period q also has the periods 2q, 3q and so on; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def periodic_runs(docs: DataFrame, text_column: str = "text", carry: tuple[str, ...] = ("doc_id",), least_words: int = LEAST_WORDS) -> DataFrame:
    """(document, runs, n_words, collapsed) for each row of ``docs``.

    ``runs`` holds every maximal run by start, then period: the number of its
    first word, its length in words and its smallest period.  ``collapsed`` is
    the text with one period of each run left, its words joined by single
    spaces.  The columns ``carry`` are kept in the struct ``document``, so their
    names can't clash.  A null text, or one without words, has no runs and
    collapses to an empty text.  Each row is read alone and whole; a worker
    needs memory in proportion to the longest text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in tokens.runs(batch.column("text"), fold_case=False):
                starts, ends, before = run.words()
                own = np.repeat(tokens.mixed(np.arange(1, len(run) + 1, dtype=np.uint64)), np.diff(before))
                start, end, period = maximal_runs(run.hashes(starts, ends) ^ own, least_words)
                which = np.searchsorted(before, start, "right") - 1
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.cumsum(change[:-1]) == 0
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - before[which], end - start, period)], ["start", "length", "period"])
                offsets = pa.array(np.searchsorted(which, np.arange(len(run) + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {
                        "document": batch.column("document").slice(run.first, len(run)),
                        "runs": pa.ListArray.from_arrays(offsets, runs),
                        "n_words": pa.array(np.diff(before), pa.int64()),
                        "collapsed": tokens.join_words(run.data, starts[kept], ends[kept], np.append(0, np.cumsum(kept))[before]).cast(pa.string()),
                    }
                )

    rows = docs.select(F.struct(*carry).alias("document"), F.col(text_column).alias("text"))
    return rows.mapInArrow(find, StructType([rows.schema["document"], *StructType.fromDDL(FOUND)]))
