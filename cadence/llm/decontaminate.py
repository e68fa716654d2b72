"""Finds passages of a benchmark in documents, also edited ones.

All n-grams of each item serve as seeds, as an edit can break any of them.
Where a document has a seed, the passage around it is aligned with the item by
the Smith-Waterman method, word by word.

The benchmark is read in blocks of bounded size; each block is compared with
all documents in one scan.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import tokens
from cadence.llm.blocks import joined

SEED_WORDS = 3
BLOCK_BYTES = 4 << 20
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
FOUND = "id long, row long, item_id long, score double, first_word long, last_word long"


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment of two word sequences: its score, and the first and last word of the passage in it."""
    n = len(passage)
    slope = GAP * np.arange(n + 1)
    above, began = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        step = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        down = above[1:] + GAP
        row = np.zeros(n + 1)
        row[1:] = np.maximum(np.maximum(step, down), 0)
        start = np.arange(n + 1)
        start[1:] = np.where(row[1:] == 0, start[1:], np.where(step >= down, began[:-1], began[1:]))
        # Gaps along the passage: the best cell to the left, less one gap per word.
        lifted = row - slope
        reach = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == reach, np.arange(n + 1), 0))
        above, began = reach + slope, start[source]
        top = int(np.argmax(above))
        if above[top] > best[0]:
            best = (float(above[top]), int(began[top]), top - 1)
    return best


def _word_lists(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    for run in tokens.runs(texts):
        starts, ends, before = run.words()
        hashes = run.hashes(starts, ends)
        yield from (hashes[a:b] for a, b in zip(before[:-1], before[1:]))


def _grams(words: np.ndarray) -> np.ndarray:
    return tokens.word_grams(words, SEED_WORDS)


def _seeds(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the items, sorted, with their item and place."""
    grams = [_grams(words) for words in items]
    hashes = joined(grams, np.uint64)
    order = np.argsort(hashes, kind="stable")
    item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    place = joined([np.arange(len(g)) for g in grams], np.int64)
    return hashes[order], item[order], place[order]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    least_score: float = 0.5,
) -> DataFrame:
    """One row (id, row, item_id, score, first_word, last_word) for each document and benchmark item found in it.

    ``score`` is that of the best alignment divided by the item's number of
    words: 1 for a literal copy, ignoring the case of A-Z.  Rows under
    ``least_score`` are left out.  ``row`` is a hash of id and text, which tells
    apart documents with equal ids; repeated documents give repeated rows.
    Null and empty texts match nothing, nor do items of fewer than ``SEED_WORDS``
    words, or copies that keep no ``SEED_WORDS`` words in a row.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.coalesce(F.col(item_text_column), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size) // BLOCK_BYTES + 1
    found = []
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toArrow()
        words = list(_word_lists(block["text"]))
        seeds = _seeds(words)
        if len(seeds[0]):
            found.append(_aligned(texts, block["item_id"].to_pylist(), words, seeds, least_score))
    rows = functools.reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], FOUND)
    return rows.withColumnRenamed("id", id_column)


def _aligned(
    texts: DataFrame, item_ids: list, items: list[np.ndarray], seeds: tuple[np.ndarray, np.ndarray, np.ndarray], least_score: float
) -> DataFrame:
    hashes, seed_item, seed_place = seeds

    def passages(words: np.ndarray, grams: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """The best alignment of each item that has a seed among ``hits``, places in ``words``."""
        low, high = np.searchsorted(hashes, grams[hits], "left"), np.searchsorted(hashes, grams[hits], "right")
        n = high - low
        seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        for k in np.unique(seed_item[seed]).tolist():
            item, mine = items[k], seed_item[seed] == k
            # So many words can be put into a copy before its score is too low.
            slack = int((1 - least_score) * len(item) / -GAP) + 1
            begins = np.unique(np.repeat(hits, n)[mine] - seed_place[seed[mine]])
            # Passages that overlap are aligned as one.
            cuts = np.flatnonzero(np.diff(begins) > len(item) + 2 * slack) + 1
            best = (0.0, 0, 0)
            for near in np.split(begins, cuts):
                first = max(0, int(near[0]) - slack)
                passage = words[first : int(near[-1]) + len(item) + slack]
                if np.isin(item, passage).sum() >= least_score * len(item):
                    score, a, b = align(item, passage)
                    if score > best[0]:
                        best = (score, first + a, first + b)
            if best[0] >= least_score * len(item):
                yield k, best[0] / len(item), best[1], best[2]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run in tokens.runs(batch.column("text")):
                starts, ends, before = run.words()
                words = run.hashes(starts, ends)
                grams = tokens.word_grams(words, SEED_WORDS)
                slot = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
                hits = np.flatnonzero(hashes[slot] == grams)
                text = np.searchsorted(before, hits, "right") - 1
                for t in np.unique(text).tolist():
                    a, b = before[t], before[t + 1]
                    rows.extend((run.first + t, *x) for x in passages(words[a:b], grams[a:b], hits[text == t] - a))
            picked = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(picked),
                    "row": batch.column("row").take(picked),
                    "item_id": pa.array([item_ids[r[1]] for r in rows], pa.int64()),
                    "score": pa.array([r[2] for r in rows], pa.float64()),
                    "first_word": pa.array([r[3] for r in rows], pa.int64()),
                    "last_word": pa.array([r[4] for r in rows], pa.int64()),
                }
            )

    return texts.select("id", F.xxhash64("id", "text").alias("row"), "text").mapInArrow(search, FOUND)
