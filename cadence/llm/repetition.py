"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

A text that repeats itself is rejected when the share of its characters inside
n-grams of words found twice or more, or inside lines seen before, is too high.
Hashes of all n-grams of a batch come from a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadence.llm import tokens

# Highest share of a text's word characters inside repeated n-grams, by words in the n-gram.
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Highest share of its lines, and of its word characters in lines, that equal an earlier line.
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words"]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _covered(keys: np.ndarray, last: np.ndarray, n: int, total: int) -> np.ndarray:
    """Words inside an ``n``-gram that its text has twice or more; ``last`` marks grams that run over the end of their text."""
    change = np.zeros(total + 1, np.int64)
    at = np.flatnonzero(~last)
    hit = at[_repeats(keys[at])]
    change[hit] += 1
    change[hit + n] -= 1
    return np.cumsum(change[:-1]) > 0


def _per_text(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[limits])


def measure(texts: pa.Array, grams: list[int]) -> dict[str, np.ndarray]:
    """Counts for each text: those of ``COUNTS``, and the characters in repeated n-grams of each length."""
    names = COUNTS + [f"gram_chars_{n}" for n in grams]
    out: dict[str, list] = {name: [np.zeros(0, np.int64)] for name in names}
    for run in tokens.runs(texts, fold_case=False):
        starts, ends, before = run.words()
        total = len(starts)
        hashes = run.hashes(starts, ends)
        which = np.repeat(np.arange(len(run), dtype=np.uint64), np.diff(before))
        left = np.repeat(before[1:], np.diff(before)) - np.arange(total)  # words from here to the end of the text
        chars = np.append(0, np.cumsum((run.data & 0xC0) != 0x80))
        lengths = chars[ends] - chars[starts]
        own = tokens.mixed(which + np.uint64(1))

        breaks = np.flatnonzero(run.data == 10)
        line_starts = np.sort(np.append(run.offsets[:-1], breaks + 1))
        line_ends = np.sort(np.append(breaks, run.offsets[1:]))
        first_word, next_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        worded = next_word > first_word
        line_starts, line_ends, first_word, next_word = line_starts[worded], line_ends[worded], first_word[worded], next_word[worded]
        text_of_line = which[first_word].astype(np.int64)
        keys = run.hashes(line_starts, line_ends) ^ own[first_word]
        earlier = np.ones(len(keys), bool)
        earlier[np.unique(keys, return_index=True)[1]] = False
        word_chars = np.append(0, np.cumsum(lengths))
        line_chars = word_chars[next_word] - word_chars[first_word]

        def count(weights: np.ndarray) -> np.ndarray:
            return np.bincount(text_of_line, weights, len(run)).astype(np.int64)

        out["n_words"].append(np.diff(before))
        out["word_chars"].append(_per_text(lengths, before))
        out["n_symbols"].append(_per_text(SYMBOLS[run.data], run.offsets))
        out["n_lines"].append(count(np.ones(len(keys))))
        out["n_dup_lines"].append(count(earlier))
        out["dup_line_chars"].append(count(earlier * line_chars))
        for n in [3, *grams]:
            keys = np.zeros(total, np.uint64)
            keys[: max(0, total - n + 1)] = tokens.word_grams(hashes, n)
            inside = _covered(keys ^ own, left < n, n, total)
            if n == 3:
                out["n_repeat_words"].append(_per_text(inside, before))
            if n in grams:
                out[f"gram_chars_{n}"].append(_per_text(inside * lengths, before))
    return {name: np.concatenate(parts) for name, parts in out.items()}


def repetition_rules(docs: DataFrame, text_column: str = "text", carry: tuple[str, ...] = ("doc_id",), gram_limits: dict[int, float] | None = None) -> DataFrame:
    """Measures and verdict for each row of ``docs``: ``COUNTS``, ``gram_chars_<n>`` and ``repetitive``.

    The columns ``carry`` of each row are kept in the struct ``document``, so
    their names can't clash.  A text is repetitive when it passes one of the
    limits.  A null text, or one without words, has only zeros and is not
    repetitive.  Rows are judged one by one, so repeated rows get equal results.
    """
    limits = GRAM_LIMITS if gram_limits is None else gram_limits
    grams = sorted(limits)
    names = COUNTS + [f"gram_chars_{n}" for n in grams]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column("text"), grams)
            yield pa.RecordBatch.from_pydict({"document": batch.column("document"), **{k: pa.array(found[k], pa.int64()) for k in names}})

    rows = docs.select(F.struct(*carry).alias("document"), F.col(text_column).alias("text"))
    schema = StructType([rows.schema["document"], *(StructField(name, LongType()) for name in names)])
    repetitive = (F.col("n_dup_lines") > LINE_LIMIT * F.col("n_lines")) | (F.col("dup_line_chars") > LINE_CHARS_LIMIT * F.col("word_chars"))
    for n in grams:
        repetitive |= F.col(f"gram_chars_{n}") > limits[n] * F.col("word_chars")
    return rows.mapInArrow(judge, schema).withColumn("repetitive", repetitive)
