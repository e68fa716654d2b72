"""Phrases whose words belong together, found over all texts with bounded memory.

A text is cut at punctuation and line ends into pieces, and a phrase is a run of
words within a piece.  Two passes find every phrase that is frequent in its
group of texts, such as those of one language:

1. Each block of texts sends its phrases, as short hashes with counts, to the
   buckets of the key space.  A bucket merges them into one Misra-Gries summary
   with more counters than its mass divided by the least count, so every
   frequent phrase survives, along with some others.
2. Each block counts the survivors among its phrases, and the counts are summed
   by the phrases' words.

A phrase is only as frequent as its parts.  So the first pass takes words first,
then pairs of the words left, then longer phrases whose pairs are all left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import blocks, tokens

LONGEST = 5
LEAST_COUNT = 100
# Bits of a hash that tell the phrases of one bucket apart in the first pass.  Phrases that share them count as one there.
KEY_BITS = 24

# What the bytes of a text are: part of a word, white space between words, or the end of a piece.
_WORD, _SPACE, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _SPACE
_KINDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = _BREAK


class _Phrases:
    """The words of consecutive texts, and the hashes of all phrases by length."""

    def __init__(self, run: tokens.Run, groups: np.ndarray, longest: int):
        inside = np.append(_KINDS[run.data] == _WORD, False)
        edge = np.zeros(len(run.data) + 1, bool)
        edge[run.offsets] = True
        self.data = run.data
        self.starts = np.flatnonzero(inside & (~np.append(False, inside[:-1]) | edge))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge[1:])) + 1
        self.text = np.searchsorted(run.offsets, self.starts, "right") - 1
        self.group = groups[self.text]
        breaks = np.append(0, np.cumsum(_KINDS[run.data] == _BREAK))[self.starts]
        piece = np.cumsum(np.append(0, (np.diff(breaks) > 0) | (np.diff(self.text) > 0)))[: len(self.starts)]
        words = run.hashes(self.starts, self.ends)
        # For each length, the places where a phrase begins and its hash.
        self.by_length = []
        for n in range(1, longest + 1):
            at = np.flatnonzero(piece[: max(0, len(piece) - n + 1)] == piece[n - 1 :]) if len(piece) >= n else np.zeros(0, np.int64)
            self.by_length.append((at, tokens.mixed(tokens.word_grams(words, n)[at] + self.group[at] * np.uint64(2 * n + 1))))


def _phrases(texts: pa.Table, longest: int) -> list[_Phrases]:
    """The phrases of a block of texts; groups are numbered by the hash of their name."""
    found = []
    for run in tokens.runs(texts["text"]):
        groups = texts["group_key"].slice(run.first, len(run)).to_numpy().astype(np.uint64)
        found.append(_Phrases(run, groups, longest))
    return found


def _all_hashes(found: list[_Phrases], n: int) -> np.ndarray:
    return blocks.joined([p.by_length[n - 1][1] for p in found], np.uint64)


def _packed_keys(keys: np.ndarray) -> bytes:
    """The low ``KEY_BITS`` bits of each key."""
    return keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : KEY_BITS // 8].tobytes()


def _unpacked_keys(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) * 8 // KEY_BITS, 4), np.uint8)
    out[:, : KEY_BITS // 8] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BITS // 8)
    return out.view("<u4").ravel()


class _Survivors:
    """The keys that a block got back from the buckets."""

    def __init__(self, known: pa.Table, bits: int):
        keys = [_unpacked_keys(k).astype(np.uint64) | np.uint64(b << KEY_BITS) for b, k in zip(known["bucket"].to_pylist(), known["keys"].to_pylist())]
        self.keys = np.sort(blocks.joined(keys, np.uint64))
        self.shift = np.uint64(64 - KEY_BITS - bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), bool)
        short = hashes >> self.shift
        return self.keys[np.minimum(np.searchsorted(self.keys, short), len(self.keys) - 1)] == short


def merged_summary(keys: list[np.ndarray], counts: list[np.ndarray], least: int) -> np.ndarray:
    """Keys left in a Misra-Gries summary of counted keys, sorted; no key that occurs ``least`` times or more is lost.

    The summary has more counters than all counts divided by ``least``.  When
    more keys are in it, the largest count that has no counter is taken off all.
    """
    capacity = int(sum(int(c.sum()) for c in counts)) // least + 1
    held, left = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    waiting: list[int] = []

    def merge() -> tuple[np.ndarray, np.ndarray]:
        found, which = np.unique(np.concatenate([held, *(keys[i] for i in waiting)]), return_inverse=True)
        total = np.bincount(which, np.concatenate([left, *(counts[i] for i in waiting)])).astype(np.int64)
        if len(found) > capacity:
            total -= np.partition(total, len(total) - capacity - 1)[len(total) - capacity - 1]
        return found[total > 0], total[total > 0]

    size = 0
    for i, part in enumerate(keys):
        waiting.append(i)
        size += len(part)
        if size >= capacity:
            held, left = merge()
            waiting, size = [], 0
    return merge()[0] if waiting else held


def frequent_phrases(docs: DataFrame, group_column: str, id_column: str = "doc_id", text_column: str = "text", longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """(group, phrase, n_words, n) of each phrase of up to ``longest`` words that occurs ``least`` times or more in its group.

    Words are compared with A-Z lower-cased and joined by single spaces.  One
    more row for each group, with a null phrase and ``n_words`` 0, has the
    number of all its words.  Groups without words have no rows.  Null texts are
    empty, null groups are a group, and each of several equal rows counts.
    """
    group = F.col(group_column).alias("group")
    dealt, bits = blocks.deal(docs, id_column, text_column, group, F.xxhash64(group_column).alias("group_key"))
    texts = dealt.groupBy("block")

    def merge(sent: pa.Table) -> pa.Table:
        keys = [_unpacked_keys(k) for k in sent["keys"].to_pylist()]
        left = merged_summary(keys, blocks.unpacked(sent["counts"], np.uint32), least)
        kept = [_packed_keys(k[np.isin(k, left, assume_unique=True)]) for k in keys]
        return pa.table({"block": sent["block"], "bucket": sent["bucket"], "keys": pa.array(kept, pa.binary())})

    def survivors(lengths: range, known: DataFrame | None = None, known_length: int = 0) -> DataFrame:
        """Keys that may be frequent among the phrases of some lengths whose parts of ``known_length`` words all are."""

        def send(key: tuple[pa.Scalar], texts: pa.Table, known: pa.Table | None = None) -> pa.Table:
            hashes = []
            common = None if known is None else _Survivors(known, bits)
            for part in _phrases(texts, lengths[-1]):
                if common is not None:
                    at, h = part.by_length[known_length - 1]
                    gaps = np.ones(len(part.starts) + 1, np.int64)
                    gaps[at[common.holds(h)]] = 0
                    gaps = np.append(0, np.cumsum(gaps))
                for n in lengths:
                    at, h = part.by_length[n - 1]
                    hashes.append(h if common is None else h[gaps[at + n - known_length + 1] == gaps[at]])
            keys, counts = np.unique(blocks.joined(hashes, np.uint64) >> np.uint64(64 - KEY_BITS - bits), return_counts=True)
            at = blocks.limits(keys, bits, KEY_BITS + bits)
            full = np.flatnonzero(np.diff(at))
            return pa.table(
                {
                    "bucket": pa.array(full, pa.int64()),
                    "block": pa.array(np.full(len(full), key[0].as_py()), pa.int64()),
                    "keys": pa.array([_packed_keys(keys[at[b] : at[b + 1]]) for b in full], pa.binary()),
                    "counts": blocks.packed([counts[at[b] : at[b + 1]].astype(np.uint32) for b in full]),
                }
            )

        schema = "bucket long, block long, keys binary, counts binary"
        if known is None:
            sent = texts.applyInArrow(lambda key, texts: send(key, texts), schema)
        else:
            sent = texts.cogroup(known.groupBy("block")).applyInArrow(lambda key, texts, known: send(key, texts, known), schema)
        return sent.groupBy("bucket").applyInArrow(merge, "block long, bucket long, keys binary")

    def count(key: tuple[pa.Scalar], texts: pa.Table, known: pa.Table) -> pa.Table:
        common = _Survivors(known, bits)
        names = dict(zip(texts["group_key"].to_pylist(), texts["group"].to_pylist()))
        found = _phrases(texts, longest)
        out = {"group": [], "phrase": [], "n_words": [], "n": []}
        groups, n = np.unique(np.concatenate([p.group for p in found] or [np.zeros(0, np.uint64)]).astype(np.int64), return_counts=True)
        out["group"].append(pa.array([names[g] for g in groups.tolist()], pa.string()))
        out["phrase"].append(pa.nulls(len(groups), pa.string()))
        out["n_words"].append(np.zeros(len(groups), np.int64))
        out["n"].append(n)
        for length in range(1, longest + 1):
            hashes = _all_hashes(found, length)
            at = np.flatnonzero(common.holds(hashes))
            _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
            first = at[first]
            order = np.argsort(first)
            first, n = first[order], n[order]
            done = 0
            for part in found:
                begins = part.by_length[length - 1][0]
                mine = slice(*np.searchsorted(first, [done, done + len(begins)]))
                place = begins[first[mine] - done]
                words = (place[:, None] + np.arange(length)).ravel()
                phrases = tokens.join_words(part.data, part.starts[words], part.ends[words], np.arange(len(place) + 1) * length)
                out["group"].append(pa.array([names[g] for g in part.group[place].astype(np.int64).tolist()], pa.string()))
                out["phrase"].append(phrases.cast(pa.string()))
                out["n_words"].append(np.full(len(place), length))
                out["n"].append(n[mine])
                done += len(begins)
        joined = {k: pa.concat_arrays(out[k]) for k in ("group", "phrase")}
        return pa.table({**joined, **{k: pa.array(np.concatenate(out[k]), pa.int64()) for k in ("n_words", "n")}})

    words = survivors(range(1, 2))
    pairs = survivors(range(2, 3), words, 1)
    known = words.union(pairs)
    if longest > 2:
        known = known.union(survivors(range(3, longest + 1), pairs, 2))
    counted = texts.cogroup(known.groupBy("block")).applyInArrow(count, "group string, phrase string, n_words long, n long")
    folded = F.translate("phrase", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("phrase")
    total = counted.groupBy("group", folded, "n_words").agg(F.sum("n").alias("n"))
    return total.where((F.col("n_words") == 0) | (F.col("n") >= least)).withColumnRenamed("group", group_column)


def rank_collocations(phrases: DataFrame, group_column: str, most: int, covered_percent: int = 100) -> DataFrame:
    """The ``most`` best collocations of each group, from the rows of ``frequent_phrases``.

    A phrase of two words or more is cut where its parts explain it best, that
    is where ``1000 * a * n / (l * r)``, rounded down, is smallest: ``a``, ``l``
    and ``r`` count the phrase and its parts, ``n`` all words.  Ties go to the
    first cut.  A phrase is left out if a longer frequent one contains it and
    occurs at least ``covered_percent`` percent as often.  Ranks go by score,
    then by count, then by the phrase's bytes.
    """
    phrases = blocks.stored(phrases.withColumnRenamed(group_column, "group"), "frequent-phrases")
    single = phrases.where("n_words > 0").select("group", "phrase", "n")
    totals = phrases.where("n_words = 0").select("group", F.col("n").alias("total"))
    # Null groups meet as well.
    key = F.xxhash64("group").alias("group_key")
    single, totals = single.select(key, "phrase", "n"), totals.select(key, "total")

    whole = phrases.where("n_words > 1").select("*", key)
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words").cast("int") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - int(n_words))"))
    cuts = cuts.join(single.toDF("group_key", "first", "l"), ["group_key", "first"]).join(single.toDF("group_key", "rest", "r"), ["group_key", "rest"]).join(totals, "group_key")
    score = F.expr("(cast(n as decimal(17)) * cast(1000 * cast(total as decimal(17)) as decimal(20))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    best = cuts.groupBy("group", "group_key", "phrase", "n_words", "n", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = whole.where("n_words > 2").select("group_key", "n", "n_words", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("n_words").cast("int") - 1)).alias("size"))
    inner = inner.select("group_key", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("n_words").cast("int") - F.col("size") + 1)).alias("at"))
    inner = inner.groupBy("group_key", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("n").alias("longer"))
    free = best.join(inner, ["group_key", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))

    order = Window.partitionBy("group_key").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(
        F.col("group").alias(group_column),
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        F.col("n").alias("a"),
        F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"),
        F.col("total").alias("n"),
        F.col("cut.score").alias("score"),
    )
