"""A Katz backoff bigram model of a corpus, and the probability it gives to texts.

A word follows another with a Good-Turing discounted share of the pairs counted,
or, if the pair is new, with its own probability times a backoff weight.  The
weight of each word makes its successors sum to one.

The model lies in tables partitioned by a hash of the word, as packed numbers:
``words`` (keys, counts), and for pairs ``contexts`` (the first words),
``n_next`` and ``next``, ``counts`` (their successors).  A text's pairs are
looked up block by block.  Words so frequent that their pairs would fill one
partition, at most ``HOT_SHARE``, are spread over all of them.

Texts are words and one end; the end also stands before the first word.
Successors of a word are told apart by 32 bits of their hash.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cadence.llm import blocks, tokens
from cadence.llm.blocks import joined, packed, unpacked

END = np.uint64(0x5851F42D4C957F2D)
HOT_SHARE = 1000
# Texts that fill more than the least number of blocks are scored in this many rounds, each of which shuffles its share.
ROUNDS = 4
# Counts above this are not discounted.
LARGE = 5
PAIRS = "bucket long, contexts binary, n_next binary, next binary, counts binary"


@dataclasses.dataclass
class Model:
    """Tables and totals of a model; ``hot`` maps spread words to their backoff weight, as a logarithm."""

    words: DataFrame
    pairs: DataFrame
    weights: DataFrame
    bits: int
    n_tokens: int
    n_words: int
    discounts: np.ndarray
    hot: dict[int, float]

    @property
    def total(self) -> float:
        """What (count + 0.5) of a word is divided by; one unknown word is counted in."""
        return self.n_tokens + 0.5 * (self.n_words + 1)


def sequences(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of all texts in a row, each text with its end, and the number of tokens of each."""
    parts, sizes = [], []
    for run in tokens.runs(texts):
        starts, ends, before = run.words()
        n = np.diff(before)
        row = np.empty(len(starts) + len(run), np.uint64)
        row[np.arange(len(starts)) + np.repeat(np.arange(len(run)), n)] = run.hashes(starts, ends)
        row[before[1:] + np.arange(len(run))] = END
        parts.append(row), sizes.append(n + 1)
    return joined(parts, np.uint64), joined(sizes, np.int64)


def _pairs(row: np.ndarray, hot: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a token row by bucket, context and successor, with counts, and where each token's pair is."""
    context = np.append(END, row[:-1]) if len(row) else row
    known, rank = np.unique(context, return_inverse=True)
    order, first, key = _sorted_pairs(rank, (row >> np.uint64(32)).astype(np.uint32))
    context, after = known[(key >> np.uint64(32)).astype(np.int64)], key.astype(np.uint32)
    spread = np.isin(known, hot)[(key >> np.uint64(32)).astype(np.int64)]
    home = np.where(spread, tokens.mixed(context + after), context) >> np.uint64(64 - bits)
    by_home = np.argsort(home.astype(np.uint16) if bits <= 16 else home, kind="stable")
    place = np.empty(len(key), np.int64)
    place[by_home] = np.arange(len(key))
    slot = np.empty(len(row), np.int64)
    slot[order] = np.repeat(place, np.diff(np.append(first, len(row))))
    return home[by_home], context[by_home], after[by_home], slot


def _sorted_pairs(rank: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of pairs by the rank of their context, then by successor; where each distinct pair begins in it; and these pairs, as one number each."""
    key = rank.astype(np.uint64) << np.uint64(32) | after
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return order, first, key[first]


def _pair_columns(home: np.ndarray, context: np.ndarray, after: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    cuts = np.append(np.flatnonzero(np.append(True, home[1:] != home[:-1])), len(home)) if len(home) else np.zeros(1, np.int64)
    spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    firsts = [np.flatnonzero(np.append(True, context[s][1:] != context[s][:-1])) for s in spans]
    return {
        "bucket": pa.array(home[cuts[:-1]].astype(np.int64)),
        "contexts": packed([context[s][f] for s, f in zip(spans, firsts)]),
        "n_next": packed([np.diff(np.append(f, s.stop - s.start)).astype(np.uint32) for s, f in zip(spans, firsts)]),
        "next": packed([after[s] for s in spans]),
        "counts": packed([counts[s].astype(np.uint32) for s in spans]),
    }


def _ask(keys: np.ndarray, bits: int, width: int, kind: type) -> dict[str, pa.Array]:
    at = blocks.limits(keys, bits, width)
    full = np.flatnonzero(np.diff(at))
    return {"bucket": pa.array(full, pa.int64()), "keys": packed([keys[at[b] : at[b + 1]].astype(kind) for b in full])}


def _looked_up(asked: DataFrame, words: DataFrame, kind: type) -> DataFrame:
    """(asker, bucket, counts) for rows (asker, bucket, keys); short keys get the sums of (count + 0.5) of all words they begin."""

    def find(asks: pa.Table, table: pa.Table) -> pa.Table:
        known, counts = joined(unpacked(table["keys"], np.uint64), np.uint64), joined(unpacked(table["counts"], np.int64), np.int64)
        found = []
        for keys in unpacked(asks["keys"], kind):
            if kind is np.uint64:
                slot = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
                found.append(np.where(known[slot] == keys, counts[slot], 0) if len(known) else np.zeros(len(keys), np.int64))
            else:
                sums = np.append(0, np.cumsum(counts + 0.5))
                low = keys.astype(np.uint64) << np.uint64(32)
                a, b = np.searchsorted(known, low), np.searchsorted(known, low | np.uint64(0xFFFFFFFF), "right")
                found.append(sums[b] - sums[a])
        return pa.table({"asker": asks["asker"], "bucket": asks["bucket"], "counts": packed(found)})

    return asked.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInArrow(find, "asker long, bucket long, counts binary")


def _discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing discounts of the counts 0 to ``LARGE`` (0 is unused), from how many pairs have the counts 1 to ``LARGE`` + 1.

    Where a small corpus gives none between 0 and 1, r / (r + 0.5) is used.
    """
    r = np.arange(1, LARGE + 1)
    n = np.array(seen, float)
    with np.errstate(all="ignore"):
        common = (LARGE + 1) * n[LARGE] / n[0]
        found = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common)
    return np.append(1.0, np.where((found > 0) & (found < 1), found, r / (r + 0.5)))


def _shares(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= LARGE, discounts[np.minimum(counts, LARGE)], 1.0)


def train(docs: DataFrame, text_column: str = "text") -> Model:
    """Count words and pairs of all texts, A-Z as a-z, and weigh them.  Null texts are empty."""
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(blocks.LEAST_BLOCKS - 1, int(size) // blocks.BLOCK_BYTES).bit_length()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(sequences(batch.column("text"))[0], return_counts=True)
            at = blocks.limits(keys, bits)
            full = np.flatnonzero(np.diff(at))
            found = {**_ask(keys, bits, 64, np.uint64), "counts": packed([counts[at[b] : at[b + 1]] for b in full])}
            yield pa.RecordBatch.from_pydict(found)

    def add_words(parts: pa.Table) -> pa.Table:
        keys, which = np.unique(joined(unpacked(parts["keys"], np.uint64), np.uint64), return_inverse=True)
        counts = np.bincount(which, joined(unpacked(parts["counts"], np.int64), np.int64)).astype(np.int64)
        top = np.argsort(-counts)[:HOT_SHARE]
        often = [{"word": w, "n": n} for w, n in zip(keys[top].view(np.int64).tolist(), counts[top].tolist())]
        return pa.table(
            {
                "bucket": parts["bucket"][:1],
                "keys": packed([keys]),
                "counts": packed([counts]),
                "n_tokens": pa.array([counts.sum()], pa.int64()),
                "n_words": pa.array([len(keys)], pa.int64()),
                "top": pa.array([often], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
            }
        )

    words = texts.mapInArrow(count_words, "bucket long, keys binary, counts binary").groupBy("bucket")
    words = words.applyInArrow(add_words, "bucket long, keys binary, counts binary, n_tokens long, n_words long, top array<struct<word:long,n:long>>")
    words = blocks.stored(words, "katz-words")
    n_tokens, n_words = words.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    n_tokens, n_words = n_tokens or 0, n_words or 0
    hot_rows = words.select(F.inline("top")).where(F.col("n") > n_tokens / HOT_SHARE).collect()
    hot_counts = {r["word"]: r["n"] for r in hot_rows}
    hot = np.array(list(hot_counts), np.int64).view(np.uint64)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, context, after, slot = _pairs(sequences(batch.column("text"))[0], hot, bits)
            yield pa.RecordBatch.from_pydict(_pair_columns(home, context, after, np.bincount(slot, minlength=len(home))))

    def add_pairs(parts: pa.Table) -> pa.Table:
        n_next = joined(unpacked(parts["n_next"], np.uint32), np.uint32)
        known, rank = np.unique(joined(unpacked(parts["contexts"], np.uint64), np.uint64), return_inverse=True)
        after, counts = (joined(unpacked(parts[k], np.uint32), np.uint32) for k in ("next", "counts"))
        order, first, key = _sorted_pairs(np.repeat(rank, n_next), after)
        context, after = known[(key >> np.uint64(32)).astype(np.int64)], key.astype(np.uint32)
        counts = np.add.reduceat(counts[order].astype(np.int64), first)
        seen = np.bincount(np.minimum(counts, LARGE + 2), minlength=LARGE + 3)[1 : LARGE + 2]
        home = np.full(len(first), parts["bucket"][0].as_py())
        return pa.table({**_pair_columns(home, context, after, counts), "seen": pa.array([seen.tolist()], pa.list_(pa.int64()))})

    pairs = texts.select("text").mapInArrow(count_pairs, PAIRS).groupBy("bucket").applyInArrow(add_pairs, PAIRS + ", seen array<long>")
    pairs = blocks.stored(pairs, "katz-pairs")
    seen = pairs.agg(*(F.sum(F.col("seen")[k]) for k in range(LARGE + 1))).first()
    model = Model(words, pairs.drop("seen"), pairs, bits, n_tokens, n_words, _discounts([x or 0 for x in seen]), {})
    return _weighed(model, hot_counts)


def _weighed(model: Model, hot_counts: dict[int, int]) -> Model:
    """The model with backoff weights: what discounts leave, over the probability of all words never seen next."""
    bits, total, discounts = model.bits, model.total, model.discounts

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, after in zip(batch.column("bucket").to_pylist(), unpacked(batch.column("next"), np.uint32)):
                asked = _ask(np.unique(after).astype(np.uint64), bits, 32, np.uint32)
                yield pa.RecordBatch.from_pydict({"asker": pa.array([bucket] * len(asked["bucket"]), pa.int64()), **asked})

    def weigh(pairs: pa.Table, found: pa.Table) -> pa.Table:
        context, n_next = unpacked(pairs["contexts"], np.uint64)[0], unpacked(pairs["n_next"], np.uint32)[0].astype(np.int64)
        after, counts = (unpacked(pairs[k], np.uint32)[0] for k in ("next", "counts"))
        lower = joined(unpacked(found.sort_by("bucket")["counts"], np.float64), np.float64)[np.unique(after, return_inverse=True)[1]]
        first = np.cumsum(n_next) - n_next
        used, lower, n = (np.add.reduceat(x, first) for x in (_shares(counts, discounts), lower, counts.astype(np.int64)))
        hot = np.isin(context.view(np.int64), np.array(list(hot_counts), np.int64))
        with np.errstate(all="ignore"):
            weights = np.log10((1 - used / (n + 1)) / np.maximum(1 - lower / total, 1e-12))
        sums = [{"word": w, "used": u, "lower": q} for w, u, q in zip(context[hot].view(np.int64).tolist(), used[hot].tolist(), lower[hot].tolist())]
        kind = pa.list_(pa.struct([("word", pa.int64()), ("used", pa.float64()), ("lower", pa.float64())]))
        return pa.table({"bucket": pairs["bucket"], "weights": packed([weights]), "sums": pa.array([sums], kind)})

    asked = model.pairs.select("bucket", "next").mapInArrow(ask, "asker long, bucket long, keys binary")
    found = _looked_up(asked, model.words, np.uint32)
    weights = model.pairs.groupBy("bucket").cogroup(found.groupBy("asker"))
    weights = weights.applyInArrow(weigh, "bucket long, weights binary, sums array<struct<word:long,used:double,lower:double>>")
    weights = blocks.stored(weights, "katz-weights")
    hot = weights.select(F.inline("sums")).groupBy("word").agg(F.sum("used").alias("used"), F.sum("lower").alias("lower")).collect()
    left = {r["word"]: (1 - r["used"] / (hot_counts[r["word"]] + 1)) / max(1 - r["lower"] / total, 1e-12) for r in hot}
    return dataclasses.replace(model, weights=weights.drop("sums"), hot={w: float(np.log10(x)) for w, x in left.items()})


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(document, n_tokens, n_known, base_score, score) for each row of ``docs``.

    ``score`` is the logarithm to base 10 of the text's probability;
    ``base_score`` that of its words alone, each (count + 0.5) / ``total``, and
    ``n_known`` counts tokens that the model has seen.  A null text is an end
    alone.  The struct ``document`` has the columns ``carry``.

    Blocks are scored in rounds whose results are stored, so that questions and
    answers of a part of the texts only are on disk at a time.
    """
    dealt, block_bits = blocks.deal(docs, id_column, text_column, F.struct(*carry).alias("document"))
    rounds = 1 if 1 << block_bits <= blocks.LEAST_BLOCKS else ROUNDS
    shares = [dealt.where(F.col("block") % rounds == k) for k in range(rounds)]
    return reduce(DataFrame.unionByName, [blocks.stored(_scored(share, model), "katz-scores", "zstd") for share in shares])


def _scored(dealt: DataFrame, model: Model) -> DataFrame:
    """The scores of all texts in some blocks."""
    bits, total, discounts = model.bits, model.total, model.discounts
    hot = np.sort(np.array(list(model.hot), np.int64).view(np.uint64))
    hot_weights = np.array([model.hot[w] for w in hot.view(np.int64).tolist()])

    def ask_words(key: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        asked = _ask(np.unique(sequences(texts["text"])[0]), bits, 64, np.uint64)
        return pa.table({"asker": pa.array([key[0].as_py()] * len(asked["bucket"]), pa.int64()), **asked})

    def ask_pairs(key: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        home, context, after, _ = _pairs(sequences(texts["text"])[0], hot, bits)
        asked = _pair_columns(home, context, after, np.zeros(len(home)))
        del asked["counts"]
        return pa.table({"asker": pa.array([key[0].as_py()] * len(asked["bucket"]), pa.int64()), **asked})

    def find_pairs(asks: pa.Table, table: pa.Table) -> pa.Table:
        if len(table):
            known, n_next, weights = (unpacked(table[k], t)[0] for k, t in (("contexts", np.uint64), ("n_next", np.uint32), ("weights", np.float64)))
            after, counts = (unpacked(table[k], np.uint32)[0] for k in ("next", "counts"))
        else:
            known, n_next, weights, after, counts = (np.zeros(0, t) for t in (np.uint64, np.uint32, np.float64, np.uint32, np.uint32))
        own = (np.repeat(np.arange(len(known), dtype=np.uint64), n_next) << np.uint64(32)) | after
        found, backoff = [], []
        for context, n, asked in zip(*(unpacked(asks[k], t) for k, t in (("contexts", np.uint64), ("n_next", np.uint32), ("next", np.uint32)))):
            if not len(known):
                found.append(np.zeros(len(asked), np.uint32)), backoff.append(np.zeros(len(context)))
                continue
            slot = np.minimum(np.searchsorted(known, context), len(known) - 1)
            hit = known[slot] == context
            keys = (np.repeat(slot.astype(np.uint64), n) << np.uint64(32)) | asked
            at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            found.append(np.where((own[at] == keys) & np.repeat(hit, n), counts[at], 0).astype(np.uint32))
            backoff.append(np.where(hit, weights[slot], 0.0))
        return pa.table({"asker": asks["asker"], "bucket": asks["bucket"], "counts": packed(found), "weights": packed(backoff)})

    def evaluate(texts: pa.Table, found: pa.Table) -> pa.Table:
        row, sizes = sequences(texts["text"])
        found = found.sort_by("bucket")
        of_words, of_pairs = found.filter(pc.is_null(found["weights"])), found.filter(pc.is_valid(found["weights"]))
        count = joined(unpacked(of_words["counts"], np.int64), np.int64)[np.unique(row, return_inverse=True)[1]]
        lower = np.log10((count + 0.5) / total) if total else np.zeros(len(row))
        home, context, after, slot = _pairs(row, hot, bits)
        starts = np.append(True, (context[1:] != context[:-1]) | (home[1:] != home[:-1]))
        weight = joined(unpacked(of_pairs["weights"], np.float64), np.float64)[np.cumsum(starts) - 1]
        if len(hot):
            at = np.minimum(np.searchsorted(hot, context), len(hot) - 1)
            weight = np.where(hot[at] == context, hot_weights[at], weight)
        pair = joined(unpacked(of_pairs["counts"], np.uint32), np.uint32)[slot]
        previous = np.append(0, count[:-1])
        previous[np.append(0, np.cumsum(sizes)[:-1])] = count[np.cumsum(sizes) - 1]  # an end stands before each text
        with np.errstate(all="ignore"):
            seen = np.log10(_shares(pair, discounts) / (previous + 1))
        value = np.where(pair > 0, seen, weight[slot] + lower)
        first = np.cumsum(sizes) - sizes
        sums = {"n_known": np.add.reduceat((count > 0).astype(np.int64), first), "base_score": np.add.reduceat(lower, first), "score": np.add.reduceat(value, first)}
        return pa.table({"document": texts["document"], "n_tokens": pa.array(sizes), **{k: pa.array(v) for k, v in sums.items()}})

    word_counts = _looked_up(dealt.groupBy("block").applyInArrow(ask_words, "asker long, bucket long, keys binary"), model.words, np.uint64)
    asked = dealt.groupBy("block").applyInArrow(ask_pairs, "asker long, bucket long, contexts binary, n_next binary, next binary")
    table = model.pairs.join(model.weights, "bucket")
    pair_counts = asked.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(find_pairs, "asker long, bucket long, counts binary, weights binary")
    found = word_counts.withColumn("weights", F.lit(None).cast("binary")).unionByName(pair_counts)
    kinds = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    return dealt.groupBy("block").cogroup(found.groupBy("asker")).applyInArrow(evaluate, StructType([dealt.schema["document"], *kinds]))
