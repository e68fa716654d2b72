"""Removes strings that an earlier document has too, found with suffix order and a Burrows-Wheeler transform.

Every string of ``length`` bytes is led by an anchor: its ``ANCHOR_BYTES``
bytes with the least hash.  Equal strings have equal anchors, so a text is cut
where the anchor changes, and pieces meet by anchor in a bucket that holds all
strings equal to theirs.  Pieces whose anchor occurs once are not sent, and a
block sends equal pieces once.  Each bucket searches its pieces for repeated
strings (see ``suffixes``) and returns the least id that has each.

An anchor in a line that many texts have, each with other text around it, would
fill one bucket.  So the strings of anchors that occur more than ``HOT`` times
are sent one by one, as 64-bit hashes, to buckets named by the hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cadence.llm import blocks, tokens
from cadence.llm.suffixes import SEPARATOR, repeated

ANCHOR_BYTES = 16
# An anchor's pieces are kept together up to this count: under 1 MB for strings of 50 bytes.
HOT = 1 << 13
FILTER_BITS = 20
# A bucket is searched in this many parts, so that most lookups stay in the processor's cache.
PART_BITS = 4
# Stands for a missing id: after all others.
NO_ID = np.iinfo(np.int64).max


def pieces(run: tokens.Run, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and anchors of the pieces of all texts of a run.

    Each string of ``length`` bytes that lies within a text is in one piece.
    """
    window = length - ANCHOR_BYTES + 1
    least, size = run.rolling(ANCHOR_BYTES), 1
    while size < window and len(least):
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    n = len(least)
    edge = np.zeros(len(run.data) + 1, bool)
    edge[run.offsets] = True
    crosses = np.ones(n, bool)  # the string would run over the end of its text
    ends = np.repeat(run.offsets[1:], np.diff(run.offsets))[:n]
    np.greater(np.arange(length, n + length), ends, out=crosses)
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | edge[1:n]
    cuts = np.append(np.flatnonzero(new | crosses), n)
    starts = cuts[:-1]
    whole = ~crosses[starts]
    # The least of many hashes is small, so it is mixed again to spread over all buckets.
    return starts[whole], cuts[1:][whole] + length - 1, tokens.mixed(least[starts[whole]])


def _smallest_owners(bucket: pa.Table, length: int) -> pa.Table:
    """For each block, the pieces that hold strings of a smaller id than its largest one with that piece, as spans by owner."""
    numbers: dict[bytes, int] = {}
    sent = [x[:-1].split(bytes([SEPARATOR])) for x in bucket["pieces"].to_pylist()]
    which = [np.array([numbers.setdefault(p, len(numbers)) for p in part]) for part in sent]
    # Pieces that may hold equal strings have equal anchors, and so lie in one part.
    part_of = np.zeros(len(numbers), np.uint8)
    for part, own in zip(which, blocks.unpacked(bucket["parts"], np.uint8)):
        part_of[part] = own
    by_part = np.argsort(part_of, kind="stable")
    place = np.argsort(by_part)
    which = [place[part] for part in which]
    owners = np.full(len(numbers), NO_ID)
    for part, low in zip(which, blocks.unpacked(bucket["low"], np.int64)):
        np.minimum.at(owners, part, low)
    distinct = list(numbers)
    text = np.frombuffer(bytes([SEPARATOR]).join([distinct[k] for k in by_part]) + bytes([SEPARATOR]), np.uint8)
    ends = np.flatnonzero(text == SEPARATOR)
    starts = np.append(0, ends[:-1] + 1)
    owner = np.repeat(owners, ends + 1 - starts)
    cuts = [0, *(ends[np.flatnonzero(np.diff(part_of[by_part]))] + 1), len(text)]
    found = [repeated(text[a:b], length) for a, b in zip(cuts, cuts[1:])]
    at, first = np.concatenate([a + f[0] for a, f in zip(cuts, found)]), np.concatenate([f[1] for f in found])
    if len(at):
        group = np.cumsum(first) - 1
        owner[at] = np.minimum.reduceat(owner[at], np.flatnonzero(first))[group]
    # Strings start at most ``length`` bytes before the end of their piece.
    valid = np.ones(len(text), bool)
    for back in range(length):
        valid[ends - back] = False
    new = np.ones(len(text), bool)
    new[1:] = owner[1:] != owner[:-1]
    new[starts] = True
    new |= np.append(True, ~valid[:-1])
    span_starts = np.flatnonzero(new & valid)
    cuts = np.append(np.flatnonzero(new | ~valid), len(text))
    span_ends = cuts[np.searchsorted(cuts, span_starts, "right")]
    first_span = np.searchsorted(span_starts, np.append(starts, len(text)))
    low = np.minimum.reduceat(owner[span_starts], first_span[:-1])
    out: dict[str, list] = {"keys": [], "n_spans": [], "starts": [], "ends": [], "owners": []}
    keys, high = blocks.unpacked(bucket["keys"], np.uint64), blocks.unpacked(bucket["high"], np.int64)
    for part, key, largest in zip(which, keys, high):
        hit = low[part] < largest
        part, key = part[hit], key[hit]
        n = first_span[part + 1] - first_span[part]
        spans = np.repeat(first_span[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin = np.repeat(starts[part], n)
        out["keys"].append(key)
        out["n_spans"].append(n.astype(np.int32))
        out["starts"].append((span_starts[spans] - begin).astype(np.int32))
        out["ends"].append((span_ends[spans] - begin).astype(np.int32))
        out["owners"].append(owner[span_starts[spans]])
    return pa.table({"block": bucket["block"], **{k: blocks.packed(v) for k, v in out.items()}})


def _extremes(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted, with the least ``low`` and the greatest ``high`` of each."""
    if not len(keys):
        return keys, low, high
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)


def _smallest_string_owners(bucket: pa.Table) -> pa.Table:
    """As ``_smallest_owners``, for strings sent one by one; each is a piece with one span."""
    keys, low, high = (blocks.unpacked(bucket[k], t) for k, t in (("keys", np.uint64), ("low", np.int64), ("high", np.int64)))
    known, owners, _ = _extremes(*(np.concatenate(x) for x in (keys, low, high)))
    found = [owners[np.searchsorted(known, k)] for k in keys]
    hits = [f < h for f, h in zip(found, high)]
    ones = [np.ones(h.sum(), np.int32) for h in hits]
    return pa.table(
        {
            "block": bucket["block"],
            "keys": blocks.packed([k[h] for k, h in zip(keys, hits)]),
            "n_spans": blocks.packed(ones),
            "starts": blocks.packed([0 * x for x in ones]),
            "ends": blocks.packed(ones),
            "owners": blocks.packed([f[h] for f, h in zip(found, hits)]),
        }
    )


def _ids(texts: pa.Table) -> np.ndarray:
    return texts["id"].fill_null(NO_ID).to_numpy()


def _rows(
    block: int, full: np.ndarray, at: np.ndarray, pieces: list, parts: np.ndarray, keys: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.Table:
    """What a block sends to the buckets ``full``; ``at`` tells where each bucket begins in the keys."""
    return pa.table(
        {
            "bucket": pa.array(full, pa.int64()),
            "block": pa.array(np.full(len(full), block), pa.int64()),
            "pieces": pa.array(pieces, pa.binary()),
            **{k: blocks.packed([x[at[b] : at[b + 1]] for b in full]) for k, x in (("parts", parts), ("keys", keys), ("low", low), ("high", high))},
        }
    )


def shared_pieces(dealt: DataFrame, bits: int, length: int, hot: int = HOT) -> DataFrame:
    """Rows (bucket, block, pieces, parts, keys, low, high) with the pieces of each block that others may have.

    ``parts`` tells the part of the bucket for each piece, ``low`` and ``high`` are the least and greatest id with each piece.  Where
    ``pieces`` is null, the keys are hashes of single strings, those of anchors
    that occur more than ``hot`` times.
    """

    def features(texts: pa.Table) -> np.ndarray:
        return blocks.joined([pieces(run, length)[2] for run in tokens.runs(texts["text"], fold_case=False)], np.uint64)

    def send(texts: pa.Table, counts: pa.Table) -> pa.Table:
        ids, found = _ids(texts), []
        for run in tokens.runs(texts["text"], fold_case=False):
            starts, ends, anchors = pieces(run, length)
            found.append((run, starts, ends, anchors, ids[run.first + np.searchsorted(run.offsets, starts, "right") - 1]))
        anchors = blocks.joined([f[3] for f in found], np.uint64)
        common, at = blocks.rarity(anchors, counts, bits), 0
        often = common > 8 * np.log2(hot)
        shared = (common > 0) & ~often
        keys, owners, data, strings = [], [], [], []
        for run, starts, ends, own, who in found:
            hit, split = shared[at : at + len(own)], often[at : at + len(own)]
            at += len(own)
            n = (ends - starts)[split] - length + 1
            begin = np.repeat(starts[split] - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = np.repeat(who[split], n)
            strings.append(_extremes(run.hashes(begin, begin + length), owner, owner))
            starts, ends = starts[hit], ends[hit]
            keys.append(run.hashes(starts, ends))
            owners.append(who[hit])
            buffer = run.data.tobytes()
            data.extend(buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
        anchors, keys, owners = anchors[shared], blocks.joined(keys, np.uint64), blocks.joined(owners, np.int64)
        order = np.lexsort((keys, anchors))
        anchors, keys, owners = anchors[order], keys[order], owners[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        low = np.minimum.reduceat(owners, first) if len(first) else owners
        high = np.maximum.reduceat(owners, first) if len(first) else owners
        anchors, keys, order = anchors[first], keys[first], order[first].tolist()
        at = blocks.limits(anchors, bits)
        full = np.flatnonzero(np.diff(at))
        parts = (anchors >> np.uint64(64 - bits - PART_BITS) & np.uint64((1 << PART_BITS) - 1)).astype(np.uint8)
        end = bytes([SEPARATOR])
        texts_of = [end.join([data[k] for k in order[at[b] : at[b + 1]]]) + end for b in full]
        block = texts["block"][0].as_py() if len(texts) else 0
        split = _extremes(*(blocks.joined([x[k] for x in strings], t) for k, t in enumerate((np.uint64, np.int64, np.int64))))
        split_at = blocks.limits(split[0], bits)
        split_full = np.flatnonzero(np.diff(split_at))
        return pa.concat_tables(
            [
                _rows(block, full, at, texts_of, parts, keys, low, high),
                _rows(block, split_full, split_at, [None] * len(split_full), np.zeros(0, np.uint8), *split),
            ]
        )

    counts = blocks.frequencies(dealt, features, bits)
    sent = dealt.groupBy("block").cogroup(counts.groupBy("block"))
    return sent.applyInArrow(send, "bucket long, block long, pieces binary, parts binary, keys binary, low binary, high binary")


def remove_repeated_strings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: tuple[str, ...] = ("doc_id",),
    length: int = 50,
    hot: int = HOT,
) -> DataFrame:
    """(document, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    Removes every byte of a text's UTF-8 that is covered by a string of
    ``length`` bytes which also starts in a text with a smaller id; ``kept``
    holds the rest, ``n_spans`` counts the maximal removed runs.  Matches never
    cross texts, and are judged on the texts as given.  A null text is empty.
    A missing id counts as larger than all others; rows with equal ids remove
    nothing from each other.  The struct ``document`` has the columns ``carry``.
    ``hot`` doesn't change the result, only how the work is spread.
    """
    dealt, bits = blocks.deal(docs, id_column, text_column, F.struct(*carry).alias("document"))

    def search(bucket: pa.Table) -> pa.Table:
        single, out = pc.is_null(bucket["pieces"]), []
        if len(whole := bucket.filter(pc.invert(single))):
            out.append(_smallest_owners(whole, length).append_column("single", pa.array([False] * len(whole))))
        if len(split := bucket.filter(single)):
            out.append(_smallest_string_owners(split).append_column("single", pa.array([True] * len(split))))
        return pa.concat_tables(out)

    def apply(texts: pa.Table, found: pa.Table) -> pa.Table:
        kinds = {"keys": np.uint64, "n_spans": np.int32, "starts": np.int32, "ends": np.int32, "owners": np.int64}
        keys, n_spans, begins, stops, owners = (blocks.joined(blocks.unpacked(found[k], t), t) for k, t in kinds.items())
        first_span = np.cumsum(n_spans) - n_spans
        order = np.argsort(keys)
        keys, n_spans, first_span = keys[order], n_spans[order], first_span[order]
        # Tells most strings that are not among the single ones without a search.
        single, low_bits = np.zeros(1 << FILTER_BITS, bool), np.uint64((1 << FILTER_BITS) - 1)
        single[blocks.joined(blocks.unpacked(found.filter(found["single"])["keys"], np.uint64), np.uint64) & low_bits] = True
        any_single = single.any()
        ids, removed, spans, kept = _ids(texts), [], [], []
        for run in tokens.runs(texts["text"], fold_case=False):
            starts, ends, _ = pieces(run, length)
            own = run.hashes(starts, ends)
            if any_single:
                strings = run.rolling(length)
                at = np.flatnonzero(single[strings & low_bits])
                at = at[at + length <= run.offsets[np.searchsorted(run.offsets, at, "right")]]
                starts, own = np.append(starts, at), np.append(own, strings[at])
            slot = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
            hit = keys[slot] == own if len(keys) else np.zeros(len(own), bool)
            starts, slot = starts[hit], slot[hit]
            who = ids[run.first + np.searchsorted(run.offsets, starts, "right") - 1]
            n = n_spans[slot]
            each = np.repeat(first_span[slot] - np.cumsum(n) + n, n) + np.arange(n.sum())
            earlier = owners[each] < np.repeat(who, n)
            base = np.repeat(starts, n)[earlier]
            change = np.zeros(len(run.data) + 1, np.int32)
            np.add.at(change, base + begins[each][earlier], 1)
            np.add.at(change, base + stops[each][earlier] + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            edge = np.zeros(len(run.data) + 1, bool)
            edge[run.offsets] = True
            starts_gone = gone & (~np.append(False, gone[:-1]) | edge[:-1])
            sums, opened = (np.append(0, np.cumsum(x))[run.offsets] for x in (gone, starts_gone))
            removed.append(np.diff(sums)), spans.append(np.diff(opened))
            rest, limits = run.data[~gone].tobytes(), (run.offsets - sums).tolist()
            kept.extend(rest[a:b] for a, b in zip(limits[:-1], limits[1:]))
        gone = blocks.joined(removed, np.int64)
        return pa.table(
            {
                "document": texts["document"],
                "n_bytes": pa.array(gone + np.array([len(k) for k in kept], np.int64), pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
                "n_spans": pa.array(blocks.joined(spans, np.int64), pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    found = shared_pieces(dealt, bits, length, hot).groupBy("bucket").applyInArrow(
        search, "block long, keys binary, n_spans binary, starts binary, ends binary, owners binary, single boolean"
    )
    rows = dealt.groupBy("block").cogroup(found.groupBy("block"))
    kinds = [("n_bytes", LongType()), ("n_removed", LongType()), ("n_spans", LongType()), ("kept", BinaryType())]
    return rows.applyInArrow(apply, StructType([dealt.schema["document"], *(StructField(*kind) for kind in kinds)]))
