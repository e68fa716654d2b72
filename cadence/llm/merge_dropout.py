"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair merges of a SentencePiece model are applied from an agenda, the best
first.  With dropout, each candidate merge taken from the agenda may be skipped.
Which ones are follows from a hash of the seed, the text's id, the word's place
in the text and the step, so every occurrence of a word is cut anew.  The same
seed gives the same pieces on any machine, other seeds give others, and every
segmentation decodes to the exact text.

Words of similar length are merged side by side with numpy, one step of all
their agendas at a time.  Nothing is kept between texts.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import tokens

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words are merged side by side with those of the same range of lengths; longer ones one by one.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 63)
WORDS_AT_ONCE = 1 << 17
TEXTS_AT_ONCE = 256
# The bits of a symbol in the key of a pair, and of a place in an agenda entry.
SYMBOL_BITS, PLACE_BITS = 21, 6
NO_ENTRY = np.iinfo(np.int64).max
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROWS = tokens.mixed(np.arange(1, WIDTHS[-1] + 2, dtype=np.uint64) * _STEP) | np.uint64(1)


def _gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts[k]`` values from ``starts[k]`` on, for all k in a row."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())]


class Codec:
    """Encodes and decodes with the model file's bytes ``model``; ``dropout`` is the share of merges to skip.

    Symbols are pieces, numbered from the best to the worst, then all
    characters that are no piece.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        self.seed, self.skip_limit = seed, np.uint64(dropout * 2**53)
        plain = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        plain.sort(key=lambda i: (-vocabulary.get_score(i), i))
        self.ids = {vocabulary.id_to_piece(i): i for i in plain}
        self.bytes = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.strings = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.strings[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes.tolist()):
            self.strings[i] = bytes([b])

        self._id_of = np.array(plain, np.int32)
        symbols = {piece: k for k, piece in enumerate(self.ids)}
        self._symbol_of = np.arange(len(plain), len(plain) + 0x110000, dtype=np.int32)
        for piece, k in symbols.items():
            if len(piece) == 1 and piece != SPACE:
                self._symbol_of[ord(piece)] = k
        # The mark itself, when a text has it, is kept as bytes.
        self._symbol_of[ord(" ")] = symbols[SPACE]
        self._pairs: dict[int, int] = {}
        for piece, merged in symbols.items():
            for cut in range(1, len(piece)):
                pair = [symbols.get(part, len(plain) + ord(part) if len(part) == 1 else None) for part in (piece[:cut], piece[cut:])]
                if None not in pair:
                    self._pairs[pair[0] << SYMBOL_BITS | pair[1]] = merged
        self._keys = np.array(sorted(self._pairs), np.int64)
        self._merged = np.array([self._pairs[k] for k in self._keys.tolist()], np.int64)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges to, or -1."""
        keys = left.astype(np.int64) << SYMBOL_BITS | right
        slot = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[slot] == keys, self._merged[slot], -1)

    def _skipped(self, keys: np.ndarray, step: int | np.ndarray) -> np.ndarray:
        """Whether words with these random keys skip a step of their agenda."""
        return tokens.mixed(keys + np.atleast_1d(step).astype(np.uint64) * _STEP) >> np.uint64(11) < self.skip_limit

    def _merge_all(self, symbols: np.ndarray, keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """What is left of words after all merges, and the number of steps of each.

        ``symbols`` has a word in each column, filled up with -1, and a last row
        of -1.  Symbols merged into their left neighbour become -1.  No step is
        skipped without ``keys``.
        """
        height, n = symbols.shape
        out, steps = np.full((height, n), -1, np.int32), np.zeros(n, np.int64)
        rows = np.arange(height, dtype=np.int64)[:, None]
        # For each place the agenda entry of the pair that starts there; an entry is the merged symbol, then the place.
        agenda = np.full((height, n), NO_ENTRY)
        pairs = self._merge_of(symbols[:-1], symbols[1:])
        agenda[:-1] = np.where(pairs >= 0, pairs << PLACE_BITS | rows[:-1], NO_ENTRY)
        left, right = (np.repeat((rows + d) % height, n, axis=1).astype(np.int8) for d in (-1, 1))
        column, symbols, step = np.arange(n), symbols.copy(), 0
        while True:
            entry = agenda.min(axis=0)
            live = np.flatnonzero(entry != NO_ENTRY)
            if len(live) < 0.8 * len(column) or not len(live):
                done = np.flatnonzero(entry == NO_ENTRY)
                out[:, column[done]] = symbols[:, done]
                if not len(live):
                    return out, steps
                column, entry = column[live], entry[live]
                agenda, left, right, symbols = (np.ascontiguousarray(x[:, live]) for x in (agenda, left, right, symbols))
                keys = keys if keys is None else keys[live]
                live = np.arange(len(live))
            else:
                entry = entry[live]
            steps[column[live]] += 1
            width = len(column)
            place = entry & ((1 << PLACE_BITS) - 1)
            at = place * width + live
            flat_agenda, flat_left, flat_right, flat = (x.reshape(-1) for x in (agenda, left, right, symbols))
            if keys is not None:
                skip = self._skipped(keys[live], step)
                flat_agenda[at[skip]] = NO_ENTRY
                live, place, at, entry = (x[~skip] for x in (live, place, at, entry))
            step += 1
            merged = entry >> PLACE_BITS
            gone = flat_right[at] * np.int64(width) + live
            after, before = flat_right[gone], flat_left[at]
            at_after, at_before = after * np.int64(width) + live, before * np.int64(width) + live
            flat[at], flat[gone], flat_agenda[gone] = merged, -1, NO_ENTRY
            flat_right[at], flat_left[at_after] = after, place
            found = self._merge_of(np.append(merged, flat[at_before]), np.append(flat[at_after], merged))
            places = np.append(place, before.astype(np.int64))
            flat_agenda[np.append(at, at_before)] = np.where(found >= 0, found << PLACE_BITS | places, NO_ENTRY)

    def _merge_long(self, word: np.ndarray, key: np.uint64) -> np.ndarray:
        """What is left of one word, however long, after all merges."""
        find, pieces, n = self._pairs.get, word.tolist(), len(word)
        # Each merge brings up to two new pairs.
        skipped = iter(self._skipped(key, np.arange(3 * n, dtype=np.uint64)).tolist())
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(m, i) for i in range(n - 1) if (m := find(pieces[i] << SYMBOL_BITS | pieces[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            merged, i = heappop(agenda)
            j = right[i]
            # An entry is out of date when the pair at its place has changed.
            if pieces[i] < 0 or j >= n or find(pieces[i] << SYMBOL_BITS | pieces[j]) != merged or next(skipped):
                continue
            pieces[i], pieces[j] = merged, -1
            k = right[i] = right[j]
            if k < n:
                left[k] = i
                if (m := find(merged << SYMBOL_BITS | pieces[k])) is not None:
                    heappush(agenda, (m, i))
            if (h := left[i]) >= 0 and (m := find(pieces[h] << SYMBOL_BITS | merged)) is not None:
                heappush(agenda, (m, h))
        return np.array([p for p in pieces if p >= 0], np.int32)

    def _cut(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at these places of a text, and how many each word has."""
        lengths, least = ends - starts, 0
        kinds, sizes = [], []  # distinct results: their symbols, and the number of these
        result, n_results = np.empty(len(starts), np.int64), 0
        for most in WIDTHS:
            which = np.flatnonzero((lengths > least) & (lengths <= most))
            least = most
            if not len(which):
                continue
            rows = np.arange(most + 1)[:, None]
            table = np.where(rows < lengths[which], symbols[np.minimum(starts[which] + rows, len(symbols) - 1)], -1)
            names = np.zeros(len(which), np.uint64)
            for row, place in zip(table, _ROWS):
                names += row.astype(np.uint64) * place
            _, first, same = np.unique(names, return_index=True, return_inverse=True)
            left, steps = self._merge_all(table[:, first], None)
            if self.skip_limit:
                steps, own = steps[same], keys[which]
                skips = np.zeros(len(which), bool)
                for step in range(steps.max()):
                    skips |= (steps > step) & self._skipped(own, step)
                again = np.flatnonzero(skips)
                same[again] = len(first) + np.arange(len(again))
                left = np.append(left, self._merge_all(table[:, again], own[again])[0], axis=1)
            left = left.T
            kinds.append(left[left >= 0])
            sizes.append((left >= 0).sum(axis=1))
            result[which] = n_results + same
            n_results += len(left)
        long = np.flatnonzero(lengths > least)
        for k in long.tolist():
            kinds.append(self._merge_long(symbols[starts[k] : ends[k]], keys[k]))
            sizes.append(np.array([len(kinds[-1])]))
        result[long] = n_results + np.arange(len(long))
        ids, size = self._named(np.concatenate(kinds), np.concatenate(sizes))
        return _gathered(ids, (np.cumsum(size) - size)[result], size[result]), size[result]

    def _named(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, where a character that is no piece takes one for each byte; ``counts`` of words change alike."""
        n = len(self._id_of)
        strange = symbols >= n
        if not strange.any():
            return self._id_of[symbols], counts
        points = (symbols[strange] - n).astype("<u4")
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(self._id_of[np.where(strange, 0, symbols)], sizes)
        ids[np.repeat(strange, sizes)] = self.bytes[np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)]
        before = np.append(0, np.cumsum(sizes))
        return ids, np.diff(before[np.append(0, np.cumsum(counts))])

    def encode_all(self, texts: list[str], text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the limits of each text."""
        points = np.frombuffer("".join([" " + t for t in texts if t]).encode("utf-32-le"), "<u4")
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        limits = np.cumsum([0] + [len(t) + 1 if t else 0 for t in texts])
        # No piece goes on past a word's end, and spaces belong to the word behind them.
        space = points == ord(" ")
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[limits[:-1][np.diff(limits) > 0]] = True
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, limits)
        base = tokens.mixed(tokens.mixed(text_ids.astype(np.uint64) + np.uint64(1)) * np.uint64(3) + tokens.mixed(np.array([self.seed + 2]).astype(np.uint64)))
        counts = np.diff(first)
        place = np.arange(len(starts)) - np.repeat(first[:-1], counts)
        keys = tokens.mixed(tokens.mixed(np.repeat(base, counts) + (place + 1).astype(np.uint64) * _STEP))
        symbols, ends = self._symbol_of[points], np.append(starts[1:], len(points))
        found = [self._cut(symbols, *(x[k : k + WORDS_AT_ONCE] for x in (starts, ends, keys))) for k in range(0, len(starts), WORDS_AT_ONCE)]
        ids, sizes = (np.concatenate(x) for x in zip(*found))
        return ids, np.append(0, np.cumsum(sizes))[first]

    def encode(self, text: str, text_id: int = 0) -> list[int]:
        """Ids of a text; under dropout, equal texts with different ids are cut differently."""
        return self.encode_all([text], np.array([text_id]))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        strings = self.strings
        return b"".join([strings[i] for i in ids])[1:].decode()


@lru_cache(maxsize=2)
def _codec(model: bytes, dropout: float = 0.0, seed: int = 0) -> Codec:
    """One codec for all tasks that a worker process runs."""
    return Codec(model, dropout, seed)


def encode_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    model_file: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """(id, n_tokens, token_ids, lossless) for each row of ``docs``.

    ``lossless`` tells whether the ids decode to the text.  Each occurrence of a
    word has its own dropout, by the text's id and the word's place.  A null
    text has null ids, an empty one none.  The model defaults to
    ``MODEL_FILE`` in the folder that TOKENIZER_DIR names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, dropout, seed)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts, missing = part.column("text").to_pylist(), part.column("text").is_null()
                ids, limits = codec.encode_all(texts, part.column("key").to_numpy())
                same = [None if t is None else codec.decode(ids[a:b].tolist()) == t for t, a, b in zip(texts, limits[:-1], limits[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "n_tokens": pa.array(np.diff(limits), mask=missing.to_numpy(False)),
                        "token_ids": pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(ids), mask=missing),
                        "lossless": pa.array(same, pa.bool_()),
                    }
                )

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(id_column).alias("key"))
    rows = rows.mapInArrow(encode, "id long, n_tokens long, token_ids array<int>, lossless boolean")
    return rows.withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, ids_column: str = "token_ids", text_column: str = "text", model_file: str | None = None) -> DataFrame:
    """``encoded`` with ``text_column`` added, or replaced, by the text of its ids; null where they are null."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model)
        for part in ids:
            yield part.map(lambda x: None if x is None else codec.decode(x))

    return encoded.withColumn(text_column, decode(ids_column))
