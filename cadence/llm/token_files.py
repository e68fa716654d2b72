"""Token ids in compact files: canonical Huffman codes of limited length, in blocks that decode on their own.

The code follows from how often each id occurs in all texts, so it is as large
as the vocabulary, however many texts there are.  No code is longer than
``LONGEST_CODE`` bits, so one table lookup decodes an id.  Only the lengths are
stored; codes of one length are numbered in the order of the ids.

A set of token files is a folder with three tables:

* ``code``: one row with the code length of each id, a byte each, 0 for ids that don't occur;
* ``files``: one row for each file: its texts' ids and sizes, their codes (each text begins at a
  full byte), and the bit at which each block of up to ``BLOCK`` token ids begins;
* ``parts``: how many token ids precede each part, a run of files in order.

Spark writes and reads the tables, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.blocks import stored

TOKENIZER_FILE = "word_bpe_49k.json"
LONGEST_CODE = 16
# Token ids in a block, and about how many a file and a part hold.
BLOCK = 256
FILE_IDS = 1 << 20
PART_IDS = 16 << 20
# Letters that begin a word, and the rest if it begins with another ASCII character.  Other letters may combine with
# what follows them, or change with their case in other ways, so their words stay whole.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SPLIT_WORD = rf"(?s)^(?P<letters>[{LETTERS}]+)(?P<rest>[\x00-@\[-`{{-\x7f].*)?$"
LETTERS_ONLY = re.compile(f"[{LETTERS}]+")
# Words, or their pieces, keep their ids between texts.  Once so many are stored, those not used again until the next so many are forgotten.
KNOWN_WORDS = 400_000
# This many new words, or lines of them, are encoded at once.
NEW_WORDS = 4096


# ---------------------------------------------------------------- token ids


def _joined(values: pa.Array, limits: np.ndarray) -> pa.Array:
    """The values between each two ``limits`` as one value."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[limits]
    return pa.Array.from_buffers(pa.large_binary(), len(limits) - 1, [None, pa.py_buffer(offsets), data])


class WordTokenizer:
    """Encodes with a tokenizer that drops white space and never joins what it separates, so each word is encoded once.

    With ``split_words``, the letters that begin a word and what follows them are encoded apart, once for all words that
    share them in any case.  The tokenizer must then ignore case, separate letters from ASCII characters after them, and
    mark the token that ends a run of letters.
    """

    def __init__(self, tokenizer: str, split_words: bool = True):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.split_words = split_words
        if split_words:
            vocabulary, mark = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[bytes | None], end: bytes) -> list[bytes]:
        """The ids of each text as 32-bit numbers, ``end`` last."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        parts = [words.dictionary]
        if self.split_words:
            found = pc.extract_regex(words.dictionary, SPLIT_WORD)
            parts = [pc.utf8_lower(pc.struct_field(found, "letters").fill_null("")), pc.coalesce(pc.struct_field(found, "rest"), words.dictionary)]
        pieces = pa.concat_arrays(parts).dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        # From pieces to words, to the words of all texts, to texts.
        ids = ids.take(pa.array(pieces.indices.to_numpy().reshape(len(parts), -1).T.ravel()))
        ids = _joined(ids, np.arange(0, len(ids) + 1, len(parts))).take(words.indices)
        return [text + end for text in _joined(ids, split.offsets.to_numpy()).to_pylist()]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces, each encoded unless it is known."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.before, self.known = self.known, {}
            new = pieces
        self.known.update((p, self.before[p]) for p in new if p in self.before)
        new = [p for p in new if p not in self.before]
        if self.split_words:
            self._encode_letters([p for p in new if LETTERS_ONLY.fullmatch(p)])
            new = [p for p in new if p not in self.known]
        for start in range(0, len(new), NEW_WORDS):
            part = new[start : start + NEW_WORDS]
            encodings = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((p, pack(f"<{len(e)}I", *e.ids)) for p, e in zip(part, encodings))
        return [self.known[p] for p in pieces]

    def _encode_letters(self, new: list[str]) -> None:
        """Encode runs of letters, several in a line if there are many; the marked tokens tell where each ends."""
        lines = [new[k::NEW_WORDS] for k in range(min(NEW_WORDS, len(new)))]
        encodings = self.tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(e.ids for e in encodings)), "<u4")
        ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        data = ids.tobytes()
        self.known.update(zip(chain.from_iterable(lines), (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))


@lru_cache(maxsize=1)
def _tokenizer(tokenizer: str, split_words: bool) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return WordTokenizer(tokenizer, split_words)


def encode_texts(docs: DataFrame, end_id: int, id_column: str = "doc_id", text_column: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """(id, ids) for each row of ``docs``: its token ids as little-endian 32-bit numbers, ``end_id`` last.

    The tokenizer must drop white space, as ``TOKENIZER_FILE`` does, which is
    looked for in the folder that TOKENIZER_DIR names.  A null text is empty.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer, tokenizer_file is None)
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                ids = words.encode(part.column("text").cast(pa.binary()).to_pylist(), end)
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "ids": pa.array(ids, pa.binary())})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary")


# ---------------------------------------------------------------- codes


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each id that makes the coded ids shortest with no code over ``longest`` bits (package-merge)."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    weights = counts[used].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max(longest, int(len(used) - 1).bit_length())):
        coins = np.append(weights, packages)
        order = np.argsort(coins, kind="stable")
        levels.append(order < len(weights))
        packages = coins[order][: len(coins) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        chosen = int(single[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class HuffmanCode:
    """The canonical code with the given length of each id's code."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (self.width - self.lengths[used])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[used] = (np.cumsum(spans) - spans) >> (self.width - self.lengths[used])
        # What the next ``width`` bits mean.
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[: spans.sum()] = np.repeat(used, spans)

    def encode(self, ids: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of texts whose ids lie between ``limits``: the bytes, where each text begins in them, and the bit at which each id begins."""
        bits = np.append(0, np.cumsum(self.lengths[ids]))
        sizes = (np.diff(bits[limits]) + 7) // 8
        begins = np.append(0, np.cumsum(sizes))
        at = bits[:-1] + np.repeat(8 * begins[:-1] - bits[limits[:-1]], np.diff(limits))
        out = np.zeros(begins[-1] + 4, np.uint8)
        window = self.codes[ids] << (32 - self.lengths[ids] - (at & 7))
        first = at >> 3
        new = np.flatnonzero(np.diff(first, prepend=-1))
        if len(new):
            for k in range(4):
                out[first[new] + k] += np.add.reduceat(window >> (24 - 8 * k) & 255, new).astype(np.uint8)
        return out[:-4], begins, at

    def decode(self, data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of blocks that begin at the bits ``at`` and hold ``sizes`` ids each; all blocks advance together."""
        order = np.argsort(-sizes, kind="stable")
        at, place = at[order].astype(np.int64), (np.cumsum(sizes) - sizes)[order]
        out = np.zeros(sizes.sum(), np.uint32)
        data = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        open_blocks = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        for step, n in enumerate(open_blocks):
            bit = at[:n]
            found = self.table[window[bit >> 3] << (bit & 7).astype(np.uint32) >> np.uint32(32 - self.width)]
            out[place[:n] + step] = found
            at[:n] += self.lengths[found]
        return out


# ---------------------------------------------------------------- files

CODED = "part int, id long, n_ids int, codes binary, blocks array<long>"
FILE = "part int, first long, texts array<long>, sizes array<int>, codes binary, blocks array<long>"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # All texts are encoded by now; later steps need the memory of a worker's known words.
    _tokenizer.cache_clear()
    total = np.zeros(0, np.int64)
    for batch in batches:
        for start in range(0, len(batch), 256):
            ids = b"".join(batch.column("ids").slice(start, 256).to_pylist())
            found = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"token": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Files of about ``FILE_IDS`` token ids from coded texts sorted by part."""
    part, first, size, rows = None, 0, 0, []

    def file() -> pa.RecordBatch:
        begins = 8 * np.cumsum([0] + [len(r["codes"]) for r in rows[:-1]])
        blocks = np.concatenate([np.array(r["blocks"], np.int64) + b for r, b in zip(rows, begins)])
        values = [part, first, [r["id"] for r in rows], [r["n_ids"] for r in rows], b"".join(r["codes"] for r in rows), blocks]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64())]
        names = ["part", "first", "texts", "sizes", "codes", "blocks"]
        return pa.RecordBatch.from_pydict({name: pa.array([v], kind) for name, v, kind in zip(names, values, kinds)})

    for batch in batches:
        for start in range(0, len(batch), 256):
            for row in batch.slice(start, 256).to_pylist():
                if rows and (size >= FILE_IDS or row["part"] != part):
                    yield file()
                    first, size, rows = first + size, 0, []
                if row["part"] != part:
                    part, first = row["part"], 0
                rows.append(row)
                size += row["n_ids"]
    if rows:
        yield file()


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Write rows (id, ids) of ``encode_texts`` to a new folder, in ascending order of id; rows without an id come first."""
    spark = encoded.sparkSession
    encoded = stored(encoded, "token-ids", "zstd")
    counts = encoded.select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    by_id = np.zeros(int(counts["token"].to_numpy().max(initial=-1)) + 1, np.int64)
    by_id[counts["token"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(by_id)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(os.path.join(path, "code"))

    # Parts take near equal shares of the texts; an id that fills several parts is spread over them.
    parts = max(8, int(by_id.sum()) // PART_IDS + 1)
    shares = F.percentile_approx("id", F.array(*[F.lit(k / parts) for k in range(1, parts)]), 100 * parts)
    bounds = np.array(encoded.agg(shares.alias("bounds")).first()["bounds"] or [], np.int64)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman = HuffmanCode(lengths)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = part.column("ids").to_pylist()
                limits = np.cumsum([0] + [len(t) // 4 for t in texts])
                data, begins, at = huffman.encode(np.frombuffer(b"".join(texts), "<u4"), limits)
                ids = part.column("id").fill_null(-(2**63)).to_numpy()
                low, high = np.searchsorted(bounds, ids, "left"), np.searchsorted(bounds, ids, "right")
                spread = np.array([crc32(t) for t in texts])
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(low + spread % (high - low + 1), pa.int32()),
                        "id": part.column("id"),
                        "n_ids": pa.array(np.diff(limits), pa.int32()),
                        "codes": pa.array([data[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
                        "blocks": pa.array([at[a:b:BLOCK] - 8 * c for a, b, c in zip(limits, limits[1:], begins)], pa.list_(pa.int64())),
                    }
                )

    coded = encoded.mapInArrow(code, CODED).repartition(parts, "part").sortWithinPartitions("part", "id", "codes")
    # Readers hold a row group at a time, so each file has its own.
    coded.mapInArrow(_files, FILE).write.option("parquet.block.row.count.limit", 1).parquet(os.path.join(path, "files"))
    # One row for each part; their number follows from the number of ids and stays small.
    sizes = spark.read.parquet(os.path.join(path, "files")).groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before, rows = 0, []
    for part, n in sorted(sizes.collect()):
        rows.append((part, before))
        before += n
    spark.createDataFrame(rows, "part int, before long").coalesce(1).write.parquet(os.path.join(path, "parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_ids, ids) of each text in the files; ``start`` is the number of token ids before it in all files."""
    lengths = np.frombuffer(spark.read.parquet(os.path.join(path, "code")).first()["lengths"], np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman = HuffmanCode(lengths)
        for batch in batches:
            for k in range(len(batch)):
                file = {name: batch.column(name)[k] for name in batch.schema.names}
                sizes = file["sizes"].values.to_numpy().astype(np.int64)
                blocks = (sizes + BLOCK - 1) // BLOCK
                last = np.cumsum(blocks) - 1
                held = np.full(blocks.sum(), BLOCK)
                held[last[sizes > 0]] = (sizes[sizes > 0] - 1) % BLOCK + 1
                ids = huffman.decode(np.frombuffer(file["codes"].as_py(), np.uint8), file["blocks"].values.to_numpy(), held).astype("<u4")
                offsets = np.append(0, np.cumsum(sizes))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": file["texts"].values,
                        "start": pa.array(offsets[:-1] + file["first"].as_py() + file["before"].as_py(), pa.int64()),
                        "n_ids": pa.array(sizes, pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    }
                )

    files = spark.read.parquet(os.path.join(path, "files")).join(F.broadcast(spark.read.parquet(os.path.join(path, "parts"))), "part")
    return files.mapInArrow(decode, "id long, start long, n_ids long, ids binary")
