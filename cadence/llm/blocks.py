"""Texts dealt into blocks, and counts of hashed features over all of them.

Rows of single words or n-grams would be several times the size of the texts.
So texts are dealt by a hash into blocks of a few MB, and a block sends each
bucket of the key space one row with all its distinct keys, as packed numbers.
A key that fills the table arrives once per block, however often it occurs, and
blocks and buckets grow in number with the texts, not in size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import new_output_dir

BLOCK_BYTES = 8 << 20
# Small tables are spread over this many blocks too.
LEAST_BLOCKS = 64
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written as a table below the shared work folder and read back, which cuts its lineage.

    What was shuffled for it is deleted at once; Spark would keep it until the driver collects its garbage.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def deal(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> tuple[DataFrame, int]:
    """Rows (block, id, text, more...) and the number of bits that name a bucket; a null text is empty."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), *more
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, int(size) // BLOCK_BYTES + 1)
    return texts.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"), "*"), (blocks - 1).bit_length()


def packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def limits(keys: np.ndarray, bits: int, width: int = 64) -> np.ndarray:
    """Where each bucket begins in sorted keys of ``width`` bits, whose top ``bits`` name the bucket; and the end."""
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(width - bits)
    return np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]]).astype(np.int64)


def short_keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of each hash: those of the bucket, then 32 more."""
    return hashes >> np.uint64(32 - bits)


def frequencies(dealt: DataFrame, features: Callable[[pa.Table], np.ndarray], bits: int) -> DataFrame:
    """How often the features of each block occur in all texts.

    ``features`` gives the hashes of a block's texts.  Returns rows (block,
    bucket, counts); see ``rarity`` for their use.
    """

    def send(key: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        keys, counts = np.unique(short_keys(features(texts), bits), return_counts=True)
        at = limits(keys, bits, 32 + bits)
        full = np.flatnonzero(np.diff(at))
        return pa.table(
            {
                "bucket": pa.array(full, pa.int64()),
                "block": pa.array(np.full(len(full), key[0].as_py()), pa.int64()),
                "keys": packed([keys[at[b] : at[b + 1]].astype(np.uint32) for b in full]),
                "counts": packed([counts[at[b] : at[b + 1]].astype(np.uint32) for b in full]),
            }
        )

    def count(asked: pa.Table) -> pa.Table:
        keys = unpacked(asked["keys"], np.uint32)
        _, which = np.unique(joined(keys, np.uint32), return_inverse=True)
        totals = np.bincount(which, joined(unpacked(asked["counts"], np.uint32), np.uint32))
        scaled = np.ceil(8 * np.log2(totals)).astype(np.uint8)[which]
        return pa.table(
            {
                "block": asked["block"],
                "bucket": asked["bucket"],
                "counts": packed(np.split(scaled, np.cumsum([len(k) for k in keys])[:-1])),
            }
        )

    return (
        dealt.groupBy("block")
        .applyInArrow(send, "bucket long, block long, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(count, "block long, bucket long, counts binary")
    )


def rarity(hashes: np.ndarray, counts: pa.Table, bits: int) -> np.ndarray:
    """For each feature of a block, eight times the binary logarithm of its count, rounded up; 0 if it occurs once."""
    answers = joined(unpacked(counts.sort_by("bucket")["counts"], np.uint8), np.uint8)
    _, which = np.unique(short_keys(hashes, bits), return_inverse=True)
    return answers[which]
