"""Jobs that apply the text operators to the tables of a folder.

Each takes a session and the folder of ``<table>.parquet`` datasets, reads whole
tables, and returns one row per document, page or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import katz, token_files
from cadence.llm.collocations import frequent_phrases, rank_collocations
from cadence.llm.cotraining import score_quality
from cadence.llm.decontaminate import find_benchmark_passages
from cadence.llm.jaccard_join import link_near_copies
from cadence.llm.kd_shards import kd_shards
from cadence.llm.merge_dropout import encode_texts
from cadence.llm.repetition import repetition_rules
from cadence.llm.suffix_dedup import remove_repeated_strings
from cadence.session import configure, new_output_dir

LEAST_WORDS = 50
SHARDS = 24
END_OF_TEXT = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by text and metadata; good ones are labelled of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    labels = _table(spark, root, "labels").select("doc_id", good.cast("int").alias("good"))
    return score_quality(_table(spark, root, "documents"), labels, ["lang", "source", "n_chars"])


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that an earlier one has."""
    found = remove_repeated_strings(_table(spark, root, "documents"))
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, with merge-dropout."""
    return encode_texts(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_near_copies(_table(spark, root, "documents"))


def passes_rules(found: DataFrame) -> tuple[Column, Column]:
    """Whether a text fails on length or repeated words, and whether it is kept, from the measures of ``repetition_rules``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return failed, ~failed & ~F.col("repetitive")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document, and whether it is kept."""
    found = repetition_rules(_table(spark, root, "documents"))
    failed, kept = passes_rules(found)
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [c for c in found.columns if c not in first and c != "document"]
    return found.select("document.doc_id", *first, failed.alias("base_failed"), kept.alias("kept"), *rest)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its alignment."""
    return find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark")).drop("row")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its slot there; shards have near equal bytes and similar metadata."""
    text = F.coalesce("text", F.lit(""))
    axes = {"length": F.log2(F.abs("n_chars") + 1), "lang": F.col("lang"), "source": F.col("source"), "id": F.col("doc_id")}
    keep = F.col("doc_id"), F.crc32(text).alias("text_crc32")
    placed = kd_shards(_table(spark, root, "documents"), F.octet_length(text) + 8, axes, SHARDS, *keep)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", F.col("weight").alias("size"), "text_crc32", law, "shard", "slot", grown)


def text_probability(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them; the rest is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = katz.train(docs.where(F.coalesce(~held_out, F.lit(True))))
    found = katz.score(docs, model).select("document.doc_id", "n_tokens", "n_known", "base_score", "score")
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose parts occur together most out of proportion."""
    docs = _table(spark, root, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return rank_collocations(frequent_phrases(docs, "lang"), "lang", most=2000)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's token ids lie in the written token files, and their checksum as read back."""
    configure(spark)
    path = new_output_dir(spark, "token-files")
    token_files.write_token_files(token_files.encode_texts(_table(spark, root, "documents"), END_OF_TEXT), path)
    found = token_files.read_token_files(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
