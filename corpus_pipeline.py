"""Prepares a corpus for training: rules, near copies, repeated strings, benchmark passages, token ids.

Each stage of ``STAGES`` takes the documents that the stage before it kept.
``run`` applies them all to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.blocks import stored
from cadence.llm.decontaminate import find_benchmark_passages
from cadence.llm.jaccard_join import link_near_copies
from cadence.llm.merge_dropout import encode_texts
from cadence.llm.queries import passes_rules
from cadence.llm.repetition import repetition_rules
from cadence.llm.suffix_dedup import remove_repeated_strings


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    found = repetition_rules(docs, carry=tuple(docs.columns))
    return found.where(passes_rules(found)[1]).select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share an id are one document; those without an id all stay.
    """
    kept = link_near_copies(docs).where("doc_id is null or doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept.withColumnRenamed("doc_id", "kept_id"), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings that an earlier one has; those with nothing left go.

    A character that loses some of its bytes goes as a whole.
    """
    found = remove_repeated_strings(docs, carry=tuple(docs.columns)).where("n_removed = 0 or length(kept) > 0")
    rest = F.col("kept").cast("string")
    rest = F.when(F.is_valid_utf8(rest), rest).otherwise(F.replace(F.make_valid_utf8(rest), F.lit("\ufffd"), F.lit("")))
    changed = {"text": rest, "n_chars": F.length(rest).cast("long")}
    columns = [F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col(f"document.{c}")).alias(c) if c in changed else f"document.{c}" for c in docs.columns]
    return found.select(*columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no item of the benchmark was found."""
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("row").distinct()
    return docs.join(leaks, F.xxhash64(docs.doc_id, F.coalesce(docs.text, F.lit(""))) == leaks.row, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", reject_by_rules),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
