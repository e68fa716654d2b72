"""Judges URLs by a list of rules and, where none fits, by boosted trees on lexical features.

Everything runs as column expressions, joins and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "url_chars", "host_chars", "host_depth", "path_depth", "digit_share", "n_hyphens",
    "host_entropy", "n_parameters", "suffix_count", "suffix_share",
]
# Labelled URLs used for training, about; a larger table is sampled by a hash.
TRAINING_ROWS = 50_000
TREES, DEPTH = 10, 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _entropy(text: Column) -> Column:
    """Bits per character of a text's characters."""
    n = F.greatest(F.length(text), F.lit(1))

    def bits(char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / n
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total + bits(c))


def lexical_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, ...) with the columns of ``FEATURES``; unseen suffixes count as average."""
    url = F.coalesce("url", F.lit(""))
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    found = urls.withColumn("suffix", F.substring_index("host", ".", -1)).join(suffixes, "suffix", "left")
    return found.withColumns(
        {
            "url_chars": F.length(url),
            "host_chars": F.length("host"),
            "host_depth": F.size(F.split("host", r"\.")),
            "path_depth": F.size(F.split("path", "/")),
            "digit_share": digits / F.greatest(F.length(url), F.lit(1)),
            "n_hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
            "host_entropy": _entropy(F.col("host")),
            "n_parameters": F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "[&;]")) - F.when(url.contains("?"), 0).otherwise(1),
            "suffix_count": F.log1p(F.coalesce("suffix_count", F.lit(0))),
            "suffix_share": F.coalesce("suffix_share", F.lit(0.5)),
        }
    )


def _first_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with the longest rule that fits: one for the host or a parent domain, whose path begins the url's path."""
    names = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    listed = rules.select(
        F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("parent"),
        F.concat(F.lit("/"), F.expr("substring(rule, instr(rule, '/') + 1)")).alias("start"), "rule", "verdict",
    )
    fits = urls.select("url", "path", F.explode(parents).alias("parent")).join(listed, "parent").where("startswith(path, start)")
    best = fits.groupBy("url").agg(F.max(F.struct(F.length("rule"), F.length("parent"), "verdict", "rule")).alias("best"))
    return urls.join(best.select("url", "best.rule", F.col("best.verdict").alias("ruled")), "url", "left")


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """(id, host, path, rule, score, verdict) for each row of ``pages``.

    ``rules`` has (rule, verdict): a host, a slash and the start of a path, to
    ``allow`` or ``block``; the longest fitting rule decides.  Otherwise the
    trees do, trained on about ``training_rows`` of ``labelled`` (url, bad), with
    what all of it says about the hosts' suffixes; ``score`` is their
    probability that the url is bad.  Null labels are skipped, and without
    labels of both kinds all other urls are allowed, with a null score.  A null
    url has an empty host and path.  Equal urls are judged once.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.coalesce(F.col(url_column), F.lit("")).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    train = labelled.where("url is not null and bad is not null").select("url", F.col("bad").cast("int").alias("bad"))
    size = train.agg(F.count("*"), F.countDistinct("bad")).first()
    share = min(1.0, training_rows / max(1, size[0]))
    train = train.select("url", "bad", host.alias("host"), path.alias("path"))
    scored = urls.withColumn("score", F.lit(None).cast("double"))
    if size[1] == 2:
        suffixes = train.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            F.count("*").alias("suffix_count"), ((F.sum("bad") + 1) / (F.count("*") + 2)).alias("suffix_share")
        )
        # Suffixes are counted over all labelled urls; only the trees learn from a sample.
        train = train.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < share * (1 << 30))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(featuresCol="features", labelCol="bad", maxIter=TREES, maxDepth=DEPTH, seed=1)
        model = trees.fit(vectors.transform(lexical_features(train, suffixes)))
        scored = model.transform(vectors.transform(lexical_features(urls, suffixes)))
        scored = scored.select("url", "host", "path", vector_to_array("probability")[1].alias("score"))
    judged = _first_rule(scored, rules)
    verdict = F.coalesce("ruled", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"))
    rows = rows.join(judged.withColumn("verdict", verdict), "url")
    return rows.select(F.col("id").alias(id_column), "host", "path", "rule", "score", "verdict")
