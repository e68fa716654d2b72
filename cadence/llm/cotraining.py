"""A quality classifier from two views of a document that teach each other.

One view is the text: its words and its mix of bytes.  The other is metadata:
columns such as language, source and length.  Each view trains a logistic model
on the labelled documents.  In every round both score all unlabelled documents,
and each labels those of the whole table that it is surest of for the other one.
Both outputs are then calibrated together on labelled documents that were set
apart, and score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import tokens
from cadence.llm.blocks import stored

# Labelled documents that the models are trained on, about.
SAMPLE = 8_000
ROUNDS = 4
# Unlabelled documents that each view labels in a round at most, split between both classes.
TAUGHT = 400
WORD_BITS, META_BITS = 18, 12
BYTE_CLASSES = 256
# A feature counts if its rate differs between the classes by this many standard errors.
LEAST_Z = 4.0

Rows = tuple[np.ndarray, np.ndarray]  # limits of each row, and the features of all rows


def _text_features(texts: pa.Array) -> list[np.ndarray]:
    """Hashed distinct words of each text, then classes of how common each byte is in it."""
    out = []
    for run in tokens.runs(texts):
        starts, ends, before = run.words()
        words = (run.hashes(starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        for a, b, c, d in zip(before[:-1], before[1:], run.offsets[:-1], run.offsets[1:]):
            share = np.bincount(run.data[c:d], minlength=256)[:128] / max(1, d - c)
            level = np.minimum(7, np.floor(share * 100)).astype(np.int32)
            used = np.flatnonzero(level)
            out.append(np.concatenate([np.unique(words[a:b]), (1 << WORD_BITS) + used * 8 + level[used]]).astype(np.int32))
    return out


class Logistic:
    """Logistic regression on sets of features, with only those that tell the classes apart."""

    def __init__(self, size: int):
        self.weights, self.bias, self.size = np.zeros(size), 0.0, size

    def fit(self, rows: Rows, labels: np.ndarray, steps: int = 200, decay: float = 3e-4) -> Logistic:
        limits, features = rows
        which = np.repeat(np.arange(len(labels)), np.diff(limits))
        good, all_rows = labels.sum(), len(labels)
        seen = np.bincount(features, minlength=self.size)
        seen_good = np.bincount(features, labels[which], self.size)
        rate = min(max(good / max(1, all_rows), 1e-6), 1 - 1e-6)
        z = (seen_good - seen * rate) / np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
        useful = (np.abs(z) >= LEAST_Z) & (seen >= 5)
        keep = useful[features]
        features, which = features[keep], which[keep]
        self.bias, self.weights = float(np.log(rate / (1 - rate))), np.zeros(self.size)
        square, square_bias = np.full(self.size, 1e-8), 1e-8
        for _ in range(steps):
            error = 1 / (1 + np.exp(-self.bias - np.bincount(which, self.weights[features], all_rows))) - labels
            slope = np.bincount(features, error[which], self.size) / all_rows + decay * self.weights
            square, square_bias = square + slope**2, square_bias + error.mean() ** 2
            self.weights -= 0.3 * slope / np.sqrt(square)
            self.bias -= 0.3 * error.mean() / np.sqrt(square_bias)
        return self

    def logits(self, rows: Rows) -> np.ndarray:
        limits, features = rows
        return self.bias + np.diff(np.append(0, np.cumsum(self.weights[features]))[limits])


def _rows(sets: list[np.ndarray]) -> Rows:
    return np.cumsum([0] + [len(s) for s in sets]), np.concatenate([np.zeros(0, np.int32), *sets])


class View:
    """One view's model and the examples it has learned from."""

    def __init__(self, size: int, sets: list[np.ndarray], labels: np.ndarray):
        self.sets, self.labels, self.size = sets, labels, size
        self.learn([], np.zeros(0))

    def learn(self, sets: list[np.ndarray], labels: np.ndarray) -> None:
        self.sets, self.labels = self.sets + sets, np.append(self.labels, labels)
        self.model = Logistic(self.size).fit(_rows(self.sets), self.labels)


def _calibrated(views: list[View], sets: list[list[np.ndarray]], target: np.ndarray) -> np.ndarray:
    """The weights of both views and a bias that fit labelled documents best, by Newton's method."""
    seen = np.column_stack([view.model.logits(_rows(own)) for view, own in zip(views, sets)] + [np.ones(len(target))])
    weights = np.array([1.0, 0.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        curve = (seen * (chance * (1 - chance))[:, None]).T @ seen + 0.1 * np.eye(3)
        weights = weights - np.linalg.solve(curve, seen.T @ (chance - target) + 0.1 * (weights - [1.0, 0.0, 0.0]))
    return weights


def _sets(features: pa.Table | pa.RecordBatch) -> list[list[np.ndarray]]:
    """The feature sets of both views."""
    return [[np.frombuffer(x, np.int32) for x in features.column(name).to_pylist()] for name in ("words", "meta")]


def _logits(features: DataFrame, views: list[View]) -> DataFrame:
    """(id, text_logit, metadata_logit) of all documents."""
    models = [view.model for view in views]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_text, by_meta = (pa.array(model.logits(_rows(own))) for model, own in zip(models, _sets(batch)))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text_logit": by_text, "metadata_logit": by_meta})

    return features.mapInArrow(judge, "id long, text_logit double, metadata_logit double")


def _surest(logits: DataFrame, share: float) -> DataFrame:
    """(id, view, label) of the unlabelled documents that each view is surest of, in the whole table."""
    prior = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    n_good = min(TAUGHT - 1, max(1, round(TAUGHT * share)))
    parts = []
    for k, name in enumerate(["text_logit", "metadata_logit"]):
        value = F.col(name)
        # A view without evidence repeats the prior, which teaches nothing.
        good = logits.where(value > max(0.0, prior) + 1).orderBy(value.desc(), "id").limit(n_good)
        bad = logits.where(value < min(0.0, prior) - 1).orderBy(value, "id").limit(TAUGHT - n_good)
        parts += [part.select("id", F.lit(k).alias("view"), F.lit(label).alias("label")) for part, label in ((good, 1), (bad, 0))]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def cotrain(features: DataFrame, known: DataFrame, sample: pa.Table) -> tuple[list[View], np.ndarray]:
    """Both views, taught by the labelled ``sample`` and by each other, and the weights that calibrate them.

    ``known`` has the ids of all labelled documents; the others are the pool.
    """
    target, sets = sample["label"].to_numpy().astype(float), _sets(sample)
    apart = np.arange(len(target)) % 5 == 0
    sizes = [(1 << WORD_BITS) + BYTE_CLASSES * 8, 1 << META_BITS]
    views = [View(size, [own[i] for i in np.flatnonzero(~apart)], target[~apart]) for size, own in zip(sizes, sets)]
    share = float(target[~apart].mean())
    pool = known.select("id")
    for _ in range(ROUNDS):
        logits = stored(_logits(features, views), "quality-logits").where("id is not null").join(pool, "id", "left_anti")
        chosen = stored(_surest(logits, share).coalesce(1), "quality-lessons")
        lessons = features.join(F.broadcast(chosen), "id").dropDuplicates(["id", "view"]).toArrow().sort_by([("view", "ascending"), ("id", "ascending")])
        if not len(lessons):
            break
        for k, view in enumerate(views):
            taught = lessons.filter(pc.equal(lessons["view"], 1 - k))
            view.learn(_sets(taught)[k], taught["label"].to_numpy().astype(float))
        pool = pool.union(chosen.select("id"))
    return views, _calibrated(views, [[own[i] for i in np.flatnonzero(apart)] for own in sets], target[apart])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "good",
) -> DataFrame:
    """(id, text_logit, metadata_logit, score, kept) for each row of ``docs``.

    ``labels`` has the id and a label 0 or 1; null labels count as none.
    ``score`` is the probability of label 1, ``kept`` whether it is 0.5 or more.
    Numeric metadata are used by order of magnitude, others by value, nulls as a
    value of their own.  A null text is empty.  Without labels of both kinds all
    scores are null and all documents kept.  Repeated rows score alike.
    """
    kinds = dict(docs.dtypes)
    fields = []
    for k, name in enumerate(metadata):
        value = F.col(name)
        value = value.cast("string") if kinds[name] == "string" else F.floor(2 * F.log2(F.abs(value) + 1)).cast("string")
        fields.append(F.pmod(F.xxhash64(F.lit(k), value), F.lit(1 << META_BITS)).cast("int"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.array(*fields).alias("meta"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label")).where("label is not null")
    known = known.groupBy("id").agg(F.max("label").alias("label"))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([f.tobytes() for f in _text_features(batch.column("text"))], pa.binary())
            meta = pa.array([np.array(x, np.int32).tobytes() for x in batch.column("meta").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "meta": meta, "words": words})

    features = stored(rows.mapInArrow(featured, "id long, meta binary, words binary"), "quality-features")
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    some = known.where(place < SAMPLE / max(1, known.count()))
    sample = features.join(some, "id").dropDuplicates(["id"]).toArrow().sort_by("id")
    target = sample["label"].to_numpy()
    if not ((target == 0).sum() >= 5 and (target == 1).sum() >= 5):
        empty = F.lit(None).cast("double")
        return rows.select(F.col("id").alias(id_column), empty.alias("text_logit"), empty.alias("metadata_logit"), empty.alias("score"), F.lit(True).alias("kept"))
    views, weights = cotrain(features, known, sample)
    by_text, by_meta, bias = weights.tolist()
    total = F.col("text_logit") * by_text + F.col("metadata_logit") * by_meta + bias
    scored = _logits(features, views).withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.withColumn("kept", F.col("score") >= 0.5).withColumnRenamed("id", id_column)
