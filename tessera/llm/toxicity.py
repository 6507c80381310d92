"""Severity of toxic language by cumulative-link ordinal regression.

A text's score is the sum of the weights of the words it holds. Each grade above the lowest has a
threshold; the chance to reach the grade is the logistic function of score minus threshold. All
thresholds share the weights. The expected severity is the sum of these chances.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, shared_dir

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def chances(self, text: str | None) -> np.ndarray:
        """The chance to reach each grade above the lowest."""
        score = sum(self.weights[w] for w in words_of(text) & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))


def train(docs: DataFrame, grades: DataFrame, id_column: str = "doc_id", text_column: str = "text", grade_column: str = "toxic", sample: int = 20_000, least_score: float = 5.0, shrinkage: float = 1.0) -> Model:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their id.

    Grades are whole numbers from 0; rows without a grade or an id are left out, and of documents
    with several grades the highest counts. Words count once in a document, and near copies (texts
    that share their least five-word hash) count once in total. Only words whose share among graded documents
    departs from chance by ``least_score`` standard errors get a weight. Without labelled documents,
    or with one grade only, every text gets severity 0.
    """
    labelled = grades.select(F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")).dropna().groupBy("id").agg(F.max("grade").alias("grade"))
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(sample)

    def features(batches):
        for batch in batches:
            rows = []
            for grade, text in zip(batch["grade"].to_pylist(), batch["text"].to_pylist(), strict=True):
                parts = (text or "").split()
                copy = min((hash_text(" ".join(parts[i:i + 5])) for i in range(max(1, len(parts) - 4))), default=0)
                rows.append({"grade": grade, "copy": copy, "words": sorted(words_of(text))})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("grade", pa.int32()), ("copy", pa.int64()), ("words", pa.list_(pa.string()))]))

    # The chosen ids are at most ``sample`` small rows.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").select("grade", "text")
    ensure_checkpoint_dir(docs.sparkSession, f"{shared_dir(docs.sparkSession)}/checkpoints")
    rows = texts.mapInArrow(features, "grade int, copy long, words array<string>").groupBy("copy").agg(F.max(F.struct("grade", "words")).alias("one")).select("one.*").checkpoint()
    names = telling_words(rows, least_score)
    places = {w: i for i, w in enumerate(names)}

    @F.arrow_udf("array<int>")
    def numbered(words: pa.Array) -> pa.Array:
        return pa.array([[places[w] for w in ws if w in places] for ws in words.to_pylist()], pa.list_(pa.int32()))

    # At most ``sample`` rows with the numbers of telling words; the texts stay with the executors.
    found = sorted((r["grade"], r["words"]) for r in rows.select("grade", numbered("words").alias("words")).toArrow().to_pylist())
    return fit(found, names, shrinkage)


def telling_words(rows: DataFrame, least_score: float) -> list[str]:
    """Words of five documents or more that go with higher or lower grades more than chance would have it."""
    every = rows.agg(F.avg("grade").alias("mean"), F.stddev_pop("grade").alias("spread")).first()
    if not every.spread:
        return []
    words = rows.select("grade", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("grade").alias("total"))
    strength = (F.col("total") - F.col("n") * every.mean) / every.spread / F.sqrt("n")
    return sorted(r.word for r in words.where((F.col("n") >= 5) & (F.abs(strength) >= least_score)).select("word").collect())


def hash_text(text: str) -> int:
    import zlib

    data = text.encode()
    return zlib.crc32(data) << 20 ^ zlib.adler32(data)


def fit(rows: list[tuple[int, list[int]]], names: list[str], shrinkage: float) -> Model:
    """Fit weights of the named words to graded rows of word numbers."""
    grade = np.array([g for g, _ in rows], int)
    top = int(grade.max(initial=0))
    if not len(rows) or grade.min() == top:
        return Model({}, (50.0,) * max(1, top))
    word = np.array([w for _, ws in rows for w in ws], int)
    row = np.repeat(np.arange(len(rows)), [len(ws) for _, ws in rows])
    size = len(names)

    weight = np.zeros(size)
    share = np.clip([(grade >= k).mean() for k in range(1, top + 1)], 1e-4, 1 - 1e-4)
    threshold = np.log(1 / share - 1)
    reached = np.clip(grade, 0, top)
    moment, square = np.zeros(size + top), np.zeros(size + top)
    for step in range(1, 801):  # Adam on the likelihood of the observed grades
        score = np.bincount(row, weight[word], len(rows)) if size else np.zeros(len(rows))
        at_least = np.column_stack([np.ones(len(rows)), 1 / (1 + np.exp(np.clip(threshold - score[:, None], -50, 50))), np.zeros(len(rows))])
        slope = at_least * (1 - at_least)
        each = np.arange(len(rows))
        chance = np.maximum(at_least[each, reached] - at_least[each, reached + 1], 1e-12)
        lower, upper = slope[each, reached] / chance, slope[each, reached + 1] / chance
        to_weight = np.bincount(word, (lower - upper)[row], size)[:size] - shrinkage * weight
        to_threshold = np.bincount(reached, -lower, top + 2)[1:top + 1] + np.bincount(reached + 1, upper, top + 2)[1:top + 1]
        gradient = np.concatenate((to_weight, to_threshold)) / len(rows)
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.05 * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weight, threshold = weight + move[:size], np.maximum.accumulate(threshold + move[size:])
    return Model(dict(zip(names, weight.tolist(), strict=True)), tuple(threshold.tolist()))


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic_chance`` (chance of any grade above the lowest).

    A null or empty text is scored as a text without known words. Existing columns of these names
    are replaced; all other columns and rows stay.
    """

    @F.arrow_udf("struct<severity:double,toxic_chance:double>")
    def scored(texts: pa.Array) -> pa.Array:
        found = np.array([(c.sum(), c[0]) for c in map(model.chances, texts.to_pylist())]).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["severity", "toxic_chance"])

    found = docs.withColumn("_scored", scored(text_column))
    return found.withColumns({"severity": F.col("_scored.severity"), "toxic_chance": F.col("_scored.toxic_chance")}).drop("_scored")


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """Keep documents whose chance of being toxic is below ``limit``, with their own columns."""
    chance = score(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), model)
    return chance.where(F.col("toxic_chance") < limit).select("row.*")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, from a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= 0.5).alias("toxic"))
