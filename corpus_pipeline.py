"""Preparation of a text corpus in five stages, each a table on its own.

Toxic documents go, one of each group of near copies stays, documents that hold benchmark items go,
personal data is replaced by its kind, and the rest is turned into token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bpe, leaks, near_copies, pii, toxicity
from tessera.session import shared_dir

#: Texts that a task hands to Python at a time. Both sides hold a whole batch, some of them twice.
TEXTS_PER_BATCH = 1000


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches to ``TEXTS_PER_BATCH`` rows, so that long texts don't fill an
    executor's memory. A smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that a model fitted on the labelled documents finds harmless."""
    bound_batches(spark)
    source = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = toxicity.train(source, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    bound_batches(spark)
    return near_copies.keep_one_of_each(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    bound_batches(spark)
    return leaks.drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    bound_batches(spark)
    return pii.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text and the text decoded from them."""
    bound_batches(spark)
    return bpe.tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("benchmark_leaks", remove_leaks),
    ("personal_data", redact_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's table is written to the shared
    folder and read again, so that a lost machine never sends the work back to the start."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
