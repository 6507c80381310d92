"""Settings of the corpus pipeline; texts are made up for the test."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(("held", "wanted"), [("10000", 1000), ("0", 1000), ("200", 200)])
def test_stages_hand_over_few_texts_at_a_time(spark, held, wanted):
    docs = spark.createDataFrame([(i, f"call {i} at +49 30 1234567") for i in range(2500)], "doc_id long, text string").coalesce(1)
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, held)
    try:
        rows = corpus_pipeline.redact_personal_data(spark, docs, "")
        sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(x)]}) for x in batches), "n long")
        assert sizes.agg(F.sum("n"), F.max("n")).first() == (2500, wanted)
    finally:
        spark.conf.set(BATCH_ROWS, before)
