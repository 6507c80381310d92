"""Exactly-once micro-batch processing on top of a :class:`TableStore`.

Each micro-batch's outputs and the batch id are published in one store commit. A batch
that Spark replays after a restart (its id already committed) is skipped, so outputs are
never written twice, and the stream's own checkpoint records which input files were taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.operators.store import TableStore


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, files taken oldest first, ``files_per_batch`` at a time."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def run_exactly_once(stream: DataFrame, store: TableStore, name: str, checkpoint: str,
                     handle: Callable[[DataFrame, TableStore], tuple[dict, tuple[str, ...], dict, list]],
                     available_now: bool = True):
    """Run ``stream`` through ``handle`` once per micro-batch.

    ``handle(batch, store)`` returns (tables, append, meta, cached): the tables to publish,
    committed together with the batch id of this checkpoint, and the DataFrames it
    persisted, released once the commit is written. Each use of ``batch`` reads its files
    again, so a handler persists what it uses more than once.
    """
    key = f"{name}_batch {checkpoint}"  # a new checkpoint counts its batches from 0 again

    def each(batch: DataFrame, batch_id: int) -> None:
        done = store.meta(key)
        if done is not None and batch_id <= done:
            return
        cached: list[DataFrame] = []
        try:
            tables, append, meta, cached = handle(batch, store)
            store.commit(tables, meta={**meta, key: batch_id}, append=append)
        finally:
            for df in cached:
                df.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
