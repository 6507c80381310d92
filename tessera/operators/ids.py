"""Dense, repeatable surrogate keys.

``monotonically_increasing_id`` leaves gaps and depends on partitioning, and a
``row_number`` window without ``partitionBy`` runs in one task. Instead the rows are
range-partitioned by the order key, numbered by their place in each sorted partition, and
shifted by the running count of the partitions before them. The ids equal the global rank by
the order key, so they do not depend on the partitioning or the number of tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, shared_dir

# Bits of a place that hold the row's position in its range; those above hold the range.
POSITION_BITS = 33


def in_ranges(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows cut into consecutive ranges of ``order`` (NULLs first): ``_range`` numbers the ranges from 0,
    ``_position`` the rows of each.

    There is one range for each partition (``partitions``, by default the session's shuffle partitions),
    and rows with equal keys share one. The rows are written to the checkpoint folder with their places,
    so that a lost executor never places them anew.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpointed(df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
                          .withColumn("_place", F.monotonically_increasing_id()))
    return placed.withColumns({"_range": F.shiftright("_place", POSITION_BITS),
                               "_position": F.col("_place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))}).drop("_place")


def assign_dense_ids(df: DataFrame, order: Sequence[str], id_col: str, start: int | Column = 1,
                     partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` .. ``start + n - 1`` in ascending ``order`` (NULLs first).

    ``order`` should be a total order of the rows (unique); ties get an arbitrary but gapless
    numbering. ``start`` may be a Column such as ``max(id) + 1`` read from stored data.
    :func:`in_ranges` places the rows, in ``partitions`` ranges.
    """
    if id_col in df.columns:
        raise ValueError(f"rows already carry {id_col}; generated keys cannot be supplied")
    spark = df.sparkSession
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    placed = in_ranges(df, order, partitions)
    # One row per partition.
    sizes = placed.groupBy("_range").count().orderBy("_range").collect()
    before = itertools.accumulate((r["count"] for r in sizes), initial=0)
    offsets = spark.createDataFrame([(r["_range"], n) for r, n in zip(sizes, before)], "_range long, _before long")
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (F.col("_before") + F.col("_position") + start_col).cast("long"))
            .drop("_range", "_position", "_before"))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the checkpoint folder, so that they are computed once and a lost executor
    never computes them anew."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint()
