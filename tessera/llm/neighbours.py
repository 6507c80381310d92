"""Nearest neighbours by collision counting over single projections.

Vectors of similar length and queries are dealt into blocks, and each pair of blocks is one task. A
much longer vector would make the others of its block look alike. The task keeps one
sorted array for each projection. A query opens a window around its own value in every array and
counts how often a vector lies inside. While too few vectors collide often enough, all windows
widen (virtual rehashing: nothing is hashed anew, the windows only take in more of the arrays).
Vectors that reach the collision threshold are compared exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
#: Share of the projections in which a candidate collides with the query.
THRESHOLD = 0.84
#: Share of a block's vectors that must reach the threshold before the windows stop widening.
ENOUGH = 0.08
#: First half-width of the windows and its growth, in standard deviations of a projection.
WIDTH, GROWTH = 1.5, 0.1

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def rotations(size: int, seed: int = 7) -> np.ndarray:
    """At least PROJECTIONS directions; each set of ``size`` of them is orthogonal."""
    draw = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(draw.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))])


class Block:
    """The sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        # One more coordinate gives all vectors the same length, so the nearest has the largest product.
        self.length = np.sqrt(norms.max())
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.length**2 - norms, 0))])
        self.directions = rotations(lifted.shape[1])
        values = lifted @ self.directions
        self.spread = values.std(axis=0).mean() + 1e-12
        self.order = np.argsort(values, axis=0).T.copy()
        self.sorted = np.take_along_axis(values.T, self.order, axis=1)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Positions of the vectors that collide with the query in enough projections."""
        n, m = len(self.ids), len(self.order)
        centre = np.append(query * (self.length / np.linalg.norm(query)), 0) @ self.directions
        missed = np.zeros(n, np.int16)
        allowed = m - int(np.ceil(THRESHOLD * m))
        enough = min(n, max(least, int(np.ceil(ENOUGH * n))))
        width, low, high = WIDTH * self.spread, None, None
        while True:
            new_low = [int(np.searchsorted(s, c - width)) for s, c in zip(self.sorted, centre, strict=True)]
            new_high = [int(np.searchsorted(s, c + width, "right")) for s, c in zip(self.sorted, centre, strict=True)]
            for j, order in enumerate(self.order):
                if low is None:
                    missed[order[:new_low[j]]] += 1
                    missed[order[new_high[j]:]] += 1
                else:
                    missed[order[new_low[j]:low[j]]] -= 1
                    missed[order[high[j]:new_high[j]]] -= 1
            low, high = new_low, new_high
            if np.count_nonzero(missed <= allowed) >= enough:
                return np.flatnonzero(missed <= allowed)
            width += max(GROWTH * self.spread, 0.1 * width)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def search_blocks(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not vectors.num_rows or not queries.num_rows:
        return FOUND.empty_table()
    block = Block(vectors["id"].to_numpy(), matrix(vectors["vector"]))
    found = []
    for own, query in zip(queries["id"].to_pylist(), matrix(queries["vector"]), strict=True):
        near = block.candidates(query, k + 1)
        near = near[block.ids[near] != own]
        # Row by row, so that equal vectors get equal scores.
        score = (block.vectors[near] * query).sum(axis=1)
        best = np.lexsort((block.ids[near], -score))[:k]
        found.append((np.full(len(best), own), block.ids[near][best], score[best]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], schema=FOUND)


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", block: int = 16_384, query_block: int = 2_048) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, but not the query's
    own id: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id.

    Vectors or queries that are null, empty or zero, or hold a null or non-finite component, take no
    part, nor do rows without an id; only vectors of the query's dimension are compared. Extra
    columns are ignored. Without vectors or queries the result is empty.
    """
    def rows(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))

    data, asked = rows(vectors), rows(queries)
    # The nearest power of two to the length; rounding keeps vectors of unit length together.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    data = data.withColumn("band", F.coalesce(F.round(F.log2(length)).cast("int"), F.lit(-(2**31))))
    bands = data.groupBy("size", "band").agg(F.floor(F.count("*") / block + 1).alias("parts"))
    query_parts = asked.count() // query_block + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), (n - 1).cast("long")))
    keys = ["size", "band", "part", "query_part"]
    data = data.join(F.broadcast(bands.toDF("size", "band", "parts")), ["size", "band"]).withColumn("part", deal(F.col("parts"))).withColumn("query_part", every(F.lit(query_parts)))
    asked = asked.withColumn("query_part", deal(F.lit(query_parts))).join(F.broadcast(bands.toDF("size", "band", "parts")), "size").withColumn("part", every(F.col("parts")))
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(partial(search_blocks, k=k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
