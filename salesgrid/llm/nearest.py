"""Finds the exact nearest vectors by inner product, dimension by dimension.

Vectors lie in blocks that store one dimension after another. For each query a task sums up a few dimensions
of a whole block at a time. What the other dimensions can still add is bounded by the product of both
vectors' remaining lengths, and candidates that can't reach the best any more are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.llm.tables import table, written

#: Dimensions summed up before candidates are dropped.
STEP = 8
BLOCK = "size int, ids binary, dimensions binary"


def usable(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def blocks(vectors: DataFrame, scale: float, rows: int) -> DataFrame:
    """``vectors`` (``id``, ``vector``) as whole numbers, in blocks of up to ``rows`` of equal ``size``, dimension by dimension."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def filled(size: int, least: int) -> Iterator[pa.RecordBatch]:
            if sum(len(ids) for ids, _ in waiting[size]) >= least:
                ids, values = (np.concatenate(parts) for parts in zip(*waiting.pop(size), strict=True))
                for at in range(0, len(ids), rows):
                    dimensions = np.ascontiguousarray(values[at: at + rows].T)
                    columns = [pa.array([size], pa.int32()), pa.array([ids[at: at + rows].tobytes()]), pa.array([dimensions.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, ["size", "ids", "dimensions"])

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy(zero_copy_only=False)
            begin = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                same = sizes == size
                values = np.floor(scale * flat[begin[same][:, None] + np.arange(size)].astype(np.float64)).astype(np.int64)
                waiting.setdefault(size, []).append((ids[same], values))
                yield from filled(size, rows)
        for size in list(waiting):
            yield from filled(size, 1)

    return vectors.mapInArrow(block, BLOCK)


def remaining_lengths(dimensions: np.ndarray) -> np.ndarray:
    """For every multiple of ``STEP``: the length of each vector from that dimension on, rounded up."""
    squares = np.square(dimensions.astype(np.float64))
    sums = np.add.reduceat(squares, np.arange(0, len(squares), STEP), axis=0)
    return np.sqrt(np.cumsum(sums[::-1], axis=0)[::-1]) * (1 + 1e-9)


def best_in_block(query: np.ndarray, rest: np.ndarray, dimensions: np.ndarray, rests: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of at least the ``k`` best of the ``alive`` positions, with all ties of the last."""
    scores = np.zeros(len(alive), np.int64)
    for step, at in enumerate(range(0, len(query), STEP)):
        block = dimensions[at: at + STEP]
        scores += query[at: at + STEP] @ (block if len(alive) == block.shape[1] else block[:, alive])
        if at + STEP < len(query) and len(alive) > k:
            more = rest[step + 1] * rests[step + 1, alive] + 1
            least = np.partition(scores - more, -k)[-k]
            able = scores + more >= least
            alive, scores = alive[able], scores[able]
    if len(alive) > k:
        able = scores >= np.partition(scores, -k)[-k]
        alive, scores = alive[able], scores[able]
    return alive, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024, rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``. Components are multiplied by ``scale`` and rounded down, so scores
    are exact whole numbers; they must fit 64 bits. Equal scores rank by smaller id. A vector is no candidate for
    the query of its own id, and only vectors of equal size are compared. Rows without an id and vectors that
    are null, empty or hold null or non-finite components take no part. Of queries that share an id, the
    smallest vector is taken; of candidates that share one, the best.

    Every block of queries meets every block of vectors, each pair in one task of bounded memory.
    """
    vectors, queries = (t.select(F.col("id").cast("long").alias("id"), "vector").where(usable(F.col("vector")) & F.col("id").isNotNull()) for t in (vectors, queries))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = written(blocks(queries, scale, query_rows), "query-blocks").toDF("query_size", "query_ids", "query_dimensions")
    stored = written(blocks(vectors, scale, rows), "vector-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                size, ids, dimensions, query_size, query_ids, asked = (column[pair].as_py() for column in batch.columns)
                if size != query_size:
                    continue
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                dimensions, asked = (np.frombuffer(x, np.int64).reshape(size, -1) for x in (dimensions, asked))
                rests, query_rests = remaining_lengths(dimensions), remaining_lengths(asked)
                found = []
                for at, query_id in enumerate(query_ids):
                    best = best_in_block(asked[:, at], query_rests[:, at], dimensions, rests, np.flatnonzero(ids != query_id), k)
                    order = np.lexsort((ids[best[0]], -best[1]))
                    found.append((np.full(len(order), query_id), ids[best[0]][order], best[1][order]))
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = stored.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 100 = 0"))
