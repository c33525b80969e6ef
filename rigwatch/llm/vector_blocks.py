"""Searches of a stated set of queries against all vectors of a table, in blocks.

A block of queries has a bounded number of rows. It is sent to every task and
meets the vectors there, batch by batch; each task returns its best few for
each query, which a last ranking merges. Nothing else leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

#: Queries that are sent to the tasks at once, about, and vectors that meet them at once.
QUERY_BLOCK = 1000
VECTOR_BLOCK = 2500

#: (query ids, queries, vector ids, vectors, further columns, lowest score that still counts by query) -> (query row, vector row, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (array<double>) of the rows whose components are all there and finite."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    return rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_pairs(scores: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells that may be among the ``k`` highest of their row, ties and near ties included."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    least = np.maximum(least, floor)
    slack = np.where(np.isfinite(least), 1e-9 * (1 + np.abs(least)), 0)
    return np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))


def _top_rows(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` best of each query, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search_in_blocks(index: DataFrame, queries: DataFrame, search: Callable[[], Search], k: int, score_type: str) -> DataFrame:
    """The ``k`` best vectors for each query: query_id, rank, vec_id and score.

    ``index`` has id, vector and perhaps a further column of lists, ``queries``
    has id and vector. Only vectors of the query's length are compared. An id
    that repeats among the queries is searched once, with the vector that sorts first.
    """
    spark = index.sparkSession
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    schema = f"query_id long, vec_id long, score {score_type}"
    kind = pa.int64() if score_type == "long" else pa.float64()
    found = []
    for width, count in sorted(queries.groupBy(F.size("vector")).count().collect()):
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            mine = queries.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            sent = spark.sparkContext.broadcast((mine.column("id").to_numpy(), matrix(mine.column("vector").combine_chunks())))

            def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
                ids, wanted = sent.value
                compare = search()
                held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind.to_pandas_dtype()))
                floor = np.full(len(ids), -np.inf)
                for batch in batches:
                    for at in range(0, batch.num_rows, VECTOR_BLOCK):
                        part = batch.slice(at, VECTOR_BLOCK)
                        names = part.column(0).to_numpy()
                        more = matrix(part.column(2)) if part.num_columns > 2 else np.zeros((len(names), 0))
                        q, v, score = compare(ids, wanted, names, matrix(part.column(1)), more, floor)
                        held = tuple(np.concatenate(x) for x in zip(held, (q, names[v], score)))
                        best = _top_rows(*held, k)
                        held = tuple(x[best] for x in held)
                        size = np.bincount(held[0], minlength=len(ids))
                        ends = np.cumsum(size)
                        floor[size == k] = held[2][ends[size == k] - 1]
                yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]], pa.int64()), pa.array(held[1], pa.int64()), pa.array(held[2], kind)], ["query_id", "vec_id", "score"])

            found.append(index.where(F.size("vector") == width).mapInArrow(run, schema))
    if not found:
        return spark.createDataFrame([], f"query_id long, rank int, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
