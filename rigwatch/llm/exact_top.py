"""Exact search for the largest inner products, with a table of distances to pivots.

The distances of every vector to the same few pivots are computed once. By the
triangle inequality, the largest difference between a query's and a vector's
distances to a pivot is a lower bound of their distance, and so gives an upper
bound of their inner product. Vectors are evaluated in the order of that bound
until it falls below the k-th best product found; the rest cannot enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rigwatch.llm.vector_blocks import Search, matrix, search_in_blocks, usable_vectors
from rigwatch.session import materialize

PIVOTS = 32
#: Vectors that are evaluated between two looks at the bound.
STEP = 256
#: Components are scaled by this and rounded down.
SCALE = 1024


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(np.square(vectors - p).sum(axis=1)) for p in pivots], axis=1)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner product of components floor(1024 * x).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query never finds its own id. Vectors that are null or hold a
    null or non-finite component take no part, nor do rows without an id.
    Repeated rows are found repeatedly, but searched for once. Products are exact up to 2**53.
    """
    scaled = F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))
    vectors, queries = (usable_vectors(v, id, vector).select("id", scaled.alias("vector")) for v in (vectors, queries))
    chosen = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    pivots = {width: np.array([p for p in chosen if len(p) == width]) for width in {len(p) for p in chosen}}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                known = pivots.get(width, np.zeros((1, width)))
                far = _distances(matrix(part.column("vector")), known)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(far), pa.list_(pa.float64()))], ["id", "vector", "distances"])

    index = materialize(vectors.mapInArrow(measure, "id long, vector array<double>, distances array<double>"))

    def search() -> Search:
        def compare(query_ids, wanted, ids, found, distances, floor):
            own = _distances(wanted, pivots.get(wanted.shape[1], np.zeros((1, wanted.shape[1]))))
            lengths, own_lengths = np.square(found).sum(axis=1), np.square(wanted).sum(axis=1)
            pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            by_pivot = np.ascontiguousarray(distances.T)
            for q, query in enumerate(wanted):
                apart = np.abs(by_pivot[0] - own[q, 0])
                for j in range(1, len(by_pivot)):
                    np.maximum(apart, np.abs(by_pivot[j] - own[q, j]), out=apart)
                total = lengths + own_lengths[q]
                bound = (total - np.square(apart)) / 2 + 1e-9 * total  # and what rounding may take off
                others = np.flatnonzero((ids != query_ids[q]) & (bound >= floor[q]))
                others = others[np.argsort(-bound[others], kind="stable")]
                least, best = floor[q], np.zeros(0)
                for at in range(0, len(others), STEP):
                    part = others[at : at + STEP]
                    if bound[part[0]] < least:
                        break
                    products = found[part] @ query
                    best = np.sort(np.concatenate([best, products]))[-k:]
                    if len(best) == k:
                        least = max(least, best[0])
                    good = products >= least
                    pairs.append((np.full(good.sum(), q), part[good], products[good]))
            if not pairs:
                return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            q, v, product = (np.concatenate(x) for x in zip(*pairs))
            return q, v, np.clip(product, -(2.0**62), 2.0**62).astype(np.int64)

        return compare

    return search_in_blocks(index, queries, search, k, "long")
