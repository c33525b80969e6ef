"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are projected onto random Gaussian directions, which keep distances in
distribution, and the projections are cut into cells; the cells of a table's
projections name a bucket. A query estimates for each occupied bucket how
likely a neighbour at the usual distance fell into it, and visits buckets in
that order until little of the likelihood is left. What the tables' buckets
hold is scored exactly on the original vectors.

The largest inner product becomes the smallest distance by one more coordinate
that gives all vectors the length of the longest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from rigwatch.llm.vector_blocks import Search, best_pairs, matrix, search_in_blocks, usable_vectors

TABLES = 2
PROJECTIONS = 6
#: Width of a cell, in lengths of the longest vector.
CELL = 1.2
#: Likelihood that the buckets visited in one table cover.
COVERED = 0.95
#: Vectors from which the usual distance of a neighbour is learned. Fewer vectors lie further apart, so the estimate errs towards more visits.
SAMPLE = 1000


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.clip(1 - np.einsum("ij,ij->i", scaled, scaled), 0, None))])


def _usual_distance(sample: np.ndarray, longest: float, k: int) -> float:
    if len(sample) < 2:
        return 1.0
    queries = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    distance = np.sqrt(np.clip(2 - 2 * queries @ (sample / longest).T, 0, None))
    return max(0.1, float(np.median(np.sort(distance, axis=1)[:, min(k, len(sample) - 1)])))


def _below(x: np.ndarray) -> np.ndarray:
    """About the part of a normal distribution below x."""
    return 0.5 + 0.5 * np.tanh(0.7988 * x * (1 + 0.04417 * x * x))


def visited_buckets(places: np.ndarray, cells: np.ndarray, distance: float) -> np.ndarray:
    """Which of the buckets (rows of ``cells``) each query (row of ``places``) visits."""
    likely = np.ones((len(places), len(cells)))
    for j in range(places.shape[1]):
        low, high = int(cells[:, j].min()), int(cells[:, j].max())
        edges = _below((np.arange(low, high + 2) * CELL - places[:, j : j + 1]) / distance)
        likely *= np.diff(edges, axis=1)[:, cells[:, j] - low]
    order = np.argsort(-likely, axis=1)
    ranked = np.take_along_axis(likely, order, axis=1)
    before = np.cumsum(ranked, axis=1) - ranked
    visit = np.zeros(likely.shape, bool)
    np.put_along_axis(visit, order, before <= COVERED * likely.sum(axis=1, keepdims=True), axis=1)
    return visit


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding", seed: int = 11) -> DataFrame:
    """For each query, the ``k`` vectors of largest inner product that its buckets hold.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id, and a query never finds its
    own id. Vectors that are null, zero, or hold a null or non-finite component
    take no part, nor do rows without an id. Repeated rows are
    found repeatedly, but searched for once.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    vectors, queries = (usable_vectors(v, id, vector).where(nonzero) for v in (vectors, queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = {r.width: r.longest for r in vectors.groupBy(F.size("vector").alias("width")).agg(F.max(length).alias("longest")).collect()}
    sample = vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE).toArrow()
    widths = np.array([len(v) for v in sample.column("vector").to_pylist()])
    rows = sample.column("vector").combine_chunks()
    usual = {w: _usual_distance(matrix(rows.filter(widths == w)), longest[w], k) for w in set(widths.tolist())}

    def search() -> Search:
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def compare(query_ids, wanted, ids, found, _, floor):
            width = wanted.shape[1]
            if width not in drawn:
                rng = np.random.default_rng(seed)
                drawn[width] = rng.standard_normal((width + 1, TABLES * PROJECTIONS)), rng.uniform(0, CELL, TABLES * PROJECTIONS)
            directions, offsets = drawn[width]
            cells = np.floor((_lengthened(found, longest[width]) @ directions + offsets) / CELL).astype(np.int64)
            places = (wanted / np.linalg.norm(wanted, axis=1, keepdims=True)) @ directions[:-1] + offsets
            scores = np.full((len(wanted), len(found)), -np.inf)
            for table in range(TABLES):
                part = slice(table * PROJECTIONS, (table + 1) * PROJECTIONS)
                buckets, bucket = np.unique(cells[:, part], axis=0, return_inverse=True)
                visits = visited_buckets(places[:, part], buckets, usual.get(width, 1.0))
                order = np.argsort(bucket.ravel(), kind="stable")
                ends = np.cumsum(np.bincount(bucket.ravel()))
                for b, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
                    members, visitors = order[start:end], np.flatnonzero(visits[:, b])
                    scores[visitors[:, None], members] = wanted[visitors] @ found[members].T
            scores[query_ids[:, None] == ids] = -np.inf
            q, v = best_pairs(scores, k, floor)
            return q, v, (wanted[q] * found[v]).sum(axis=1)  # summed alike for equal vectors, so that ties are ties

        return compare

    return search_in_blocks(vectors, queries, search, k, "double")
