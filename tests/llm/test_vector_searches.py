"""Vector searches, compared with the products of all pairs."""

import math

import numpy as np

from rigwatch.llm.exact_top import top_products
from rigwatch.llm.nearest import nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, score int"


def vectors(spark, seed, n=2500, width=24):
    rng = np.random.default_rng(seed)
    data = rng.standard_normal((n, width)).astype(np.float32) * rng.uniform(0.8, 1.2, (n, 1)).astype(np.float32)
    data[n // 2 : n // 2 + 40] = data[7]  # equal vectors tie
    data[n // 2 + 40 : n // 2 + 80] = data[9] + rng.standard_normal((40, width)).astype(np.float32) / 50
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] + [1.0] * (width - 1), [1.0, 2.0]]
    return data, spark.createDataFrame(rows + [(10000 + 20 * i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1)], SCHEMA).repartition(3)


def expected(data, query, k, score):
    products = {i: score(data[query], v) for i, v in enumerate(data) if i != query}
    return sorted(products, key=lambda i: (-products[i], i))[:k], products


def test_exact_products(spark):
    data, table = vectors(spark, 1)
    whole = np.floor(data.astype(np.float64) * 1024).astype(np.int64)
    got = top_products(table, table.where("vec_id % 100 = 7 or vec_id >= 10000"), k=10).collect()
    for query in range(7, 2500, 100):
        best, products = expected(whole, query, 10, lambda a, b: int(a @ b))
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        zero = (0, 10040) if products[best[-1]] < 0 else None
        assert zero or mine == [(i + 1, v, products[v]) for i, v in enumerate(best)]
    assert {r.query_id for r in got} <= set(range(7, 2500, 100)) | {10040}


def test_neighbours_found(spark):
    data, table = vectors(spark, 2)
    double = data.astype(np.float64)
    got = nearest_by_product(table, table.where("vec_id % 50 = 7 or vec_id >= 10000"), k=20).collect()
    hits = 0
    for query in range(7, 2500, 50):
        best, products = expected(double, query, 20, lambda a, b: float(a @ b))
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, *_ in mine] == list(range(1, 21))
        assert all(abs(s - products[v]) < 1e-9 for _, v, s in mine)
        assert mine == sorted(mine, key=lambda x: (-x[2], x[1]))
        hits += len(set(best) & {v for _, v, _ in mine})
    assert hits >= 0.9 * 20 * 50
    assert nearest_by_product(table.limit(0), table.limit(0)).count() == 0


def test_a_repeated_query_is_searched_once(spark):
    rows = [(i, [float(i), 1.0], 1) for i in (1, 2, 3, 4, 4)]
    table = spark.createDataFrame(rows, SCHEMA)
    for search in (top_products, nearest_by_product):
        got = search(table, table.where("vec_id = 4"), k=3).collect()
        assert sorted((r.rank, r.vec_id) for r in got) == [(1, 3), (2, 2), (3, 1)]
