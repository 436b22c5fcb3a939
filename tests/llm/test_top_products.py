"""The exact top-k search against all products, on vectors made for each way of pruning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinela.llm import top_products
from sentinela.llm.top_products import fixed_point

K = 5


def expected(vectors: dict[int, list[int]]) -> set[tuple]:
    width = max(map(len, vectors.values()))
    padded = {vec_id: [*vector, *[0] * (width - len(vector))] for vec_id, vector in vectors.items()}
    rows = set()
    for query in (vec_id for vec_id in vectors if vec_id % 3 == 0):
        scores = [(-sum(a * b for a, b in zip(padded[query], padded[other])), other)
                  for other in vectors if other != query]
        rows |= {(query, rank, other, min(-score, 2**63 - 1))
                 for rank, (score, other) in enumerate(sorted(scores)[:K], 1)}
    return rows


def made_up(kind: str) -> dict[int, list[int]]:
    draw = np.random.default_rng(2)
    if kind == "lengths":  # few long vectors, many short ones
        rows = draw.normal(size=(700, 12)) * draw.lognormal(3, 1.5, (700, 1))
    elif kind == "bundles":  # tight bundles around a few directions
        rows = draw.normal(size=(8, 6))[draw.integers(0, 8, 700)] * 900 + draw.normal(size=(700, 6)) * 9
    elif kind == "ties":  # a third of all vectors alike, and many zeros
        rows = draw.integers(-1, 2, (700, 3))
        rows[::3] = (1, 1, 0)
    else:
        return {0: [1, 2], 3: [], 4: [0, 0, 5], 6: [2**61, -3], 7: [2**61, 4], 8: [-5], 9: [0, 7]}
    return {vec_id - 90: row for vec_id, row in enumerate(np.floor(rows).astype(int).tolist())}


@pytest.mark.parametrize("kind", ["lengths", "bundles", "ties", "odd"])
def test_equals_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 50)
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 40)
    vectors = made_up(kind)
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(4)
    found = top_products.top_products(table, F.col("vec_id") % 3 == 0, K).collect()
    assert {tuple(row) for row in found} == expected(vectors) and len(found) == len(set(found))


def test_odd_rows(spark):
    nan = float("nan")
    table = spark.createDataFrame(
        [(3, [0.5, -0.01]), (3, [0.25, 9.0]), (4, [1.0, 1.0]), (5, None), (6, [nan, 1.0]), (7, [None, 1.0]),
         (8, [float("-inf"), 0.0]), (None, [1.0, 1.0]), (9, [-1.0, 0.0])], "vec_id long, vector array<float>")
    whole = table.select("vec_id", fixed_point("vector", 64).alias("vector"))
    search = lambda rows: [tuple(row) for row in top_products.top_products(rows, F.col("vec_id") % 3 == 0, K).collect()]
    # Of the two rows of vector 3 the smaller one counts: (16, 576).
    assert sorted(search(whole)) == [(3, 1, 4, 64 * 16 + 64 * 576), (3, 2, 9, -64 * 16),
                                     (9, 1, 3, -64 * 16), (9, 2, 4, -64 * 64)]
    assert search(whole.limit(0)) == []
