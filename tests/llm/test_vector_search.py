"""Exact search against brute force."""

import numpy as np

from carbonlens.llm import vector_search


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(900, 12)), 2)
    x[100:400] = x[100]  # many equal vectors, so many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(2000, None, "x"), (2050, [float("nan")] * 12, "x"), (2100, [None] * 12, "x"), (2150, [float("inf")] * 12, "x")]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>, score string")
    v = vector_search.whole_vectors(table, "vec_id", "e")
    assert v.count() == 900
    got = vector_search.top_k(v, v.where("id % 25 = 0"), 5, 900, 36).collect()
    whole = np.floor(x * 256).astype(int)
    want = []
    for q in range(0, 900, 25):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_few_and_no_vectors(spark):
    v = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [-1, 0])], "id long, v array<long>")
    got = vector_search.top_k(v, v.where("id = 0"), 5, 3, 1).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 3), (0, 2, 2, -1)]
    assert vector_search.top_k(v.where("id > 9"), v.where("id > 9"), 5, 0, 0).count() == 0
