"""Sketch-based figures stay within their stated error of the exact ones."""

import numpy as np
from pyspark.sql import functions as F

from carbonlens.operators import approx, explore, geography
from carbonlens.plans.market import merged_rows, prepared_projects


def test_distinct_counts(spark, sf001):
    projects = prepared_projects(spark, sf001)
    exact = {r[0]: r[1] for r in geography.projects_by_country(projects).collect()}
    est = {r[0]: r[1] for r in approx.approx_distinct_projects_by_country(projects).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert est[k] == v if v <= 100 else abs(est[k] - v) <= 0.05 * v
    merged = merged_rows(spark, sf001)
    a, e = approx.approx_market_overview(merged).first(), explore.market_overview(merged).first()
    assert a["co2_millions"] == e["co2_millions"]
    assert a["countries"] == e["countries"]
    assert abs(a["projects"] - e["projects"]) <= 0.05 * e["projects"]


def test_quantile_ranks(spark, sf001):
    merged = merged_rows(spark, sf001)
    rows = merged.where(F.col("project_type").isNotNull() & F.col("price").isNotNull())
    prices = {}
    for r in rows.select("project_type", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in approx.approx_price_quantiles_by_type(merged).collect():
        v = np.sort(np.array(prices[r["project_type"]]))
        n = len(v)
        assert r["n"] == n and r["min_price"] == v[0] and r["max_price"] == v[-1]
        assert r["q1"] <= r["median"] <= r["q3"]
        for q, val in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo, hi = np.searchsorted(v, val, "left"), np.searchsorted(v, val, "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_range_partitioned_quantiles_equal_spark_percentile(spark, sf001):
    from carbonlens.operators.quantiles import exact_quantiles
    merged = merged_rows(spark, sf001).where(F.col("project_type").isNotNull())
    keys = ["implementation_year", "project_type"]
    ours = {(r[0], r[1]): (r["q1"], r["q2"], r["q3"]) for r in
            exact_quantiles(merged, keys, "price", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, partitions=5).collect()}
    ref = {(r[0], r[1]): tuple(r[2]) if r[2] is not None else (None, None, None) for r in
           merged.groupBy(*keys).agg(F.percentile("price", [0.25, 0.5, 0.75])).collect()}
    assert ours.keys() == ref.keys()
    for k in ref:
        if ref[k][0] is None:
            assert ours[k] == (None, None, None)
        else:
            assert np.allclose(ours[k], ref[k], rtol=1e-12, atol=1e-9)
