"""Report jobs: their returned tables and the side outputs they write."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbonlens.operators import explore, regression, timeseries
from carbonlens.plans import dynamics, exploration, pricing
from carbonlens.plans.market import merged_rows, priced_credits
from carbonlens.sources.sinks import read_current


def test_box_stats_against_numpy(spark, sf0001):
    merged = merged_rows(spark, sf0001)
    got = {r["project_type"]: r for r in explore.price_box_stats(merged).collect()}
    pdf = merged.where(F.col("project_type").isNotNull() & F.col("price").isNotNull()) \
        .select("project_type", "price").toPandas()
    assert set(got) == set(pdf["project_type"])
    for t, grp in pdf.groupby("project_type"):
        v = np.sort(grp["price"].to_numpy())
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        r = got[t]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert (r["low"], r["high"]) == pytest.approx((inside.min(), inside.max()))
        assert r["outliers"] == len(v) - len(inside)


def test_year_exploration_report(spark, sf0001, tmp_dir):
    out = tmp_dir + "/year"
    report = exploration.year_exploration_report(spark, sf0001, out_dir=out)
    merged = merged_rows(spark, sf0001)
    want = {r["project_type"]: r for r in explore.price_summary_by_type(merged).collect()}
    got = {r["project_type"]: r for r in report.collect()}
    assert got.keys() == want.keys()
    latest = merged.agg(F.max("implementation_year")).first()[0]
    for k, w in want.items():
        assert got[k]["implementation_year"] == latest
        assert got[k]["median_price"] == pytest.approx(w["median_price"])
        assert got[k]["avg_price"] == pytest.approx(w["avg_price"])
    summary = read_current(spark, out, "year_summary").first()
    assert summary["records"] == explore.filter_year(merged).count()
    counts = {r[0]: r[1] for r in read_current(spark, out, "count_by_type").collect()}
    assert counts == {r[0]: r[1] for r in explore.count_by_type(merged).collect()}
    assert read_current(spark, out, "sample").count() == min(2000, summary["records"])


def test_market_dynamics_report(spark, sf0001, tmp_dir):
    out = tmp_dir + "/dyn"
    monthly = timeseries.monthly_market(priced_credits(spark, sf0001))
    months = sorted(r[0] for r in monthly.collect())
    start, end = months[2], months[-3]
    series = dynamics.market_dynamics_report(spark, sf0001, start, end, out_dir=out)
    assert sorted(r[0] for r in series.collect()) == [m for m in months if start <= m <= end]
    s = read_current(spark, out, "summary").first()
    assert s == timeseries.period_summary(monthly, start, end).first()
    with pytest.raises(ValueError):
        dynamics.market_dynamics_report(spark, sf0001, start, None, out_dir=out)


def test_price_model_report(spark, sf0001, tmp_dir):
    out = tmp_dir + "/model"
    coefs = {r["term"]: r for r in pricing.price_model_report(spark, sf0001, out_dir=out).collect()}
    fit = regression.fit_price_model(merged_rows(spark, sf0001), diagnostics=False)
    assert list(coefs) == fit.terms or set(coefs) == set(fit.terms)
    for term, b in zip(fit.terms, fit.coefficients):
        assert coefs[term]["coefficient"] == pytest.approx(b)
    assert read_current(spark, out, "quality").first()["n"] == fit.n
    assert read_current(spark, out, "diagnostics").count() == 1
    impacts = {r[0] for r in read_current(spark, out, "factor_impacts").collect()}
    assert impacts == set(fit.terms) - {"intercept"}


def test_segmentation_report(spark, sf0001, tmp_dir):
    from carbonlens.plans import segmentation

    out = tmp_dir + "/seg"
    rows = segmentation.segmentation_report(spark, sf0001, out_dir=out)
    assert [f.name for f in rows.schema.fields] == [
        "project_id", "name", "project_type", "co2_reduced", "project_duration", "cluster", "cluster_label"]
    pdf = rows.toPandas()
    profiles = {r["cluster_label"]: r for r in read_current(spark, out, "profiles").collect()}
    assert sum(r["projects"] for r in profiles.values()) == len(pdf)
    for label, grp in pdf.groupby("cluster_label"):
        assert profiles[label]["projects"] == len(grp)
        assert profiles[label]["total_co2"] == pytest.approx(grp["co2_reduced"].sum())
    assert set(zip(pdf["cluster"], pdf["cluster_label"])) == {
        (0, "Cluster 0 (Pequeno Volume)"), (1, "Cluster 1 (Grande Volume)")}
