"""Price regression against NumPy, k-means fixed point, scoring and emissions."""

import math

import numpy as np
import pytest

from carbonlens.functions.distributions import f_upper_p, t_quantile, t_two_sided_p
from carbonlens.operators import emissions, pricing, regression, segmentation
from carbonlens.plans.market import merged_rows, prepared_projects


def test_distribution_tails():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, rel=1e-6)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-7)
    assert t_quantile(0.975, 100000) == pytest.approx(1.959986, rel=1e-5)
    assert f_upper_p(3.0, 2, 20) == pytest.approx(0.07253, rel=1e-3)


def test_one_regressor_fit(spark):
    # made-up observations: price 2, 4, 5, 4, 5 against CO2 1..5
    rows = [(i, i, float(x), 5, None, float(y)) for i, (x, y) in enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))]
    merged = spark.createDataFrame(
        rows, "input_ordinal long, row_ordinal long, co2_reduced double, project_duration int, "
              "project_type string, price double")
    fit = regression.fit_price_model(merged)
    assert fit.terms == ["intercept", "co2_reduced"]
    assert fit.coefficients == pytest.approx([2.2, 0.6])
    assert fit.sse == pytest.approx(2.4)
    q = regression.quality_table(spark, fit).first()
    assert q["r2"] == pytest.approx(0.6)
    assert q["df_model"] == 1 and q["df_resid"] == 3
    d = fit.diagnostics
    e = np.array([2, 4, 5, 4, 5]) - (2.2 + 0.6 * np.arange(1, 6))
    assert d["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e ** 2))


def test_price_model_matches_numpy(spark, sf0001):
    merged = merged_rows(spark, sf0001)
    fit = regression.fit_price_model(merged)
    pdf = regression.design_matrix(merged).toPandas().sort_values(["row_ordinal", "input_ordinal"])
    terms = fit.terms[1:]
    x = np.column_stack([np.ones(len(pdf)), pdf[terms].to_numpy(float)])
    y = pdf["y"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fit.coefficients == pytest.approx(beta, rel=1e-6, abs=1e-9)
    resid = y - x @ beta
    n, p = x.shape
    assert fit.sse == pytest.approx(float(resid @ resid), rel=1e-6)
    cov = np.linalg.inv(x.T @ x) * (resid @ resid) / (n - p)
    assert fit.std_err == pytest.approx(np.sqrt(np.diag(cov)), rel=1e-5)
    d = fit.diagnostics
    assert d["durbin_watson"] == pytest.approx(np.sum(np.diff(resid) ** 2) / np.sum(resid ** 2), rel=1e-6)
    m = resid - resid.mean()
    assert d["skew"] == pytest.approx(np.mean(m ** 3) / np.mean(m ** 2) ** 1.5, rel=1e-6)
    assert d["kurtosis"] == pytest.approx(np.mean(m ** 4) / np.mean(m ** 2) ** 2, rel=1e-6)
    sv = np.linalg.svd(x, compute_uv=False)
    assert d["condition_number"] == pytest.approx(sv.max() / sv.min(), rel=1e-4)
    table = {r["term"]: r for r in regression.coefficient_table(spark, fit).collect()}
    assert set(table) == set(fit.terms)
    assert regression.factor_impacts(regression.coefficient_table(spark, fit)).count() == len(terms)


def test_kmeans_fixed_point(spark, sf0001):
    seg = segmentation.segment_projects(prepared_projects(spark, sf0001))
    pdf = seg.select("co2_reduced", "project_duration", "cluster").toPandas()
    assert set(pdf["cluster"]) == {0, 1}
    centres = pdf.groupby("cluster")[["co2_reduced", "project_duration"]].mean().sort_index().to_numpy()
    assert centres[0, 0] < centres[1, 0]
    pts = pdf[["co2_reduced", "project_duration"]].to_numpy()
    dist = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(pts)), pdf["cluster"].to_numpy()]
    assert np.all(own <= dist.min(axis=1) * (1 + 1e-12) + 1e-6)
    labelled = segmentation.label_segments(seg)
    profiles = {r["cluster_label"]: r for r in segmentation.segment_profiles(labelled).collect()}
    assert sum(r["projects"] for r in profiles.values()) == len(pdf)
    assert profiles["Cluster 0 (Pequeno Volume)"]["avg_co2"] < profiles["Cluster 1 (Grande Volume)"]["avg_co2"]


def test_kmeans_needs_two_points(spark):
    # a made-up single project
    one = spark.createDataFrame([(1.0, 2)], "co2_reduced double, project_duration int")
    assert segmentation.segment_projects(one).first()["cluster"] is None


def test_score_prices(spark):
    # made-up pricing inputs, including out-of-range and misspelt types
    df = spark.createDataFrame(
        [(1000.0, 10, "Wind"), (1000.0, 10, "Forestry"), (1000.0, 10, "Renewable Energy"),
         (0.0, 1, "Wind"), (None, 10, "Wind"), (1000.0, 40, "forestry"), (-5.0, 10, None)],
        "co2_reduced double, project_duration int, project_type string")
    rows = pricing.score_prices(df).collect()
    assert [r["predicted_price"] for r in rows[:4]] == pytest.approx([0.4995, 1.0673, 0.8451, 0.0])
    assert rows[4]["predicted_price"] is None
    assert rows[5]["predicted_price"] == pytest.approx(-1.2345 + 0.5 + 0.1234 * 40)
    assert [r["in_range"] for r in rows] == [True, True, True, True, False, False, False]


def test_emissions(spark):
    # made-up factor table and activity log, with a repeated row and an unpublished factor
    factors = spark.createDataFrame(
        [("Gasolina (carro)", 2.31, "litros"), ("Diesel (caminhão)", 2.68, "litros"),
         ("Eletricidade (média Brasil)", 0.09, "kWh"), ("Gás Natural (residencial)", 2.02, "m³"),
         ("pending", None, "kg")],
        "activity string, factor double, unit string")
    acts = spark.createDataFrame(
        [(1, 7, "Gasolina (carro)", 100.0), (2, 7, "Diesel (caminhão)", 100.0),
         (3, 8, "Eletricidade (média Brasil)", 100.0), (4, None, "Gás Natural (residencial)", 100.0),
         (5, 8, "gasolina (carro)", 100.0), (6, 8, "pending", 3.0), (7, 8, "Gasolina (carro)", -1.0),
         (7, 8, "Gasolina (carro)", -1.0)],
        "activity_id long, account_id long, activity string, quantity double")
    est = emissions.tree_equivalent(emissions.estimate_emissions(acts, factors)).orderBy("activity_id").collect()
    assert [r["emissions_kg"] for r in est[:4]] == pytest.approx([231.0, 268.0, 9.0, 202.0])
    assert est[0]["trees"] == pytest.approx(10.5)
    assert est[4]["emissions_kg"] is None and est[4]["unit"] is None
    assert est[5]["unit"] == "kg" and est[5]["factor"] is None and est[5]["emissions_kg"] is None
    assert [r["in_range"] for r in est] == [True, True, True, True, False, False, False, False]
    by_acct = {r["account_id"]: r for r in emissions.emissions_by_account(
        emissions.estimate_emissions(acts, factors)).collect()}
    assert by_acct[8]["activities"] == 5 and by_acct[8]["known_activities"] == 3
    assert by_acct[None]["emissions_kg"] == pytest.approx(202.0)
    total = emissions.emissions_total(emissions.estimate_emissions(acts, factors)).first()
    assert (total["activities"], total["known_activities"], total["accounts"]) == (8, 6, 2)
    assert math.isclose(total["trees"], total["emissions_kg"] / 22.0)
