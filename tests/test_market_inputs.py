"""Inputs in other shapes, and hand-worked values of the small market tables."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carbonlens.operators import explore, join, prepare, regression, segmentation
from carbonlens.plans import exploration, market, validation
from carbonlens.sources.sinks import read_current
from tests.fixtures import CREDITS, PROJECTS, write_golden


@pytest.fixture(scope="module")
def small():
    return write_golden(tempfile.mkdtemp(prefix="carbonlens-test-"))


def test_csv_folder_gives_the_same_prices(spark, small, tmp_dir):
    for name, rows in (("projects", PROJECTS), ("credits", CREDITS)):
        with open(os.path.join(tmp_dir, f"{name}.csv"), "w", newline="") as f:
            out = csv.DictWriter(f, list(rows[0]))
            out.writeheader()
            out.writerows(rows)
    for query in (exploration.latest_year_price_summary, exploration.market_overview):
        assert query(spark, tmp_dir).collect() == query(spark, small).collect()


def test_column_that_both_tables_have(spark):
    projects = spark.createDataFrame([("P", "A", 1)], "project_id string, registry string, input_ordinal long")
    credits = spark.createDataFrame([("P", "B", 0)], "project_id string, registry string, row_ordinal long")
    assert join.join_projects_credits(projects, credits).first().asDict() == {
        "project_id": "P", "registry_x": "A", "input_ordinal": 1, "registry_y": "B", "row_ordinal": 0}


def test_credits_with_a_registry_can_be_prepared(spark, small, tmp_dir):
    credits = spark.read.parquet(f"{small}/credits.parquet").withColumn("registry", F.lit("seller"))
    credits.coalesce(1).write.parquet(f"{tmp_dir}/credits.parquet")
    market.prepare_market_tables_job(spark, f"{small}/projects.parquet", f"{tmp_dir}/credits.parquet", f"{tmp_dir}/out")
    merged = read_current(spark, f"{tmp_dir}/out", "merged")
    assert {tuple(r) for r in merged.select("registry", "registry_y").collect()} == {("R", "seller")}


def test_counts_before_the_join_equal_counts_after_it(spark, sf0001):
    merged = market.merged_rows(spark, sf0001)
    for grain, overview, year, types in (
            ("transaction", exploration.market_overview, exploration.year_summary, exploration.count_by_type),
            ("project", exploration.market_overview_project_grain, exploration.year_summary_project_grain,
             exploration.count_by_type_project_grain)):
        assert overview(spark, sf0001).first() == explore.market_overview(merged, grain).first()
        assert tuple(year(spark, sf0001).first()) == pytest.approx(tuple(explore.year_summary(merged, None, grain).first()))
        assert (sorted(types(spark, sf0001).collect())
                == sorted(explore.count_by_type(merged, None, grain).collect()))


def test_only_ids_with_the_share_are_hot(spark):
    # 100 ids with 1 % each, and one with half of all rows
    fact = spark.range(400_000).selectExpr("if(id % 2 = 0, 'hot', cast(id % 200 as string)) as k")
    assert list(join.find_hot_keys(fact, "k", share=0.05)) == ["hot"]


def test_segments_are_a_fixed_point(spark):
    rows = spark.range(4000).selectExpr("id", "id * 10.0 as co2_reduced", "0 as project_duration")
    got = segmentation.segment_projects(rows, k=20).toPandas()
    centres = got.groupby("cluster")["co2_reduced"].mean()
    assert list(centres.index) == list(range(20)) and centres.is_monotonic_increasing
    distance = abs(got["co2_reduced"].to_numpy()[:, None] - centres.to_numpy())
    own = distance[range(len(got)), got["cluster"]]
    assert (own <= distance.min(axis=1) + 1e-6).all()


def test_fewer_points_than_segments(spark):
    rows = spark.createDataFrame([(5.0, 1), (1.0, 1), (9.0, 1), (9.0, 1)], "co2_reduced double, project_duration int")
    got = segmentation.segment_projects(rows, k=5).collect()
    assert sorted((r["co2_reduced"], r["cluster"]) for r in got) == [(1.0, 0), (5.0, 1), (9.0, 2), (9.0, 2)]
    assert segmentation.segment_projects(rows.limit(1), k=5).first()["cluster"] is None


def test_type_labels(spark):
    types = spark.createDataFrame([("Wind",), ("wind",), (None,)], "project_type string")
    labels = spark.createDataFrame([("Wind", "pt", "Eólica"), ("Wind", "de", "Windkraft")],
                                   "project_type string, lang string, label string")
    got = {r["project_type"]: r["project_type_pt"] for r in join.translate_project_type(types, labels).collect()}
    assert got == {"Wind": "Eólica", "wind": "wind", None: None}


def test_price_report_headings(spark, small):
    report = exploration.price_report(spark, small)
    assert report.columns == ["project_type", "Preço Médio", "Mediana", "Preço Mínimo", "Preço Máximo"]
    assert [tuple(r) for r in report.collect()] == [
        tuple(r) for r in exploration.latest_year_price_summary(spark, small).collect()]


def test_unreadable_dates_are_quarantined_and_each_job_returns_its_own_rows(spark, small, tmp_dir):
    # made-up dates: one readable, one not, one missing
    rows = spark.createDataFrame([("P1", 1.0, "2021-01-05"), ("P1", 1.0, "soon"), ("P1", 1.0, None)],
                                 "project_id string, quantity double, transaction_date string")
    rows.coalesce(1).write.parquet(f"{tmp_dir}/credits.parquet")
    spark.read.parquet(f"{small}/projects.parquet").write.parquet(f"{tmp_dir}/projects.parquet")
    first = validation.validate_credits(spark, tmp_dir, out_dir=f"{tmp_dir}/out")
    assert [r["transaction_date"] for r in read_current(spark, f"{tmp_dir}/out", "quarantine").collect()] == ["soon"]
    validation.validate_credits(spark, small, out_dir=f"{tmp_dir}/out")
    assert sorted(r["rule"] for r in first.collect()) == ["bad_date", "missing_date"]


def test_countries_by_position(spark):
    rows = spark.range(3).withColumnRenamed("id", "input_ordinal")
    assert [r["country"] for r in prepare.fallback_country(rows).orderBy("input_ordinal").collect()] == [
        "Brazil", "China", "Brazil"]


def test_price_model_without_observations(spark):
    none = spark.createDataFrame([], "input_ordinal long, row_ordinal long, co2_reduced double, project_duration int, "
                                     "project_type string, price double")
    with pytest.raises(ValueError, match="there are none"):
        regression.fit_price_model(none)
