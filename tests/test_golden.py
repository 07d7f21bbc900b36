"""Hand-computed expectations on the small golden market tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carbonlens.operators import explore, geography, timeseries
from carbonlens.operators.join import join_projects_credits
from carbonlens.plans import exploration
from carbonlens.plans.market import merged_rows, prepared_projects, priced_credits
from tests.fixtures import write_golden


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return write_golden(str(tmp_path_factory.mktemp("golden")))


def by_id(df, key="project_id"):
    return {r[key]: r for r in df.collect()}


def test_prepared_projects(spark, golden):
    rows = by_id(prepared_projects(spark, golden))
    assert rows["P1"]["country"] == "United States of America"
    assert rows["P2"]["country"] == "Vietnam"
    assert rows["P3"]["country"] == "South Korea"
    assert rows["P5"]["country"] is None
    years = {k: r["implementation_year"] for k, r in rows.items()}
    assert years == {"P1": 2020, "P2": 2021, "P3": 1900, "P4": 2020, "P5": 1900, "P6": 2021}
    durations = {k: r["project_duration"] for k, r in rows.items()}
    assert durations == {"P1": 2, "P2": 0, "P3": 124, "P4": -1, "P5": 120, "P6": 3}
    co2 = {k: r["co2_reduced"] for k, r in rows.items()}
    assert co2 == {"P1": 10000.0, "P2": 2500000.0, "P3": 0.0, "P4": 40000.0, "P5": 7000.0,
                   "P6": 3000000.0}
    assert [r["input_ordinal"] for r in sorted(rows.values(), key=lambda r: r["project_id"])] == list(range(6))


def test_synthetic_price_in_file_order(spark, golden):
    rows = priced_credits(spark, golden).orderBy("row_ordinal").collect()
    assert [r["row_ordinal"] for r in rows] == list(range(8))
    prices = [None if r["price"] is None else round(r["price"], 9) for r in rows]
    assert prices == [15.0, 25.01, 10.02, 6.03, None, 8.05, 12.06, 7.07]


def test_join_drops_unmatched(spark, golden):
    merged = merged_rows(spark, golden)
    assert merged.count() == 7
    assert {r[0] for r in merged.select("project_id").distinct().collect()} == {"P1", "P2", "P3", "P4", "P5"}


def test_join_with_forced_salting_matches(spark, golden):
    p, c = prepared_projects(spark, golden), priced_credits(spark, golden)
    plain = join_projects_credits(p, c, hot_keys={})
    salted = join_projects_credits(p, c, hot_keys={"P1": 3, "P4": 2})
    key = ["input_ordinal", "row_ordinal"]
    assert sorted(plain.select(*key).collect()) == sorted(salted.select(*key).collect())
    assert salted.count() == 7


def test_overview_both_grains(spark, golden):
    merged = merged_rows(spark, golden)
    r = explore.market_overview(merged).first()
    assert (r["projects"], r["co2_millions"], r["countries"]) == (5, 2, 4)
    g = explore.market_overview(merged, "project").first()
    assert g["co2_millions"] == 2


def test_available_years(spark, golden):
    assert [r[0] for r in exploration.available_years(spark, golden).collect()] == [2021, 2020, 1900]


def test_year_summary_2020(spark, golden):
    merged = merged_rows(spark, golden)
    r = explore.year_summary(merged, 2020).first()
    assert (r["records"], r["projects"], r["co2"]) == (4, 2, 100000.0)
    assert r["avg_price"] == pytest.approx(47.08 / 3)
    assert explore.year_summary(merged, 2020, "project").first()["co2"] == 50000.0
    assert explore.year_summary(merged, 1999).first().asDict() == {
        "implementation_year": 1999, "records": 0, "projects": 0, "avg_price": None, "co2": 0.0}


def test_counts_by_type(spark, golden):
    merged = merged_rows(spark, golden)
    assert {r[0]: r[1] for r in explore.count_by_type(merged, 2020).collect()} == {"Wind": 4}
    assert {r[0]: r[1] for r in explore.count_by_type(merged, 2020, "project").collect()} == {"Wind": 2}


def test_price_summary(spark, golden):
    merged = merged_rows(spark, golden)
    wind = explore.price_summary_by_type(merged, 2020).first()
    assert wind["project_type"] == "Wind"
    assert wind["avg_price"] == pytest.approx(47.08 / 3)
    assert (wind["median_price"], wind["min_price"], wind["max_price"]) == pytest.approx((15.0, 7.07, 25.01))
    old = explore.price_summary_by_type(merged, 1900).collect()
    assert len(old) == 1 and old[0]["project_type"] == "Forestry"
    assert [old[0][c] for c in ("avg_price", "median_price", "min_price", "max_price")] == pytest.approx([6.03] * 4)
    latest = explore.price_summary_by_type(merged).collect()
    assert [r["project_type"] for r in latest] == ["Cookstove"]


def test_monthly_series(spark, golden):
    monthly = timeseries.monthly_market(priced_credits(spark, golden)).orderBy("month_end").collect()
    got = [(r["month_end"], r["volume"], None if r["avg_price"] is None else round(r["avg_price"], 9))
           for r in monthly]
    assert got == [
        (dt.date(2021, 1, 31), 300.0, 20.005), (dt.date(2021, 2, 28), 50.0, 10.02),
        (dt.date(2021, 3, 31), 0.0, None), (dt.date(2021, 4, 30), 80.0, 9.045),
        (dt.date(2021, 5, 31), 20.0, 7.07),
    ]
    gaps = timeseries.fill_month_gaps(priced_credits(spark, golden)).collect()
    assert [(r["month_end"], r["volume"], r["avg_price"]) for r in gaps] == [(dt.date(2021, 3, 31), 0.0, None)]


def test_period_summary(spark, golden):
    monthly = timeseries.monthly_market(priced_credits(spark, golden))
    whole = timeseries.period_summary(monthly).first()
    assert (whole["months"], whole["peak_volume"]) == (5, 300)
    assert whole["avg_price"] == pytest.approx(11.535)
    part = timeseries.period_summary(monthly, "2021-01-31", "2021-04-15").first()
    assert (part["months"], part["peak_volume"]) == (3, 300)
    assert part["avg_price"] == pytest.approx(15.0125)
    empty = timeseries.period_summary(monthly, "2030-01-01", "2030-02-01").first()
    assert (empty["months"], empty["peak_volume"], empty["avg_price"]) == (0, None, None)
    with pytest.raises(ValueError):
        timeseries.filter_period(monthly, "2021-01-01", None)


def test_country_figures(spark, golden):
    projects = prepared_projects(spark, golden)
    co2 = {r[0]: r[1] for r in geography.co2_by_country(projects).collect()}
    assert co2 == {"Brazil": 3040000.0, "South Korea": 0.0, "United States of America": 10000.0,
                   "Vietnam": 2500000.0}
    counts = {r[0]: r[1] for r in geography.projects_by_country(projects).collect()}
    assert counts == {"Brazil": 2, "South Korea": 1, "United States of America": 1, "Vietnam": 1}
    assert geography.country_count(projects).first()[0] == 4
    top = geography.top_country(geography.co2_by_country(projects), "co2_reduced").collect()
    assert [r[0] for r in top] == ["Brazil"]
    classes = {r["country"]: r["class"] for r in
               geography.country_classes(geography.country_metric(projects, "co2")).collect()}
    assert classes == {"Brazil": 6, "South Korea": 1, "United States of America": 1, "Vietnam": 5}


def test_shapes_enriched(spark, golden):
    projects = prepared_projects(spark, golden)
    shapes = spark.createDataFrame(
        [("F1", "Feature", "Brazil", "Americas", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'),
         ("F2", "Feature", "Vietnam", "Asia",
          '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]]]}'),
         ("F3", "Feature", "France", "Europe", '{"type":"Polygon","coordinates":[[[2,2],[3,2],[3,3],[2,2]]]}'),
         ("F4", "Feature", None, "Europe", '{"type":"Polygon","coordinates":[[[5,5],[6,5],[6,6],[5,5]]]}')],
        "id string, type string, name string, continent string, geometry string")
    enriched = geography.enrich_country_shapes(shapes, geography.country_metric(projects, "co2"))
    assert {r["id"]: r["value"] for r in enriched.collect()} == {
        "F1": 3040000, "F2": 2500000, "F3": 0, "F4": 0}
    import json
    for r in geography.feature_lines(enriched).collect():
        obj = json.loads(r["line"])
        src = [s for s in shapes.collect() if s["id"] == r["id"]][0]
        assert obj["type"] == "Feature" and obj["id"] == r["id"]
        assert obj["geometry"] == json.loads(src["geometry"])
        assert set(obj["properties"]) == {"name", "continent", "value"}


def test_sample_both_sides_of_cap(spark, golden):
    merged = merged_rows(spark, golden)
    small = explore.volume_price_sample(merged, 2020, n=2000).collect()
    assert len(small) == 4
    capped = explore.volume_price_sample(merged, 2020, n=3).collect()
    assert len(capped) == 3
    assert len({(r["input_ordinal"], r["row_ordinal"]) for r in capped}) == 3
    again = explore.volume_price_sample(merged.repartition(5), 2020, n=3).collect()
    assert sorted(capped) == sorted(again)
    assert merged.where(F.col("implementation_year") == 2020).count() == 4


def test_country_map_report_side_outputs(spark, golden, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from carbonlens.plans.geography import country_map_report
    from carbonlens.sources.sinks import read_current

    # made-up outlines for the golden countries plus one without projects
    shapes = pa.table({
        "id": ["F1", "F2", "F3"], "type": ["Feature"] * 3,
        "properties": [{"name": "Brazil", "continent": "Americas"},
                       {"name": "Vietnam", "continent": "Asia"},
                       {"name": "France", "continent": "Europe"}],
        "geometry": ['{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'] * 3,
    })
    pq.write_table(shapes, os.path.join(golden, "country_shapes.parquet"))
    out = str(tmp_path / "map")
    report = {r["id"]: (r["value"], r["class"]) for r in country_map_report(spark, golden, out).collect()}
    assert report == {"F1": (3040000, 6), "F2": (2500000, 5), "F3": (0, None)}
    assert read_current(spark, out, "top_country").collect()[0][0] == "Brazil"
    assert read_current(spark, out, "country_count").first()[0] == 4
    lines = read_current(spark, out, "features", fmt="text").count()
    assert lines == 3


def test_prepare_market_tables_runs_replace_and_prune(spark, golden, tmp_path):
    import os

    from carbonlens.plans.market import MARKET_TABLE_COLUMNS, prepare_market_tables_job
    from carbonlens.sources.sinks import current_run, read_current

    out = str(tmp_path / "tables")
    p, c = os.path.join(golden, "projects.parquet"), os.path.join(golden, "credits.parquet")
    first = prepare_market_tables_job(spark, p, c, out)
    rows1 = sorted(tuple(r) for r in read_current(spark, out, "merged").select(*MARKET_TABLE_COLUMNS).collect())
    second = prepare_market_tables_job(spark, p, c, out)
    assert current_run(spark, out) == second != first
    rows2 = sorted(tuple(r) for r in read_current(spark, out, "merged").select(*MARKET_TABLE_COLUMNS).collect())
    assert rows1 == rows2 and len(rows2) == 7
    assert read_current(spark, out, "credits").count() == 8
    assert read_current(spark, out, "projects").count() == 6
    merged = read_current(spark, out, "merged")
    years = sorted(os.listdir(os.path.join(out, "runs", second, "merged")))
    assert [y for y in years if y.startswith("implementation_year=")] == [
        "implementation_year=1900", "implementation_year=2020", "implementation_year=2021"]
    import contextlib
    import io
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        merged.where("implementation_year = 2020").explain("formatted")
    pruned = [line for line in plan.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert pruned and "= 2020" in pruned[0]
    assert merged.where("implementation_year = 2020").count() == 4


def test_recorded_price_can_be_kept(spark):
    from carbonlens.operators.prepare import prepare_credits
    # made-up credits that carry their own traded price
    df = spark.createDataFrame([(0, "A", 10.0, 3.5, None), (1, "A", 20.0, float("nan"), None)],
                               "row_ordinal long, project_id string, quantity double, traded double, "
                               "transaction_date string")
    kept = [r["price"] for r in prepare_credits(df, price_col="traded").orderBy("row_ordinal").collect()]
    assert kept == [3.5, None]
    synthetic = [r["price"] for r in prepare_credits(df).orderBy("row_ordinal").collect()]
    assert synthetic == [6.0, 7.01]
