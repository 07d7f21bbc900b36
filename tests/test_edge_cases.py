"""Degenerate inputs: absent columns, empty tables, no countries."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carbonlens.operators import explore, geography, timeseries
from carbonlens.operators.prepare import prepare_credits, prepare_projects
from carbonlens.plans.geography import read_country_shapes_table
from carbonlens.sources.credits import read_credits
from carbonlens.sources.projects import read_projects
from carbonlens.sources.tables import MissingInputError


def test_credits_without_dates_or_quantity(spark, tmp_dir):
    # made-up log that only names projects
    path = os.path.join(tmp_dir, "c.parquet")
    pq.write_table(pa.table({"project_id": ["A", "B"]}), path)
    credits = prepare_credits(read_credits(spark, path))
    assert [r["volume"] for r in credits.collect()] == [100.0, 100.0]
    monthly = timeseries.monthly_market(credits)
    assert monthly.count() == 0
    assert [f.name for f in monthly.schema.fields] == ["month_end", "volume", "avg_price"]
    summary = timeseries.period_summary(monthly).first()
    assert (summary["months"], summary["peak_volume"], summary["avg_price"]) == (0, None, None)


def test_no_countries_and_empty_registry(spark, tmp_dir):
    # made-up registry whose countries are all missing
    path = os.path.join(tmp_dir, "p.parquet")
    pq.write_table(pa.table({
        "project_id": ["A"], "name": ["a"], "country": pa.array([None], pa.string()),
        "project_type": ["Wind"], "issued": [1.0], "first_issuance_at": ["2020-01-01"],
        "first_retirement_at": ["2021-01-01"]}), path)
    projects = prepare_projects(read_projects(spark, path))
    assert geography.co2_by_country(projects).count() == 0
    assert geography.top_country(geography.co2_by_country(projects), "co2_reduced").count() == 0
    assert geography.country_count(projects).first()[0] == 0
    assert geography.country_classes(geography.country_metric(projects)).count() == 0
    empty = projects.where("false")
    assert explore.project_types(empty).count() == 0
    assert explore.market_overview(empty.select("project_id", "country", "co2_reduced")).first().asDict() == {
        "projects": 0, "co2_millions": 0, "countries": 0}


def test_missing_shapes_name_the_path(spark, tmp_dir):
    with pytest.raises(MissingInputError, match="country_shapes"):
        read_country_shapes_table(spark, tmp_dir)
