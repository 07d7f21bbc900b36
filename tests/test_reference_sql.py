"""Spark queries against their reference SQL, run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from carbonlens.plans import dynamics, emissions, exploration, geography, market, pricing, reference_sql
from carbonlens.plans import columns

QUERIES = {
    "latest_year_price_summary": exploration.latest_year_price_summary,
    "price_summary_by_type": exploration.price_summary_by_type,
    "price_summary_all_years": exploration.price_summary_all_years,
    "market_overview": exploration.market_overview,
    "market_overview_project_grain": exploration.market_overview_project_grain,
    "available_years": exploration.available_years,
    "year_summary": exploration.year_summary,
    "count_by_type": exploration.count_by_type,
    "count_by_type_project_grain": exploration.count_by_type_project_grain,
    "co2_by_country": geography.co2_by_country,
    "projects_by_country": geography.projects_by_country,
    "country_count": geography.country_count,
    "top_country_by_co2": geography.top_country_by_co2,
    "top_country_by_projects": geography.top_country_by_projects,
    "project_duration": columns.project_duration,
    "implementation_year": columns.implementation_year,
    "monthly_market": dynamics.monthly_market,
    "attach_emission_factor": emissions.attach_emission_factor,
    "estimate_emissions": emissions.estimate_emissions,
    "emissions_total": emissions.emissions_total,
    "emissions_report": emissions.emissions_report,
    "price_scenario_scoring": pricing.price_scenario_scoring,
    "monthly_market_by_type": dynamics.monthly_market_by_type,
    "registry_summary": geography.registry_summary,
    "price_by_registry": exploration.price_by_registry,
    "retired_share_by_type": geography.retired_share_by_type,
    "co2_reduced": columns.co2_reduced,
    "normalize_country": columns.normalize_country,
    "fill_project_dates": columns.fill_project_dates,
    "project_types": exploration.project_types,
    "year_summary_project_grain": exploration.year_summary_project_grain,
    "filter_year": exploration.filter_year,
    "join_projects_credits": market.join_projects_credits,
    "tree_equivalent": emissions.tree_equivalent,
    "score_prices": pricing.score_prices,
    "period_bounds": dynamics.period_bounds,
}

TABLES = ("projects", "credits", "activities", "price_scenarios", "emission_factors", "type_labels")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, folder, duck, name):
    sql = reference_sql.all_queries()[name]
    got = _sorted(QUERIES[name](spark, folder).collect())
    want = _sorted(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)
