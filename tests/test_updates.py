"""Updated market tables against a full rebuild, on tables made up for the test; the written map features."""

import json
import os

import pytest

from carbonlens.plans import geography, market, updates
from carbonlens.sources.credits import conform_credits
from carbonlens.sources.projects import read_projects
from carbonlens.sources.sinks import read_current
from tests.fixtures import CREDITS, write_golden


def _credits(spark, rows):
    return conform_credits(spark.createDataFrame([(i, r["project_id"], r["quantity"], r["transaction_date"]) for i, r in enumerate(rows)],
                                                 "row_ordinal long, project_id string, quantity double, transaction_date string"))


def _rows(df):
    return sorted((str(sorted(r.asDict().items(), key=str)) for r in df.collect()))


def test_updates_equal_a_full_rebuild(spark, tmp_dir):
    projects = read_projects(spark, f"{write_golden(tmp_dir)}/projects.parquet")
    out, whole = f"{tmp_dir}/out", f"{tmp_dir}/whole"
    first_run = market.store_market_tables(spark, projects, _credits(spark, CREDITS[:5]), out)
    more = [CREDITS[5:7], CREDITS[7:], [], [dict(project_id="PX", quantity=1.0, transaction_date=None)]]
    for k, rows in enumerate(more):
        updates.add_credits(spark, out, _credits(spark, rows), f"file {k}")
        before = updates.stored_parts(spark, out)
        updates.add_credits(spark, out, _credits(spark, rows), f"file {k}")  # delivered again
        assert updates.stored_parts(spark, out) == before
    market.store_market_tables(spark, projects, _credits(spark, CREDITS + more[3]), whole)
    for table in updates.TABLES:
        assert _rows(updates.read_market_table(spark, out, table)) == _rows(read_current(spark, whole, table))
    # 2021 has no new rows and stays in the first run.
    kept = [p for p in updates.stored_parts(spark, out) if p.name == "merged" and p.run_id == first_run]
    assert [p.years for p in kept] == [(2021,)]
    per_year = {r["implementation_year"]: (r["stored_rows"], r["added_rows"]) for r in
                updates.rows_by_year(updates.read_market_table(spark, out, "merged"), 5).collect()}
    assert per_year == {2020: (3, 1), 2021: (1, 0), 1900: (1, 1)}


def test_update_shuffles_only_new_rows(spark, tmp_dir, monkeypatch):
    projects = read_projects(spark, f"{write_golden(tmp_dir)}/projects.parquet")
    market.store_market_tables(spark, projects, _credits(spark, CREDITS[:5]), f"{tmp_dir}/out")
    plans, write = {}, updates.write_table

    def watched(df, out_dir, run_id, table, *args, **options):
        path = write(df, out_dir, run_id, table, *args, **options)
        rows = df.hint("rebalance", *args[0]) if args and options.get("rebalance", True) else df
        plans[table] = rows._jdf.queryExecution().optimizedPlan().toString()
        return path
    monkeypatch.setattr(updates, "write_table", watched)
    updates.add_credits(spark, f"{tmp_dir}/out", _credits(spark, CREDITS[5:]), "file")
    stored, new = plans["merged"].split("RebalancePartitions")
    assert stored.count("Relation") == new.count("Relation") == 1


def test_update_needs_stored_tables(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        updates.add_credits(spark, tmp_dir, _credits(spark, CREDITS), "file")


def test_written_features_are_geojson(spark, sf0001, tmp_dir):
    geography.write_country_features(spark, sf0001, out_dir=tmp_dir)
    lines = [json.loads(r[0]) for r in read_current(spark, tmp_dir, "features", "text").collect()]
    shapes = geography.read_country_shapes_table(spark, sf0001).collect()
    assert sorted(f["id"] for f in lines) == sorted(r["id"] for r in shapes)
    geometry = {r["id"]: json.loads(r["geometry"]) for r in shapes}
    for feature in lines:
        assert feature["type"] == "Feature" and feature["geometry"] == geometry[feature["id"]]
        assert isinstance(feature["properties"], dict)
