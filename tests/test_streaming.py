"""Streaming jobs equal their batch counterparts, also across a restart."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carbonlens.operators import explore, timeseries
from carbonlens.plans import dynamics, streams
from carbonlens.plans.market import merged_rows, prepared_projects, priced_credits
from carbonlens.sources.tables import read_table
from carbonlens.streaming import activities, credits
from carbonlens.streaming.batches import stream_home
from tests.fixtures import write_golden

CHUNKS = 4


def _split(src, dst_dir, name, chunks):
    table = pq.read_table(src)
    step = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture
def stream_src(sf0001, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    return src


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_credits_resumes_without_gaps_or_repeats(spark, sf0001, tmp_dir, stream_src):
    parts = _split(os.path.join(sf0001, "credits.parquet"), tmp_dir, "staged", CHUNKS)
    sink = os.path.join(tmp_dir, "sink")
    projects = prepared_projects(spark, sf0001)
    labels = read_table(spark, sf0001, "type_labels")
    os.rename(parts[0], os.path.join(stream_src, "credits-000.parquet"))
    os.rename(parts[1], os.path.join(stream_src, "credits-001.parquet"))
    credits.run_merge_credits(spark, stream_src, projects, labels, sink, "credits*.parquet")
    first = credits.merged_table(spark, sink).count()
    os.rename(parts[2], os.path.join(stream_src, "credits-002.parquet"))
    os.rename(parts[3], os.path.join(stream_src, "credits-003.parquet"))
    credits.run_merge_credits(spark, stream_src, projects, labels, sink, "credits*.parquet")
    credits.run_merge_credits(spark, stream_src, projects, labels, sink, "credits*.parquet")
    streamed = credits.merged_table(spark, sink)
    batch = merged_rows(spark, sf0001)
    cols = ["project_id", "row_ordinal", "price", "implementation_year", "co2_reduced"]
    assert 0 < first < streamed.count()
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_monthly_and_overview_streams(spark, sf0001, tmp_dir, stream_src):
    for p in _split(os.path.join(sf0001, "credits.parquet"), stream_src, "credits", CHUNKS):
        assert os.path.exists(p)
    sink = os.path.join(tmp_dir, "monthly")
    credits.run_monthly_market(spark, stream_src, sink, "credits*.parquet")
    streamed = credits.monthly_table(spark, sink)
    batch = timeseries.monthly_market(priced_credits(spark, sf0001))
    got = {r[0]: (r[1], r[2]) for r in streamed.collect()}
    want = {r[0]: (r[1], r[2]) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0])
        assert (got[k][1] is None) == (want[k][1] is None)
        if want[k][1] is not None:
            assert got[k][1] == pytest.approx(want[k][1])
    osink = os.path.join(tmp_dir, "overview")
    credits.run_market_overview(spark, stream_src, prepared_projects(spark, sf0001), osink, "credits*.parquet")
    assert credits.overview_table(spark, osink).first() == explore.market_overview(merged_rows(spark, sf0001)).first()


def test_emissions_stream(spark, sf0001, tmp_dir, stream_src):
    parts = _split(os.path.join(sf0001, "activities.parquet"), tmp_dir, "staged", 3)
    factors = read_table(spark, sf0001, "emission_factors")
    sink = os.path.join(tmp_dir, "emissions")
    os.rename(parts[0], os.path.join(stream_src, "activities-000.parquet"))
    activities.run_emissions_by_account(spark, stream_src, factors, sink, "activities*.parquet")
    for i in (1, 2):
        os.rename(parts[i], os.path.join(stream_src, f"activities-{i:03d}.parquet"))
    activities.run_emissions_by_account(spark, stream_src, factors, sink, "activities*.parquet")
    got = {r["account_id"]: r for r in activities.emissions_snapshot(spark, sink).collect()}
    from carbonlens.operators.emissions import emissions_by_account, estimate_emissions
    acts = read_table(spark, sf0001, "activities")
    want = {r["account_id"]: r for r in emissions_by_account(estimate_emissions(acts, factors)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert (got[k]["activities"], got[k]["known_activities"]) == (w["activities"], w["known_activities"])
        assert got[k]["emissions_kg"] == pytest.approx(w["emissions_kg"])


def test_stream_of_a_folder_table_after_a_stopped_write(spark, sf0001, tmp_dir):
    """40 files, older by descending name, beside a table of a like name and a half-written marker."""
    data, sinks = os.path.join(tmp_dir, "data"), os.path.join(tmp_dir, "sinks")
    table = os.path.join(data, "credits.parquet")
    os.makedirs(table)
    source = os.path.join(sf0001, "credits.parquet")
    for k, path in enumerate(_split(source, table, "part", 40)):
        os.utime(path, (1_700_000_000 - k, 1_700_000_000 - k))
    pq.write_table(pq.read_table(source), os.path.join(data, "credits_backup.parquet"))
    os.makedirs(stream_home(sinks, "monthly_market", data) + "/_batches/batch=0/attempt=stopped/_temporary")
    found = streams.stream_monthly_market(spark, data, sink_root=sinks).collect()
    expected = dynamics.monthly_market(spark, data).collect()
    assert len(found) == len(expected) > 0
    for row, other in zip(found, expected):
        assert row[0] == other[0]
        assert row[1:] == pytest.approx(other[1:])


def test_credits_with_a_country_of_their_own(spark, tmp_dir):
    """Columns that both tables have don't stop the streams; the project's country counts."""
    folder = os.path.join(tmp_dir, "in")
    os.mkdir(folder)
    write_golden(folder)
    table = pq.read_table(f"{folder}/credits.parquet")
    pq.write_table(table.append_column("country", pa.array(["Nowhere"] * table.num_rows)), f"{folder}/credits.parquet")
    projects = prepared_projects(spark, folder)
    labels = spark.createDataFrame([("Wind", "pt", "Vento")], "project_type string, lang string, label string")
    credits.run_merge_credits(spark, folder, projects, labels, f"{tmp_dir}/merged", "credits.parquet")
    cols = ["project_id", "row_ordinal", "country", "implementation_year"]
    rows = lambda df: sorted(map(str, df.select(*cols).collect()))
    assert rows(credits.merged_table(spark, f"{tmp_dir}/merged")) == rows(merged_rows(spark, folder))
    credits.run_market_overview(spark, folder, projects, f"{tmp_dir}/overview", "credits.parquet")
    assert credits.overview_table(spark, f"{tmp_dir}/overview").first()["countries"] == 4
