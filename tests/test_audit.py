"""Checks of the market data on small tables made up for the tests."""

import math
import os
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from carbonlens.operators import audit as ops
from carbonlens.operators import timeseries
from carbonlens.plans import audit, columns
from carbonlens.plans.market import priced_credits
from tests.conftest import write_parquet
from tests.fixtures import CREDIT_SCHEMA, PROJECT_SCHEMA, PROJECTS, _p, write_golden


def test_reconciliation(spark, tmp_dir):
    write_golden(tmp_dir)
    later = [_p("P1", "Alpha", "Brazil", "Wind", 300.0, None, None), _p("P4", "D", "Brazil", "Wind", math.nan, None, None),
             _p("NA", "no id", "Brazil", "Wind", 1.0, None, None), _p("P7", "tie", "Brazil", "Wind", 5.0, None, None)]
    write_parquet(f"{tmp_dir}/projects.parquet", PROJECTS + later, PROJECT_SCHEMA)
    more = [dict(project_id="P7", quantity=q, transaction_date=None) for q in (9.0, -4.0)] + [dict(project_id=None, quantity=1.0, transaction_date=None)]
    credits = pq.read_table(f"{tmp_dir}/credits.parquet").to_pylist() + more
    write_parquet(f"{tmp_dir}/credits.parquet", credits, CREDIT_SCHEMA)
    got = {r["project_id"]: (r["issued"], r["transactions"], r["volume"], r["status"]) for r in audit.reconcile_credits(spark, tmp_dir).collect()}
    assert got == {"P1": (300.0, 2, 300.0, "covered"), "P2": (2500.0, 1, 50.0, "covered"), "P3": (None, 1, 10.0, "issued_unknown"),
                   "P4": (None, 2, 20.0, "issued_unknown"), "P5": (7.0, 1, 30.0, "over_issued"), "P6": (3000.0, 0, 0.0, "untraded"),
                   "PX": (None, 1, 70.0, "unlisted"), "P7": (5.0, 2, 5.0, "covered")}
    assert sum(v[1] for v in got.values()) == sum(c["project_id"] is not None for c in credits)


def test_lookup_gaps(spark, tmp_dir):
    rows = [_p("P1", "n", "Korea, Republic Of", "wind", 1.0, None, None), _p("P1", "n", "Korea, Republic Of", "Wind ", 2.0, None, None),
            _p("P2", "n", "brazil", "Wind", 3.0, None, None), _p("P3", "n", "Viet Nam", None, None, None, None),
            _p("P4", "n", "Atlantis", "Cook-Stove", 1.0, None, None), _p("P5", "n", None, "Other", 1.0, None, None)]
    projects = columns.prep.prepare_projects(spark.createDataFrame(
        [(i, r["project_id"], r["country"], r["project_type"], r["issued"], None, None) for i, r in enumerate(rows)],
        "input_ordinal long, project_id string, country string, project_type string, issued double, "
        "first_issuance_at string, first_retirement_at string"))
    shapes = spark.createDataFrame([("Brazil",), ("South Korea",), ("Vietnam",), (None,), ("Brazil",)], "name string")
    labels = spark.createDataFrame([("Wind",), ("Cookstove",), ("Cook stove",)], "project_type string")
    got = {(r["kind"], r["value"]): (r["projects"], r["co2_reduced"], r["suggestion"]) for r in ops.lookup_gaps(projects, shapes, labels).collect()}
    assert got == {("country", "Korea, Republic Of"): (1, 3000.0, "South Korea"), ("country", "brazil"): (1, 3000.0, "Brazil"),
                   ("country", "Atlantis"): (1, 1000.0, None), ("project_type", "wind"): (1, 1000.0, "Wind"),
                   ("project_type", "Wind "): (1, 2000.0, "Wind"), ("project_type", "Cook-Stove"): (1, 1000.0, "Cook stove"),
                   ("project_type", "Other"): (1, 1000.0, None)}


def _late(rows, neighbours, min_days):
    """The report in plain Python, for rows (date or None, volume) in file order."""
    rows, months = [r for r in rows if r[0]], {}
    for i, (at, volume) in enumerate(rows):
        near = sorted(t for t, _ in rows[max(0, i - neighbours):i + neighbours + 1])
        arrival = near[(len(near) - 1) // 2]
        end = (arrival.replace(day=1) + timedelta(32)).replace(day=1) - timedelta(1)
        m = months.setdefault(end.date(), [0, 0, 0.0, 0.0, []])
        late = arrival - at > timedelta(min_days)
        m[0], m[1] = m[0] + 1, m[1] + late
        m[2], m[3] = m[2] + (volume or 0), m[3] + (volume or 0) * late
        m[4] += [(arrival - at) / timedelta(1)] * late
    return {k: (n, late, late / n, v, lv, sum(d) / len(d) if d else None) for k, (n, late, v, lv, d) in months.items()}


def test_late_credits_over_several_files(spark, tmp_dir, monkeypatch):
    rng, start = random.Random(6), datetime(2020, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(900):
        at = start + timedelta(hours=9 * i) - timedelta(days=rng.randrange(20, 300) if rng.random() < 0.1 else 0)
        rows.append((None if i % 17 == 0 or 300 < i < 420 else at, None if i % 13 == 0 else float(rng.randrange(-5, 50))))
    os.mkdir(f"{tmp_dir}/credits.parquet")
    for k, (a, b) in enumerate([(0, 7), (7, 500), (500, 900)]):
        write_parquet(f"{tmp_dir}/credits.parquet/part-{k}.parquet",
                      [dict(project_id="P", quantity=v, transaction_date=t and t.isoformat()) for t, v in rows[a:b]], CREDIT_SCHEMA)
    monkeypatch.setattr(ops, "_NUMBERED_ROWS", 64)  # small ranges, so that neighbours lie in other tasks
    monkeypatch.setattr(ops, "_MEDIAN_ROWS", 32)
    for neighbours in (20, 50):
        got = {r[0]: tuple(r)[1:] for r in audit.late_credit_report(spark, tmp_dir, neighbours).collect()}
        expected = _late(rows, neighbours, 30)
        assert got.keys() == expected.keys()
        for month, values in expected.items():
            assert all(a == b or math.isclose(a, b) for a, b in zip(got[month], values))


def test_dates_in_another_format(spark, tmp_dir):
    rows = [_p("P1", "n", "Brazil", "Wind", 1.0, "31/12/2019", "2021-12-31"), _p("P2", "n", "Brazil", "Wind", 1.0, "2020-01-01", None),
            _p("P3", "n", "Brazil", "Wind", 1.0, " 01/02/2019 ", "31/02/2020"), _p("P4", "n", "Brazil", "Wind", 1.0, "TBD", "1/2/2019")]
    write_parquet(f"{tmp_dir}/projects.parquet", rows, PROJECT_SCHEMA)
    day = lambda *d: datetime(*d)
    strip = lambda t: t and t.astimezone(timezone.utc).replace(tzinfo=None)
    table = lambda df: {r["project_id"]: (strip(r[2]), strip(r[3]), *tuple(r)[4:]) for r in df.collect()}
    assert table(columns.repair_project_dates(spark, tmp_dir)) == {
        "P1": (day(2019, 12, 31), day(2021, 12, 31), 1, 2019, 2), "P3": (day(2019, 2, 1), None, 1, 2019, 5), "P4": (None, None, 0, 1900, 124)}
    assert table(columns.repair_project_dates(spark, tmp_dir, None))["P1"] == (None, day(2021, 12, 31), 0, 1900, 121)
    parsed = lambda *a: table(columns.parse_project_dates(spark, tmp_dir, *a))
    assert parsed()["P1"][0] is None and parsed("dd/MM/yyyy")["P1"][0] == day(2019, 12, 31)


def test_bounds_of_the_monthly_series(spark):
    dated = lambda *days: timeseries.period_bounds(timeseries.monthly_market(spark.createDataFrame(
        [(datetime.fromisoformat(d).replace(tzinfo=timezone.utc) if d else None, 1.0, 1.0) for d in days],
        "transaction_date timestamp, volume double, price double"))).first()
    assert tuple(dated("2021-03-31T23:59:59", None, "2020-02-01", "2020-12-31")) == (date(2020, 2, 29), date(2021, 3, 31))
    assert tuple(dated("2021-03-05")) == (date(2021, 3, 31), date(2021, 3, 31))
    assert tuple(dated(None)) == (None, None)


def test_oversold_projects(spark, tmp_dir):
    write_golden(tmp_dir)  # P1 issued 10, P4 issued 40, P5 issued 7
    sold = [("P1", 8.0, "2021-03-01"), ("P1", 5.0, "2021-01-02T10:00:00Z"), ("P1", 4.0, "2021-01-02T11:00:00Z"), ("P1", -9.0, "2021-04-01"),
            ("P1", None, "2021-05-01"), ("P4", 30.0, "2021-01-01"), ("P4", 20.0, "2021-01-01"), ("P4", -10.0, "2021-01-01"),
            ("P5", 9.0, "2021-01-01T08:00:00Z"), ("P5", -1.0, "2021-01-02"), ("P5", 1.0, "2021-01-03"), ("P5", 99.0, None), ("P3", 5.0, "2021-01-01"), ("PX", 5.0, "2021-01-01")]
    write_parquet(f"{tmp_dir}/credits.parquet", [dict(project_id=p, quantity=q, transaction_date=d) for p, q, d in sold], CREDIT_SCHEMA)
    at = lambda t: t.astimezone(timezone.utc).strftime("%m-%d %H")
    got = {r["project_id"]: (at(r["oversold_at"]), r["max_excess"], at(r["max_excess_at"]), r["last_excess"])
           for r in audit.oversold_projects(spark, tmp_dir).collect()}
    assert got == {"P1": ("03-01 00", 7.0, "03-01 00", -2.0), "P5": ("01-01 08", 2.0, "01-01 08", 2.0)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dates_are_parsed_once_for_oversold_projects(spark, tmp_dir):
    write_golden(tmp_dir)
    assert "RLIKE" in _plan(priced_credits(spark, tmp_dir))
    assert "RLIKE" not in _plan(audit.oversold_projects(spark, tmp_dir))


def test_double_listings_broadcast_no_project_rows(spark, tmp_dir):
    write_golden(tmp_dir)
    plan = _plan(audit.double_listing_report(spark, tmp_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
