"""Real trades on small tables made up for the tests, with results worked out by hand or by plain Python."""

import math
import os
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest

from carbonlens.plans import trades
from carbonlens.sources.sinks import read_current
from tests.conftest import write_parquet
from tests.fixtures import PROJECT_SCHEMA, PROJECTS, _p, write_golden

TRADES = pa.schema([("trade_id", pa.int64()), ("project_id", pa.string()), ("country", pa.string()),
                    ("traded_at", pa.timestamp("us", tz="UTC")), ("quantity", pa.float64()), ("price", pa.float64())])


def _t(trade_id, project_id, price, at="2021-02-03", quantity=10.0, country="Viet Nam"):
    at = at and datetime.fromisoformat(at).replace(tzinfo=timezone.utc)
    return dict(trade_id=trade_id, project_id=project_id, country=country, traded_at=at, quantity=quantity, price=price)


def market(folder, rows, projects=None):
    write_golden(folder)
    if projects is not None:
        write_parquet(os.path.join(folder, "projects.parquet"), projects, PROJECT_SCHEMA)
    write_parquet(os.path.join(folder, "trades.parquet"), rows, TRADES)
    return folder


def test_merged_trades(spark, tmp_dir):
    twice = PROJECTS + [PROJECTS[1]]
    rows = [_t(1, "P2", 4.0), _t(1, "P2", 4.0), _t(2, "P1", math.nan, quantity=math.nan), _t(3, "PX", 1.0), _t(4, None, 1.0),
            _t(5, "P3", None, at=None)]
    got = trades.prepare_trades(spark, market(tmp_dir, rows, twice), os.path.join(tmp_dir, "out"))
    found = sorted(((r["trade_id"], r["input_ordinal"], r["country_x"], r["country_y"], r["volume"], r["price"]) for r in got.collect()))
    assert found == [(1, 1, "Vietnam", "Viet Nam", 10.0, 4.0), (1, 6, "Vietnam", "Viet Nam", 10.0, 4.0),
                     (2, 0, "United States of America", "Viet Nam", None, None), (5, 2, "South Korea", "Viet Nam", 10.0, None)]
    assert read_current(spark, os.path.join(tmp_dir, "out"), "merged_trades").count() == 4


@pytest.fixture(scope="module")
def priced(tmp_path_factory):
    """Projects of several sizes and types, traded over five years at prices that follow them, with noise."""
    rng = random.Random(4)
    kinds = ["Forestry", "Renewable Energy", "Wind"]
    projects = [_p(f"Q{i}", "n", "Brazil", kinds[i % 3], float(rng.randrange(9000)), f"20{10 + i % 7}-01-01", f"20{18 + i % 5}-06-01")
                for i in range(40)]
    rows = [_t(i, f"Q{rng.randrange(40)}", rng.uniform(1, 30), at=f"{2018 + i % 5}-0{1 + i % 9}-11") for i in range(600)]
    return str(tmp_path_factory.mktemp("priced")), projects, rows


def test_price_model_scales_with_prices(spark, priced, tmp_dir):
    folder, projects, rows = priced
    once = {r["term"]: r for r in trades.trade_price_model(spark, market(folder, rows + rows[:50], projects), tmp_dir).collect()}
    assert set(once) == {"intercept", "co2_reduced", "project_duration", "type_forestry", "type_renewable_energy"}
    assert read_current(spark, tmp_dir, "quality").first()["n"] == len(rows)
    doubled = [r | {"price": 2 * r["price"]} for r in reversed(rows)]
    for r in trades.trade_price_model(spark, market(folder, doubled, projects), tmp_dir).collect():
        for column, factor in (("coefficient", 2), ("std_err", 2), ("ci_low", 2), ("ci_high", 2), ("t", 1), ("p", 1)):
            assert math.isclose(r[column], factor * once[r["term"]][column], rel_tol=1e-6, abs_tol=1e-9)


def test_price_model_needs_prices(spark, tmp_dir):
    with pytest.raises(ValueError, match="price"):
        trades.trade_price_model(spark, market(tmp_dir, [_t(1, "P1", None)]), os.path.join(tmp_dir, "out"))


def test_backtest_equals_separate_fits(spark, priced, tmp_dir):
    folder, projects, rows = priced
    merged = trades.prepare_trades(spark, market(folder, rows, projects), tmp_dir).toPandas()
    year = merged["traded_at"].dt.year
    x = np.column_stack([np.ones(len(merged)), merged["co2_reduced"], merged["project_duration"],
                         merged["project_type"] == "Forestry", merged["project_type"] == "Renewable Energy"]).astype(float)
    got = {r["year"]: r for r in trades.price_model_backtest(spark, folder, tmp_dir).collect()}
    assert sorted(got) == [2019, 2020, 2021, 2022]
    for y, r in got.items():
        before, now = (year < y).to_numpy(), (year == y).to_numpy()
        beta = np.linalg.lstsq(x[before], merged["price"][before], rcond=None)[0]
        error = np.maximum(0, x[now] @ beta) - merged["price"][now]
        assert (r["train_rows"], r["test_rows"]) == (before.sum(), now.sum())
        assert np.allclose([r["mean_error"], r["mae"], r["rmse"]], [error.mean(), error.abs().mean(), (error**2).mean() ** 0.5])
    # Later trades change no earlier year.
    fewer = [t for t in rows if t["traded_at"].year < 2021]
    again = {r["year"]: r for r in trades.price_model_backtest(spark, market(folder, fewer, projects), tmp_dir).collect()}
    assert sorted(again) == [2019, 2020] and all(np.allclose(again[y], got[y]) for y in again)


def test_backtest_without_enough_years(spark, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    assert trades.price_model_backtest(spark, market(tmp_dir, [_t(1, "P1", 3.0), _t(2, "P1", 4.0)]), out).count() == 0


def test_offset_costs(spark, tmp_dir):
    rows = [_t(1, "P1", 4.0, at="2021-02-03"), _t(1, "P1", 4.0, at="2021-02-03"), _t(2, "PX", 8.0, at="2021-02-28"),
            _t(3, "P1", 10.0, at="2021-05-31"), _t(4, "P1", math.nan, at="2021-06-01"), _t(5, "P1", 1.0, at=None)]
    market(tmp_dir, rows)
    moment = lambda d: datetime.fromisoformat(d).replace(tzinfo=timezone.utc)
    logged = [(1, "fuel", 500.0, "2021-01-31"), (1, "fuel", 500.0, "2021-02-01"), (1, "fuel", 500.0, "2021-02-01"), (1, "fuel", 250.0, "2021-04-01"),
              (1, "fuel", -50.0, "2021-09-09"), (None, "fuel", 1.0, "2021-05-05"), (1, "none", 9.0, "2021-02-01"), (1, "fuel", None, "2021-02-01")]
    write_parquet(f"{tmp_dir}/activities.parquet", [dict(account_id=a, activity=c, quantity=q, recorded_at=moment(d)) for a, c, q, d in logged],
                  pa.schema([("account_id", pa.int64()), ("activity", pa.string()), ("quantity", pa.float64()),
                             ("recorded_at", pa.timestamp("us", tz="UTC"))]))
    write_parquet(f"{tmp_dir}/emission_factors.parquet", [dict(activity="fuel", factor=2.0, unit="l")],
                  pa.schema([("activity", pa.string()), ("factor", pa.float64()), ("unit", pa.string())]))
    got = sorted((tuple(r) for r in trades.offset_cost_report(spark, tmp_dir).collect()), key=str)
    assert got == sorted([
        (1, date(2021, 1, 31), 1000.0, 1.0, None, None),     # no trade yet
        (1, date(2021, 2, 28), 2000.0, 2.0, 6.0, 12.0),
        (1, date(2021, 4, 30), 500.0, 0.5, 6.0, 3.0),        # the price of February
        (1, date(2021, 9, 30), -100.0, -0.1, 10.0, -1.0),    # the last price of all
        (None, date(2021, 5, 31), 2.0, 0.002, 10.0, 0.02)], key=str)


def test_trade_balance(spark, tmp_dir):
    relisted = PROJECTS + [PROJECTS[1] | {"country": "Korea, Republic of"}]
    rows = [_t(1, "P2", 4.0, country="Korea, Republic of"), _t(2, "P2", 3.0), _t(2, "P2", 3.0), _t(3, "P1", None, country=None),
            _t(4, "PX", 2.0), _t(5, None, 2.0, country=None, at=None), _t(6, "P4", 1.0, country="brazil", quantity=math.nan)]
    got = {(r["country"], r["year"]): tuple(r)[2:] for r in trades.country_trade_balance(spark, market(tmp_dir, rows, relisted)).collect()}
    assert got == {("South Korea", 2021): (10.0, 0.0, 10.0, 30.0, 0.0), ("Vietnam", 2021): (0.0, 20.0, 0.0, 0.0, 50.0),
                   ("United States of America", 2021): (10.0, 0.0, 0.0, 0.0, 0.0), (None, 2021): (10.0, 10.0, 0.0, 20.0, 0.0),
                   (None, None): (0.0, 0.0, 10.0, 0.0, 0.0), ("Brazil", 2021): (0.0,) * 5, ("brazil", 2021): (0.0,) * 5}
