"""Price index, comparable projects, price alerts and double listings against plain Python; all rows are made up."""

import math
import os
import random
from datetime import date, datetime

import numpy as np
import pytest

from carbonlens.operators import trades as ops
from carbonlens.operators.comparables import comparable_prices
from carbonlens.operators.listings import double_listings
from carbonlens.plans import trades
from carbonlens.streaming.trades import alerts_table, run_price_alerts
from tests.conftest import write_parquet
from tests.test_trades import TRADES, _t, market

LISTED = "project_id string, name string, country string, project_type string, project_duration int, co2_reduced double, input_ordinal long"


def test_index_compares_projects_with_themselves(spark, tmp_dir):
    rows = [_t(1, "P1", 2.0, "2021-01-05"), _t(2, "P1", 4.0, "2021-01-31"), _t(3, "P1", 6.0, "2021-03-01"), _t(3, "P1", 6.0, "2021-03-01"),
            _t(4, "PX", 100.0, "2021-03-09"), _t(5, "PX", 50.0, "2021-04-30"), _t(6, "P2", 1.0, "2020-06-01"),
            _t(7, "P1", 0.0, "2019-01-01"), _t(8, None, 1.0, "2019-01-01"), _t(9, "P1", math.nan), _t(10, "P1", 1.0, None)]
    got = [tuple(r) for r in trades.trade_price_index(spark, market(tmp_dir, rows)).orderBy("month_end").collect()]
    assert [r[:3] for r in got] == [(date(2020, 6, 30), 1, 0), (date(2021, 1, 31), 1, 0), (date(2021, 3, 31), 2, 1), (date(2021, 4, 30), 1, 1)]
    assert got[0][3] is None and [r[3] for r in got[1:]] == pytest.approx([100.0, 200.0, 100.0])
    assert ops.price_index(spark.createDataFrame([], "trade_id long, project_id string, traded_at timestamp, quantity double, price double")).count() == 0


def test_index_is_the_least_squares_fit(spark):
    rng = random.Random(4)
    rows = [(i, f"P{rng.randrange(12)}", datetime(2021, rng.randrange(1, 13), 15), 1.0, rng.uniform(1, 9)) for i in range(90)]
    got = ops.price_index(spark.createDataFrame(rows, "trade_id long, project_id string, traded_at timestamp, quantity double, price double"))
    means = {}
    for _, project, at, _, price in rows:
        means.setdefault((project, at.month), []).append(price)
    months, a, b = sorted({m for _, m in means}), [], []
    for project in {p for p, _ in means}:
        own = sorted(m for p, m in means if p == project)
        for early, late in zip(own, own[1:]):
            a.append([(m == late) - (m == early) for m in months[:-1]])
            b.append(math.log(np.mean(means[project, late]) / np.mean(means[project, early])))
    levels = np.linalg.lstsq(np.array(a, float), np.array(b), rcond=None)[0]
    assert [r["index"] for r in got.orderBy("month_end").collect()] == pytest.approx([*100 * np.exp(levels), 100.0])


def test_comparable_projects(spark):
    rng = random.Random(5)
    projects = [(f"P{i:04}", "n", "c", rng.choice(["Wind", "Wind", "Solar", None]), rng.randrange(-1, 9),
                 float(rng.choice([0, 0, rng.randrange(300), rng.randrange(9999)])), i) for i in range(900)]
    projects += [(*projects[0][:5], 77.0, 900)]
    sold = [(i, f"P{rng.randrange(1000):04}", 1.0, rng.choice([None, math.nan, *[rng.uniform(1, 9) for _ in range(8)]])) for i in range(1500)]
    asked = [(i, rng.choice([0.0, 150.5, float(rng.randrange(9999))]), rng.randrange(-3, 14), rng.choice(["Wind", "Solar", "wind"]))
             for i in range(200)] + [(200, None, 3, "Wind"), (201, math.nan, 3, "Wind"), (202, 1.0, None, "Wind"), (203, 1.0, 3, None)]
    got = comparable_prices(spark.createDataFrame(asked, "scenario_id long, co2_reduced double, project_duration int, project_type string"),
                            spark.createDataFrame(projects, LISTED),
                            spark.createDataFrame(sold + sold[:9], "trade_id long, project_id string, quantity double, price double"), k=7)
    market_price, latest = {}, {p[0]: p for p in projects}
    for _, project, _, price in sold:
        if price is not None and price == price:
            market_price.setdefault(project, []).append(price)
    rows = {r["scenario_id"]: r for r in got.collect()}
    assert len(rows) == len(asked)
    for scenario, co2, years, kind in asked:
        valid = None not in (co2, years, kind) and co2 == co2
        near = sorted((abs(p[5] - co2), p[0]) for p in latest.values()
                      if p[3] == kind and abs(p[4] - years) <= 2 and p[0] in market_price)[:7] if valid else []
        row = rows[scenario]
        assert row["comparables"] == len(near)
        if near:
            prices = [np.mean(market_price[p]) for _, p in near]
            assert [row["low_price"], row["estimated_price"], row["high_price"]] == pytest.approx(np.quantile(prices, [0.25, 0.5, 0.75]))
        else:
            assert row["low_price"] is row["estimated_price"] is row["high_price"] is None


def test_double_listings(spark):
    names = [("A", "Solar Park Peña 2", "X"), ("B", "solar-park Pena 2", "X"), ("C", "Solar Park Pera 2", "X"), ("D", "Solar Park Peña 3", "X"),
             ("E", "Solar Park Peña 2", "Y"), ("F", "Solar Park Pena 2", None), ("G", None, "X"), ("H", "Solar Park Penas ²", "X"),
             ("I", "Short 1", "X"), ("J", "Short 1", "X"), ("K", "olar Park Pena 2", "X"), ("L", "é" * 5000, "X"), ("M", "e" * 4999 + "x", "X")]
    rows = [(p, name, country, "Wind", 1, float(i), i) for i, (p, name, country) in enumerate(names)] + [("A", "Solar Park Peña 2", "X", "Wind", 1, 0.5, 99)]
    got = {(r["project_id_a"], r["project_id_b"]): r for r in double_listings(spark.createDataFrame(rows, LISTED)).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C"), ("A", "H"), ("B", "H"), ("A", "K"), ("B", "K"), ("L", "M")}
    assert got["A", "C"].asDict() == dict(project_id_a="A", project_id_b="C", name_a="Solar Park Peña 2", name_b="Solar Park Pera 2",
                                          country="X", co2_at_risk=0.5)
    assert double_listings(spark.createDataFrame([], LISTED)).count() == 0


def test_alerts_follow_arrival_across_restarts(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(ops, "_NUMBERED_ROWS", 50)
    monkeypatch.setattr(ops, "_COMPARED_ROWS", 30)
    rng = random.Random(6)
    kinds = {f"P{i}": kind for i, kind in enumerate(["Wind", "Wind", "Solar", None])}
    projects = spark.createDataFrame([(p, "n", "c", kind, 1, 0.0, i) for i, (p, kind) in enumerate(kinds.items())], LISTED)
    rows = [_t(i, rng.choice([*kinds, "P0", "PX", None]), rng.choice([None, math.nan, *[rng.uniform(1, 6) for _ in range(20)]])) for i in range(300)]
    rows = rows[:120] + rows[100:260] + rows[:30] + rows[260:]
    expected, before, seen = {}, {}, set()
    for r in rows:
        kind, price = kinds.get(r["project_id"]), r["price"]
        if r["trade_id"] in seen or kind is None or price is None or price != price:
            continue
        seen.add(r["trade_id"])
        latest = before.setdefault(kind, [])
        if len(latest) >= 5 and not np.median(latest[-5:]) / 2 <= price <= np.median(latest[-5:]) * 2:
            expected[r["trade_id"]] = float(np.median(latest[-5:]))
        latest.append(price)
    source, sink = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "sink")
    os.mkdir(source)
    for k, part in enumerate((rows[:100], rows[100:103], rows[103:])):
        write_parquet(os.path.join(source, f"{k}.parquet"), part, TRADES)
        run_price_alerts(spark, source, projects, sink, window=5)
    run_price_alerts(spark, source, projects, sink, window=5)
    got = alerts_table(spark, sink).collect()
    assert len(got) == len(expected) > 20 and {r["trade_id"]: r["reference_price"] for r in got} == pytest.approx(expected)
