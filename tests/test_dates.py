"""The ISO timestamp grammar and UTC calendar arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carbonlens.functions.dates import parse_iso_utc, parse_iso_utc_strict, utc_year

CASES = [
    ("2020-01-15T00:00:00Z", dt.datetime(2020, 1, 15)),
    ("2020-12-31T23:30:00-03:00", dt.datetime(2021, 1, 1, 2, 30)),
    ("2020-01-01T10:00:00+05:30", dt.datetime(2020, 1, 1, 4, 30)),
    ("2020-02-29 10:11:12", dt.datetime(2020, 2, 29, 10, 11, 12)),
    ("2020-02-29T10:11:12.250Z", dt.datetime(2020, 2, 29, 10, 11, 12, 250000)),
    ("2020-01-01", dt.datetime(2020, 1, 1)),
    ("  2020-01-01  ", dt.datetime(2020, 1, 1)),
    ("2019-13-45", None), ("2019-02-29", None), ("2020-01-01T24:00:00Z", None),
    ("31/12/2019", None), ("TBD", None), ("not-a-date", None), ("", None), ("NA", None),
    ("2020-1-1", None), ("2020-01-01T10:00", None), (None, None),
]


def test_lenient_grammar(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(v,) for v, _ in CASES], "s string")
        got = df.select(F.unix_micros(parse_iso_utc(F.col("s"))).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    for (value, want), row in zip(CASES, got):
        expect = None if want is None else int((want - epoch).total_seconds() * 1_000_000)
        assert row["m"] == expect, value


def test_strict_fails_on_junk(spark):
    ok = spark.createDataFrame([("2021-01-01",), ("",), ("null",), (None,)], "s string")
    assert ok.select(parse_iso_utc_strict(F.col("s"), "d")).count() == 4
    assert ok.select(parse_iso_utc_strict(F.col("s"), "d").alias("d")).where("d is not null").count() == 1
    bad = spark.createDataFrame([("2021-01-01",), ("31/12/2019",)], "s string")
    with pytest.raises(Exception, match="31/12/2019"):
        bad.select(parse_iso_utc_strict(F.col("s"), "transaction_date")).collect()


def test_year_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        df = spark.createDataFrame([("2020-12-31T23:30:00Z",)], "s string")
        assert df.select(utc_year(parse_iso_utc(F.col("s")))).first()[0] == 2020
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
