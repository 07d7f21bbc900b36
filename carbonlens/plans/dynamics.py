"""Monthly market dynamics over all priced credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.operators import timeseries as ts
from carbonlens.plans.market import merged_rows, priced_credits
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table


def monthly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.monthly_market(priced_credits(spark, data_dir))


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.fill_month_gaps(priced_credits(spark, data_dir))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.period_bounds(monthly_market(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ts.filter_period(monthly_market(spark, data_dir), start, end)


def period_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ts.period_summary(monthly_market(spark, data_dir), start, end)


def market_dynamics_report(spark: SparkSession, data_dir: str, start=None, end=None,
                           out_dir: str | None = None) -> DataFrame:
    """The monthly series restricted to [start, end], with its summary written alongside.

    The monthly table is small (one row per month), so it is computed once,
    written, and both outputs are derived from the written copy.
    """
    ts._check_range(start, end)
    out_dir = out_dir or default_output(spark, "market_dynamics", data_dir)
    run_id = new_run_id()
    write_table(ts.monthly_market(priced_credits(spark, data_dir)), out_dir, run_id, "monthly")
    monthly = spark.read.parquet(f"{out_dir}/runs/{run_id}/monthly")
    write_table(ts.filter_period(monthly, start, end), out_dir, run_id, "series")
    write_table(ts.period_summary(monthly, start, end), out_dir, run_id, "summary")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "series")


def monthly_market_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and mean price per project type, gaps filled within each type."""
    return ts.monthly_market_by_type(merged_rows(spark, data_dir))
