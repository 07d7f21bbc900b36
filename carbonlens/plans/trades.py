"""Real sales of credits: the merged trades, price models fitted to them, and offset costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import backtest, comparables, regression
from carbonlens.operators import emissions as em
from carbonlens.operators import trades as ops
from carbonlens.plans.market import prepared_projects
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table
from carbonlens.sources.tables import read_table

_PROJECT_COLUMNS = ("project_type", "implementation_year", "project_duration", "co2_reduced")
_TRADE_COLUMNS = ("traded_at", "volume", "price")


def write_merged_trades(spark: SparkSession, data_dir: str, out_dir: str, run_id: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write all columns of the merged trades as one table of a run, and return it."""
    merged = ops.join_trades(prepared_projects(spark, data_dir, as_of), read_table(spark, data_dir, "trades"))
    return spark.read.parquet(write_table(merged, out_dir, run_id, "merged_trades"))


def _observed(merged: DataFrame) -> DataFrame:
    """Merged trades under plain names: a column that both tables have comes from the side that it describes."""
    side = lambda names, end: [F.col(c if c in merged.columns else c + end).alias(c) for c in names]
    return merged.select("input_ordinal", "trade_id", "project_id", "country_x", "country_y",
                         *side(_PROJECT_COLUMNS, "_x"), *side(_TRADE_COLUMNS, "_y"))


def prepare_trades(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Join projects with their trades, write the merged table and return it."""
    out_dir, run_id = out_dir or default_output(spark, "trades", data_dir), new_run_id()
    merged = write_merged_trades(spark, data_dir, out_dir, run_id, as_of)
    publish(spark, out_dir, run_id)
    return _observed(merged)


def trade_price_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fit the price regression to real prices; write its quality and return its coefficients."""
    out_dir, run_id = out_dir or default_output(spark, "trade_price_model", data_dir), new_run_id()
    merged = _observed(write_merged_trades(spark, data_dir, out_dir, run_id, as_of))
    fit = regression.fit_price_model(merged.withColumnRenamed("trade_id", "row_ordinal"), diagnostics=False)
    write_table(regression.coefficient_table(spark, fit), out_dir, run_id, "coefficients")
    write_table(regression.quality_table(spark, fit), out_dir, run_id, "quality")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "coefficients")


def price_model_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Errors of the price model in each year, fitted to the trades of earlier years."""
    out_dir, run_id = out_dir or default_output(spark, "price_model_backtest", data_dir), new_run_id()
    merged = _observed(write_merged_trades(spark, data_dir, out_dir, run_id, as_of))
    write_table(backtest.backtest_prices(merged), out_dir, run_id, "errors")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "errors")


def offset_cost_report(spark: SparkSession, data_dir: str, kg_per_credit: float = 1000.0) -> DataFrame:
    """What each account would pay per month to offset its emissions at the market price."""
    activities = read_table(spark, data_dir, "activities").select("account_id", "activity", "quantity", "recorded_at")
    emissions = em.estimate_emissions(activities, read_table(spark, data_dir, "emission_factors"))
    return ops.offset_costs(emissions, read_table(spark, data_dir, "trades"), kg_per_credit)


def country_trade_balance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Credits sold abroad and taken in, and their value, per country and year."""
    return ops.trade_balance(prepared_projects(spark, data_dir, as_of), read_table(spark, data_dir, "trades"))


def trade_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of real prices that a changing mix of projects does not distort."""
    return ops.price_index(read_table(spark, data_dir, "trades"))


def comparable_price_estimates(spark: SparkSession, data_dir: str, k: int = 20, years: int = 2, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price range of every scenario, from the real prices of the most similar projects."""
    return comparables.comparable_prices(read_table(spark, data_dir, "price_scenarios"), prepared_projects(spark, data_dir, as_of),
                                         read_table(spark, data_dir, "trades"), k, years)
