"""Sketch-based market figures for inputs where exact distinct counts or medians are too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import approx
from carbonlens.plans.market import merged_rows, prepared_projects


def approx_price_quantiles_by_type(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_price_quantiles_by_type(merged_rows(spark, data_dir, as_of))


def approx_median_price_all_years(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_median_price_all_years(merged_rows(spark, data_dir, as_of))


def approx_distinct_projects_by_country(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_distinct_projects_by_country(prepared_projects(spark, data_dir, as_of))


def approx_market_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_market_overview(merged_rows(spark, data_dir, as_of))
