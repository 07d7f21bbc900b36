"""Price model: fit on merged rows, report it, and score tables with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import pricing, regression
from carbonlens.plans.market import merged_rows, prepared_projects
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table
from carbonlens.sources.tables import read_table

_FIT_COLUMNS = ("input_ordinal", "row_ordinal", "project_type", "co2_reduced",
                "project_duration", "price")


def _fit(spark, data_dir, as_of, diagnostics=True):
    merged = merged_rows(spark, data_dir, as_of, _FIT_COLUMNS)
    return regression.fit_price_model(merged, diagnostics)


def fit_price_model(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return regression.coefficient_table(spark, _fit(spark, data_dir, as_of, False))


def price_model_quality(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return regression.quality_table(spark, _fit(spark, data_dir, as_of, False))


def price_model_diagnostics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return regression.diagnostics_table(spark, _fit(spark, data_dir, as_of, True))


def factor_impacts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return regression.factor_impacts(fit_price_model(spark, data_dir, as_of))


def price_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fit once; write coefficients, quality, diagnostics and factor impacts; return coefficients."""
    out_dir = out_dir or default_output(spark, "price_model", data_dir)
    fit = _fit(spark, data_dir, as_of, True)
    coefficients = regression.coefficient_table(spark, fit)
    run_id = new_run_id()
    write_table(coefficients, out_dir, run_id, "coefficients")
    write_table(regression.quality_table(spark, fit), out_dir, run_id, "quality")
    write_table(regression.diagnostics_table(spark, fit), out_dir, run_id, "diagnostics")
    write_table(regression.factor_impacts(coefficients), out_dir, run_id, "factor_impacts")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "coefficients")


def score_prices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Published-model price estimate for every prepared project row."""
    scored = pricing.score_prices(prepared_projects(spark, data_dir, as_of))
    return scored.select("input_ordinal", "project_id", "predicted_price", "in_range")


def price_scenario_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every price scenario; the scored table is written and returned."""
    out_dir = out_dir or default_output(spark, "price_scenarios", data_dir)
    scenarios = read_table(spark, data_dir, "price_scenarios").select(
        "scenario_id", "co2_reduced", "project_duration", "project_type")
    run_id = new_run_id()
    write_table(pricing.score_prices(scenarios), out_dir, run_id, "scored")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "scored")
