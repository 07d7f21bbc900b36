"""Year exploration queries: one implementation year at a time, plus all-year views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import explore
from carbonlens.operators.join import latest_year_with_credits, projects_with_credits
from carbonlens.plans.market import merged_rows, prepared_projects, priced_credits
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table


def _merged(spark, data_dir, as_of):
    return merged_rows(spark, data_dir, as_of)


def _traded(spark, data_dir, as_of):
    return projects_with_credits(prepared_projects(spark, data_dir, as_of), priced_credits(spark, data_dir))


def _year(spark, data_dir, as_of, year):
    """The given year, or the latest one with transactions."""
    if year is not None:
        return year
    return latest_year_with_credits(prepared_projects(spark, data_dir, as_of), priced_credits(spark, data_dir))


def latest_year_price_summary(spark: SparkSession, data_dir: str,
                              as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Mean, median, min and max price per project type for the latest year with transactions."""
    return explore.price_summary_by_type(_merged(spark, data_dir, as_of), _year(spark, data_dir, as_of, None))


def filter_year(spark: SparkSession, data_dir: str, year: int | None = None,
                as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    rows = explore.filter_year(_merged(spark, data_dir, as_of), _year(spark, data_dir, as_of, year))
    return rows.select("input_ordinal", "row_ordinal", "project_id", "project_type",
                       "implementation_year", "co2_reduced", "price")


def available_years(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.available_years(_traded(spark, data_dir, as_of))


def market_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.market_overview(_traded(spark, data_dir, as_of), "transaction")


def market_overview_project_grain(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.market_overview(_traded(spark, data_dir, as_of), "project")


def year_summary(spark: SparkSession, data_dir: str, year: int | None = None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.year_summary(_traded(spark, data_dir, as_of), _year(spark, data_dir, as_of, year), "transaction")


def year_summary_project_grain(spark: SparkSession, data_dir: str, year: int | None = None,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.year_summary(_traded(spark, data_dir, as_of), _year(spark, data_dir, as_of, year), "project")


def count_by_type(spark: SparkSession, data_dir: str, year: int | None = None,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.count_by_type(_traded(spark, data_dir, as_of), _year(spark, data_dir, as_of, year), "transaction")


def count_by_type_project_grain(spark: SparkSession, data_dir: str, year: int | None = None,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.count_by_type(_traded(spark, data_dir, as_of), _year(spark, data_dir, as_of, year), "project")


def price_summary_by_type(spark: SparkSession, data_dir: str, year: int | None = None,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.price_summary_by_type(_merged(spark, data_dir, as_of), _year(spark, data_dir, as_of, year))


def price_report(spark: SparkSession, data_dir: str, year: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The price table of one year (latest by default) under its display headings."""
    return explore.rename_report_columns(price_summary_by_type(spark, data_dir, year, as_of))


def price_summary_all_years(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.price_summary_all_years(_merged(spark, data_dir, as_of))


def price_by_registry(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean, median, min and max price per registry and implementation year."""
    return explore.price_by_registry(_merged(spark, data_dir, as_of))


def price_box_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.price_box_stats(_merged(spark, data_dir, as_of))


def volume_price_sample(spark: SparkSession, data_dir: str, year: int | None = None,
                        n: int = 2000, seed: int = 42, as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.volume_price_sample(_merged(spark, data_dir, as_of), _year(spark, data_dir, as_of, year), n, seed)


def project_types(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return explore.project_types(prepared_projects(spark, data_dir, as_of))


def year_exploration_report(spark: SparkSession, data_dir: str, year: int | None = None,
                            out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price statistics per type for one year (latest by default), with side outputs.

    The year's merged rows are written once (a pruned slice of the join) and
    the price table, year summary, type counts and the bounded sample are
    all derived from that copy.
    """
    out_dir = out_dir or default_output(spark, "year_exploration", data_dir)
    merged = _merged(spark, data_dir, as_of)
    rows = explore.filter_year(merged, _year(spark, data_dir, as_of, year)).select(
        "input_ordinal", "row_ordinal", "project_id", "name", "project_type",
        "implementation_year", "co2_reduced", "price")
    run_id = new_run_id()
    slice_path = write_table(rows, out_dir, run_id, "year_rows")
    year_rows = spark.read.parquet(slice_path)
    year_col = F.lit(year).cast("int") if year is not None else F.lit(None).cast("int")
    chosen = year if year is not None else year_rows.agg(F.max("implementation_year")).first()[0]
    if chosen is not None:
        year_col = F.lit(int(chosen))
    prices = explore.price_stats(year_rows, ["project_type"]).select(
        year_col.alias("implementation_year"), "*")
    write_table(prices, out_dir, run_id, "price_summary")
    write_table(explore.year_summary(year_rows, chosen), out_dir, run_id, "year_summary")
    write_table(explore.count_by_type(year_rows, chosen), out_dir, run_id, "count_by_type")
    write_table(explore.volume_price_sample(year_rows, chosen), out_dir, run_id, "sample")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "price_summary")
