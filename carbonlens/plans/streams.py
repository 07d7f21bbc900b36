"""Streaming jobs over the tables of a data folder.

Each job streams one table's files from the data folder (the folder is the
stream source; only the table's own files are picked up), runs to the
end of the available files, and returns the sink's current content.  Their
state and progress live under the shared work folder, one folder per job
and source (or under ``sink_root``), so running again resumes where the
last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.plans.market import prepared_projects
from carbonlens.session import work_dir
from carbonlens.sources.tables import read_table, table_files
from carbonlens.streaming import activities, credits, trades
from carbonlens.streaming.batches import stream_home


def _home(spark, name, data_dir, sink_root=None):
    return stream_home(sink_root or f"{work_dir(spark)}/carbonlens/streams", name, data_dir)


def stream_merge_credits(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         sink_root: str | None = None) -> DataFrame:
    sink = _home(spark, "merge_credits", data_dir, sink_root)
    source, files = table_files(spark, data_dir, "credits")
    credits.run_merge_credits(spark, source, prepared_projects(spark, data_dir, as_of),
                              read_table(spark, data_dir, "type_labels"), sink, files)
    return credits.merged_table(spark, sink)


def stream_monthly_market(spark: SparkSession, data_dir: str, sink_root: str | None = None) -> DataFrame:
    sink = _home(spark, "monthly_market", data_dir, sink_root)
    source, files = table_files(spark, data_dir, "credits")
    credits.run_monthly_market(spark, source, sink, files)
    return credits.monthly_table(spark, sink)


def stream_market_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           sink_root: str | None = None) -> DataFrame:
    sink = _home(spark, "market_overview", data_dir, sink_root)
    source, files = table_files(spark, data_dir, "credits")
    credits.run_market_overview(spark, source, prepared_projects(spark, data_dir, as_of), sink, files)
    return credits.overview_table(spark, sink)


def stream_emissions_by_account(spark: SparkSession, data_dir: str,
                                sink_root: str | None = None) -> DataFrame:
    sink = _home(spark, "emissions_by_account", data_dir, sink_root)
    source, files = table_files(spark, data_dir, "activities")
    activities.run_emissions_by_account(spark, source, read_table(spark, data_dir, "emission_factors"),
                                        sink, files)
    return activities.emissions_snapshot(spark, sink)


def stream_price_alerts(spark: SparkSession, data_dir: str, window: int = 25, factor: float = 2, as_of=DEFAULT_AS_OF,
                        sink_root: str | None = None) -> DataFrame:
    """Trades priced far from the latest trades of the same project type."""
    sink = _home(spark, "price_alerts", data_dir, sink_root)
    source, files = table_files(spark, data_dir, "trades")
    trades.run_price_alerts(spark, source, prepared_projects(spark, data_dir, as_of), sink, files, window, factor)
    return trades.alerts_table(spark, sink)
