"""Checks of the market data: registry against transactions, gaps of the lookups, late credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import audit, listings
from carbonlens.operators.prepare import normalize_volume
from carbonlens.plans.market import prepared_projects, priced_credits
from carbonlens.sources.credits import read_credits
from carbonlens.sources.projects import read_projects
from carbonlens.sources.shapes import read_country_shapes
from carbonlens.sources.tables import find_table, read_table, table_path


def reconcile_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits issued against volume moved for every known project id, with a status."""
    return audit.reconcile_credits(read_projects(spark, *find_table(spark, data_dir, "projects")),
                                   normalize_volume(read_credits(spark, *find_table(spark, data_dir, "credits"))))


def lookup_gap_report(spark: SparkSession, data_dir: str, lang: str = "pt", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Country names that the map misses and project types without a label in `lang`."""
    labels = read_table(spark, data_dir, "type_labels")
    return audit.lookup_gaps(prepared_projects(spark, data_dir, as_of),
                             read_country_shapes(spark, table_path(data_dir, "country_shapes")), labels.where(labels["lang"] == lang))


def late_credit_report(spark: SparkSession, data_dir: str, neighbours: int = 50, min_days: float = 30) -> DataFrame:
    """Per month of arrival, number and volume of the credits dated well before their file neighbours."""
    return audit.late_credits(priced_credits(spark, data_dir), neighbours, min_days)


def oversold_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects that at some time had sold more than was issued: since when, and how much."""
    return audit.oversold_projects(read_projects(spark, *find_table(spark, data_dir, "projects")), priced_credits(spark, data_dir))


def double_listing_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairs of ids that seem to list one project twice, with the CO2 that may count double."""
    return listings.double_listings(prepared_projects(spark, data_dir, as_of))
