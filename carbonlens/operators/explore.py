"""Year exploration and headline market figures over merged rows.

Every aggregate here is a grouped aggregation with map-side partial
aggregation, so a hot project type or year is combined inside each task
before the shuffle.  Distinct counts are planned by Spark as a two-level
aggregation keyed by (group, value), which also spreads hot groups, and
exact medians and quartiles are range-partitioned by value
(``quantiles.ranked_values``).

The counts and sums (``available_years``, ``market_overview``, ``year_summary``
and ``count_by_type``) take merged rows, or the shorter table of
``join.projects_with_credits``, which gives the same figures without joining
every transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.operators.lookup import broadcast_if_small
from carbonlens.operators.quantiles import quantiles_from_ranked, ranked_values, weighted_stats


def latest_year(merged: DataFrame) -> Column:
    """Largest implementation_year among merged rows, as a lazy scalar subquery."""
    return merged.select(F.max("implementation_year")).scalar()


def year_value(merged: DataFrame, year: int | Column | None) -> Column:
    """The requested year as a column; the latest year when ``year`` is None."""
    if isinstance(year, Column):
        return year
    return latest_year(merged) if year is None else F.lit(int(year))


def filter_year(merged: DataFrame, year: int | Column | None = None) -> DataFrame:
    """Merged rows of one implementation year; the latest when ``year`` is None.

    The default is planned as a scalar subquery, so nothing runs until the
    result is used and the year predicate still reaches the project scan.
    """
    return merged.where(F.col("implementation_year") == year_value(merged, year))


def available_years(merged: DataFrame) -> DataFrame:
    """Distinct implementation years of projects with transactions, newest first."""
    return (merged.select(F.col("implementation_year").cast("int").alias("implementation_year"))
            .distinct().orderBy(F.desc("implementation_year")))


def _counted(rows: DataFrame) -> bool:
    """Whether the rows are projects with counted transactions rather than merged rows."""
    return "credit_rows" in rows.columns


def _records(rows: DataFrame) -> Column:
    """Number of transactions that a row stands for."""
    return F.col("credit_rows") if _counted(rows) else F.lit(1)


def _total_co2(rows: DataFrame, grain: str) -> Column:
    """CO2 per transaction, or once per project row (input_ordinal), as an aggregate."""
    if grain != "project":
        return F.sum(F.col("co2_reduced") * _records(rows))
    if _counted(rows):
        return F.sum("co2_reduced")
    once = rows.groupBy("input_ordinal").agg(F.first("co2_reduced").alias("co2_reduced"))
    return F.max(once.select(F.sum("co2_reduced")).scalar())


def market_overview(merged: DataFrame, grain: str = "transaction") -> DataFrame:
    """Distinct projects, CO2 in whole millions of tonnes, distinct countries.

    ``grain='transaction'`` sums a project's CO2 once per transaction;
    ``grain='project'`` once per project row that has transactions.
    """
    counts = merged.agg(
        F.count_distinct("project_id").alias("projects"),
        F.count_distinct("country").alias("countries"),
        _total_co2(merged, grain).alias("__co2"),
    )
    return counts.select(
        "projects",
        (F.coalesce(F.col("__co2"), F.lit(0.0)) / F.lit(1_000_000.0)).cast("long").alias("co2_millions"),
        "countries",
    )


def year_summary(merged: DataFrame, year: int | Column | None = None, grain: str = "transaction") -> DataFrame:
    """records, distinct projects, mean price and CO2 for one year (latest by default).

    A year without rows gives (year, 0, 0, NULL, 0).
    """
    rows = filter_year(merged, year)
    agg = rows.agg(
        F.coalesce(F.sum(_records(rows)), F.lit(0)).cast("long").alias("records"),
        F.count_distinct("project_id").alias("projects"),
        (F.try_divide(F.sum("price_sum"), F.sum("priced_rows")) if _counted(rows) else F.avg("price")).alias("avg_price"),
        _total_co2(rows, grain).alias("co2"),
    )
    return agg.select(
        year_value(merged, year).cast("int").alias("implementation_year"),
        "records", "projects", "avg_price",
        F.coalesce(F.col("co2"), F.lit(0.0)).alias("co2"),
    )


def count_by_type(merged: DataFrame, year: int | Column | None = None, grain: str = "transaction") -> DataFrame:
    """Per non-null project type: merged rows (or distinct projects with grain='project')."""
    rows = filter_year(merged, year).where(F.col("project_type").isNotNull())
    if grain == "project":
        return rows.groupBy("project_type").agg(F.count_distinct("project_id").alias("projects"))
    return rows.groupBy("project_type").agg(F.sum(_records(rows)).cast("long").alias("records"))


def price_stats(rows: DataFrame, keys: list[str], require: str = "project_type") -> DataFrame:
    """avg, exact median, min and max of non-null price per group of ``keys``.

    The rows are reduced once to counted (group, price) pairs, range-
    partitioned by price (``quantiles.ranked_values``); mean, min, max and the
    median all come from those pairs, so a large group is spread over many
    tasks by price instead of being merged in one.
    """
    typed = rows.where(F.col(require).isNotNull())
    ranked = ranked_values(typed, keys, "price")
    basic = weighted_stats(ranked, keys, "price")
    med = quantiles_from_ranked(ranked, keys, "price", {"median_price": 0.5})
    return basic.join(med, keys).select(
        *keys, F.col("avg").alias("avg_price"), "median_price",
        F.col("min").alias("min_price"), F.col("max").alias("max_price"))


def price_summary_by_type(merged: DataFrame, year: int | Column | None = None) -> DataFrame:
    """Mean, exact median, min and max price per project type for one year, by type."""
    return price_stats(filter_year(merged, year), ["project_type"]).orderBy("project_type")


def price_by_registry(merged: DataFrame) -> DataFrame:
    """Price statistics per (registry, implementation_year) for non-null registries."""
    return (price_stats(merged, ["registry", "implementation_year"], require="registry")
            .orderBy("registry", "implementation_year"))


def price_summary_all_years(merged: DataFrame) -> DataFrame:
    """Price statistics per (implementation_year, project_type), all years at once."""
    return (price_stats(merged, ["implementation_year", "project_type"])
            .orderBy("implementation_year", "project_type"))


def price_box_stats(merged: DataFrame) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count of price per project type.

    Quartiles interpolate linearly between order statistics.  They, the
    whiskers and the outliers all come from one table of counted prices, so
    the merged rows are read once.
    """
    rows = merged.where(F.col("project_type").isNotNull() & F.col("price").isNotNull())
    ranked = ranked_values(rows, ["project_type"], "price")
    quart = quantiles_from_ranked(ranked, ["project_type"], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("price").between(F.col("q1") - reach, F.col("q3") + reach)
    return (ranked.join(broadcast_if_small(quart), "project_type").groupBy("project_type", "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("price"))).alias("low"),
                 F.max(F.when(inside, F.col("price"))).alias("high"),
                 F.sum(F.when(inside, 0).otherwise(F.col("__w"))).alias("outliers")))


def volume_price_sample(merged: DataFrame, year: int | Column | None = None, n: int = 2000,
                        seed: int = 42) -> DataFrame:
    """All of a year's merged rows, or exactly ``n`` distinct rows when there are more.

    Rows are ranked by a seeded hash of their identity (input_ordinal,
    row_ordinal), so the choice is reproducible and independent of
    partitioning; Spark plans the ordered limit as a per-task top-n followed
    by a merge of at most ``n`` rows per task.
    """
    rows = filter_year(merged, year)
    key = F.xxhash64(F.lit(seed), F.col("input_ordinal"), F.col("row_ordinal"))
    return (rows.select("input_ordinal", "row_ordinal", "name", "project_type", "co2_reduced", "price")
            .orderBy(key, "input_ordinal", "row_ordinal").limit(n))


def project_types(projects: DataFrame) -> DataFrame:
    """Distinct project types over all project rows, NULL included as one row."""
    return projects.select("project_type").distinct()


# Display headings of the price table, in the dashboard's language.
PRICE_REPORT_LABELS = {
    "avg_price": "Preço Médio", "median_price": "Mediana",
    "min_price": "Preço Mínimo", "max_price": "Preço Máximo",
}


def rename_report_columns(df: DataFrame, labels: dict | None = None) -> DataFrame:
    """Rename aggregate columns to display headings (only those present)."""
    labels = PRICE_REPORT_LABELS if labels is None else labels
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})
