"""Monthly market series over priced credits.

Credits are aggregated per UTC calendar month with map-side partial
aggregation, so the shuffle carries one row per (task, month).  Empty
months are generated from the (bounded) span between the first and last
month and filled by a join with the small monthly table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.functions.dates import utc_date

def _month_start(ts_col: str = "transaction_date"):
    return F.trunc(utc_date(F.col(ts_col)), "month")


def monthly_partials(credits: DataFrame) -> DataFrame:
    """Per month start: volume sum, price sum and price count of dated credits.

    Sums and counts combine across partial results, which the streaming jobs
    rely on.
    """
    return (credits.where(F.col("transaction_date").isNotNull())
            .groupBy(_month_start().alias("month_start"))
            .agg(F.sum("volume").alias("volume_sum"),
                 F.sum("price").alias("price_sum"),
                 F.count("price").alias("price_n")))


def _fill(partials: DataFrame) -> DataFrame:
    """Gap-filled series from per-month partials (month_start, volume_sum, price_sum, price_n).

    Each present month emits itself and the empty months up to the next
    present month (found with ``lead`` over the month table, which has one
    row per month and so is small), so the credits are scanned once and no
    join is needed.
    """
    per_month = (partials.groupBy("month_start")
                 .agg(F.sum("volume_sum").alias("volume_sum"), F.sum("price_sum").alias("price_sum"),
                      F.sum("price_n").alias("price_n")))
    per_month = per_month.withColumn("__next", F.lead("month_start").over(Window.orderBy("month_start")))
    last = F.coalesce(F.add_months(F.col("__next"), -1), F.col("month_start"))
    expanded = per_month.select(
        "*", F.explode(F.sequence(F.col("month_start"), last, F.expr("interval 1 month"))).alias("__m"))
    own = F.col("__m") == F.col("month_start")
    return expanded.select(
        F.last_day("__m").alias("month_end"),
        F.when(own, F.coalesce(F.col("volume_sum"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("volume"),
        F.when(own & (F.col("price_n") > 0), F.col("price_sum") / F.col("price_n")).alias("avg_price"),
    )


def monthly_market(credits: DataFrame) -> DataFrame:
    """Volume sum and mean price per UTC month, labelled by month end, gaps filled.

    Credits whose project is unknown count; NULL dates drop.  Months between
    the first and last dated month without credits get volume 0 and NULL price.
    """
    return _fill(monthly_partials(credits)).orderBy("month_end")


def monthly_market_from_partials(partials: DataFrame) -> DataFrame:
    """The series from partial monthly aggregates (used by the streaming job)."""
    return _fill(partials).orderBy("month_end")


def fill_month_gaps(credits: DataFrame) -> DataFrame:
    """Only the empty months inside the dated span (volume 0, NULL price)."""
    per_month = (monthly_partials(credits).select("month_start")
                 .withColumn("__next", F.lead("month_start").over(Window.orderBy("month_start"))))
    first_gap, last_gap = F.add_months("month_start", 1), F.add_months(F.col("__next"), -1)
    months = F.when(last_gap >= first_gap,
                    F.sequence(first_gap, last_gap, F.expr("interval 1 month")))
    gaps = per_month.select(F.explode(months).alias("__m"))
    return gaps.select(
        F.last_day("__m").alias("month_end"), F.lit(0.0).alias("volume"),
        F.lit(None).cast("double").alias("avg_price"))


def period_bounds(monthly: DataFrame) -> DataFrame:
    """First and last month_end of the series (both NULL when it is empty)."""
    return monthly.agg(F.min("month_end").alias("min_date"), F.max("month_end").alias("max_date"))


def _check_range(start, end):
    if (start is None) != (end is None):
        raise ValueError("give both start and end of the period, or neither")


def _as_date(v):
    if v is None or isinstance(v, date):
        return v
    return date.fromisoformat(str(v))


def filter_period(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """Months whose month_end lies in [start, end]; the whole series when neither is given.

    The test is on the month-end label, so a range ending mid-month
    excludes that month.  Giving one bound only is an error.
    """
    _check_range(start, end)
    if start is None:
        return monthly
    return monthly.where(F.col("month_end").between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def period_summary(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """Months in range (empty ones included), peak volume (truncated), mean of monthly prices."""
    rows = filter_period(monthly, start, end)
    return rows.agg(
        F.count(F.lit(1)).alias("months"),
        F.max("volume").cast("long").alias("peak_volume"),
        F.avg("avg_price").alias("avg_price"),
    )


def monthly_market_by_type(merged: DataFrame) -> DataFrame:
    """The gap-filled monthly series per non-null project type, over merged rows.

    Months run from each type's first to its last dated month; empty months
    inside have volume 0 and NULL price.  The per-(type, month) table is small
    (types x months), and the gap fill is a ``lead`` within each type.
    """
    per = (merged.where(F.col("transaction_date").isNotNull() & F.col("project_type").isNotNull())
           .groupBy("project_type", _month_start().alias("month_start"))
           .agg(F.sum("volume").alias("volume_sum"), F.sum("price").alias("price_sum"),
                F.count("price").alias("price_n")))
    per = per.withColumn("__next", F.lead("month_start").over(
        Window.partitionBy("project_type").orderBy("month_start")))
    last = F.coalesce(F.add_months(F.col("__next"), -1), F.col("month_start"))
    expanded = per.select("*", F.explode(
        F.sequence(F.col("month_start"), last, F.expr("interval 1 month"))).alias("__m"))
    own = F.col("__m") == F.col("month_start")
    return expanded.select(
        "project_type",
        F.last_day("__m").alias("month_end"),
        F.when(own, F.coalesce(F.col("volume_sum"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("volume"),
        F.when(own & (F.col("price_n") > 0), F.col("price_sum") / F.col("price_n")).alias("avg_price"),
    ).orderBy("project_type", "month_end")
