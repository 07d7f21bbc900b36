"""Approximate variants of the market figures for very large inputs.

They replace exact distinct counts and exact medians (whose per-group state
grows with the number of distinct values) by fixed-size sketches:
HyperLogLog++ for distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles.  Small groups stay exact: a group whose
exact distinct count is at most 100 is counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches.
HLL_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000
# Distinct counts at or below this are reported exactly.
EXACT_UP_TO = 100


def approx_distinct_projects_by_country(projects: DataFrame) -> DataFrame:
    """Estimated distinct project ids per (exact) country."""
    rows = projects.where(F.col("country").isNotNull())
    est = rows.groupBy("country").agg(F.approx_count_distinct("project_id", HLL_RSD).alias("est"))
    return _exact_when_small(rows, est, ["country"], "project_id", "project_count")


def _exact_when_small(rows: DataFrame, est: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Replace estimates at or below EXACT_UP_TO by exact counts.

    Exact counts are computed only for the small groups (a semi join on the
    group key), whose distinct values are few by construction.
    """
    small = est.where(F.col("est") <= F.lit(EXACT_UP_TO * 2)).select(*keys)
    exact = (rows.join(small, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(col).alias("exact")))
    res = est.join(exact, keys, "left")
    value = F.when(F.col("exact").isNotNull() & (F.col("exact") <= EXACT_UP_TO), F.col("exact")) \
        .otherwise(F.col("est"))
    return res.select(*keys, value.cast("long").alias(out))


def approx_market_overview(merged: DataFrame) -> DataFrame:
    """Headline figures with sketched distinct counts and the exact CO2 total.

    The rows are reduced once to stored (project, country) pairs.  The
    sketches run first; a count whose estimate is small (at most twice
    EXACT_UP_TO) is then computed exactly, which is cheap because it is small.
    """
    merged = (merged.groupBy("project_id", "country").agg(F.sum("co2_reduced").alias("co2_reduced"))
              .checkpoint())
    est = merged.agg(F.approx_count_distinct("project_id", HLL_RSD).alias("projects"),
                     F.approx_count_distinct("country", HLL_RSD).alias("countries")).first()

    def count(col, est_name):
        if est[est_name] <= 2 * EXACT_UP_TO:
            return F.count_distinct(col)
        return F.approx_count_distinct(col, HLL_RSD)

    agg = merged.agg(count("project_id", "projects").alias("projects"),
                     F.sum("co2_reduced").alias("__co2"),
                     count("country", "countries").alias("countries"))
    return agg.select(
        F.col("projects").cast("long").alias("projects"),
        (F.coalesce(F.col("__co2"), F.lit(0.0)) / F.lit(1_000_000.0)).cast("long").alias("co2_millions"),
        F.col("countries").cast("long").alias("countries"),
    )


def approx_price_quantiles_by_type(merged: DataFrame) -> DataFrame:
    """Sketched quartiles, exact count, min and max of price per project type."""
    rows = merged.where(F.col("project_type").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rows.groupBy("project_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .select("project_type", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                    F.col("__q")[2].alias("q3"), "min_price", "max_price"))


def approx_median_price_all_years(merged: DataFrame) -> DataFrame:
    """Per (year, type): exact count and mean, sketched median price."""
    rows = merged.where(F.col("project_type").isNotNull() & F.col("price").isNotNull())
    return (rows.groupBy("implementation_year", "project_type")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"),
                 F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("median_price")))
