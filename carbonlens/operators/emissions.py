"""Emission estimates for activity logs.

The factor table has one row per activity code and is broadcast behind a
row-count check; activities are never shuffled for the lookup.  Per-account
totals are a grouped aggregation with map-side combine, so an account with a
large share of the log is combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.lookups import KG_CO2_PER_TREE
from carbonlens.operators.lookup import broadcast_if_small

ACTIVITY_COLUMNS = ("activity_id", "account_id", "activity", "quantity")


def attach_emission_factor(activities: DataFrame, factors: DataFrame) -> DataFrame:
    """factor and unit of the factor row whose activity code equals this one exactly.

    Both are NULL when nothing matches or the code is NULL.
    """
    f = factors.select(F.col("activity").alias("__act"), "factor", "unit")
    out = activities.join(broadcast_if_small(f), activities["activity"] == F.col("__act"), "left")
    return out.select(*[c for c in activities.columns], "factor", "unit")


def estimate_emissions(activities: DataFrame, factors: DataFrame) -> DataFrame:
    """emissions_kg = quantity x factor (NULL when either is NULL), plus an in_range flag.

    in_range: the activity matched, its factor is known and quantity >= 0.
    Negative quantities are still multiplied and flagged.
    """
    df = attach_emission_factor(activities, factors)
    in_range = F.coalesce(
        F.col("unit").isNotNull() & F.col("factor").isNotNull() & (F.col("quantity") >= 0),
        F.lit(False))
    return df.withColumns({
        "emissions_kg": F.col("quantity") * F.col("factor"),
        "in_range": in_range,
    })


def tree_equivalent(emissions: DataFrame, kg_per_tree: float = KG_CO2_PER_TREE) -> DataFrame:
    """trees = emissions_kg / kg_per_tree, not rounded."""
    return emissions.withColumn("trees", F.col("emissions_kg") / F.lit(float(kg_per_tree)))


def emissions_by_account(emissions: DataFrame, kg_per_tree: float = KG_CO2_PER_TREE) -> DataFrame:
    """Per account (NULL account is its own row): rows, known rows, kg and trees."""
    agg = emissions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count("emissions_kg").alias("known_activities"),
        F.coalesce(F.sum("emissions_kg"), F.lit(0.0)).alias("emissions_kg"),
    )
    return agg.withColumn("trees", F.col("emissions_kg") / F.lit(float(kg_per_tree)))


def emissions_total(emissions: DataFrame, kg_per_tree: float = KG_CO2_PER_TREE) -> DataFrame:
    """One row over the whole log: rows, known rows, distinct accounts, kg, trees."""
    agg = emissions.agg(
        F.count(F.lit(1)).alias("activities"),
        F.count("emissions_kg").alias("known_activities"),
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum("emissions_kg"), F.lit(0.0)).alias("emissions_kg"),
    )
    return agg.withColumn("trees", F.col("emissions_kg") / F.lit(float(kg_per_tree)))
