"""Per-registry view of the project registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registry_summary(projects: DataFrame) -> DataFrame:
    """Per non-null registry: distinct projects, project rows, issued and retired credits,
    the retired share of issued credits and CO2 reduced.

    Sums ignore NULL; retired_share is NULL when nothing was issued.
    """
    agg = (projects.where(F.col("registry").isNotNull())
           .groupBy("registry")
           .agg(F.count_distinct("project_id").alias("projects"),
                F.count(F.lit(1)).alias("project_rows"),
                F.coalesce(F.sum("issued"), F.lit(0.0)).alias("issued"),
                F.coalesce(F.sum("retired"), F.lit(0.0)).alias("retired"),
                F.sum("co2_reduced").alias("co2_reduced")))
    share = F.when(F.col("issued") != 0, F.col("retired") / F.col("issued"))
    return agg.select("registry", "projects", "project_rows", "issued", "retired",
                      share.alias("retired_share"), "co2_reduced").orderBy("registry")


def retired_share_by_type(projects: DataFrame) -> DataFrame:
    """Per (non-null project type, implementation year): issued and retired credits and
    the retired share of issued credits (NULL when nothing was issued)."""
    agg = (projects.where(F.col("project_type").isNotNull())
           .groupBy("project_type", "implementation_year")
           .agg(F.coalesce(F.sum("issued"), F.lit(0.0)).alias("issued"),
                F.coalesce(F.sum("retired"), F.lit(0.0)).alias("retired")))
    share = F.when(F.col("issued") != 0, F.col("retired") / F.col("issued"))
    return agg.select("project_type", "implementation_year", "issued", "retired",
                      share.alias("retired_share")).orderBy("project_type", "implementation_year")
