"""Country totals, classes and their attachment to country outlines.

Country metrics come from one grouped aggregation over project rows, so the
result has one row per country and is bounded by the number of countries;
reports are ordered by country (a sort of that small result).
It is joined to the outlines (also one row per country feature) without
broadcasting anything that grows with the fact data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = {"co2": "co2_reduced", "projects": "project_count"}


def co2_by_country(projects: DataFrame) -> DataFrame:
    """Sum of co2_reduced per non-null country over all project rows (repeats included)."""
    return (projects.where(F.col("country").isNotNull())
            .groupBy("country").agg(F.sum("co2_reduced").alias("co2_reduced")).orderBy("country"))


def projects_by_country(projects: DataFrame) -> DataFrame:
    """Distinct non-null project ids per non-null country."""
    return (projects.where(F.col("country").isNotNull())
            .groupBy("country").agg(F.count_distinct("project_id").alias("project_count"))
            .orderBy("country"))


def country_metric(projects: DataFrame, metric: str = "co2") -> DataFrame:
    """(country, value) for metric 'co2' or 'projects'."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(METRICS)}")
    df = co2_by_country(projects) if metric == "co2" else projects_by_country(projects)
    return df.select("country", F.col(METRICS[metric]).cast("double").alias("value"))


def country_count(projects: DataFrame) -> DataFrame:
    """Number of distinct non-null countries with at least one project row."""
    return projects.agg(F.count_distinct("country").alias("countries"))


def top_country(metric: DataFrame, value_col: str) -> DataFrame:
    """The row with the largest value; ties go to the name that sorts first.

    Planned as a top-1 (per-task best row, then a merge); no row for empty input.
    """
    return metric.orderBy(F.desc(value_col), F.asc("country")).limit(1)


def country_classes(metric: DataFrame, bins: int = 6) -> DataFrame:
    """Equal-width class 1..bins of each country's value between the min and max.

    The maximum gets class ``bins``; when all values are equal every country
    gets class 1.  The bounds are a window over the whole metric table, which
    has one row per country, so the countries are aggregated once.
    """
    whole = Window.partitionBy()
    lo, hi = F.min("value").over(whole), F.max("value").over(whole)
    withb = metric.select("country", "value", lo.alias("__lo"), hi.alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    raw = F.floor((F.col("value") - F.col("__lo")) / width).cast("int") + 1
    cls = (F.when(F.col("__hi") == F.col("__lo"), F.lit(1))
           .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))))
    return withb.select("country", "value", cls.cast("int").alias("class"))


def enrich_country_shapes(shapes: DataFrame, metric: DataFrame) -> DataFrame:
    """Every shape with the metric of the country whose name matches exactly.

    value is truncated toward zero; 0 when no country matches or the name is
    NULL.  Countries without a shape drop out.
    """
    m = metric.select(F.col("country").alias("__name"), F.col("value").alias("__v"),
                      *([F.col("class").alias("__class")] if "class" in metric.columns else []))
    out = shapes.join(m, shapes["name"] == m["__name"], "left")
    cols = [
        *shapes.columns,
        F.coalesce(F.col("__v").cast("long"), F.lit(0).cast("long")).alias("value"),
    ]
    if "class" in metric.columns:
        cols.append(F.col("__class").alias("class"))
    return out.select(*cols)


def feature_lines(enriched: DataFrame) -> DataFrame:
    """(id, line): each enriched shape as one GeoJSON Feature object in JSON text.

    The stored geometry text is spliced in verbatim, so it is unchanged.
    """
    props = [F.col("name"), F.col("continent"), F.col("value")]
    if "class" in enriched.columns:
        props.append(F.col("class"))
    head = F.to_json(
        F.struct(F.lit("Feature").alias("type"), F.col("id"), F.struct(*props).alias("properties")),
        {"ignoreNullFields": "false"},
    )
    line = F.concat(F.expr("substring(__head, 1, length(__head) - 1)"),
                    F.lit(',"geometry":'), F.col("geometry"), F.lit("}"))
    return enriched.withColumn("__head", head).select("id", line.alias("line"))
