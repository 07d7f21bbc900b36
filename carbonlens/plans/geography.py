"""Country views of the registry and the country map job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import geography as geo
from carbonlens.operators.registry import registry_summary as summarize_registries
from carbonlens.operators.registry import retired_share_by_type as retired_shares
from carbonlens.plans.market import prepared_projects
from carbonlens.sources.shapes import read_country_shapes
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_lines, write_table
from carbonlens.sources.tables import table_path


def _projects(spark, data_dir, as_of=DEFAULT_AS_OF):
    return prepared_projects(spark, data_dir, as_of)


def co2_by_country(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return geo.co2_by_country(_projects(spark, data_dir, as_of))


def projects_by_country(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return geo.projects_by_country(_projects(spark, data_dir, as_of))


def country_count(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return geo.country_count(_projects(spark, data_dir, as_of))


def top_country_by_co2(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return geo.top_country(geo.co2_by_country(_projects(spark, data_dir, as_of)), "co2_reduced")


def top_country_by_projects(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return geo.top_country(geo.projects_by_country(_projects(spark, data_dir, as_of)), "project_count")


def country_classes(spark: SparkSession, data_dir: str, metric: str = "co2", bins: int = 6,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    return geo.country_classes(geo.country_metric(_projects(spark, data_dir, as_of), metric), bins)


def country_classes_by_projects(spark: SparkSession, data_dir: str, bins: int = 6,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    return country_classes(spark, data_dir, "projects", bins, as_of)


def read_country_shapes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_country_shapes(spark, table_path(data_dir, "country_shapes"))


def enrich_country_shapes(spark: SparkSession, data_dir: str, metric: str = "co2",
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    shapes = read_country_shapes_table(spark, data_dir)
    enriched = geo.enrich_country_shapes(shapes, geo.country_metric(_projects(spark, data_dir, as_of), metric))
    return enriched.select("id", "name", "value")


def write_country_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          metric: str = "co2", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write enriched shapes as GeoJSON features, one per line; return (id, line)."""
    out_dir = out_dir or default_output(spark, "country_features", data_dir)
    shapes = read_country_shapes_table(spark, data_dir)
    enriched = geo.enrich_country_shapes(shapes, geo.country_metric(_projects(spark, data_dir, as_of), metric))
    lines = geo.feature_lines(enriched)
    run_id = new_run_id()
    stored = spark.read.parquet(write_table(lines, out_dir, run_id, "features_table"))
    write_lines(stored.select("line"), out_dir, run_id, "features")
    publish(spark, out_dir, run_id)
    return stored


def country_map_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       metric: str = "co2", bins: int = 6, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Country metric, its six classes and the enriched outlines, written as one run.

    The per-country table (one row per country) is computed and written
    first; the outline join, the feature lines, the top country and the
    country count all read that small table, so projects are scanned once.
    Side outputs: the GeoJSON feature lines, the top country and the country
    count on the same metric.  Returns (id, name, value, class) per outline.
    """
    out_dir = out_dir or default_output(spark, "country_map", data_dir)
    shapes = read_country_shapes(spark, table_path(data_dir, "country_shapes"))
    metric_df = geo.country_metric(_projects(spark, data_dir, as_of), metric)
    run_id = new_run_id()
    classes = spark.read.parquet(write_table(geo.country_classes(metric_df, bins), out_dir, run_id, "classes"))
    enriched = geo.enrich_country_shapes(shapes, classes)
    write_table(enriched.select("id", "name", "value", "class"), out_dir, run_id, "report")
    write_lines(geo.feature_lines(enriched).select("line"), out_dir, run_id, "features")
    value_col = geo.METRICS[metric]
    top = geo.top_country(classes.select("country", F.col("value").alias(value_col)), value_col)
    write_table(top, out_dir, run_id, "top_country")
    write_table(classes.agg(F.count(F.lit(1)).alias("countries")), out_dir, run_id, "country_count")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "report")


def registry_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issuance, retirement and CO2 per registry over all project rows."""
    return summarize_registries(_projects(spark, data_dir, as_of))


def retired_share_by_type(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issued and retired credits and the retired share per project type and year."""
    return retired_shares(_projects(spark, data_dir, as_of))
