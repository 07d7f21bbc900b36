"""Project segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import segmentation as seg
from carbonlens.plans.market import prepared_projects
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table


def cluster_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return seg.cluster_features(prepared_projects(spark, data_dir, as_of)).select(
        "input_ordinal", "co2_reduced", "project_duration")


def _segmented(spark, data_dir, as_of, k=2, seed=42):
    return seg.segment_projects(prepared_projects(spark, data_dir, as_of), k, seed)


def segment_projects(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    return _segmented(spark, data_dir, as_of, k, seed).select(
        "input_ordinal", "project_id", "co2_reduced", "project_duration", "cluster")


def label_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return seg.label_segments(_segmented(spark, data_dir, as_of)).select(
        "input_ordinal", "name", "project_type", "co2_reduced", "project_duration", "cluster_label")


def segment_profiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return seg.segment_profiles(seg.label_segments(_segmented(spark, data_dir, as_of)))


def segmentation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segment every project row, write the assignments and profiles, return the assignments."""
    out_dir = out_dir or default_output(spark, "segmentation", data_dir)
    projects = prepared_projects(spark, data_dir, as_of)
    labelled = seg.label_segments(seg.segment_projects(projects))
    rows = labelled.select("project_id", "name", "project_type", "co2_reduced",
                           labelled["project_duration"].cast("int").alias("project_duration"),
                           "cluster", "cluster_label")
    run_id = new_run_id()
    path = write_table(rows, out_dir, run_id, "segments")
    write_table(seg.segment_profiles(spark.read.parquet(path)), out_dir, run_id, "profiles")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "segments")
