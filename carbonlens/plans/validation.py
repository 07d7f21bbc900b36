"""Data-quality checks of the raw registry and transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.operators import validation as val
from carbonlens.sources.ordinal import with_file_position
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table
from carbonlens.sources.tables import read_input, require_columns, table_path

PROJECT_RULE_COLUMNS = ("project_id", "country", "project_type", "issued",
                        "first_issuance_at", "first_retirement_at")


def _raw(spark, data_dir, name, ordinal):
    return with_file_position(read_input(spark, table_path(data_dir, name)), ordinal)


def validate_projects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one row per (project row, broken rule)."""
    raw = read_input(spark, table_path(data_dir, "projects"))
    require_columns(raw, PROJECT_RULE_COLUMNS, "projects table")
    violations = val.validate_projects(with_file_position(raw, "input_ordinal"))
    out_dir = out_dir or default_output(spark, "validate_projects", data_dir)
    run_id = new_run_id()
    write_table(violations, out_dir, run_id, "violations")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "violations")


def validate_credits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the violations and the quarantined bad-date rows; return the violations."""
    raw_credits = read_input(spark, table_path(data_dir, "credits"))
    require_columns(raw_credits, ["project_id"], "credits table")
    credits = with_file_position(raw_credits, "row_ordinal")
    for c, t in (("quantity", "double"), ("transaction_date", "string")):
        if c not in credits.columns:
            credits = credits.withColumn(c, F.lit(None).cast(t))
    projects = read_input(spark, table_path(data_dir, "projects")).select("project_id")
    violations = val.validate_credits(credits, projects)
    out_dir = out_dir or default_output(spark, "validate_credits", data_dir)
    run_id = new_run_id()
    write_table(violations, out_dir, run_id, "violations")
    write_table(credits.where(val.has_bad_date(F.col("transaction_date"))), out_dir, run_id, "quarantine")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "violations")
