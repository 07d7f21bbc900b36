"""Loading the prepared market tables from a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators.join import join_projects_credits as join_projects_credits_op
from carbonlens.operators.join import translate_project_type as translate
from carbonlens.operators.prepare import prepare_credits, prepare_projects
from carbonlens.sources.credits import read_credits
from carbonlens.sources.projects import read_projects
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table
from carbonlens.sources.tables import find_table, read_input, read_table, table_path

MERGED_COLUMNS = (
    "input_ordinal", "row_ordinal", "project_id", "country", "project_type",
    "implementation_year", "project_duration", "co2_reduced", "volume", "price",
    "transaction_date",
)


def prepared_projects(spark: SparkSession, data_dir: str,
                      as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return prepare_projects(read_projects(spark, *find_table(spark, data_dir, "projects")), as_of)


def priced_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_credits(read_credits(spark, *find_table(spark, data_dir, "credits")))


def merged_rows(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                columns: tuple[str, ...] | None = None) -> DataFrame:
    """Prepared projects joined with priced credits (all columns, or ``columns``)."""
    merged = join_projects_credits_op(prepared_projects(spark, data_dir, as_of),
                                      priced_credits(spark, data_dir), suffixes=("", "_y"))
    return merged.select(*columns) if columns else merged


def join_projects_credits(spark: SparkSession, data_dir: str,
                          as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Matching (project row, credit row) pairs with the columns analyses use."""
    return merged_rows(spark, data_dir, as_of, MERGED_COLUMNS)


def translate_project_type(spark: SparkSession, data_dir: str, lang: str = "pt",
                           as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Merged rows with the display label of their project type."""
    merged = merged_rows(spark, data_dir, as_of,
                         ("input_ordinal", "row_ordinal", "project_type"))
    return translate(merged, read_table(spark, data_dir, "type_labels"), lang)


MARKET_TABLE_COLUMNS = (
    "project_id", "name", "registry", "country", "project_type", "issued", "retired",
    "description", "first_issuance_at", "first_retirement_at", "implementation_year",
    "project_duration", "co2_reduced", "row_ordinal", "volume", "price", "transaction_date",
    "project_type_pt",
)


def build_market_tables(projects_path: str, credits_path: str, labels_path: str | None,
                        spark: SparkSession, as_of: datetime | str = DEFAULT_AS_OF,
                        fmt: str = "parquet"):
    """(prepared projects, priced credits, merged) from raw inputs, lazily."""
    projects = prepare_projects(read_projects(spark, projects_path, fmt), as_of)
    credits = prepare_credits(read_credits(spark, credits_path, fmt))
    labels = read_input(spark, labels_path) if labels_path else None
    return projects, credits, merge_market_tables(projects, credits, labels)


def merge_market_tables(projects: DataFrame, credits: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Merged rows with the display label, in the market-table column order."""
    merged = translate(join_projects_credits_op(projects, credits, suffixes=("", "_y")), labels, "pt")
    extra = [c for c in merged.columns if c not in MARKET_TABLE_COLUMNS and c != "input_ordinal"]
    return merged.select(*MARKET_TABLE_COLUMNS, "input_ordinal", *extra)


def prepare_market_tables_job(spark: SparkSession, projects_path: str, credits_path: str,
                              out_dir: str, labels_path: str | None = None,
                              as_of: datetime | str = DEFAULT_AS_OF, fmt: str = "parquet") -> str:
    """Clean, price, join and label; write projects, credits and merged (by year) as one run.

    Missing inputs fail with their path.  The raw inputs are parsed once: the
    merged table is built from the written projects and credits.  It is
    partitioned by implementation_year so that year queries read only their
    partition.
    Returns the run id, which becomes the current run of ``out_dir``.
    """
    labels = read_input(spark, labels_path) if labels_path else None
    return store_market_tables(spark, read_projects(spark, projects_path, fmt), read_credits(spark, credits_path, fmt),
                               out_dir, labels, as_of)


def store_market_tables(spark: SparkSession, projects: DataFrame, credits: DataFrame, out_dir: str,
                        labels: DataFrame | None = None, as_of: datetime | str = DEFAULT_AS_OF) -> str:
    """The same from raw project and credit rows that carry their file positions."""
    run_id = new_run_id()
    written_projects = spark.read.parquet(write_table(prepare_projects(projects, as_of), out_dir, run_id, "projects"))
    written_credits = spark.read.parquet(write_table(prepare_credits(credits), out_dir, run_id, "credits"))
    merged = merge_market_tables(written_projects, written_credits, labels)
    write_table(merged, out_dir, run_id, "merged", ["implementation_year"])
    publish(spark, out_dir, run_id)
    return run_id


def prepare_market_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the preparation job on a data folder and return the written merged table."""
    out_dir = out_dir or default_output(spark, "market_tables", data_dir)
    projects, fmt = find_table(spark, data_dir, "projects")
    run_id = prepare_market_tables_job(spark, projects, find_table(spark, data_dir, "credits")[0], out_dir,
                                       table_path(data_dir, "type_labels"), as_of, fmt)
    merged = read_run(spark, out_dir, run_id, "merged")
    return merged.select(*MARKET_TABLE_COLUMNS)
