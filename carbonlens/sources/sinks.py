"""Writing job outputs as versioned runs.

A job writes each output table under ``<out>/runs/<run_id>/<table>`` and,
once every table is complete, publishes the run with a commit marker under
``<out>/_commits/<run_id>``.  Readers follow the newest marker, so a rerun
replaces what readers see (it never appends to an earlier run) and a job
that dies half-way leaves no partial table visible.  Nothing is deleted:
earlier runs stay in place until an operator removes them.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.session import work_dir
from carbonlens.sources.tables import path_exists


def new_run_id() -> str:
    """Sortable unique id: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_path(out_dir: str, run_id: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/runs/{run_id}/{table}"


def write_table(df: DataFrame, out_dir: str, run_id: str, table: str,
                partition_by: list[str] | None = None, rebalance: bool = True) -> str:
    """Write one output table of a run as Parquet (fails rather than overwrite).

    A partitioned table is first rebalanced on its partition columns: AQE
    then splits a hot partition value over several tasks and merges small
    ones, so each value gets a few large files instead of one file per task.
    Rows that are read from files of one value each need no ``rebalance``.
    """
    path = run_path(out_dir, run_id, table)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_lines(lines: DataFrame, out_dir: str, run_id: str, table: str) -> str:
    """Write a one-column string DataFrame as text files, one value per line."""
    path = run_path(out_dir, run_id, table)
    lines.write.mode("errorifexists").text(path)
    return path


def default_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job writes unless told otherwise: one shared folder per job and input folder."""
    return f"{work_dir(spark)}/carbonlens/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def read_run(spark: SparkSession, out_dir: str, run_id: str, table: str) -> DataFrame:
    """A table that one run wrote, whatever run is current."""
    return spark.read.parquet(run_path(out_dir, run_id, table))


def publish(spark: SparkSession, out_dir: str, run_id: str) -> None:
    """Make ``run_id`` the current run of ``out_dir``."""
    marker = spark.createDataFrame([(run_id, datetime.now(timezone.utc).isoformat())],
                                   "run_id string, committed_at string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/_commits/{run_id}")


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """Id of the newest published run, or None when nothing was published."""
    commits = f"{out_dir.rstrip('/')}/_commits"
    if not path_exists(spark, commits):
        return None
    row = (spark.read.schema("run_id string, committed_at string").json(commits + "/*")
           .orderBy(F.desc("run_id")).select("run_id").first())
    return row[0] if row else None


def read_current(spark: SparkSession, out_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A table of the current run."""
    run_id = current_run(spark, out_dir)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {out_dir}")
    return spark.read.format(fmt).load(run_path(out_dir, run_id, table))
