"""Adding credits to the stored market tables without rebuilding them.

Stored files never change.  An update is a run of its own: it holds the new
credits, the merged rows of the implementation years that they touch, and a
list of parts that says which run holds what.  Years that an update doesn't
touch stay with the run that wrote them.  The run counts once it is
published, so an update that dies half-way leaves the tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.operators.prepare import prepare_credits
from carbonlens.plans.market import merge_market_tables
from carbonlens.sources.sinks import current_run, new_run_id, publish, read_run, run_path, write_table
from carbonlens.sources.tables import path_exists

TABLES = ("projects", "credits", "merged")
_PARTS = "kind string, run_id string, name string, years array<int>"


@dataclass(frozen=True)
class Part:
    """Rows of a table that one run holds (of some years, or all), or the name of a file added by it."""
    kind: str
    run_id: str
    name: str
    years: tuple[int, ...] | None = None


def stored_parts(spark: SparkSession, out_dir: str) -> list[Part]:
    """What the current market tables consist of: a few parts, and one for each file added."""
    run_id = current_run(spark, out_dir)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {out_dir}")
    path = run_path(out_dir, run_id, "parts")
    if not path_exists(spark, path):
        return [Part("table", run_id, t) for t in TABLES]
    return [Part(r["kind"], r["run_id"], r["name"], r["years"] and tuple(r["years"])) for r in spark.read.schema(_PARTS).parquet(path).collect()]


def read_market_table(spark: SparkSession, out_dir: str, table: str, parts: list[Part] | None = None) -> DataFrame:
    """A stored market table (projects, credits or merged) with all updates so far."""
    rows = None
    for part in parts or stored_parts(spark, out_dir):
        if (part.kind, part.name) == ("table", table):
            more = read_run(spark, out_dir, part.run_id, table)
            more = more if part.years is None else more.where(F.col("implementation_year").isin(list(part.years)))
            rows = more if rows is None else rows.unionByName(more, allowMissingColumns=True)
    return rows


def add_credits(spark: SparkSession, out_dir: str, credits: DataFrame, delivery: str, labels: DataFrame | None = None) -> int:
    """Add a file of credits to the stored tables and return the row_ordinal of its first row.

    ``credits`` are raw rows with row_ordinal from 0, which goes on from the
    stored rows.  ``delivery`` names the file: one that was added before changes
    nothing.  Only the years that the new rows touch are written again.  One update runs at a time.
    """
    parts = stored_parts(spark, out_dir)
    known = next((p for p in parts if (p.kind, p.name) == ("file", delivery)), None)
    if known:
        return read_run(spark, out_dir, known.run_id, "credits").agg(F.min("row_ordinal")).first()[0]
    last = read_market_table(spark, out_dir, "credits", parts).agg(F.max("row_ordinal")).first()[0]
    first = 0 if last is None else last + 1
    run_id = new_run_id()
    priced = prepare_credits(credits.withColumn("row_ordinal", F.col("row_ordinal") + first))
    new = spark.read.parquet(write_table(priced, out_dir, run_id, "credits"))
    added = merge_market_tables(read_market_table(spark, out_dir, "projects", parts), new, labels)
    added = spark.read.parquet(write_table(added, out_dir, run_id, "added"))
    years = tuple(sorted(r[0] for r in added.select("implementation_year").distinct().collect()))

    now = [*parts, Part("table", run_id, "credits"), Part("file", run_id, delivery)]
    if years:
        merged = read_market_table(spark, out_dir, "merged", parts)
        touched = merged.where(F.col("implementation_year").isin(list(years)))
        # Stored files hold one year each, so only the new rows are shuffled.
        touched = touched.unionByName(added.hint("rebalance", "implementation_year"), allowMissingColumns=True)
        write_table(touched, out_dir, run_id, "merged", ["implementation_year"], rebalance=False)
        every = {r[0] for r in merged.select("implementation_year").distinct().collect()}
        left = [replace(p, years=tuple(sorted(set(every if p.years is None else p.years) - set(years))))
                if (p.kind, p.name) == ("table", "merged") else p for p in now]
        now = [p for p in left if p.years != ()] + [Part("table", run_id, "merged", years)]
    write_table(spark.createDataFrame([(p.kind, p.run_id, p.name, None if p.years is None else list(p.years)) for p in now], _PARTS).coalesce(1),
                out_dir, run_id, "parts")
    publish(spark, out_dir, run_id)
    return first


def rows_by_year(merged: DataFrame, first_new: int) -> DataFrame:
    """Per implementation year the merged rows stored before and added from row_ordinal `first_new` on, with volume and price."""
    new = F.col("row_ordinal") >= F.lit(first_new)
    return merged.groupBy("implementation_year").agg(
        F.count_if(~new).alias("stored_rows"), F.count_if(new).alias("added_rows"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"), F.avg("price").alias("avg_price"))
