"""Emission estimates over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlens.functions.lookups import KG_CO2_PER_TREE
from carbonlens.operators import emissions as em
from carbonlens.sources.sinks import default_output, new_run_id, publish, read_run, write_table
from carbonlens.sources.tables import read_table

ACTIVITY_OUT = ("activity_id", "account_id", "activity", "quantity")


def _inputs(spark, data_dir):
    return (read_table(spark, data_dir, "activities").select(*ACTIVITY_OUT),
            read_table(spark, data_dir, "emission_factors"))


def attach_emission_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return em.attach_emission_factor(*_inputs(spark, data_dir))


def estimate_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return em.estimate_emissions(*_inputs(spark, data_dir))


def tree_equivalent(spark: SparkSession, data_dir: str, kg_per_tree: float = KG_CO2_PER_TREE) -> DataFrame:
    est = em.tree_equivalent(em.estimate_emissions(*_inputs(spark, data_dir)), kg_per_tree)
    return est.select("activity_id", "emissions_kg", "trees")


def emissions_total(spark: SparkSession, data_dir: str, kg_per_tree: float = KG_CO2_PER_TREE) -> DataFrame:
    return em.emissions_total(em.estimate_emissions(*_inputs(spark, data_dir)), kg_per_tree)


def emissions_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     kg_per_tree: float = KG_CO2_PER_TREE) -> DataFrame:
    """Per-row estimates (written) and per-account totals (written and returned).

    The estimates are written first and the account totals are aggregated
    from the written copy, so the log is scanned and joined once.
    """
    out_dir = out_dir or default_output(spark, "emissions", data_dir)
    run_id = new_run_id()
    path = write_table(em.estimate_emissions(*_inputs(spark, data_dir)), out_dir, run_id, "estimates")
    per_account = em.emissions_by_account(spark.read.parquet(path), kg_per_tree)
    write_table(per_account, out_dir, run_id, "by_account")
    publish(spark, out_dir, run_id)
    return read_run(spark, out_dir, run_id, "by_account")
