"""Per-account emissions kept current while activity files stream in.

A stream-static join attaches the emission factor to each activity (the
factor table is small and broadcast behind a row-count check), and a
streaming aggregation keyed by account keeps counts and sums in Spark's
checkpointed state store, so a restart resumes without losing or
double-counting rows.  Each micro-batch publishes the full per-account
table as a committed snapshot; state size is one row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.lookups import KG_CO2_PER_TREE
from carbonlens.operators.emissions import ACTIVITY_COLUMNS, estimate_emissions
from carbonlens.streaming.batches import commit_batch, committed
from carbonlens.sources.tables import path_exists

_SNAPSHOT_SCHEMA = ("account_id long, activities long, known_activities long, "
                    "emissions_kg double, trees double")


def activity_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int = 100) -> DataFrame:
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir)
    return (spark.readStream.schema(sample.schema).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
            .select(*ACTIVITY_COLUMNS))


def run_emissions_by_account(spark: SparkSession, source_dir: str, factors: DataFrame, sink: str,
                             file_glob: str = "*.parquet", kg_per_tree: float = KG_CO2_PER_TREE,
                             trigger_once: bool = True):
    """Start (and with ``trigger_once`` finish) the per-account streaming aggregation."""
    estimates = estimate_emissions(activity_stream(spark, source_dir, file_glob), factors)
    totals = estimates.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count("emissions_kg").alias("known_activities"),
        F.sum("emissions_kg").alias("emissions_kg"),
    )

    def handle(snapshot: DataFrame, batch_id: int) -> None:
        out = snapshot.select(
            "account_id", "activities", "known_activities",
            F.coalesce(F.col("emissions_kg"), F.lit(0.0)).alias("emissions_kg"),
        ).withColumn("trees", F.col("emissions_kg") / F.lit(float(kg_per_tree)))
        commit_batch(spark, sink, batch_id, {"snapshot": out}, 0)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", f"{sink}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def emissions_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest committed per-account table."""
    done = committed(spark, sink)
    last = done.agg(F.max("batch")).first()[0]
    if last is None or not path_exists(spark, f"{sink}/snapshot"):
        return spark.createDataFrame([], _SNAPSHOT_SCHEMA)
    attempt = done.where(F.col("batch") == last).first()["attempt"]
    return spark.read.parquet(f"{sink}/snapshot/batch={last}/attempt={attempt}")
