"""Streaming jobs over credit files: merged table, monthly series, headline figures.

Credits arrive as Parquet files in a folder.  Each micro-batch is priced by
its stream position, processed with the same operators as the batch jobs,
and committed exactly once (see ``batches``).  Partial aggregates (per
month, per project) are what the sinks keep, so late transactions simply
add to the month they belong to, however old; the published series is the
sum of the partials.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.operators import timeseries
from carbonlens.operators.join import join_projects_credits, translate_project_type
from carbonlens.operators.prepare import prepare_credits
from carbonlens.sources.credits import conform_credits
from carbonlens.streaming.batches import (
    commit_batch, file_offsets, read_committed, rows_before, with_stream_position,
)

STREAM_MERGED_COLUMNS = (
    "project_id", "project_type", "country", "implementation_year", "co2_reduced",
    "row_ordinal", "volume", "price", "transaction_date", "project_type_pt",
)
_PARTIAL_SCHEMA = "month_start date, volume_sum double, price_sum double, price_n long"


def credit_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Credit files as a stream with the file path and in-file row index.

    Unless told otherwise, all files that wait form one batch: Spark would
    deal them to smaller batches by age, while prices follow the name order.
    """
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source_dir)
            .select("*", F.col("_metadata.file_path").alias("__file"),
                    F.col("_metadata.row_index").alias("__pos")))


def priced_batch(spark: SparkSession, sink: str, batch: DataFrame, batch_id: int):
    """(priced credits of one micro-batch with positions continuing the stream,
    position of its first row, its row count)."""
    first = rows_before(spark, sink, batch_id)
    offsets, rows = file_offsets(batch, first)
    return prepare_credits(conform_credits(with_stream_position(batch, offsets))), first, rows


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True,
               static: DataFrame | None = None):
    """Start the query; with ``trigger_once`` process what is available and stop.

    ``static`` (the prepared project side of a stream-static join) is cached
    for the life of the query so micro-batches do not re-read and re-clean
    it; a lost block is recomputed from its lineage.
    """
    if static is not None:
        static.persist(StorageLevel.MEMORY_AND_DISK)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        try:
            q.awaitTermination()
        finally:
            if static is not None:
                static.unpersist()
    return q


def run_merge_credits(spark: SparkSession, source_dir: str, projects: DataFrame,
                      labels: DataFrame | None, sink: str, file_glob: str = "*.parquet",
                      trigger_once: bool = True):
    """Append each micro-batch's merged rows (priced, joined, labelled) to the sink."""
    static = projects

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            credits, first, rows = priced_batch(spark, sink, batch, batch_id)
            merged = translate_project_type(join_projects_credits(static, credits, suffixes=("", "_y")), labels, "pt")
            commit_batch(spark, sink, batch_id,
                         {"merged": merged.select(*STREAM_MERGED_COLUMNS)}, rows, first)
        finally:
            batch.unpersist()

    return run_stream(credit_stream(spark, source_dir, file_glob), handle, f"{sink}/_checkpoint", trigger_once,
                      static)


def merged_table(spark: SparkSession, sink: str) -> DataFrame:
    schema = ("project_id string, project_type string, country string, implementation_year int, "
              "co2_reduced double, row_ordinal long, volume double, price double, "
              "transaction_date timestamp, project_type_pt string")
    return read_committed(spark, sink, "merged", schema).select(*STREAM_MERGED_COLUMNS)


def run_monthly_market(spark: SparkSession, source_dir: str, sink: str,
                       file_glob: str = "*.parquet", trigger_once: bool = True):
    """Keep per-batch monthly partial aggregates of priced credits."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            credits, first, rows = priced_batch(spark, sink, batch, batch_id)
            commit_batch(spark, sink, batch_id, {"monthly": timeseries.monthly_partials(credits)}, rows, first)
        finally:
            batch.unpersist()

    return run_stream(credit_stream(spark, source_dir, file_glob), handle, f"{sink}/_checkpoint", trigger_once)


def monthly_table(spark: SparkSession, sink: str) -> DataFrame:
    """The gap-filled monthly series from all committed partials."""
    return timeseries.monthly_market_from_partials(read_committed(spark, sink, "monthly", _PARTIAL_SCHEMA))


def run_market_overview(spark: SparkSession, source_dir: str, projects: DataFrame, sink: str,
                        file_glob: str = "*.parquet", trigger_once: bool = True):
    """Keep per-batch (project_id, country, CO2 sum) partials of merged rows."""
    static = projects

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            credits, first, rows = priced_batch(spark, sink, batch, batch_id)
            merged = join_projects_credits(static, credits, suffixes=("", "_y"))
            partial = merged.groupBy("project_id", "country").agg(F.sum("co2_reduced").alias("co2"))
            commit_batch(spark, sink, batch_id, {"overview": partial}, rows, first)
        finally:
            batch.unpersist()

    return run_stream(credit_stream(spark, source_dir, file_glob), handle, f"{sink}/_checkpoint", trigger_once,
                      static)


def overview_table(spark: SparkSession, sink: str) -> DataFrame:
    parts = read_committed(spark, sink, "overview", "project_id string, country string, co2 double")
    return parts.agg(
        F.count_distinct("project_id").alias("projects"),
        (F.coalesce(F.sum("co2"), F.lit(0.0)) / F.lit(1_000_000.0)).cast("long").alias("co2_millions"),
        F.count_distinct("country").alias("countries"),
    )
