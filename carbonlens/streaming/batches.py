"""Exactly-once micro-batch sinks and file positions across micro-batches.

A micro-batch handler writes its output under
``<sink>/data/batch=<id>/attempt=<uuid>`` and then a commit marker under
``<sink>/_batches/batch=<id>/attempt=<uuid>``.  A batch that Spark replays
after a restart is written again as another attempt, and readers see one
attempt of each batch whose marker is complete, so a stop at any point leaves
neither gaps nor repeats.  Nothing is ever deleted.

Credit prices depend on each row's position in the stream.  A file source
never splits a file across micro-batches, so the position of a row is
(rows of all earlier batches) + (rows of earlier files of its batch, by
name) + (its index in the file).  Each marker records the running row total
through its batch, which gives the first term.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.sources.tables import path_exists

_MARKER_SCHEMA = "batch long, attempt string, rows long, through long"


def stream_home(base: str, name: str, source: str) -> str:
    """Folder of one streaming job over one source (so sources never mix)."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{name}/{digest}"


def committed(spark: SparkSession, sink: str) -> DataFrame:
    """(batch, attempt, rows) of committed batches, one attempt per batch."""
    one = F.min(F.struct("attempt", "rows", "through")).alias("one")
    return _markers(spark, f"{sink}/_batches").groupBy("batch").agg(one).select("batch", "one.*")


def _markers(spark: SparkSession, path: str) -> DataFrame:
    """The complete markers below a folder; those of a stopped write hold no row yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _MARKER_SCHEMA)
    reader = spark.read.schema(_MARKER_SCHEMA).option("recursiveFileLookup", True)
    return reader.json(path).where("batch IS NOT NULL AND attempt IS NOT NULL")


def rows_before(spark: SparkSession, sink: str, batch_id: int) -> int:
    """Rows of all committed batches before ``batch_id``.

    Each marker records the running total, so normally only the previous
    batch's marker is read; if that batch left no marker, all are summed.
    """
    if batch_id == 0:
        return 0
    through = _markers(spark, f"{sink}/_batches/batch={batch_id - 1}").agg(F.min("through")).first()[0]
    if through is not None:
        return int(through)
    r = committed(spark, sink).where(F.col("batch") < batch_id).agg(F.sum("rows")).first()[0]
    return int(r or 0)


def commit_batch(spark: SparkSession, sink: str, batch_id: int, outputs: dict[str, DataFrame],
                 rows: int, first: int = 0) -> None:
    """Write each output of a micro-batch, then its commit marker.

    ``first`` is the stream position of the batch's first row; the marker
    keeps ``first + rows`` as the running total.
    """
    attempt = uuid.uuid4().hex
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{sink}/{name}/batch={batch_id}/attempt={attempt}")
    marker = spark.createDataFrame([(batch_id, attempt, rows, first + rows)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(
        f"{sink}/_batches/batch={batch_id}/attempt={attempt}")


def read_committed(spark: SparkSession, sink: str, name: str, schema: str, batches: str = "true") -> DataFrame:
    """Committed rows of one output (empty with ``schema`` before the first batch).

    ``batches`` is a condition on the number ``batch``, all by default.
    """
    path = f"{sink}/{name}"
    done = committed(spark, sink).where(batches).select("batch", "attempt")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    data = spark.read.option("basePath", path).parquet(path + "/*/*").where(batches)
    return data.join(F.broadcast(done), ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def file_offsets(batch: DataFrame, first: int) -> tuple[list[tuple[str, int]], int]:
    """((file, position of its first row), ...) for a micro-batch, and its row count.

    ``batch`` carries ``__file``; files of one batch are ordered by name.
    One row per file comes back to the driver, bounded by the batch's file list.
    """
    counts = sorted((r[0], int(r[1])) for r in batch.groupBy("__file").count().collect())
    offsets, pos = [], first
    for name, n in counts:
        offsets.append((name, pos))
        pos += n
    return offsets, pos - first


def with_stream_position(batch: DataFrame, offsets: list[tuple[str, int]],
                         name: str = "row_ordinal") -> DataFrame:
    """Row position across micro-batches from the per-file offsets and in-file row index."""
    spark = batch.sparkSession
    table = F.broadcast(spark.createDataFrame(offsets, "__file string, __offset long"))
    out = batch.join(table, "__file")
    cols = [c for c in batch.columns if c not in ("__file", "__pos")]
    return out.select((F.col("__offset") + F.col("__pos")).cast("long").alias(name), *cols)
