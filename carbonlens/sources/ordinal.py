"""Zero-based file position of every row, computed without a global sort.

A table's row order is its files in name order, then the rows of each file.
Each row's position is (rows in earlier files) + (position inside its file).
The per-file row counts form a table with one row per input file, so it is
bounded by the file listing that the planner already holds; it is prefix-
summed in one small task and broadcast back.  No shuffle of the data and no
single-partition window over the rows is involved.

Parquet exposes the in-file position as ``_metadata.row_index``; a table
of a single file needs no offsets at all.  Text
formats do not; there each file split is numbered by
``monotonically_increasing_id`` (contiguous within a split, since a task reads
its splits one after another) and the splits are ordered by
(file, split start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FILE = "__src_file"
_START = "__src_start"
_POS = "__src_pos"


def _prefix_offsets(counts: DataFrame, order_cols: list[str]) -> DataFrame:
    w = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)).cast("long"))


def with_file_position(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Add column `name`: the zero-based position of each row in file-name order.

    `df` must come straight from a file scan (it needs ``_metadata``); the
    column is assigned before any filter, so later filters leave gaps but
    never renumber.
    """
    cols = df.columns
    if fmt == "parquet" and len(df.inputFiles()) == 1:
        return df.select(F.col("_metadata.row_index").alias(name), *cols)
    if fmt == "parquet":
        tagged = df.select(
            *cols,
            F.col("_metadata.file_path").alias(_FILE),
            F.col("_metadata.row_index").alias(_POS),
        )
        counts = tagged.groupBy(_FILE).agg(F.count(F.lit(1)).alias("__n"))
        offsets = _prefix_offsets(counts, [_FILE]).select(_FILE, "__offset")
        out = tagged.join(F.broadcast(offsets), _FILE)
        return out.select((F.col("__offset") + F.col(_POS)).alias(name), *cols)

    tagged = df.select(
        *cols,
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.file_block_start").alias(_START),
        F.monotonically_increasing_id().alias(_POS),
    )
    counts = tagged.groupBy(_FILE, _START).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    offsets = _prefix_offsets(counts, [_FILE, _START]).select(_FILE, _START, "__offset", "__first")
    out = tagged.join(F.broadcast(offsets), [_FILE, _START])
    return out.select((F.col("__offset") + F.col(_POS) - F.col("__first")).alias(name), *cols)
