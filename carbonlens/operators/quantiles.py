"""Exact quantiles with linear interpolation, without gathering a group in one task.

Spark's exact ``percentile`` merges every distinct value of a group in a
single task, so a group holding a third of the rows puts all its distinct
values in one hash map.  Here the work is spread by value instead:

1. count rows per (group, value) -- a partial aggregation;
2. range-partition those pairs on (group, value), so a large group spans
   many tasks, and sort within each task;
3. each task numbers its rows by a running count per group (pandas over
   Arrow batches, in partition order);
4. per-(task, group) totals -- at most tasks x groups rows -- are prefix-
   summed and joined back, giving every pair its global rank range (the
   numbered pairs are checkpointed to the shared checkpoint folder, so both
   uses read them once and a lost executor does not recompute the shuffle);
5. only the pairs covering the ranks a quantile needs survive, and a final
   aggregation over those few rows interpolates the quantile.

For sorted values v0..v(n-1), quantile q is v at position q(n-1),
interpolating between neighbours; the median of an even count is the mean
of the two middle values.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import StorageLevel
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.operators.lookup import broadcast_if_small

register_pickle_by_value(sys.modules[__name__])


def _rows_of(pdf, keys: list[str], group: list) -> np.ndarray:
    """Which rows have these key values; missing ones equal each other."""
    same = np.ones(len(pdf), bool)
    for k, v in zip(keys, group):
        same &= (pdf[k].isna() if v is None or v != v else pdf[k] == v).to_numpy(bool)
    return same


def _running_counts(keys: list[str]):
    def run(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        last, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            cum = pdf.groupby(keys, sort=False, dropna=False)["__w"].cumsum().to_numpy(np.int64)
            if last is not None:
                cum = cum + np.where(_rows_of(pdf, keys, last), carry, 0)
            last, carry = [pdf[k].iloc[-1] for k in keys], int(cum[-1])
            yield pdf.assign(__pid=np.int32(pid), __cum=cum)
    return run


def ranked_values(df: DataFrame, keys: list[str], value: str, partitions: int | None = None,
                  weight: str | None = None) -> DataFrame:
    """Distinct (group, value) pairs with their count and global rank range.

    Columns: keys, value, ``__c`` (rows), ``__w`` (rows with a non-null
    value), ``__start`` and ``__end`` (0-based ranks [start, end) of the
    value among the group's sorted non-null values) and ``__n`` (non-null
    values of the group).  A group whose values are all NULL keeps one pair
    with a NULL value and weight 0.  With ``weight``, an integer column, a row
    takes that many ranks instead of one.  The pairs are checkpointed.
    """
    counts = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"), F.sum(weight or F.lit(1)).alias("__w"))
              .withColumn("__w", F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col("__w"))))
    # Without an explicit count AQE sizes the range partitions to the data.
    ranged = (counts.repartitionByRange(partitions, *keys, value) if partitions
              else counts.repartitionByRange(*keys, value)).sortWithinPartitions(*keys, value)
    schema = T.StructType(counts.schema.fields + [T.StructField("__pid", T.IntegerType()),
                                                  T.StructField("__cum", T.LongType())])
    numbered = ranged.mapInPandas(_running_counts(keys), schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        local = numbered.checkpoint(eager=True)
    finally:
        numbered.unpersist()
    totals = local.groupBy("__pid", *keys).agg(F.max("__cum").alias("__t"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid", *keys, F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"),
        F.sum("__t").over(Window.partitionBy(*keys)).alias("__n"))
    ranked = local.join(broadcast_if_small(offsets), ["__pid", *keys])
    end = F.col("__off") + F.col("__cum")
    return ranked.select(*keys, value, "__c", "__w", (end - F.col("__w")).alias("__start"),
                         end.alias("__end"), "__n")


def quantiles_from_ranked(ranked: DataFrame, keys: list[str], value: str,
                          qs: dict[str, float]) -> DataFrame:
    """Interpolated quantiles per group from ``ranked_values`` output (NULL for empty groups)."""
    needed, picks = [], []
    for name, q in qs.items():
        pos = F.lit(float(q)) * (F.col("__n") - 1)
        lo = F.floor(pos).cast("long")
        hi = F.ceil(pos).cast("long")
        covers_lo = (F.col("__start") <= lo) & (lo < F.col("__end"))
        covers_hi = (F.col("__start") <= hi) & (hi < F.col("__end"))
        needed += [covers_lo, covers_hi]
        picks += [F.max(F.when(covers_lo, F.col(value))).alias(f"__{name}_lo"),
                  F.max(F.when(covers_hi, F.col(value))).alias(f"__{name}_hi"),
                  F.max(pos - F.floor(pos)).alias(f"__{name}_frac")]
    keep: Column = needed[0]
    for c in needed[1:]:
        keep = keep | c
    groups = ranked.select(*keys).distinct()
    chosen = ranked.where(keep).groupBy(*keys).agg(*picks)
    out = [F.col(f"__{n}_lo") + F.col(f"__{n}_frac") * (F.col(f"__{n}_hi") - F.col(f"__{n}_lo"))
           for n in qs]
    return groups.join(chosen, keys, "left").select(*keys, *[c.alias(n) for c, n in zip(out, qs)])


def weighted_stats(ranked: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean, min and max of the non-null values per group, from the counted pairs."""
    v = F.col(value)
    return ranked.groupBy(*keys).agg(
        (F.sum(v * F.col("__w")) / F.sum(F.when(v.isNotNull(), F.col("__w")))).alias("avg"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """One row per group of ``keys`` with columns named by ``qs`` (name -> q in [0, 1])."""
    return quantiles_from_ranked(ranked_values(df, keys, value, partitions), keys, value, qs)
