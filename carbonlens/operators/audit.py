"""Checks of the registry against the transactions, the lookups and the order of arrival."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.functions.dates import MICROS_PER_DAY, utc_date
from carbonlens.functions.lookups import COUNTRY_ALIASES

register_pickle_by_value(sys.modules[__name__])


def latest_listing(projects: DataFrame, *columns: str) -> DataFrame:
    """project_id and the columns of its last row in file order, since later listings replace earlier ones."""
    return (projects.where("project_id IS NOT NULL").groupBy("project_id")
            .agg(F.max_by(F.struct(*columns), "input_ordinal").alias("latest")).select("project_id", "latest.*"))


def reconcile_credits(projects: DataFrame, credits: DataFrame) -> DataFrame:
    """Credits issued against volume moved, for every project id in either table.

    Takes raw projects and credits with volume.  status is the first that
    applies: unlisted, untraded, issued_unknown, over_issued, covered.
    """
    listed = latest_listing(projects, "issued", "retired").withColumn("listed", F.lit(True))
    moved = (credits.where("project_id IS NOT NULL").groupBy("project_id")
             .agg(F.count("*").alias("transactions"), F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume")))
    status = (F.when(F.col("listed").isNull(), "unlisted").when(F.col("transactions") == 0, "untraded")
              .when(F.col("issued").isNull(), "issued_unknown").when(F.col("volume") > F.col("issued"), "over_issued")
              .otherwise("covered"))
    return (listed.join(moved, "project_id", "full")
            .withColumns({"transactions": F.coalesce("transactions", F.lit(0)), "volume": F.coalesce("volume", F.lit(0.0))})
            .select("project_id", "issued", "retired", "transactions", "volume", status.alias("status")))


def oversold_projects(projects: DataFrame, credits: DataFrame) -> DataFrame:
    """Projects that at some time had sold more credits than were issued.

    Takes raw projects and priced credits.  Rows of one moment count
    together and reversals subtract.  Running sums start afresh each day on
    top of the days before, so a project with many credits spans many tasks.
    """
    # Stored before any filter: a filter or a second use would repeat the parsing of the dates.
    dated = (credits.select("project_id", "transaction_date", "volume").checkpoint()
             .where("project_id IS NOT NULL AND transaction_date IS NOT NULL")
             .withColumn("day", utc_date(F.col("transaction_date"))))
    # The default frame of an ordered window takes in all rows of the same moment.
    same_day = F.sum("volume").over(Window.partitionBy("project_id", "day").orderBy("transaction_date"))
    moments = dated.withColumn("today", F.coalesce(same_day, F.lit(0.0))).drop("volume")
    earlier_days = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("project_id", "day").agg(F.max_by("today", "transaction_date").alias("moved"))
            .select("project_id", "day", F.coalesce(F.sum("moved").over(earlier_days), F.lit(0.0)).alias("before")))
    issued = latest_listing(projects, "issued").where("issued IS NOT NULL")
    excess = (moments.join(days.join(issued, "project_id"), ["project_id", "day"])
              .select("project_id", "issued", "transaction_date", (F.col("before") + F.col("today") - F.col("issued")).alias("excess")))
    first_of_most = F.struct("excess", -F.unix_micros("transaction_date"))
    return (excess.groupBy("project_id", "issued")
            .agg(F.min(F.when(F.col("excess") > 0, F.col("transaction_date"))).alias("oversold_at"), F.max("excess").alias("max_excess"),
                 F.max_by("transaction_date", first_of_most).alias("max_excess_at"), F.max_by("excess", "transaction_date").alias("last_excess"))
            .where("oversold_at IS NOT NULL"))


def _plain(name: Column) -> Column:
    """A name without case and without anything but letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def lookup_gaps(projects: DataFrame, shapes: DataFrame, labels: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Countries without a shape and project types without a label, with what they affect.

    Takes prepared projects, shapes (name) and labels of one language
    (project_type).  Matching is exact.  suggestion is the known name that
    equals the value apart from case and signs; for spellings that are recoded, the name they become.
    """
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    kinds = (("country", "country", shapes.select(F.col("name").alias("known")), aliases),
             ("project_type", "project_type", labels.select(F.col("project_type").alias("known")), {}))
    found = []
    for kind, column, known, recoded in kinds:
        known = known.where("known IS NOT NULL").distinct()
        used = (projects.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
                .agg(F.count_distinct("project_id").alias("projects"), F.sum("co2_reduced").alias("co2_reduced")))
        names = known.select(_plain(F.col("known")).alias("plain"), "known")
        if recoded:
            spellings = projects.sparkSession.createDataFrame(list(recoded.items()), "spelling string, known string")
            names = names.unionAll(spellings.select(_plain(F.col("spelling")), "known"))
        suggested = names.groupBy("plain").agg(F.min("known").alias("suggestion"))
        found.append(used.join(known, used["value"] == known["known"], "left_anti")
                     .withColumn("plain", _plain(F.col("value"))).join(suggested, "plain", "left")
                     .select(F.lit(kind).alias("kind"), "value", "projects", "co2_reduced", "suggestion"))
    return found[0].unionAll(found[1])


# Rows that share a numbering step, and rows of a task that takes medians.
_NUMBERED_ROWS = 1 << 20
_MEDIAN_ROWS = 1 << 17


def _middle_of_neighbours(times: np.ndarray, neighbours: int) -> np.ndarray:
    """For each value the median of itself and up to `neighbours` on either side, the smaller of two middle ones."""
    n, width = len(times), 2 * neighbours + 1
    middle = np.empty(n, np.int64)
    for at in range(0, n - width + 1, 20_000):
        windows = np.lib.stride_tricks.sliding_window_view(times[at:at + 20_000 + width - 1], width)
        middle[at + neighbours:at + neighbours + len(windows)] = np.partition(windows, neighbours, axis=1)[:, neighbours]
    for i in {*range(min(neighbours, n)), *range(max(n - neighbours, 0), n)}:
        near = np.sort(times[max(i - neighbours, 0):i + neighbours + 1])
        middle[i] = near[(len(near) - 1) // 2]
    return middle


def with_arrival(credits: DataFrame, neighbours: int = 50) -> DataFrame:
    """Dated credits with arrival: the median date of each row and its neighbours in file order.

    Rows get dense positions from counts per range of ordinals; blocks of
    positions go to tasks with the neighbours of their first and last rows, so a
    median never depends on how the table is partitioned.
    """
    dated = credits.where("transaction_date IS NOT NULL").select(
        "row_ordinal", "transaction_date", "volume", F.floor(F.col("row_ordinal") / _NUMBERED_ROWS).alias("range"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = dated.groupBy("range").agg(F.count("*").alias("n")).select("range", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy("row_ordinal")) - 1
    placed = dated.withColumn("inside", inside).join(ranges, "range").withColumn("at", F.col("before") + F.col("inside"))
    block = F.floor(F.col("at") / _MEDIAN_ROWS)
    blocks = F.sequence(F.floor((F.col("at") - neighbours) / _MEDIAN_ROWS), F.floor((F.col("at") + neighbours) / _MEDIAN_ROWS))
    dealt = placed.select("row_ordinal", "transaction_date", "volume", "at", block.alias("own"), F.explode(blocks).alias("block"))

    def medians(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        rows["arrival"] = _middle_of_neighbours(rows["time"].to_numpy(), neighbours)
        return rows.loc[rows["own"] == rows["block"], ["row_ordinal", "time", "volume", "arrival"]]
    return (dealt.withColumn("time", F.unix_micros("transaction_date")).drop("transaction_date").groupBy("block")
            .applyInPandas(medians, "row_ordinal bigint, time bigint, volume double, arrival bigint")
            .select("row_ordinal", F.timestamp_micros("time").alias("transaction_date"), "volume",
                    F.timestamp_micros("arrival").alias("arrival")))


def late_credits(credits: DataFrame, neighbours: int = 50, min_days: float = 30) -> DataFrame:
    """Per month of arrival, how many credits came late: dated over `min_days` days before their arrival."""
    delay = F.unix_micros("arrival") - F.unix_micros("transaction_date")
    late = F.col("delay") > int(min_days * MICROS_PER_DAY)
    return (with_arrival(credits, neighbours).withColumn("delay", delay)
            .groupBy(F.last_day(utc_date(F.col("arrival"))).alias("arrival_month"))
            .agg(F.count("*").alias("credits"), F.count_if(late).alias("late_credits"),
                 (F.count_if(late) / F.count("*")).alias("late_share"),
                 F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
                 F.coalesce(F.sum(F.when(late, F.col("volume"))), F.lit(0.0)).alias("late_volume"),
                 F.avg(F.when(late, F.col("delay") / MICROS_PER_DAY)).alias("avg_days_late")))
