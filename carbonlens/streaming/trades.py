"""Streaming watch over real trades: alerts on prices far from the latest ones of the same project type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.functions.missing import null_nan
from carbonlens.operators.audit import latest_listing
from carbonlens.operators.join import salted_join
from carbonlens.operators.trades import with_reference_price
from carbonlens.streaming.batches import commit_batch, file_offsets, read_committed, rows_before, with_stream_position
from carbonlens.streaming.credits import credit_stream, run_stream

_LATEST = "project_type string, position long, price double"
_ALERTS = "trade_id long, project_id string, project_type string, traded_at timestamp, price double, reference_price double"


def run_price_alerts(spark: SparkSession, source_dir: str, projects: DataFrame, sink: str, file_glob: str = "*.parquet",
                     window: int = 25, factor: float = 2, trigger_once: bool = True):
    """Append alerts to the sink as trades arrive; a restart neither loses nor repeats any.

    A trade is compared with the median price of the `window` trades of its
    type that arrived just before, and flagged if it is more than `factor`
    times higher or lower.  Trades of unknown projects, of a null type or
    without a price don't count, nor do copies of a trade_id that came before.
    Takes prepared projects, of which the last listing counts.

    Each batch keeps the latest trades of every type for the next one, and
    the ids that it has seen, as a copy may come at any later time.
    """
    types = latest_listing(projects, "project_type").where("project_type IS NOT NULL")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = rows_before(spark, sink, batch_id)
        offsets, rows = file_offsets(batch, first)
        trades = with_stream_position(batch, offsets, "position").select(
            "position", "trade_id", "project_id", "traded_at", null_nan(F.col("price").cast("double")).alias("price"))
        seen = read_committed(spark, sink, "seen", "trade_id long", f"batch < {batch_id}")
        fresh = (trades.groupBy("trade_id").agg(F.min_by(F.struct(*[c for c in trades.columns if c != "trade_id"]), "position")
                                                .alias("first")).select("trade_id", "first.*")
                 .join(seen, "trade_id", "left_anti").where("price IS NOT NULL AND project_id IS NOT NULL"))
        typed = salted_join(fresh, types, "project_id", spread_by="position").checkpoint()
        before = read_committed(spark, sink, "latest", _LATEST, f"batch = {batch_id - 1}")
        both = typed.unionByName(before, allowMissingColumns=True)
        far = (F.col("price") > factor * F.col("reference_price")) | (F.col("price") < F.col("reference_price") / factor)
        alerts = with_reference_price(both, window).where(far & (F.col("position") >= first))
        newest = F.row_number().over(Window.partitionBy("project_type").orderBy(F.desc("position")))
        latest = both.withColumn("_newest", newest).where(F.col("_newest") <= window)
        commit_batch(spark, sink, batch_id, {
            "alerts": alerts.select("trade_id", "project_id", "project_type", "traded_at", "price", "reference_price"),
            "seen": typed.select("trade_id"), "latest": latest.select("project_type", "position", "price")}, rows, first)

    return run_stream(credit_stream(spark, source_dir, file_glob), handle, f"{sink}/_checkpoint", trigger_once)


def alerts_table(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts so far, one row per flagged trade."""
    return read_committed(spark, sink, "alerts", _ALERTS)
