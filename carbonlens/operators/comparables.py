"""Price estimates from the projects most like a scenario."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.missing import null_nan
from carbonlens.operators.audit import latest_listing
from carbonlens.operators.quantiles import ranked_values
from carbonlens.operators.trades import clean_trades

# Successive CO2 values that are looked up together.
_BLOCK_VALUES = 64


def market_prices(trades: DataFrame) -> DataFrame:
    """project_id and market_price: the mean price of its trades, copies counting once."""
    return (clean_trades(trades).where("project_id IS NOT NULL AND price IS NOT NULL")
            .groupBy("project_id").agg(F.avg("price").alias("market_price")))


def _quartile(values: Column, q: float) -> Column:
    """Quantile of a sorted array, interpolated between neighbours; NULL for an empty one."""
    at = (F.size(values) - 1) * F.lit(q)
    low, high = (F.get(values, f(at).cast("int")) for f in (F.floor, F.ceil))
    return low + (at - F.floor(at)) * (high - low)


def comparable_prices(scenarios: DataFrame, projects: DataFrame, trades: DataFrame, k: int = 20, years: int = 2) -> DataFrame:
    """Quartiles of the market prices of each scenario's `k` most similar projects.

    Similar projects have the scenario's type, a duration at most `years`
    from its own and the nearest co2_reduced; the smaller project_id decides
    ties.  Takes prepared projects, of which the last listing counts.  A
    scenario with a null or NaN feature has no comparables and null prices.

    Projects are numbered by CO2 within type and duration, and short blocks
    of them, with the neighbours on either side, meet the scenarios that fall
    there.  So neither a common type nor a common value gathers in one task.
    """
    keys = ["project_type", "project_duration"]
    priced = (latest_listing(projects, *keys, "co2_reduced").join(market_prices(trades), "project_id")
              .select("project_type", F.explode(F.sequence(F.col("project_duration") - years, F.col("project_duration") + years))
                      .alias("project_duration"), F.col("co2_reduced").alias("co2"), "project_id", "market_price")
              .where("project_type IS NOT NULL AND co2 IS NOT NULL"))
    # Of projects with equal values only the first k can be among the nearest.
    rank = F.expr("row_number() OVER (PARTITION BY project_type, project_duration, co2 ORDER BY project_id)")
    values = (priced.withColumn("_rank", rank).where(F.col("_rank") <= k).groupBy(*keys, "co2")
              .agg(F.collect_list(F.struct("project_id", "market_price")).alias("tied")).checkpoint())
    wanted = scenarios.select("scenario_id", "project_type", F.col("project_duration").cast("int").alias("project_duration"),
                              null_nan(F.col("co2_reduced").cast("double")).alias("co2"))
    asked = wanted.drop("scenario_id").dropna().distinct()

    ranked = ranked_values(values.select(*keys, "co2", F.lit(1).alias("projects"))
                           .unionByName(asked.withColumn("projects", F.lit(0))), keys, "co2", weight="projects")
    at = F.col("__start")
    blocks = F.sequence(F.floor((at - k + 1) / _BLOCK_VALUES), F.floor((at + k) / _BLOCK_VALUES))
    near = (ranked.where("__w > 0").join(values, [*keys, "co2"]).select(*keys, F.explode(blocks).alias("block"),
                                                                       F.struct(at.alias("at"), "co2", "tied").alias("value"))
            .groupBy(*keys, "block").agg(F.collect_list("value").alias("values")))
    found = (ranked.join(asked, [*keys, "co2"], "left_semi").withColumn("block", F.floor(at / _BLOCK_VALUES))
             .join(near, [*keys, "block"]))
    around = F.filter("values", lambda v: v["at"].between(at - k, at + k - 1))
    by_distance = F.array_sort(F.flatten(F.transform(around, lambda v: F.transform(v["tied"], lambda p: F.struct(
        F.abs(v["co2"] - F.col("co2")).alias("distance"), p["project_id"].alias("project_id"), p["market_price"].alias("price"))))))
    prices = found.select(*keys, "co2", F.array_sort(F.transform(F.slice(by_distance, 1, k), lambda p: p["price"])).alias("prices"))
    p = F.col("prices")
    return wanted.join(prices, [*keys, "co2"], "left").select(
        "scenario_id", F.coalesce(F.size(F.when(p.isNotNull(), p)), F.lit(0)).alias("comparables"),
        _quartile(p, 0.25).alias("low_price"), _quartile(p, 0.5).alias("estimated_price"), _quartile(p, 0.75).alias("high_price"))
