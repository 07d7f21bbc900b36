"""Sales of credits at real prices: cleaning, the join with their projects, and monthly market prices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.functions.dates import utc_date, utc_year
from carbonlens.functions.missing import null_nan
from carbonlens.operators.audit import latest_listing
from carbonlens.operators.join import join_projects_credits, salted_join
from carbonlens.operators.prepare import normalize_country


def clean_trades(trades: DataFrame) -> DataFrame:
    """Each trade once, with volume (its quantity) and price as doubles and NaN as NULL.

    Venues deliver some trades again; rows of equal trade_id are copies.
    """
    once = trades.dropDuplicates(["trade_id"])
    return (once.withColumn("volume", null_nan(F.col("quantity").cast("double"))).drop("quantity")
            .withColumn("price", null_nan(F.col("price").cast("double"))))


def join_trades(projects: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per pair of a prepared project row and a trade of its project_id (exact text, non-null).

    Columns that both tables have appear twice: with _x the project's value,
    with _y the trade's.  A project listed twice gives two rows per trade.
    """
    return join_projects_credits(projects, clean_trades(trades), spread_by="trade_id")


def monthly_prices(trades: DataFrame) -> DataFrame:
    """month_end and price: the mean price of each UTC month's trades, copies counting once.

    A month without a price, between the first and the last that have one,
    takes that of the month before.  One row per month.
    """
    per_month = (clean_trades(trades).where("price IS NOT NULL AND traded_at IS NOT NULL")
                 .groupBy(F.trunc(utc_date(F.col("traded_at")), "month").alias("month")).agg(F.avg("price").alias("price"))
                 .withColumn("next", F.lead("month").over(Window.orderBy("month"))))
    last = F.coalesce(F.add_months("next", -1), F.col("month"))
    return (per_month.withColumn("month", F.explode(F.sequence(F.col("month"), last, F.expr("interval 1 month"))))
            .select(F.last_day("month").alias("month_end"), "price"))


def offset_costs(emissions: DataFrame, trades: DataFrame, kg_per_credit: float = 1000.0) -> DataFrame:
    """What each account would pay per UTC month to offset its emissions at the market price.

    Takes activities with emissions_kg; rows without it or without
    recorded_at don't count.  NULL is an account of its own.  A month
    without trades takes the latest earlier price; before the first trade,
    price and cost are NULL.
    """
    monthly = (emissions.where("emissions_kg IS NOT NULL AND recorded_at IS NOT NULL")
               .groupBy("account_id", F.last_day(utc_date(F.col("recorded_at"))).alias("month_end"))
               .agg(F.sum("emissions_kg").alias("emissions_kg")))
    prices = monthly_prices(trades).checkpoint()
    known = prices.select(F.col("month_end").alias("priced_month"), "price")
    latest = prices.agg(F.max("month_end")).first()[0]
    priced_month = F.least("month_end", F.lit(latest).cast("date"))
    credits = F.col("emissions_kg") / F.lit(float(kg_per_credit))
    return (monthly.withColumn("priced_month", priced_month).join(F.broadcast(known), "priced_month", "left")  # a row a month
            .select("account_id", "month_end", "emissions_kg", credits.alias("credits_needed"), "price",
                    (credits * F.col("price")).alias("cost")))


def trade_balance(projects: DataFrame, trades: DataFrame) -> DataFrame:
    """Credits that each country's projects sold abroad and its buyers took in, per UTC year of the trade.

    The host country is that of the project's last listing, the buyer's is
    recoded like it.  NULL is a country of its own.  Every trade counts once,
    as domestic if both are the same; missing amounts count nothing.
    """
    host = latest_listing(projects, "country").withColumnRenamed("country", "host")
    sold = normalize_country(clean_trades(trades)).select(
        "trade_id", "project_id", F.col("country").alias("buyer"), utc_year(F.col("traded_at")).alias("year"),
        "volume", (F.col("volume") * F.col("price")).alias("value"))
    placed = salted_join(sold, host, "project_id", "left", spread_by="trade_id")
    row = lambda country, role: F.struct(F.col(country).alias("country"), F.lit(role).alias("role"))
    roles = F.when(F.col("host").eqNullSafe(F.col("buyer")), F.array(row("host", "domestic"))).otherwise(
        F.array(row("host", "exported"), row("buyer", "imported")))
    total = lambda role, amount: F.coalesce(F.sum(F.when(F.col("role") == role, F.col(amount))), F.lit(0.0))
    return (placed.select("year", "volume", "value", F.inline(roles)).groupBy("country", "year")
            .agg(total("exported", "volume").alias("exported"), total("imported", "volume").alias("imported"),
                 total("domestic", "volume").alias("domestic"), total("exported", "value").alias("export_value"),
                 total("imported", "value").alias("import_value")))


def _levels(months: list, links: list) -> np.ndarray:
    """Log price level of each month against the last one, by least squares; NaN where no link leads to it.

    Links are (earlier month, later month, number of pairs, sum of their log price ratios).
    """
    place = {m: i for i, m in enumerate(months)}
    normal, target = np.zeros((len(months), len(months))), np.zeros(len(months))
    for earlier, later, n, change in links:
        a, b = place[earlier], place[later]
        normal[[a, b], [a, b]] += n
        normal[[a, b], [b, a]] -= n
        target[[a, b]] += -change, change
    waiting = [len(months) - 1] if months else []
    linked = set(waiting)
    while waiting:
        fresh = set(np.flatnonzero(normal[waiting.pop()]).tolist()) - linked
        linked |= fresh
        waiting += fresh
    free = sorted(linked - {len(months) - 1})
    levels = np.full(len(months), np.nan)
    levels[-1:] = 0
    levels[free] = np.linalg.solve(normal[np.ix_(free, free)], target[free])
    return levels


def price_index(trades: DataFrame) -> DataFrame:
    """Monthly index of real prices, 100 in the last month, that compares each project only with itself.

    A project's price in a UTC month is the mean of its trades, copies
    counting once.  Its successive months form pairs, and the index is the
    least-squares fit to the log price ratios of all pairs.  It is NULL in
    months that no chain of pairs links to the last one.  Trades without
    project_id, traded_at or a positive, finite price don't count.
    """
    own = Window.partitionBy("project_id").orderBy("month")
    monthly = (clean_trades(trades).where("project_id IS NOT NULL AND traded_at IS NOT NULL")
               .where((F.col("price") > 0) & (F.col("price") < float("inf")))
               .groupBy("project_id", F.trunc(utc_date(F.col("traded_at")), "month").alias("month"))
               .agg(F.log(F.avg("price")).alias("level"))
               .select("month", F.lag("month").over(own).alias("earlier"), (F.col("level") - F.lag("level").over(own)).alias("change")))
    links = monthly.groupBy("earlier", "month").agg(F.count("*").alias("n"), F.sum("change").alias("change")).collect()  # a row per two months
    months = sorted({r["month"] for r in links})
    levels = _levels(months, [tuple(r[c] for c in ("earlier", "month", "n", "change")) for r in links if r["earlier"]])
    count = lambda month, paired: sum(r["n"] for r in links if r["month"] == month and (r["earlier"] or not paired))
    rows = [(m, count(m, False), count(m, True), None if np.isnan(x) else float(100 * np.exp(x))) for m, x in zip(months, levels)]
    table = trades.sparkSession.createDataFrame(rows, "month date, projects long, pairs long, index double")
    return table.select(F.last_day("month").alias("month_end"), "projects", "pairs", "index")


# Rows that share a numbering step, and rows of a type that one task compares.
_NUMBERED_ROWS = 1 << 20
_COMPARED_ROWS = 1 << 17


def with_reference_price(trades: DataFrame, window: int = 25) -> DataFrame:
    """Add reference_price: the median price of the `window` trades of the same project_type just before.

    Takes position, the order of arrival, and non-null types and prices.
    NULL with fewer trades before.  The trades of a type are dealt to tasks in
    blocks, each with the last `window` trades of the block before.
    """
    numbered = trades.withColumn("_range", F.floor(F.col("position") / _NUMBERED_ROWS))
    earlier = Window.partitionBy("project_type").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (numbered.groupBy("project_type", "_range").agg(F.count("*").alias("_n"))
              .select("project_type", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("project_type", "_range").orderBy("position")) - 1
    at = F.col("_before") + F.col("_inside")
    own = F.floor(at / _COMPARED_ROWS)
    dealt = (numbered.withColumn("_inside", inside).join(ranges, ["project_type", "_range"])
             .withColumn("_own", own).withColumn("_block", F.explode(F.sequence(own, F.floor((at + window) / _COMPARED_ROWS)))))
    before = Window.partitionBy("project_type", "_block").orderBy("position").rowsBetween(-window, -1)
    prices = F.array_sort(F.collect_list("price").over(before))
    median = (F.get("_prices", F.lit((window - 1) // 2)) + F.get("_prices", F.lit(window // 2))) / 2
    return (dealt.withColumn("_prices", prices).where("_own = _block")
            .select(*trades.columns, F.when(F.size("_prices") == window, median).alias("reference_price")))
