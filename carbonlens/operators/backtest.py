"""Year-by-year test of the price regression: each year is predicted from the years before it.

Every task reduces its rows of each year to a small triangular factor.  The
factors of successive years merge in order, so one pass over the trades
serves the fits of all years; only a factor a year reaches the driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.dates import utc_year
from carbonlens.operators.pricing import score_prices
from carbonlens.operators.regression import CANDIDATE_TERMS, design_matrix

register_pickle_by_value(sys.modules[__name__])

_TERMS = list(CANDIDATE_TERMS)


def _factor(rows: np.ndarray, year: int) -> pd.DataFrame:
    r = np.linalg.qr(rows, mode="r")
    return pd.DataFrame({"year": year, "factor": list(r)})


def yearly_factors(design: DataFrame) -> dict[int, np.ndarray]:
    """For each year the triangular factor of its rows [1, regressors, y]."""
    def reduce(batches):
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            for year, rows in batch.groupby("year"):
                m = np.column_stack([np.ones(len(rows)), rows[[*_TERMS, "y"]].to_numpy(float)])
                factors[year] = np.linalg.qr(np.vstack([factors[year], m]) if year in factors else m, mode="r")
        for year, r in factors.items():
            yield pd.DataFrame({"year": year, "factor": list(r)})

    schema = "year int, factor array<double>"
    merged = (design.select("year", "y", *_TERMS).mapInPandas(reduce, schema).groupBy("year")
              .applyInPandas(lambda rows: _factor(np.vstack(rows["factor"].to_list()), rows["year"].iloc[0]), schema))
    rows = merged.toPandas()
    return {int(year): np.vstack(r["factor"].to_list()) for year, r in rows.groupby("year")}


def _solve(r: np.ndarray, varies: list[bool]) -> np.ndarray | None:
    """Coefficients of intercept and regressors (0 for those that don't vary), or None if not unique."""
    kept = [0, *(1 + i for i, v in enumerate(varies) if v)]
    x, y = r[:, kept], r[:, -1]
    size = np.linalg.norm(x, axis=0)
    if np.linalg.matrix_rank(x / size, tol=1e-10) < len(kept):
        return None
    beta = np.zeros(len(_TERMS) + 1)
    beta[kept] = np.linalg.lstsq(x / size, y, rcond=None)[0] / size
    return beta


def backtest_prices(merged: DataFrame) -> DataFrame:
    """How well the price model, fitted to the trades of earlier years, predicts each year's prices.

    Takes merged trades with price and traded_at.  One row per year whose
    earlier trades determine the coefficients: train_rows, test_rows, the mean, mean
    absolute and root mean squared error of max(0, estimate), and default_mae,
    the mean absolute error of the published model on the same rows.
    """
    spark = merged.sparkSession
    dated = merged.where("traded_at IS NOT NULL").withColumn("year", utc_year(F.col("traded_at")))
    predicted = score_prices(dated).withColumnRenamed("predicted_price", "published")
    design = design_matrix(predicted, ("year", "published"))
    spread = [f(t).alias(f"{f.__name__}_{t}") for t in _TERMS for f in (F.min, F.max)]
    years = sorted(design.groupBy("year").agg(F.count("*").alias("n"), *spread).collect(), key=lambda r: r["year"])
    factors = yearly_factors(design)

    models, seen, so_far = [], 0, None
    least, most = dict.fromkeys(_TERMS, np.inf), dict.fromkeys(_TERMS, -np.inf)
    for row in years:
        beta = _solve(so_far, [least[t] < most[t] for t in _TERMS]) if seen else None
        if beta is not None:
            models.append((row["year"], seen, *map(float, beta)))
        r = factors[row["year"]]
        so_far = r if so_far is None else np.linalg.qr(np.vstack([so_far, r]), mode="r")
        seen += row["n"]
        for t in _TERMS:
            least[t], most[t] = min(least[t], row[f"min_{t}"]), max(most[t], row[f"max_{t}"])

    weights = [f"b_{t}" for t in _TERMS]
    fitted = spark.createDataFrame(models, "year int, train_rows bigint, b double, " + ", ".join(f"{w} double" for w in weights))
    estimate = sum((F.col(t) * F.col(w) for t, w in zip(_TERMS, weights)), F.col("b"))
    error = F.greatest(F.lit(0.0), estimate) - F.col("y")
    return (design.join(F.broadcast(fitted), "year").withColumn("error", error)  # a row a year
            .groupBy("year", "train_rows")
            .agg(F.count("*").alias("test_rows"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mae"),
                 F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
                 F.avg(F.abs(F.col("published") - F.col("y"))).alias("default_mae")))
