"""Ordinary least squares of credit price on project attributes.

The fit is a distributed tall-skinny QR (TSQR): every task reduces its rows
of [1, X, y] to a small triangular factor R with NumPy, a grouped step
merges the factors in parallel, and the driver merges the last few hundred
(p+1)x(p+1) factors.  R gives the coefficients, the residual sum of squares,
the covariance of the coefficients and the singular values of X (hence the
condition number) without ever forming X'X, which would square the
condition number of unscaled CO2 tonnages.  Residual diagnostics take one
more pass.  Only O(p^2) numbers per task reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import sys

import numpy as np
from pyspark import StorageLevel
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.functions.distributions import f_upper_p, omnibus_k2, t_quantile, t_two_sided_p
from carbonlens.functions.lookups import PRICE_MODEL_TYPES

# The task-side functions below travel with the job, so executors need not
# have this package installed.
register_pickle_by_value(sys.modules[__name__])

CANDIDATE_TERMS = ("co2_reduced", "project_duration", *PRICE_MODEL_TYPES)
# Rows per ordinal bucket when differencing residuals in file order.
DW_BUCKET_ROWS = 1 << 20
# Partial factors merged per group in the second reduction level.
MERGE_FANIN = 64


def design_matrix(merged: DataFrame, keep: tuple[str, ...] = ("row_ordinal", "input_ordinal")) -> DataFrame:
    """Observations of the price regression: y, the candidate regressors and the columns to keep."""
    cols = {
        "co2_reduced": F.coalesce(F.col("co2_reduced").cast("double"), F.lit(0.0)),
        "project_duration": F.coalesce(F.col("project_duration").cast("double"), F.lit(0.0)),
    }
    for name, ptype in PRICE_MODEL_TYPES.items():
        cols[name] = F.when(F.col("project_type") == F.lit(ptype), F.lit(1.0)).otherwise(F.lit(0.0))
    return (merged.where(F.col("price").isNotNull())
            .select(F.col("price").cast("double").alias("y"),
                    *[v.alias(k) for k, v in cols.items()],
                    *keep))


def _r_of_blocks(terms: list[str]):
    def reduce_partition(batches):
        r = None
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.column_stack([np.ones(len(pdf)), pdf[terms].to_numpy(float), pdf["y"].to_numpy(float)])
            if r is not None:
                m = np.vstack([r, m])
            r = np.linalg.qr(m, mode="r")
        if r is not None:
            import pandas as pd
            yield pd.DataFrame({"row": np.arange(r.shape[0]), "values": list(r)})
    return reduce_partition


def _merge_factors(pdf):
    import pandas as pd
    stacked = np.vstack(pdf.sort_values(["block", "row"])["values"].map(np.asarray).to_list())
    r = np.linalg.qr(stacked, mode="r")
    return pd.DataFrame({"row": np.arange(r.shape[0]), "values": list(r)})


def tsqr_factor(design: DataFrame, terms: list[str]) -> np.ndarray:
    """Triangular factor R of [1, terms..., y] over all rows (R'R = M'M)."""
    width = len(terms) + 2
    schema = T.StructType([T.StructField("row", T.LongType()),
                           T.StructField("values", T.ArrayType(T.DoubleType()))])
    blocks = (design.select("y", *terms).mapInPandas(_r_of_blocks(terms), schema)
              .withColumn("block", F.spark_partition_id()))
    merged = (blocks.groupBy(F.pmod(F.col("block"), F.lit(MERGE_FANIN)).alias("g"))
              .applyInPandas(_merge_factors, schema))
    rows = merged.collect()
    if not rows:
        return np.zeros((0, width))
    stacked = np.vstack([np.asarray(r["values"], dtype=float) for r in rows])
    return np.linalg.qr(stacked, mode="r")


@dataclass
class PriceModelFit:
    """Everything the price model reports need, computed once."""
    terms: list[str]
    coefficients: np.ndarray
    std_err: np.ndarray
    n: int
    sse: float
    sst: float
    condition_number: float
    diagnostics: dict = field(default_factory=dict)

    @property
    def p(self) -> int:
        return len(self.terms)


def _kept_regressors(design: DataFrame):
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop("y").alias("var_y")]
    for t in CANDIDATE_TERMS:
        aggs += [F.min(t).alias(f"min_{t}"), F.max(t).alias(f"max_{t}")]
    row = design.agg(*aggs).first()
    kept = [t for t in CANDIDATE_TERMS
            if row[f"min_{t}"] is not None and row[f"min_{t}"] != row[f"max_{t}"]]
    return kept, int(row["n"]), float(row["var_y"] or 0.0)


def _residual_diagnostics(design: DataFrame, terms: list[str], beta: np.ndarray, n: int) -> dict:
    fitted = F.lit(float(beta[0]))
    for t, b in zip(terms, beta[1:]):
        fitted = fitted + F.col(t) * F.lit(float(b))
    e = design.select("row_ordinal", "input_ordinal", (F.col("y") - fitted).alias("e"),
                      F.floor(F.col("row_ordinal") / F.lit(DW_BUCKET_ROWS)).alias("bucket"))
    order = [F.col("row_ordinal"), F.col("input_ordinal")]
    w = Window.partitionBy("bucket").orderBy(*order)
    diffs = e.withColumn("d", F.col("e") - F.lag("e").over(w))
    key = F.struct("row_ordinal", "input_ordinal")
    per_bucket = diffs.groupBy("bucket").agg(
        F.sum(F.col("d") * F.col("d")).alias("within"),
        F.min_by("e", key).alias("first_e"), F.max_by("e", key).alias("last_e"),
        F.sum("e").alias("s1"), F.sum(F.pow("e", 2)).alias("s2"),
        F.sum(F.pow("e", 3)).alias("s3"), F.sum(F.pow("e", 4)).alias("s4"),
    )
    across = Window.orderBy("bucket")
    joined = per_bucket.withColumn("cross", F.col("first_e") - F.lag("last_e").over(across))
    row = joined.agg(
        F.sum("within").alias("within"), F.sum(F.col("cross") * F.col("cross")).alias("across"),
        F.sum("s1").alias("s1"), F.sum("s2").alias("s2"), F.sum("s3").alias("s3"),
        F.sum("s4").alias("s4"),
    ).first()
    s1, s2, s3, s4 = (float(row[k] or 0.0) for k in ("s1", "s2", "s3", "s4"))
    mean = s1 / n
    m2 = s2 / n - mean ** 2
    m3 = s3 / n - 3 * mean * s2 / n + 2 * mean ** 3
    m4 = s4 / n - 4 * mean * s3 / n + 6 * mean ** 2 * s2 / n - 3 * mean ** 4
    skew = m3 / m2 ** 1.5 if m2 > 0 else float("nan")
    kurt = m4 / m2 ** 2 if m2 > 0 else float("nan")
    dw_num = float(row["within"] or 0.0) + float(row["across"] or 0.0)
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    omni = omnibus_k2(skew, kurt, n)
    return {
        "durbin_watson": dw_num / s2 if s2 > 0 else float("nan"),
        "omnibus": omni, "omnibus_p": math.exp(-omni / 2.0),
        "jarque_bera": jb, "jarque_bera_p": math.exp(-jb / 2.0),
        "skew": skew, "kurtosis": kurt,
    }


def fit_price_model(merged: DataFrame, diagnostics: bool = True) -> PriceModelFit:
    """OLS of price on co2_reduced, duration and two type indicators, with intercept.

    Observations are merged rows with a price.  A regressor that is constant
    over the observations is omitted.  Without observations it fails.
    """
    design = design_matrix(merged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept, n, var_y = _kept_regressors(design)
        if not n:
            raise ValueError("the price model needs merged rows with a price; there are none")
        r = tsqr_factor(design, kept)
        p = len(kept) + 1
        rxx, rxy = r[:p, :p], r[:p, p]
        beta = np.linalg.solve(rxx, rxy)
        sse = float(r[p, p] ** 2) if r.shape[0] > p else 0.0
        rinv = np.linalg.inv(rxx)
        cov_unscaled = rinv @ rinv.T
        sigma2 = sse / (n - p) if n > p else float("nan")
        se = np.sqrt(np.maximum(np.diag(cov_unscaled) * sigma2, 0.0))
        sv = np.linalg.svd(rxx, compute_uv=False)
        fit = PriceModelFit(["intercept", *kept], beta, se, n, sse, var_y * n,
                            float(sv.max() / sv.min()))
        if diagnostics:
            fit.diagnostics = _residual_diagnostics(design, kept, beta, n)
            fit.diagnostics["condition_number"] = fit.condition_number
        return fit
    finally:
        design.unpersist()


def coefficient_table(spark: SparkSession, fit: PriceModelFit) -> DataFrame:
    """term, coefficient, std_err, t, p and 95% confidence limits, one row per kept term."""
    dof = fit.n - fit.p
    tq = t_quantile(0.975, dof) if dof > 0 else float("nan")
    rows = []
    for term, b, se in zip(fit.terms, fit.coefficients, fit.std_err):
        t = float(b / se) if se > 0 else float("nan")
        rows.append((term, float(b), float(se), t, t_two_sided_p(t, dof) if dof > 0 else float("nan"),
                     float(b - tq * se), float(b + tq * se)))
    return spark.createDataFrame(
        rows, "term string, coefficient double, std_err double, t double, p double, "
              "ci_low double, ci_high double")


def quality_table(spark: SparkSession, fit: PriceModelFit) -> DataFrame:
    """One row: n, degrees of freedom, R^2, adjusted R^2, F and its p, log-likelihood, AIC, BIC."""
    n, p = fit.n, fit.p
    k = p - 1
    r2 = 1.0 - fit.sse / fit.sst if fit.sst > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p) if n > p else float("nan")
    f = (r2 / k) / ((1.0 - r2) / (n - p)) if k > 0 and n > p and r2 < 1 else float("nan")
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.sse / n) + 1.0) if fit.sse > 0 else float("inf")
    row = (n, k, n - p, r2, adj, f, f_upper_p(f, k, n - p), ll, 2 * p - 2 * ll, p * math.log(n) - 2 * ll)
    return spark.createDataFrame(
        [row], "n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, f double, "
               "f_p double, log_likelihood double, aic double, bic double")


def diagnostics_table(spark: SparkSession, fit: PriceModelFit) -> DataFrame:
    d = fit.diagnostics
    cols = ["durbin_watson", "omnibus", "omnibus_p", "jarque_bera", "jarque_bera_p",
            "skew", "kurtosis", "condition_number"]
    return spark.createDataFrame([tuple(float(d[c]) for c in cols)],
                                 ", ".join(f"{c} double" for c in cols))


def factor_impacts(coefficients: DataFrame) -> DataFrame:
    """The coefficient table without the intercept: (term, coefficient)."""
    return coefficients.where(F.col("term") != "intercept").select("term", "coefficient")
