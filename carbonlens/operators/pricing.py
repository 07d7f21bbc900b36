"""Scoring with the linear price model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.lookups import MAX_DURATION_YEARS, MIN_DURATION_YEARS, PRICE_MODEL


def linear_price(coefficients: dict | None = None):
    """x = b0 + b1*co2_reduced + b2*project_duration + type effect (exact type match)."""
    m = PRICE_MODEL if coefficients is None else coefficients
    effect = F.lit(0.0)
    for t, e in reversed(list(m.get("type_effects", {}).items())):
        effect = F.when(F.col("project_type") == F.lit(t), F.lit(float(e))).otherwise(effect)
    return (F.lit(float(m["intercept"]))
            + F.col("co2_reduced") * F.lit(float(m["co2_reduced"]))
            + F.col("project_duration") * F.lit(float(m["project_duration"]))
            + effect)


def score_prices(df: DataFrame, coefficients: dict | None = None) -> DataFrame:
    """predicted_price = max(0, x), NULL when an input is NULL; in_range flags valid inputs.

    in_range: co2_reduced >= 0, duration within 1..30 years, type present.
    Rows outside the range are still scored.
    """
    x = linear_price(coefficients)
    in_range = F.coalesce(
        (F.col("co2_reduced") >= 0)
        & F.col("project_duration").between(MIN_DURATION_YEARS, MAX_DURATION_YEARS)
        & F.col("project_type").isNotNull(),
        F.lit(False))
    return df.withColumns({
        "predicted_price": F.when(x.isNotNull(), F.greatest(F.lit(0.0), x)),
        "in_range": in_range,
    })
