"""Missing-value handling for raw text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell values that registry exports use for "no value"; an exact match
# (case and spaces counting) becomes NULL.  This is the conventional
# missing-value token list of CSV tooling.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Tokens that validation treats as "declared missing" in any letter case.
DECLARED_MISSING = ("na", "n/a", "null", "nan", "none")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKEN_LIST_SQL = ", ".join(_sql_text(t) for t in MISSING_TOKENS)
_SEPARATOR = "\u0001"


def null_missing(c: Column | str) -> Column:
    """NULL when the text is a missing-value token, else the text unchanged.

    Given a column name the test is one SQL expression (planned as a hash-set
    lookup); given a Column it is a membership test in a constant array.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({_TOKEN_LIST_SQL}) THEN NULL ELSE {name} END")
    tokens = F.split(F.lit(_SEPARATOR.join(MISSING_TOKENS)), _SEPARATOR)
    return F.when(F.array_contains(tokens, c), F.lit(None).cast("string")).otherwise(c)


def null_nan(c: Column | str) -> Column:
    """NULL for NaN doubles; Spark's sum, max and avg would otherwise propagate NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_declared_missing(c: Column) -> Column:
    """True for blank text or a missing token in any letter case."""
    t = F.trim(c)
    return (t == "") | F.lower(t).isin(*DECLARED_MISSING)


def clean_text_columns(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Null missing-value tokens in every string column and NaN in every double column."""
    exprs = {}
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, T.StringType):
            exprs[field.name] = null_missing(field.name)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs[field.name] = null_nan(field.name)
    return df.withColumns(exprs) if exprs else df
