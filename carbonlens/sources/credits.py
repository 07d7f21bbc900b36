"""Scan of the credit transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.lookups import DEFAULT_VOLUME
from carbonlens.functions.missing import clean_text_columns
from carbonlens.sources.ordinal import with_file_position
from carbonlens.sources.tables import read_input, require_columns

CREDIT_COLUMNS = ("row_ordinal", "project_id", "quantity", "transaction_date")


def conform_credits(raw: DataFrame) -> DataFrame:
    """Type and clean a credit table that already carries row_ordinal.

    A source without quantity (and without volume) gets quantity 100; one
    without transaction_date gets it NULL.  A source that names the column
    volume keeps it as quantity.  Missing tokens become NULL, NaN becomes NULL.
    """
    df = raw
    if "quantity" not in df.columns:
        if "volume" in df.columns:
            df = df.withColumnRenamed("volume", "quantity")
        else:
            df = df.withColumn("quantity", F.lit(DEFAULT_VOLUME))
    df = df.withColumn("quantity", F.col("quantity").try_cast("double"))
    if "transaction_date" not in df.columns:
        df = df.withColumn("transaction_date", F.lit(None).cast("string"))
    df = df.withColumn("transaction_date", F.col("transaction_date").cast("string"))
    df = clean_text_columns(df, skip=("row_ordinal",))
    extra = [c for c in df.columns if c not in CREDIT_COLUMNS]
    return df.select(*CREDIT_COLUMNS, *extra)


def read_credits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan credits keeping file order as a dense zero-based row_ordinal.

    The ordinal is assigned at the scan, before any filter or join, and does
    not depend on how the files are split.  Repeated rows are kept, each with
    its own ordinal.
    """
    raw = read_input(spark, path, fmt)
    require_columns(raw, ["project_id"], f"credits table {path}")
    return conform_credits(with_file_position(raw, "row_ordinal", fmt))
