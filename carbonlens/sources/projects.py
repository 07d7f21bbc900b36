"""Scan of the project registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.missing import clean_text_columns
from carbonlens.sources.ordinal import with_file_position
from carbonlens.sources.tables import read_input, require_columns

PROJECT_REQUIRED = (
    "project_id", "name", "country", "project_type", "issued",
    "first_issuance_at", "first_retirement_at",
)
PROJECT_COLUMNS = (
    "project_id", "name", "registry", "country", "project_type", "issued", "retired",
    "first_issuance_at", "first_retirement_at", "description",
)
_NUMERIC = ("issued", "retired")


def conform_projects(raw: DataFrame) -> DataFrame:
    """Type and clean a raw project table that already carries input_ordinal.

    Missing-value tokens in text become NULL, issued/retired become doubles
    with NaN as NULL, and optional registry columns that the source lacks are
    added as NULL so the schema is stable.  Other columns pass through.
    """
    df = raw
    for c in _NUMERIC:
        if c in df.columns:
            df = df.withColumn(c, F.col(c).try_cast("double"))
        else:
            df = df.withColumn(c, F.lit(None).cast("double"))
    for c in PROJECT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = clean_text_columns(df, skip=("input_ordinal",))
    extra = [c for c in df.columns if c not in PROJECT_COLUMNS and c != "input_ordinal"]
    return df.select("input_ordinal", *PROJECT_COLUMNS, *extra)


def read_projects(spark: SparkSession, path: str, fmt: str = "parquet",
                  require_country: bool = True, multiline: bool = True) -> DataFrame:
    """Scan the project registry with input_ordinal = zero-based file position.

    Repeated rows and repeated ids are kept.  A missing input or required
    column fails naming it.  With ``require_country=False`` a source without a
    country column is accepted (see ``fallback_country``).  CSV descriptions
    may hold quoted line breaks, so CSV is read with ``multiLine`` by default
    (one task per file); pass ``multiline=False`` for splittable files.
    """
    options = {"multiLine": True} if fmt == "csv" and multiline else {}
    raw = read_input(spark, path, fmt, **options)
    required = PROJECT_REQUIRED if require_country else tuple(
        c for c in PROJECT_REQUIRED if c != "country")
    require_columns(raw, required, f"projects table {path}")
    has_country = "country" in raw.columns
    df = conform_projects(with_file_position(raw, "input_ordinal", fmt))
    if not has_country:
        df = df.drop("country")
    return df
