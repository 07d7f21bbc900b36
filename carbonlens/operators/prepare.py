"""Cleaning and derivation of the project and credit tables.

Every step is a narrow projection (no shuffle): it runs inside the scan's
whole-stage-codegen span and scales with the data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.dates import (
    DEFAULT_AS_OF, UNKNOWN_ISSUANCE, elapsed_whole_days, instant, parse_day_utc, parse_iso_utc,
    parse_iso_utc_strict, utc_year,
)
from carbonlens.functions.lookups import COUNTRY_ALIASES, DEFAULT_VOLUME, recode
from carbonlens.functions.missing import null_missing, null_nan

# ---------------------------------------------------------------- projects


def normalize_country(projects: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Recode registry country spellings to map spellings by exact whole value.

    Other values (including case or space variants) and NULL are unchanged,
    so applying it twice equals applying it once.
    """
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    return projects.withColumn("country", recode(F.col("country"), aliases))


def fallback_country(projects: DataFrame, ordinal: str = "input_ordinal") -> DataFrame:
    """Give a source without a country column Brazil on even and China on odd positions.

    A source that has a country column is returned unchanged.
    """
    if "country" in projects.columns:
        return projects
    return projects.withColumn(
        "country",
        F.when(F.pmod(F.col(ordinal), F.lit(2)) == 0, F.lit("Brazil")).otherwise(F.lit("China")),
    )


DATE_COLUMNS = ("first_issuance_at", "first_retirement_at")


def parse_project_dates(projects: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse issuance and retirement text leniently; anything unparsable is NULL.

    Text that isn't ISO is also read by ``date_format`` (such as
    'dd/MM/yyyy'), if given, as a day that begins at midnight UTC.
    """
    parsed = {c: parse_iso_utc(F.col(c)) for c in DATE_COLUMNS}
    if date_format:
        parsed = {c: F.coalesce(p, parse_day_utc(F.col(c), date_format)) for c, p in parsed.items()}
    return projects.withColumns(parsed)


def repair_project_dates(projects: DataFrame, date_format: str | None = "dd/MM/yyyy",
                         as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Projects with a date that isn't ISO, read by ``date_format`` where it fits.

    repaired counts the dates that only the format could read.
    implementation_year and project_duration follow from the repaired dates,
    filled as in ``prepare_projects``; the dates themselves stay unfilled.
    """
    raw = projects.withColumns({f"raw_{c}": F.col(c) for c in DATE_COLUMNS})
    iso = parse_project_dates(raw).withColumns({f"iso_{c}": F.col(c) for c in DATE_COLUMNS})
    unread = iso.where(" OR ".join(f"(raw_{c} IS NOT NULL AND iso_{c} IS NULL)" for c in DATE_COLUMNS))
    read = parse_project_dates(unread.withColumns({c: F.col(f"raw_{c}") for c in DATE_COLUMNS}), date_format)
    gained = sum((F.col(c).isNotNull() & F.col(f"iso_{c}").isNull()).cast("int") for c in DATE_COLUMNS)
    kept = read.withColumns({"repaired": gained, **{f"read_{c}": F.col(c) for c in DATE_COLUMNS}})
    derived = project_duration(implementation_year(fill_project_dates(kept, as_of)))
    return derived.select("input_ordinal", "project_id", *[F.col(f"read_{c}").alias(c) for c in DATE_COLUMNS],
                          "repaired", "implementation_year", "project_duration")


def fill_project_dates(projects: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Fill NULL issuance with 1900-01-01 UTC and NULL retirement with ``as_of``.

    Expects parsed (timestamp) date columns.
    """
    return projects.withColumns({
        "first_issuance_at": F.coalesce(F.col("first_issuance_at"), instant(UNKNOWN_ISSUANCE)),
        "first_retirement_at": F.coalesce(F.col("first_retirement_at"), instant(as_of)),
    })


def implementation_year(projects: DataFrame) -> DataFrame:
    """UTC calendar year of the filled first issuance."""
    return projects.withColumn("implementation_year", utc_year(F.col("first_issuance_at")))


def project_duration(projects: DataFrame) -> DataFrame:
    """Whole years from issuance to retirement: floor(days) / 365.25, truncated toward zero."""
    days = elapsed_whole_days(F.col("first_issuance_at"), F.col("first_retirement_at"))
    return projects.withColumn("project_duration", (days / F.lit(365.25)).cast("int"))


def co2_reduced(projects: DataFrame) -> DataFrame:
    """Tonnes of CO2 reduced: issued credits x 1000, with NULL or NaN issued as 0."""
    issued = null_nan(F.col("issued").cast("double"))
    return projects.withColumn("co2_reduced", F.coalesce(issued, F.lit(0.0)) * F.lit(1000.0))


def prepare_projects(projects: DataFrame, as_of: datetime | str = DEFAULT_AS_OF,
                     aliases: dict | None = None) -> DataFrame:
    """Prepared project table: normalised country, filled UTC dates, year, duration, CO2.

    One row per input row; repeats and repeated ids are kept and all other
    columns pass through unchanged.
    """
    return (projects
            .transform(normalize_country, aliases)
            .transform(parse_project_dates)
            .transform(fill_project_dates, as_of)
            .transform(implementation_year)
            .transform(project_duration)
            .transform(co2_reduced))


# ----------------------------------------------------------------- credits


def normalize_volume(credits: DataFrame, default: float = DEFAULT_VOLUME) -> DataFrame:
    """Name the credit quantity ``volume``.

    NULL or NaN quantities stay NULL; only a source with neither a quantity
    nor a volume column gets ``default`` in every row.
    """
    if "quantity" in credits.columns:
        vol = F.col("quantity")
    elif "volume" in credits.columns:
        vol = F.col("volume")
    else:
        vol = F.lit(default)
    out = credits.withColumn("volume", null_nan(vol.cast("double")))
    return out.drop("quantity") if "quantity" in out.columns else out


def synthetic_price(credits: DataFrame, ordinal: str = "row_ordinal",
                    price_col: str | None = None) -> DataFrame:
    """price = volume * 0.1 + 5 + (ordinal mod 100) / 100, in double arithmetic.

    Any price column in the input is replaced; NULL volume gives NULL price.
    A source that records real prices can keep them with ``price_col`` (the
    name of its price column, NaN as NULL) instead of the synthetic formula.
    """
    if price_col is not None:
        return credits.withColumn("price", null_nan(F.col(price_col).cast("double")))
    price = (F.col("volume") * F.lit(0.1) + F.lit(5.0)
             + F.pmod(F.col(ordinal), F.lit(100)) / F.lit(100))
    return credits.withColumn("price", price)


def parse_transaction_date(credits: DataFrame) -> DataFrame:
    """Parse transaction dates strictly: missing stays NULL, other junk fails the job.

    A source without the column gets NULL timestamps.
    """
    if "transaction_date" not in credits.columns:
        return credits.withColumn("transaction_date", F.lit(None).cast("timestamp"))
    return credits.withColumn(
        "transaction_date", parse_iso_utc_strict(F.col("transaction_date"), "transaction_date"))


def prepare_credits(credits: DataFrame, price_col: str | None = None) -> DataFrame:
    """Priced credit table: row_ordinal, project_id, volume, price, parsed transaction_date.

    Nothing is dropped for a NULL or unknown project_id; other input columns
    pass through after the priced columns.  ``price_col`` keeps a recorded
    price instead of the synthetic one.
    """
    out = (credits
           .withColumn("project_id", null_missing("project_id"))
           .transform(normalize_volume)
           .transform(synthetic_price, "row_ordinal", price_col)
           .transform(parse_transaction_date))
    head = ["row_ordinal", "project_id", "volume", "price", "transaction_date"]
    return out.select(*head, *[c for c in out.columns if c not in head])
