"""Rule checks on raw project and credit rows, one output row per broken rule.

Rules are evaluated as columns of the raw rows and unpivoted with
``stack``, so a row is read once whatever the number of rules.  The only
shuffles are the grouped count behind repeated_id and the lookup behind
unknown_project, both keyed by project_id; the lookup salts hot ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.dates import parse_iso_utc
from carbonlens.functions.missing import is_declared_missing
from carbonlens.operators.join import salted_join

def _violations(df: DataFrame, ordinal: str, rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """Unpivot (rule, broken?, value) triples and keep the broken ones."""
    structs = [F.struct(F.lit(name).alias("rule"), broken.alias("broken"),
                        value.cast("string").alias("value"))
               for name, broken, value in rules]
    return (df.select(ordinal, "project_id", F.explode(F.array(*structs)).alias("r"))
            .where(F.col("r.broken"))
            .select(ordinal, "project_id", F.col("r.rule").alias("rule"), F.col("r.value").alias("value")))


def has_bad_date(c: Column) -> Column:
    """Whether a raw date is given but cannot be read; never NULL."""
    c = c.cast("string")
    return F.coalesce(c.isNotNull() & ~is_declared_missing(c) & parse_iso_utc(c).isNull(), F.lit(False))


def validate_projects(raw: DataFrame) -> DataFrame:
    """Violations of the registry rules by raw project rows (with input_ordinal).

    missing_id, repeated_id, bad_issuance_date, bad_retirement_date,
    retirement_before_issuance, missing_issued.
    """
    repeated = (raw.where(F.col("project_id").isNotNull())
                .groupBy("project_id").agg(F.count(F.lit(1)).alias("__rows"))
                .where(F.col("__rows") > 1).select("project_id", F.lit(True).alias("__repeated")))
    df = salted_join(raw, repeated, "project_id", "left", "input_ordinal")
    iss, ret = F.col("first_issuance_at"), F.col("first_retirement_at")
    piss, pret = parse_iso_utc(iss), parse_iso_utc(ret)
    issued = F.col("issued").try_cast("double")
    rules = [
        ("missing_id", F.col("project_id").isNull() | (F.trim(F.col("project_id")) == ""), F.lit(None)),
        ("repeated_id", F.coalesce(F.col("__repeated"), F.lit(False)), F.col("project_id")),
        ("bad_issuance_date", has_bad_date(iss), iss),
        ("bad_retirement_date", has_bad_date(ret), ret),
        ("retirement_before_issuance", F.coalesce(pret < piss, F.lit(False)), F.lit(None)),
        ("missing_issued", issued.isNull() | F.isnan(issued), F.lit(None)),
    ]
    return _violations(df, "input_ordinal", rules)


def validate_credits(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Violations by raw credit rows (with row_ordinal) against a project table.

    missing_project_id, unknown_project, missing_quantity, negative_quantity,
    missing_date, bad_date.  Exact repeats are not violations.
    """
    known = projects.where(F.col("project_id").isNotNull()).select("project_id").distinct() \
        .withColumn("__known", F.lit(True))
    df = salted_join(raw, known, "project_id", "left", "row_ordinal")
    pid = F.col("project_id")
    qty = F.col("quantity").try_cast("double")
    date = F.col("transaction_date").cast("string")
    missing_date = date.isNull() | is_declared_missing(date)
    rules = [
        ("missing_project_id", pid.isNull() | (F.trim(pid) == ""), F.lit(None)),
        ("unknown_project", pid.isNotNull() & F.col("__known").isNull(), pid),
        ("missing_quantity", qty.isNull() | F.isnan(qty), F.lit(None)),
        ("negative_quantity", F.coalesce(qty < 0, F.lit(False)), F.lit(None)),
        ("missing_date", missing_date, F.lit(None)),
        ("bad_date", has_bad_date(date), date),
    ]
    return _violations(df, "row_ordinal", rules)
