"""Join of prepared projects with priced credits, robust to hot project ids.

Credits are heavily skewed: a single project can hold a large share of all
transactions.  A plain shuffle join sends every row of that project to one
task.  Here the hot ids are found from a seeded sample of the credit keys
(sampling only *detects* hot ids; every row is still joined), the credits
of a hot id are spread over several salt values by their row_ordinal, and the
project rows of that id are replicated once per salt value.  The join key
becomes (project_id, salt), so the hot id is processed by many tasks.  Each
hot id holds a minimum share of the rows, so there are at most 1 / share of
them, and they are broadcast to the tasks as a small table.

Whether the project side is broadcast or shuffled is left to Catalyst and
AQE, which decide from the measured size against
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.lookups import PROJECT_TYPE_PT, recode
from carbonlens.operators.lookup import broadcast_if_small

_SALT = "__salt"
_NSALT = "__nsalt"

_HOT_KEY_MEMO: dict = {}


def find_hot_keys(df: DataFrame, key: str, share: float, fraction: float = 0.01,
                  seed: int = 7, min_support: int = 50) -> dict:
    """Keys holding at least ``share`` of the non-null rows, with their estimated share.

    A seeded Bernoulli sample of the key column is grouped by key, and only
    keys with that share of it (at most 1 / share of them), seen at least
    ``min_support`` times, come back to the driver.  A key must hold about
    min_support / fraction rows to be found; smaller tables need no salting.
    The answer only steers the physical plan, so it is memoised per plan.
    """
    memo_key = (df.semanticHash(), key, share, fraction, seed, min_support)
    if memo_key in _HOT_KEY_MEMO:
        return _HOT_KEY_MEMO[memo_key]
    sample = df.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed)
    grouped = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        total = grouped.agg(F.sum("n")).first()[0] or 0
        rows = grouped.where(F.col("n") >= max(min_support, share * total)).collect()
    finally:
        grouped.unpersist()
    hot = {r[key]: r["n"] / total for r in rows}
    _HOT_KEY_MEMO[memo_key] = hot
    return hot


def _salt_counts(hot: dict, share: float, max_salt: int) -> dict:
    return {k: int(min(max_salt, max(2, math.ceil(s / share)))) for k, s in hot.items()}


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                spread_by: str = "row_ordinal", skew_share: float | None = None,
                max_salt: int | None = None, hot_keys: dict | None = None) -> DataFrame:
    """Join a skewed fact table to a dimension on ``key``, spreading hot keys.

    Fact rows of a hot key get a salt from ``spread_by`` (a row number, so
    the choice is deterministic); the dimension rows of that key are
    replicated once per salt.  ``how`` is 'inner' or 'left' (fact side kept),
    and each fact row still meets every dimension row of its key exactly
    once, so the result equals the plain join.  ``hot_keys`` (key -> salt
    count) skips detection.  Output: the join columns as in
    ``fact.join(dim, key, how)``.
    """
    spark = fact.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if skew_share is None:
        skew_share = 1.0 / (2 * max(parts, 1))
    if max_salt is None:
        max_salt = max(2, parts)
    if hot_keys is None:
        hot_keys = _salt_counts(find_hot_keys(fact, key, skew_share), skew_share, max_salt)
    if not hot_keys:
        return fact.join(dim, key, how)
    key_type = fact.schema[key].dataType.simpleString()
    hot = F.broadcast(spark.createDataFrame(list(hot_keys.items()), f"{key} {key_type}, {_NSALT} int"))
    n_salt = F.coalesce(F.col(_NSALT), F.lit(1))
    f = (fact.join(hot, key, "left")
         .withColumn(_SALT, F.pmod(F.col(spread_by), n_salt.cast("long")).cast("int")).drop(_NSALT))
    d = (dim.join(hot, key, "left")
         .withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salt - 1))).drop(_NSALT))
    out = f.join(d, [key, _SALT], how)
    return out.select(key, *[c for c in fact.columns if c != key],
                      *[c for c in dim.columns if c != key])


def join_projects_credits(projects: DataFrame, credits: DataFrame, skew_share: float | None = None,
                          max_salt: int | None = None, hot_keys: dict | None = None,
                          suffixes: tuple[str, str] = ("_x", "_y"),
                          spread_by: str = "row_ordinal") -> DataFrame:
    """Inner join on equal, non-null project_id; one row per matching pair.

    The result carries every project column, then the credit columns other
    than project_id.  Any other name that both tables have gets the first of
    ``suffixes`` for the project column and the second for the credit column.  A project id listed
    on two project rows yields two rows per credit.  Hot project ids are
    salted by ``spread_by``, a row number of the credits (see ``salted_join``).
    """
    shared = [c for c in projects.columns if c in credits.columns and c != "project_id"]
    projects = projects.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    credits = credits.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    p = projects.where(F.col("project_id").isNotNull())
    c = credits.where(F.col("project_id").isNotNull())
    credit_cols = [x for x in credits.columns if x != "project_id"]
    joined = salted_join(c, p, "project_id", "inner", spread_by, skew_share, max_salt, hot_keys)
    return joined.select(*projects.columns, *credit_cols)


def credits_per_project(credits: DataFrame) -> DataFrame:
    """Per project id, its transactions: ``credit_rows``, ``priced_rows`` and ``price_sum``."""
    return (credits.where(F.col("project_id").isNotNull()).groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("credit_rows"), F.sum("price").alias("price_sum"),
                 F.count("price").alias("priced_rows")))


def projects_with_credits(projects: DataFrame, credits: DataFrame) -> DataFrame:
    """Project rows that have transactions, with the figures of ``credits_per_project``.

    Counts and sums over merged rows follow from it, though each id joins once
    instead of once per transaction, so no id is hot.
    """
    return projects.join(credits_per_project(credits), "project_id")


def latest_year_with_credits(projects: DataFrame, credits: DataFrame) -> Column:
    """Largest implementation year of projects that have transactions, as a lazy scalar subquery."""
    traded = projects.join(credits.select("project_id").distinct(), "project_id", "left_semi")
    return traded.select(F.max("implementation_year")).scalar()


def translate_project_type(merged: DataFrame, labels: DataFrame | None = None, lang: str = "pt",
                           mapping: dict | None = None) -> DataFrame:
    """Add project_type_pt: the display label of the type, else the type itself.

    ``labels`` is a table (project_type, lang, label); it is filtered to one
    language and de-duplicated on project_type, so it has one row per known
    type, and is broadcast when its row count is small.  Without a table the built-in mapping is used.
    Matching is exact (case and spaces count); NULL type stays NULL.
    """
    if labels is None:
        return merged.withColumn("project_type_pt",
                                 recode(F.col("project_type"), mapping or PROJECT_TYPE_PT))
    lab = (labels.where(F.col("lang") == lang)
           .groupBy("project_type").agg(F.min("label").alias("__label")))
    out = merged.join(broadcast_if_small(lab), "project_type", "left")
    out = out.withColumn("project_type_pt", F.coalesce(F.col("__label"), F.col("project_type")))
    return out.select(*merged.columns, "project_type_pt")
