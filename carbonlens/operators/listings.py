"""Projects that seem to be listed twice under different ids."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.operators.audit import latest_listing

register_pickle_by_value(sys.modules[__name__])

LEAST_LETTERS = 10
_PRIME = (1 << 31) - 1
_BASES = (1_000_003, 998_244_353)


def plain_letters_and_digits(name: str) -> tuple[str, str]:
    """The letters of a name, in lower case and without accents, and its digits."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M")).lower()
    return "".join(filter(str.isalpha, plain)), "".join(filter(str.isdecimal, plain))


@lru_cache(maxsize=64)
def _powers(base: int, size: int) -> np.ndarray:
    return np.array([pow(base, k, _PRIME) for k in range(size)], np.int64)


def shortened_hashes(letters: str) -> np.ndarray:
    """Distinct hashes of a text and of every text that dropping one of its letters gives.

    Two texts within one inserted, dropped or replaced letter share a hash.
    """
    codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32).astype(np.int64)
    hashes = np.zeros(len(codes) + 1, np.int64)
    for base in _BASES:
        powers = _powers(base, 1 << (len(codes) + 1).bit_length())
        here, moved = codes * powers[1:len(codes) + 1] % _PRIME, codes * powers[:len(codes)] % _PRIME
        before = np.concatenate([[0], np.cumsum(here)])
        after = np.concatenate([np.cumsum(moved[::-1])[::-1][1:], [0, 0]])[:len(codes) + 1]
        hashes = hashes << 31 | (before + after) % _PRIME
    return np.unique(hashes)


def double_listings(projects: DataFrame) -> DataFrame:
    """Pairs of project ids with one country and names that differ by at most one letter.

    Takes prepared projects; the last listing of an id counts.  Names are
    compared by their letters, without case and accents, and their digits
    must be equal.  Names with fewer than 10 letters and null countries
    match nothing.  Candidates share a hash of their letters with at most
    one dropped, so common beginnings of names don't bring rows together;
    equal names are compared once however often they occur.
    """
    @F.pandas_udf("letters string, digits string, hashes array<bigint>")
    def read(names: pd.Series) -> pd.DataFrame:
        parts = [plain_letters_and_digits(n) for n in names]
        return pd.DataFrame({"letters": [p[0] for p in parts], "digits": [p[1] for p in parts],
                             "hashes": [shortened_hashes(p[0]) for p in parts]})

    listed = (latest_listing(projects, "name", "country", "co2_reduced").where("name IS NOT NULL AND country IS NOT NULL")
              .withColumn("_read", read("name")).select("*", "_read.*").drop("_read")
              .where(F.length("letters") >= LEAST_LETTERS)
              .withColumn("spelling", F.xxhash64("country", "digits", "letters")).checkpoint())
    spellings = (listed.dropDuplicates(["spelling"])
                 .select("spelling", F.explode("hashes").alias("hash"), F.xxhash64("country", "digits").alias("place")))
    # Sizes are estimated without the exploded hashes, so Spark would take these tables for small ones and broadcast them.
    other = spellings.withColumnRenamed("spelling", "spelling_b").hint("merge")
    near = (spellings.withColumnRenamed("spelling", "spelling_a").join(other, ["place", "hash"])
            .where("spelling_a < spelling_b").select("spelling_a", "spelling_b").distinct())
    same = listed.groupBy("spelling").count().where("count > 1").select(
        F.col("spelling").alias("spelling_a"), F.col("spelling").alias("spelling_b"))
    side = lambda end: listed.drop("hashes").withColumnsRenamed({c: f"{c}_{end}" for c in listed.columns}).hint("merge")
    first = F.col("project_id_a") < F.col("project_id_b")
    pairs = (near.unionByName(same).join(side("a"), "spelling_a").join(side("b"), "spelling_b")
             .where((F.col("spelling_a") != F.col("spelling_b")) | first)
             .where("country_a = country_b AND digits_a = digits_b")
             .where(F.levenshtein("letters_a", "letters_b", 1) >= 0))
    pick = lambda column, when_first, when_last: F.when(first, F.col(f"{column}_{when_first}")).otherwise(
        F.col(f"{column}_{when_last}")).alias(f"{column}_{when_first}")
    return pairs.select(pick("project_id", "a", "b"), pick("project_id", "b", "a"), pick("name", "a", "b"),
                        pick("name", "b", "a"), F.col("country_a").alias("country"),
                        F.least("co2_reduced_a", "co2_reduced_b").alias("co2_at_risk"))
