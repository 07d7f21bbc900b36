"""Secret scanning: fixed patterns, and random strings told apart by Markov models.

Patterns find assigned passwords, access keys and long hexadecimal strings.
A second look takes every other long run of key characters and compares two
character-pair models, one of random strings and one of ordinary
identifiers: a run that the first explains clearly better is reported too.
The models are trained from labelled samples of the corpus.  All of it is
column expressions on the text, so each document is handled where it lies.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.sources.tables import read_table

# Kinds of secret in the order that breaks ties: name, pattern, the group
# whose length counts, its least length.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
BASE_KINDS = (
    ("assign", ASSIGNED, 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)

# Strings of which a text must hold one, in lower case, before the costly search for assignments.
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# A long run of key characters.  A name like "secret" and a sign end one run
# and start the next, so that a key is judged without the words it is glued to.
_NAMED = r"(?i:password|passwd|secret|token|api_?key)[_/=-]"
RANDOM = rf"(?:(?<![A-Za-z0-9+/_=-])|(?<={_NAMED}))(?:(?!{_NAMED})[A-Za-z0-9+/_=-]){{20,}}+"

# Words that may be or hold secrets, which don't train the model of ordinary strings.
CONTAINS_BASE = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

# Mean log-likelihood ratio per character pair from which a run counts as
# random, and the distinct characters that it must have.
LEAST_RATIO = 0.7
LEAST_DISTINCT = 10

# Documents, about, whose strings train the models.
TRAINING_DOCUMENTS = 2_000

# Key characters have codes from "+" to "z".
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1


def _pairs(token: Column) -> Column:
    """Each neighbouring pair of key characters as one number."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - _FIRST)
    n = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), lambda a, b: a * _CODES + b)


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random strings against ordinary ones.

    Takes token (key characters only) and random (its label).  Pairs are
    smoothed by how common their second character is, so without samples
    every ratio is 0.  Null tokens and labels are ignored.
    """
    counts = np.zeros((2, _CODES, _CODES))
    found = (samples.where(F.col("token").isNotNull() & F.col("random").isNotNull())
             .select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
             .where(F.col("pair").between(0, _CODES**2 - 1)).groupBy("random", "pair").count())
    for r in found.collect():  # at most two rows a pair
        counts[int(r["random"])].flat[r["pair"]] = r["count"]
    second = counts.sum(axis=1, keepdims=True) + 1
    smooth = counts + _CODES * second / second.sum(axis=2, keepdims=True)
    likely = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    return (likely[1] - likely[0]).ravel().tolist()


def labelled_samples(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Strings of about `documents` texts: what the patterns catch is random, other long words are not.

    Digits of access keys and hexadecimal strings alone would teach a narrow
    alphabet, so random strings come from assigned values as well.
    """
    share = min(1.0, documents / max(docs.count(), 1))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < round(share * 1_000_000)).select("text")
    caught = F.concat(*[F.filter(F.regexp_extract_all("text", F.lit(p), F.lit(g)),
                                 lambda t, n=n: F.length(t) >= n) for _, p, g, n in BASE_KINDS])
    words = F.filter(F.split("text", r"[^A-Za-z0-9+/_=-]+"),
                     lambda w: (F.length(w) >= 6) & ~w.rlike(CONTAINS_BASE) & ~w.rlike("[0-9]"))
    return (some.select(F.explode(caught).alias("token"), F.lit(True).alias("random"))
            .unionByName(some.select(F.explode(words).alias("token"), F.lit(False).alias("random"))))


def _with_spans(df: DataFrame, name: str, order: int, pattern: str, group: int, keep,
                possible: Column | None = None) -> DataFrame:
    """Add column `name`: an array of (start, order, end) for the matches that `keep` accepts.

    `keep` sees the matched group; `possible` says cheaply whether a text can have matches.

    The text between matches and the matches themselves alternate, so their
    lengths give the positions, in code points.
    """
    lengths = F.zip_with("_gaps", "_hits", lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit["hit"]).alias("length"), keep(hit["value"]).alias("keep")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind"), (begin + m["length"]).alias("end"))
        return F.struct((begin + m["length"]).alias("at"),
                        F.when(m["keep"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    every = F.arrays_zip(F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all("_text", F.lit(pattern), F.lit(group)).alias("value"))
    gaps = F.split("_text", pattern, -1)
    return (df.withColumn("_gaps", gaps if possible is None else F.when(possible, gaps))
            .withColumn("_hits", F.when(F.size("_gaps") > 1, every))
            .withColumn(name, F.when(F.size("_gaps") > 1, F.aggregate(
                F.filter(lengths, lambda m: m["length"].isNotNull()), start, step, lambda done: done["spans"]))
                .otherwise(start["spans"]))
            .drop("_gaps", "_hits"))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add column secrets to documents: an array of (start, kind, end) in text order.

    Positions count code points, the end is exclusive and kind is 0 to 3 for
    assign, access, hex and random.  Within a kind matches are leftmost and
    don't overlap; kinds may overlap each other, but a random run never
    overlaps a match of the patterns.  A null or empty text has no secrets.
    All columns and rows pass through.
    """
    found = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    lower = F.lower("_text")
    possible = {"assign": reduce(or_, [lower.contains(w) for w in ASSIGNED_WORDS]),
                "access": F.contains("_text", F.lit("AKIA"))}
    for order, (name, pattern, group, least) in enumerate(BASE_KINDS):
        found = _with_spans(found, f"_{name}", order, pattern, group,
                            lambda v, n=least: F.length(v) >= n, possible.get(name))
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")

    def is_random(run: Column) -> Column:
        ratio = F.aggregate(_pairs(run), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
        varied = F.size(F.array_distinct(F.split(run, ""))) >= LEAST_DISTINCT
        return varied & (ratio >= LEAST_RATIO * (F.length(run) - 1))

    found = _with_spans(found, "_random", len(BASE_KINDS), RANDOM, 0, is_random)
    kinds = [f"_{name}" for name, *_ in BASE_KINDS]
    apart = F.filter("_random", lambda r: ~F.exists("_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (found.withColumn("_base", F.concat(*kinds)).withColumn("secrets", F.array_sort(F.concat("_base", apart)))
            .drop("_text", "_base", "_random", *kinds))


def describe_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in BASE_KINDS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, ratios: list[float], mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in text by `mark`; overlapping secrets become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring("text", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["kept"], F.array(between, F.lit(mark))))
                        .otherwise(done["kept"]).alias("kept"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["kept"], ""), F.substring("text", done["at"] + 1, F.length("text")))

    return (find_secrets(docs, ratios)
            .withColumn("text", F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, finish))
                        .otherwise(F.col("text"))).drop("secrets"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_markov(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(describe_spans(F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))), 256)
                        .alias("base_sha256"),
                        describe_spans(F.col("secrets")).alias("spans"))
