"""Near-duplicate documents: a Jaccard join on word shingles by universe partitioning.

Sets of similar size fall into a common size band, which bounds how many
shingles a linked pair can differ in.  A band splits the universe of shingles
into more segments than that bound, so a linked pair agrees in some segments.
Each document therefore indexes its subset of every segment, and in bands
where that is cheaper the subsets with one shingle left out as well, for half
the segments.  There are a few segments more than needed, and small sets of a
band differ in fewer, so each document ignores its most frequent signatures
and a pair still shares several of the others.  Candidates whose sketches are
not too far apart are verified exactly, and linked documents form components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.llm import rolling
from carbonlens.operators.lookup import broadcast_if_small
from carbonlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# What a signature that many unrelated documents share costs, in signatures written.
DULL_COST = 20
_BANDS = 64
# Wide enough to tell edits of one text that are too far apart from those that link.
_SKETCH = [f"bits_{k}" for k in range(16)]


def shingles(text: str | None, width: int, powers: rolling.Powers) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, in lower case; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    starts, ends = rolling.word_bounds(words)
    width = min(width, len(words))
    sums = rolling.prefix_hashes(b" ".join(words), powers)
    return np.unique(rolling.span_hashes(sums, starts[:len(words) - width + 1], ends[width - 1:], powers))


@cache
def size_bands(percent: int) -> list[tuple[int, int, int, int, bool]]:
    """Size bands such that each pair of similar sets fits into one of them.

    Gives the least and largest size, the number of segments, how many
    signatures a pair shares beyond the first, and whether one-deletion subsets
    are indexed: whichever way is cheaper by the signatures written and those
    with so few shingles that many documents share them.
    """
    bands, low = [], 1
    while len(bands) < _BANDS:
        high = max(7 * low // 4, low + 1)
        differ = 2 * high * (100 - percent) // (100 + percent)
        spare = 1 + differ // 6

        def cost(segments: int, deletions: bool) -> float:
            each = (low + high) / 2 / segments
            dull = segments * math.exp(-each) * (1 + each + deletions * each**2 / 2)
            return segments + deletions * (low + high) / 2 + DULL_COST * max(dull - spare, 0)

        exact, halved = differ + 1 + spare, differ // 2 + 1 + spare
        deletions = cost(halved, True) < cost(exact, False)
        bands.append((low, high, halved if deletions else exact, spare, deletions))
        low = -(-(high + 1) * percent // 100)
    return bands


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """All signatures of a set; the lowest six bits hold the band."""
    found = []
    for band, (low, high, segments, _, deletions) in enumerate(size_bands(percent)):
        if not low <= len(hashes) <= high:
            continue
        segment = (hashes % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        sums = np.concatenate([[np.uint64(0)], np.cumsum(rolling.mix(hashes[order]), dtype=np.uint64)])
        ends = np.cumsum(np.bincount(segment, minlength=segments))
        whole = sums[ends] - sums[np.concatenate([[0], ends[:-1]])]
        salt = rolling.mix(np.arange(1, segments + 1, dtype=np.uint64) * np.uint64(_BANDS) + np.uint64(band))
        sigs = whole + salt
        if deletions:
            sigs = np.concatenate([sigs, sigs[segment] - rolling.mix(hashes)])
        found.append(np.unique(rolling.mix(sigs)) >> np.uint64(16 + 6) << np.uint64(6) | np.uint64(band))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shared_signatures(spare: int) -> int:
    """How many signatures a pair must share besides those that either document ignores."""
    return 1 + spare // 4


def parity_sketch(hashes: np.ndarray) -> list[int]:
    """Which bins hold an odd number of hashes: sets that differ in d members differ in at most d bins."""
    bins = (rolling.mix(hashes) >> np.uint64(32)) % np.uint64(64 * len(_SKETCH))
    odd = np.bincount(bins.astype(np.int64), minlength=64 * len(_SKETCH)) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _per_text(docs: DataFrame, schema: str, rows_of) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = rolling.Powers()
        for batch in batches:
            yield rows_of(batch["doc_id"], [lambda t=t: shingles(t, SHINGLE_WORDS, powers) for t in batch["text"]])
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def _describe(ids: pd.Series, sets: list) -> pd.DataFrame:
    rows = [(len(h), int(rolling.mix(h).sum(dtype=np.uint64).view(np.int64)), *parity_sketch(h))
            for h in (s() for s in sets)]
    return pd.DataFrame(rows, columns=["n_shingles", "content", *_SKETCH]).assign(doc_id=ids.array)


def _index(ids: pd.Series, sets: list) -> pd.DataFrame:
    found = [signatures(s(), SIMILAR_PERCENT).view(np.int64) for s in sets]
    return pd.DataFrame({"sig": np.concatenate([np.empty(0, np.int64), *found]),
                         "doc_id": ids.repeat([len(f) for f in found]).array})


def _hashes(ids: pd.Series, sets: list) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": ids, "hashes": [s().view(np.int64) for s in sets]})


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id and component_id, the smallest doc_id reachable by links (a, b).

    Each round takes the smallest label among neighbours, then the label's own label.
    """
    links = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = nodes.select("doc_id", F.col("doc_id").alias("component_id")).checkpoint()
    while True:
        near = (links.join(labels, links["b"] == labels["doc_id"]).groupBy(F.col("a").alias("doc_id"))
                .agg(F.min("component_id").alias("near")))
        step = labels.join(near, "doc_id", "left").select(
            "doc_id", F.least("component_id", "near").alias("to"), F.col("component_id").alias("was"))
        own = labels.select(F.col("doc_id").alias("to"), F.col("component_id").alias("further"))
        new = step.join(own, "to").select("doc_id", F.least("to", "further").alias("component_id"), "was").checkpoint()
        labels = new.drop("was")
        if new.where("component_id <> was").isEmpty():
            return labels


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and sketches allow the similarity: a bound on the members in one set only."""
    size = lambda k: F.col(f"{k}.n_shingles")
    bins = sum(F.bit_count(F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))) for k in _SKETCH)
    differ = F.greatest(F.abs(size(a) - size(b)), bins)
    return differ * (100 + SIMILAR_PERCENT) <= (size(a) + size(b)) * (100 - SIMILAR_PERCENT)


def _plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches (doc_id, sketch) allow the similarity."""
    side = lambda k: sketches.select(F.col("doc_id").alias(k), F.col("sketch").alias(f"sketch_{k}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link("sketch_a", "sketch_b"))
            .select("a", "b"))


def _sharing_enough(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of rows (a, b, sig) that share as many signatures of a band as links do."""
    return (pairs.groupBy("a", "b", _band().alias("band")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= _least_shared()).select("a", "b").distinct())


def _band() -> Column:
    return F.col("sig").bitwiseAND(_BANDS - 1).cast("int")


def _of_band(value) -> Column:
    """What `value` gives for the size band that the column `band` names."""
    return F.get(F.array(*[F.lit(int(value(*b))).cast("bigint") for b in size_bands(SIMILAR_PERCENT)]), F.col("band"))


def _least_shared() -> Column:
    return _of_band(lambda low, high, segments, spare, deletions: shared_signatures(spare))


def _ignored(size: Column) -> Column:
    """How many of its most frequent signatures a set of this size can ignore in the column `band`.

    The set and the largest one it can link with differ in so many shingles,
    each of which spoils one segment, or half of one where deletions are indexed.
    """
    largest = F.least(_of_band(lambda low, high, *_: high), F.floor(size * 100 / SIMILAR_PERCENT))
    spoils = _of_band(lambda low, high, segments, spare, deletions: 1 + deletions)
    spoilt = F.floor((size + largest) * (100 - SIMILAR_PERCENT) / ((100 + SIMILAR_PERCENT) * spoils))
    return (_of_band(lambda low, high, segments, *_: segments) - spoilt - _least_shared()).cast("int")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    pairs = pairs.checkpoint()
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _per_text(docs.join(broadcast_if_small(named), "doc_id", "left_semi"),
                     "doc_id bigint, hashes array<bigint>", _hashes).dropDuplicates(["doc_id"])
    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("hashes").alias(f"set_{k}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(100 * both >= SIMILAR_PERCENT * (F.size("set_a") + F.size("set_b") - both))
            .select("a", "b").checkpoint())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every document (doc_id, text).

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; a component is what links connect, named by
    its smallest doc_id.  Null and empty texts have no shingles and link with
    nothing, nor do rows without a doc_id.  Rows that repeat a doc_id count as
    one document.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    every = _per_text(docs, ", ".join(f"{c} bigint" for c in ["n_shingles", "content", *_SKETCH, "doc_id"]),
                      _describe).checkpoint()
    some = every.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = some.groupBy("n_shingles", "content").agg(F.min("doc_id").alias("first"))
    same = some.join(first, ["n_shingles", "content"]).select("doc_id", "first").distinct().checkpoint()

    # Equal sets need one search between them.
    distinct = docs.where("doc_id IS NOT NULL").join(
        broadcast_if_small(same.where("doc_id <> first").select("doc_id")), "doc_id", "left_anti")
    index = _per_text(distinct, "sig bigint, doc_id bigint", _index)
    by_sig = Window.partitionBy("sig")
    by_use = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "sig")))
    sketches = some.dropDuplicates(["doc_id"]).select("doc_id", F.struct("n_shingles", *_SKETCH).alias("sketch"))
    members = (index.withColumn("n", F.count("*").over(by_sig)).where("n > 1")
               .groupBy("doc_id", _band().alias("band")).agg(by_use.alias("sigs"))
               .join(sketches, "doc_id").withColumn("ignored", _ignored(F.col("sketch.n_shingles")))
               .where(F.size("sigs") >= F.col("ignored") + _least_shared())
               .select("doc_id", "sketch", F.slice("sigs.sig", F.col("ignored") + 1, F.size("sigs")).alias("sigs"))
               .checkpoint())
    sketches = members.select("doc_id", "sketch").dropDuplicates(["doc_id"]).checkpoint()

    # Most links show between a family's first document and the others.
    led = (members.select(F.col("doc_id").alias("b"), F.explode("sigs").alias("sig"))
           .withColumn("a", F.min("b").over(by_sig)).where("a < b"))
    links = _verified(_plausible(_sharing_enough(led), sketches), distinct)
    labels = components(sketches, links)

    # What is still apart meets everyone that shares its signatures; only pairs with close sketches become rows.
    apart = (members.join(labels, "doc_id").select("doc_id", "component_id", F.explode("sigs").alias("sig"))
             .withColumn("least", F.min("component_id").over(by_sig))
             .withColumn("most", F.max("component_id").over(by_sig)).where("least < most").drop("least", "most")
             .join(sketches, "doc_id"))
    a, b = apart.alias("a"), apart.alias("b")
    met = a.join(b, (F.col("a.sig") == F.col("b.sig")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                 & (F.col("a.component_id") != F.col("b.component_id")) & _may_link("a.sketch", "b.sketch"))
    more = _verified(_sharing_enough(met.select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.sig").alias("sig"))), distinct)
    if not more.isEmpty():
        labels = components(labels.select("doc_id"), links.union(more))
    found = same.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "doc_id", F.coalesce("component_id", "first").alias("component_id"))
    return every.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without those that have a near duplicate of smaller doc_id in their component.

    Of rows that repeat a doc_id any one stays; rows without a
    doc_id all stay.
    """
    later = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    left = docs.join(broadcast_if_small(later), "doc_id", "left_anti").select(docs.columns)
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return left.withColumn("_alone", alone).dropDuplicates(["doc_id", "_alone"]).drop("_alone")


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
