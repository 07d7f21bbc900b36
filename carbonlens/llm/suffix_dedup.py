"""Removal of byte strings that an earlier document already has, by a sampled suffix array.

Suffixes are sampled at anchors: equal strings of `length` bytes hold the same
anchor, so they meet wherever suffixes are grouped by their leading bytes.
Spark range-partitions the sampled suffixes by those bytes with sampled
splitters, each bucket sorts its strings by multikey quicksort, and equal
neighbours show which document had a string first.  Buckets end where the
leading bytes change, so no equal strings lie on both sides of a boundary.
Where too many suffixes share their leading bytes for one bucket, as around a
line that most documents have, their strings are grouped one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.llm import rolling
from carbonlens.operators.lookup import broadcast_if_small
from carbonlens.sources.tables import read_table

STRING_BYTES = 50
ANCHOR_BYTES = 16

# Stretches that a bucket sorts at once, and the most that may share an anchor there.
SORTED_STRETCHES = 50_000


def _anchors(data: bytes, length: int, part: int, powers: rolling.Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all parts, and the anchor of each string of `length` bytes."""
    at = np.arange(len(data) - part + 1)
    parts = rolling.span_hashes(rolling.prefix_hashes(data, powers), at, at + part, powers) >> np.uint64(16)
    return parts, rolling.anchor_of_windows(parts, length - part + 1)


def _anchor_rows(docs: DataFrame, length: int, part: int) -> DataFrame:
    """The anchors of each document, and how many stretches each stands for there."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = rolling.Powers()

        def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
            a = _anchors(text.encode(), length, part, powers)[1]
            return np.unique(a[np.append(True, a[1:] != a[:-1])], return_counts=True)
        for batch in batches:
            found = [counted(t) for t in batch["text"]]
            yield pd.DataFrame({"anchor": np.concatenate([np.empty(0, np.uint64), *[a for a, _ in found]]).view(np.int64),
                                "doc_id": batch["doc_id"].repeat([len(a) for a, _ in found]).array,
                                "n": np.concatenate([np.empty(0, np.int64), *[n for _, n in found]])})
    return docs.mapInPandas(run, "anchor bigint, doc_id bigint, n int")


def _stretches(docs: DataFrame, length: int, part: int) -> DataFrame:
    """Text around each shared anchor: all strings of `length` bytes that the anchor stands for."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = rolling.Powers()
        for batch in batches:
            rows = []
            for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["anchors"]):
                if shared is None or not len(shared):
                    continue
                data = text.encode()
                parts, anchors = _anchors(data, length, part, powers)
                use = np.isin(anchors, np.asarray(shared, np.int64).view(np.uint64))
                first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                last = np.append(first[1:], len(anchors))
                first, last = first[use[first]], last[use[first]]
                near = parts[first[:, None] + np.arange(length - part + 1)] == anchors[first][:, None]
                lead = first + near.argmax(axis=1)
                rows += [(data[p:p + part], data[a:b + length - 1], doc_id, a)
                         for p, a, b in zip(lead.tolist(), first.tolist(), last.tolist())]
            yield pd.DataFrame(rows, columns=["lead", "stretch", "doc_id", "start"])
    return docs.mapInPandas(run, "lead binary, stretch binary, doc_id bigint, start bigint")


def sort_strings(data: bytes, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings data[i:i + length] and the first place of each group of equal ones.

    Multikey quicksort on eight bytes at a time: after each key only strings
    that still tie are sorted further.  `length` is at least 8.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    tied = np.arange(len(at))
    for k in [*range(0, length - 8, 8), length - 8]:
        key = words[at[order[tied]] + k].astype(np.uint64)
        inner = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][inner], key[inner]
        new = np.flatnonzero(np.append(True, (np.diff(group[tied]) != 0) | (key[1:] != key[:-1]))[:len(tied)])
        sizes = np.diff(new, append=len(tied))
        group[tied] = np.repeat(tied[new], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
    return order, np.flatnonzero(group == np.arange(len(at)))


def _earlier_spans(stretches: DataFrame, length: int) -> DataFrame:
    """Strings of stretches that an earlier document has: doc_id, and where each run of them begins (a) and ends (b).

    Each stretch is shuffled once, with its place; a bucket sorts equal stretches once.
    """
    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        text, texts = pd.factorize(rows["stretch"])
        doc, texts = rows["doc_id"].to_numpy(), texts.tolist()
        first, latest = np.full(len(texts), doc.max()), np.full(len(texts), doc.min())
        np.minimum.at(first, text, doc)
        np.maximum.at(latest, text, doc)
        sizes = np.array([len(t) for t in texts])
        counts = sizes - length + 1
        base = np.cumsum(sizes) - sizes
        begin = np.cumsum(counts) - counts
        of = np.repeat(np.arange(len(texts)), counts)
        inside = np.arange(counts.sum()) - begin[of]
        order, groups = sort_strings(b"".join(texts), base[of] + inside, length)
        owner = np.empty(len(of), np.int64)
        owner[order] = np.repeat(np.minimum.reduceat(first[of[order]], groups), np.diff(groups, append=len(of)))
        edge = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (owner[1:] != owner[:-1])))
        end = np.append(edge[1:], len(of))
        told = owner[edge] < latest[of[edge]]
        edge, end = edge[told], end[told]
        runs = pd.DataFrame({"text": of[edge], "a": inside[edge], "b": inside[edge] + end - edge + length - 1, "owner": owner[edge]})
        found = pd.DataFrame({"text": text, "doc_id": doc, "start": rows["start"].to_numpy()}).merge(runs, on="text")
        found = found[found["owner"] < found["doc_id"]]
        return pd.DataFrame({"doc_id": found["doc_id"], "a": found["start"] + found["a"], "b": found["start"] + found["b"]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            waiting.append(batch)
            if sum(map(len, waiting)) >= SORTED_STRETCHES:
                rows = pd.concat(waiting, ignore_index=True)
                last = rows["lead"].eq(rows["lead"].iloc[-1]).to_numpy()
                if not last.all():
                    yield spans(rows[~last])
                waiting = [rows[last]]
        if waiting:
            yield spans(pd.concat(waiting, ignore_index=True))

    return (stretches.repartitionByRange("lead").sortWithinPartitions("lead")
            .mapInPandas(run, "doc_id bigint, a bigint, b bigint"))


def _common_spans(stretches: DataFrame, length: int) -> DataFrame:
    """Strings of stretches that an earlier document has: doc_id, and where each begins (a) and ends (b).

    Every string is a row of its own, so no task holds all that share an anchor.
    """
    last = F.octet_length("stretch") - length
    strings = (stretches.select("doc_id", "start", "stretch", F.explode(F.sequence(F.lit(0), last)).alias("i"))
               .select("doc_id", (F.col("start") + F.col("i")).alias("a"),
                       F.substring("stretch", F.col("i") + 1, F.lit(length)).alias("string")))
    first = (strings.groupBy("string").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
             .where("owner < latest").select("string", "owner").checkpoint())
    return (strings.join(broadcast_if_small(first), "string").where("owner < doc_id")
            .select("doc_id", "a", (F.col("a") + length).alias("b")))


def remove_earlier_strings(docs: DataFrame, length: int = STRING_BYTES, part: int = ANCHOR_BYTES) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts in a document of smaller doc_id.

    Takes doc_id and text (UTF-8); other columns are ignored.  Strings are
    judged on the input and don't cross documents.  Null texts are empty.
    Rows without a doc_id lose nothing and are nobody's source; rows that
    repeat a doc_id are one document, and lose what any of them would.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (binary: what is left).
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long = docs.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())

    # A whole copy goes entirely, and its strings are in the first copy too.
    texts = long.select("doc_id", F.md5("text").alias("content")).distinct().checkpoint()
    first = texts.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = texts.join(first, "content").where("first < doc_id").select("doc_id", "content").checkpoint()
    single = (long.withColumn("content", F.md5("text"))
              .join(broadcast_if_small(copies), ["doc_id", "content"], "left_anti").select("doc_id", "text"))

    anchors = _anchor_rows(single, length, part)
    by_anchor = Window.partitionBy("anchor")
    is_common = F.col("stretches") > SORTED_STRETCHES
    shared = (anchors.withColumn("uses", F.count("*").over(by_anchor)).withColumn("stretches", F.sum("n").over(by_anchor))
              .where("uses > 1").groupBy(F.col("doc_id").alias("of"))
              .agg(F.collect_list(F.when(~is_common, F.col("anchor"))).alias("anchors"),
                   F.collect_list(F.when(is_common, F.col("anchor"))).alias("common")).checkpoint())
    # An outer join, so that the last join below can use the same shuffle of the texts.
    stretches = _stretches(docs.join(shared, docs["doc_id"] == shared["of"], "left").select("doc_id", "text", "anchors"),
                           length, part)
    spans = _earlier_spans(stretches, length)
    common = shared.where(F.size("common") > 0).select("of", F.col("common").alias("anchors"))
    if not common.isEmpty():
        having = docs.join(common, docs["doc_id"] == common["of"]).select("doc_id", "text", "anchors")
        spans = spans.unionByName(_common_spans(_stretches(having, length, part), length))
    gone = spans.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("a", "b")).alias("gone"))

    @F.pandas_udf("n_removed bigint, n_spans bigint, kept binary")
    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, b in zip(text, starts, ends):
            data = np.frombuffer(t.encode(), np.uint8)
            if a is None or not len(a):
                rows.append((0, 0, data.tobytes()))
                continue
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.minimum(a, len(data)), 1)
            np.add.at(change, np.minimum(b, len(data)), -1)
            lost = np.cumsum(change[:-1]) > 0
            rows.append((int(lost.sum()), int((np.diff(lost, prepend=False) & lost).sum()), data[~lost].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("a"), F.octet_length("text").cast("bigint").alias("b")))
    copied = copies.select(F.col("doc_id").alias("copy"), F.lit(True).alias("is_copy")).distinct()
    lost = F.when(F.col("is_copy"), whole).otherwise(F.col("gone"))
    return (docs.join(gone, docs["doc_id"] == gone["of"], "left")
            .join(broadcast_if_small(copied), F.col("doc_id") == F.col("copy"), "left")
            .withColumn("gone", lost)
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
                    cut("text", F.col("gone.a"), F.col("gone.b")).alias("left"))
            .select("doc_id", "n_bytes", "left.*"))


def earlier_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 50-byte strings of earlier ones: counts and a digest of what is left."""
    return remove_earlier_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
