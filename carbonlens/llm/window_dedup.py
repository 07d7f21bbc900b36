"""Removal of word windows that occur more than once in a corpus.

Every window of `window` consecutive words gets a Rabin-Karp hash; Spark
counts the hashes, and repeated windows merge into maximal removal
intervals.  Counting in two steps keeps the shuffle small: equal windows hold
the same anchor (the part with the smallest hash), and a window whose anchor
occurs once in the corpus can't repeat, so only the other windows are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm import rolling
from carbonlens.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 12


def _windows(text: str | None, window: int, part: int, powers: rolling.Powers):
    """Words of a text, hashes of its parts and the anchor and hash of each window (None if too short)."""
    words = (text or "").encode().split()
    if len(words) < window:
        return words, None, None, None
    starts, ends = rolling.word_bounds(words)
    sums = rolling.prefix_hashes(b" ".join(words), powers)
    n = len(words)
    parts = rolling.span_hashes(sums, starts[:n - part + 1], ends[part - 1:], powers)
    anchors = rolling.anchor_of_windows(parts, window - part + 1)
    return words, parts, anchors, lambda at: rolling.span_hashes(sums, starts[at], ends[at + window - 1], powers)


def _counted(docs: DataFrame, per_text: Callable) -> DataFrame:
    """Rows of value, doc_id and times from ``per_text(row, powers) -> (values, times)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = rolling.Powers()
        for batch in batches:
            found = [per_text(row, powers) for row in batch.itertuples(index=False)]
            sizes = [len(values) for values, _ in found]
            if sum(sizes):
                yield pd.DataFrame({
                    "value": np.concatenate([v for v, _ in found]).view(np.int64),
                    "doc_id": batch["doc_id"].repeat(sizes).array,
                    "times": np.concatenate([t for _, t in found]).astype(np.int32)})
    return docs.mapInPandas(run, "value bigint, doc_id bigint, times int")


def _repeated(counted: DataFrame, name: str) -> DataFrame:
    """By doc_id, the array `name` of its values that occur more than once in all documents."""
    often = counted.groupBy("value").agg(F.sum("times").alias("n")).where("n > 1").select("value")
    return (counted.select("value", "doc_id").join(often, "value", "left_semi")
            .groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("value").alias(name)))


def _values(found) -> np.ndarray:
    return np.asarray(found if found is not None else [], dtype=np.int64).view(np.uint64)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, part: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id, text and repeated: the hashes of the document's windows that also start elsewhere.

    Words are what ASCII white space separates.  Elsewhere includes the same
    document and repeated rows.  Documents without such windows have null.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def anchors_of(row, powers):
        _, parts, anchors, _ = _windows(row.text, window, part, powers)
        if parts is None:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        values, times = np.unique(parts, return_counts=True)
        chosen = np.unique(np.searchsorted(values, anchors))
        return values[chosen], times[chosen]

    def windows_of(row, powers):
        shared = _values(row.anchors)
        if not len(shared):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        _, _, anchors, window_hashes = _windows(row.text, window, part, powers)
        if anchors is None:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        return np.unique(window_hashes(np.flatnonzero(np.isin(anchors, shared))), return_counts=True)

    attach = lambda found, name: (docs.join(found, docs["doc_id"].eqNullSafe(found["of"]), "left")
                                  .select("doc_id", "text", name))
    shared = _repeated(_counted(docs, anchors_of), "anchors").checkpoint()
    return attach(_repeated(_counted(attach(shared, "anchors"), windows_of), "repeated"), "repeated")


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, part: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every word that lies in a window which also starts elsewhere.

    Takes doc_id and text; other columns are ignored.  Windows are judged on
    the input, so all copies of a passage go.  Returns doc_id, n_words,
    n_removed, kept (the remaining words joined by one space) and spans (the
    maximal removed runs as word positions, end exclusive).  Null and empty
    texts have no words; a text shorter than a window stays whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = rolling.Powers()
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                repeated, spans = _values(row.repeated), []
                words = (row.text or "").encode().split()
                n = len(words)
                if len(repeated) and n >= window:
                    _, _, anchors, window_hashes = _windows(row.text, window, part, powers)
                    hit = np.flatnonzero(np.isin(window_hashes(np.arange(len(anchors))), repeated))
                    gone = rolling.merge_windows(hit, window, n)
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    spans = edges.reshape(-1, 2).tolist()
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((row.doc_id, n, n - len(words), b" ".join(words).decode(), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept", "spans"])
    return repeated_windows(docs, window, part).mapInPandas(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept string, spans array<array<bigint>>")


def repeated_windows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 35-word windows that repeat: counts and a digest of what is left."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
