"""Benchmark decontamination: finds test passages in training texts.

The documents of a shard are indexed together by an FM-index; the windows of
all benchmark items are searched in it at once, their occurrences located,
and overlapping ones merged into spans.  Items are taken in blocks of bounded
size, so the benchmark may grow; the texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.fm_index import FMIndex
from carbonlens.llm.rolling import merge_windows
from carbonlens.sources.tables import read_table

WINDOW_WORDS = 10

# Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARS = 50_000_000

# Words of training text that one index holds, unless one document has more.
SHARD_WORDS = 250_000

# Words are runs of digits, letters a to z (after lower-casing A to Z) and everything beyond ASCII.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class Phrases:
    """All windows of a block of benchmark items, as symbols."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.symbols: dict[bytes, int] = {}
        rows, owners = {}, []
        for k, (_, text) in enumerate(items):
            ids = tuple(self.symbols.setdefault(w, len(self.symbols) + 1) for w in words_of(text))
            for i in range(max(len(ids) - window, 0) + 1 if ids else 0):
                owners.append((rows.setdefault(ids[i:i + window], len(rows)), k))
        self.items = [item_id for item_id, _ in items]
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.rows = np.zeros((len(rows), window), np.int64)
        for i, r in enumerate(rows):
            self.rows[i, window - len(r):] = r
        self.owners = [[] for _ in rows]
        for row, k in owners:
            self.owners[row].append(k)

    def find(self, texts: list[list[bytes]]) -> list[tuple[np.ndarray, list[str]]]:
        """For each text, the words inside any occurrence and the items that occur."""
        lengths = np.array([len(t) for t in texts], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths + 1)])  # a sentinel ends each text
        symbols = np.zeros(starts[-1], np.int64)
        get = self.symbols.get
        for start, text in zip(starts.tolist(), texts):
            symbols[start:start + len(text)] = [get(w, 0) for w in text]
        hit, items = np.zeros(len(symbols), bool), [set() for _ in texts]
        if len(self.rows) and symbols.any():
            index = FMIndex(symbols, len(self.symbols))
            low, high = index.search(self.rows, self.lengths)
            count = high - low
            phrase = np.repeat(np.arange(len(count)), count)
            rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            at = index.locate(rows)
            for n in np.unique(self.lengths[phrase]):
                hit |= merge_windows(at[self.lengths[phrase] == n], int(n), len(symbols))
            text = np.searchsorted(starts, at, side="right") - 1
            for t, p in np.unique(np.stack([text, phrase]), axis=1).T.tolist():
                items[t].update(self.owners[p])
        return [(hit[s:s + n], [self.items[k] for k in found]) for s, n, found in zip(starts, lengths, items)]


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a shard at a time, as split words take far more memory than text."""
    held, size = [], 0
    for text in texts:
        words = words_of(text)
        if size and size + len(words) > SHARD_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    yield held


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to documents what they share with a benchmark.

    A benchmark item's windows are its runs of `window` words, or the whole
    item if it is shorter; items without words match nothing.  Null texts
    have no words.  All rows and columns pass through, with n_words, spans
    (word positions inside occurrences, merged, end exclusive) and items (the
    item_ids that occur, as sorted strings; a null id is empty); columns of these names are
    replaced.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    out = docs.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("bigint"), "spans": F.array().cast("array<array<bigint>>"),
        "items": F.array().cast("array<string>")})
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])

        def run(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            phrases = Phrases(sent.value, window)
            for batch in batches:
                n_words, spans, found = [], [], []
                old = zip(batch["spans"], batch["items"])
                for words in _shards(batch["text"]):
                    for (hit, ids), (old_spans, old_items) in zip(phrases.find(words), old):
                        for a, z in old_spans:
                            hit[a:z] = True
                        n_words.append(len(hit))
                        spans.append(np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2).tolist())
                        found.append(sorted({*old_items, *ids}))
                yield batch.assign(n_words=n_words, spans=spans, items=found)

        out = out.mapInPandas(run, out.schema)
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of the benchmark, with their own columns."""
    own = docs.columns
    # The text travels once, beside the other columns.
    others = F.struct(F.lit(True).alias("_row"), *[c for c in own if c != "text"])
    marked = find_contamination(docs.select(others.alias("row"), "text"), benchmark, window)
    return marked.where(F.size("spans") == 0).select([F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in own])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside passages of the benchmark, and of which items."""
    found = find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
