"""Exact top-k search by inner product over an impact-ordered index.

Vectors are spread over shards of bounded size.  A shard's index groups, for
each dimension, the vectors by quantised value.  A query takes these segments
in the order of what they can add to a score, and stops once the vectors that
may still be among the best are proven to be few; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from carbonlens.sources.tables import read_table

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 1_000


class ImpactIndex:
    """Vectors of one shard (rows of integers), with postings by dimension and quantised value."""

    STEP = 16  # values that share a segment
    PARTS = 10  # points at which a query looks whether it may stop

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        level = vectors // self.STEP
        low, self.dims = level.min(), vectors.shape[1]
        key = ((level - low) + np.arange(self.dims) * (level.max() - low + 1)).ravel(order="F")
        order = np.argsort(key, kind="stable")
        found, first = np.unique(key[order], return_index=True)
        self.postings = (order % len(vectors)).astype(np.int32)
        self.first, self.sizes = first, np.diff(first, append=len(order))
        self.dim, self.level = np.divmod(found, level.max() - low + 1)
        self.level += low

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the k best (none of `skip`), with exact scores."""
        q = query[self.dim]
        most = np.maximum(q * self.level * self.STEP, q * (self.level * self.STEP + self.STEP - 1))
        least = np.full(self.dims, np.iinfo(np.int64).max)
        np.minimum.at(least, self.dim, most)
        gain = most - least[self.dim]
        order = np.argsort(-gain, kind="stable")
        scores = np.full(len(self.vectors), least.sum())
        ends = np.searchsorted(np.cumsum(self.sizes[order]), np.linspace(0, len(self.postings), self.PARTS + 1)[1:])
        done = 0
        for end in np.minimum(ends + 1, len(order)):
            part = order[done:end]
            if len(part):
                sizes = self.sizes[part]
                at = np.arange(sizes.sum()) + np.repeat(self.first[part] - np.cumsum(sizes) + sizes, sizes)
                scores += np.bincount(self.postings[at], np.repeat(gain[part], sizes), len(scores)).astype(np.int64)
            done = end
            rest = np.zeros(self.dims, np.int64)  # what a dimension can still add
            np.maximum.at(rest, self.dim[order[done:]], gain[order[done:]])
            likely = np.argpartition(-scores, min(4 * k + len(skip), len(scores) - 1))[:4 * k + len(skip)]
            exact = np.sort(self.vectors[likely[~np.isin(likely, skip)]] @ query)[::-1]
            bar = exact[k - 1] if len(exact) >= k else np.iinfo(np.int64).min
            possible = np.flatnonzero(scores + rest.sum() >= bar)
            if len(possible) <= 20 * k or done == len(order):
                break
        possible = possible[~np.isin(possible, skip)]
        return possible, self.vectors[possible] @ query


def top_k(vectors: DataFrame, queries: DataFrame, k: int, n_vectors: int, n_queries: int) -> DataFrame:
    """The k vectors with the highest inner product for each query, other than the query's own row.

    Both tables have id (unique) and v (an array of whole numbers; a shorter
    one counts as filled with zeros); other columns are ignored.  Every block
    of queries meets every shard of vectors in a task of its own.  Ties go to
    the smaller id.  Returns query_id, rank (from 1), id and score; fewer than
    k rows where there are fewer vectors, none for an empty table.
    """
    shards, blocks = -(-n_vectors // SHARD_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "v", deal(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("id", "v", deal(blocks).alias("block"), every(shards).alias("shard"))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(found) and len(asked):
            width = max(map(len, [*found["v"], *asked["v"]])) or 1
            stack = lambda vs: np.stack([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vs])
            ids, index = found["id"].to_numpy(), ImpactIndex(stack(found["v"]))
            for query_id, query in zip(asked["id"], stack(asked["v"])):
                at, scores = index.search(query, k, np.flatnonzero(ids == query_id))
                for i in np.lexsort((ids[at], -scores))[:k]:
                    rows.append((query_id, ids[at[i]], scores[i]))
        return pd.DataFrame(rows, columns=["query_id", "id", "score"])

    best = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInPandas(search, "query_id bigint, id bigint, score bigint"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """id and v: each component x as floor(scale * x), without vectors that are null or not all finite."""
    v = F.transform(vector_column, lambda x: x.cast("double") * scale)
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(id_column).cast("bigint").alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad)
            .withColumn("v", F.transform("v", lambda x: F.floor(x))))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    queries = vectors.where("id % 50 = 0")
    return top_k(vectors, queries, 5, vectors.count(), queries.count()).withColumnRenamed("id", "vec_id")
