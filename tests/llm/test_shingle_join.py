"""Near-duplicate components against brute force over all pairs."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carbonlens.llm import shingle_join


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 300))
def test_similar_sets_share_enough_signatures(seed, n):
    rng = np.random.default_rng(seed)
    differ = n // 9
    pool = np.unique(rng.integers(0, 2**64, n + differ, dtype=np.uint64))
    one, two = pool[:n], np.delete(pool, rng.permutation(n)[:differ])
    both = len(np.intersect1d(one, two))
    if 100 * both < 80 * (len(one) + len(two) - both):
        return
    shared = np.intersect1d(shingle_join.signatures(one, 80), shingle_join.signatures(two, 80))
    assert any((shared % 64 == band).sum() > spare for band, (*_, spare, _) in enumerate(shingle_join.size_bands(80)))


def test_ignored_signatures_lose_no_pair(spark):
    bands = shingle_join.size_bands(80)[:16]
    sizes = spark.range(1, 401).crossJoin(spark.range(len(bands)).select(F.col("id").cast("int").alias("band")))
    ignored = {(n, band): k for n, band, k in sizes.select("id", "band", shingle_join._ignored(F.col("id"))).collect()}
    rng = np.random.default_rng(7)
    for n in range(1, 401):
        pool = rng.integers(0, 2**64, n + n // 9, dtype=np.uint64)
        for one, two in [(pool[:n], pool[n // 5:n]), (pool[:n], pool[n // 9:])]:
            if 100 * len(np.intersect1d(one, two)) < 80 * len(np.union1d(one, two)):
                continue
            shared = np.intersect1d(shingle_join.signatures(one, 80), shingle_join.signatures(two, 80)) % 64
            assert any((shared == band).sum() - max(ignored[len(one), band], ignored[len(two), band])
                       >= shingle_join.shared_signatures(spare) for band, (low, high, _, spare, _) in enumerate(bands)
                       if low <= min(len(one), len(two)) and max(len(one), len(two)) <= high)


def brute_force(docs):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 5, 0) + 1)} if words else set()
    component = {d: d for d in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((component[a], component[b]))
                component = {d: x if c == y else c for d, c in component.items()}
    return sorted((d, len(sets[d]), component[d]) for d in sets)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(20))
    texts = [None, "", " ", "one", "One", "two words", "same " * 500]
    for _ in range(12):
        text = [word() for _ in range(rng.choice([4, 9, 30, 120, 400]))]
        for _ in range(12):  # a chain of edits, so that only neighbours link
            texts.append(" ".join(text))
            for _ in range(rng.randrange(1 + len(text) // 60 + rng.randrange(2))):
                text[rng.randrange(len(text))] = word()
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n long")
    assert sorted(map(tuple, shingle_join.near_duplicates(df).collect())) == brute_force(docs)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_duplicates(none).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "A b")], "doc_id long, text string")
    got = sorted(map(tuple, shingle_join.near_duplicates(odd).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, None)]


def test_one_row_stays_of_each_document(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "x"), (3, "x"), (None, "y"), (None, "y")],
                                 "doc_id long, text string")
    kept = [r["doc_id"] for r in shingle_join.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == [1, 3, None, None]


def test_edits_too_far_apart_are_not_compared_in_full(spark, monkeypatch):
    rng = random.Random(5)
    text = [f"w{i}" for i in range(400)]
    docs = []
    for doc_id in range(90):  # any two differ in twice as many words as links may
        copy = list(text)
        for i in rng.sample(range(400), 9):
            copy[i] = f"x{doc_id}"
        docs.append((doc_id, " ".join(copy)))
    compared, verified = [], shingle_join._verified
    monkeypatch.setattr(shingle_join, "_verified", lambda pairs, docs: compared.append(pairs.count()) or
                        verified(pairs, docs))
    found = shingle_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs)
    assert sum(compared) < len(docs)
