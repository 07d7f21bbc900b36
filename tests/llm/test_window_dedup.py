"""Repeated-window removal against brute force over all windows."""

import random
from collections import Counter

from carbonlens.llm import window_dedup


def brute_force(docs, width):
    words = [(t or "").encode().split() for _, t in docs]
    windows = lambda w: [tuple(w[i:i + width]) for i in range(len(w) - width + 1)]
    counts = Counter(x for w in words for x in windows(w))
    out = []
    for (doc_id, _), w in zip(docs, words):
        gone = {j for i, x in enumerate(windows(w)) if counts[x] > 1 for j in range(i, i + width)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(7)
    word = lambda: rng.choice(["aa", "b", "cé", "d d", "e.", "F", "漢", "h-h"]) + str(rng.randrange(30))
    passage = [word() for _ in range(20)]
    texts = [None, "", "short one", "same " * 40, " ".join(passage), " \t".join(passage), "x" * 5000]
    for n in range(60):
        own = [word() for _ in range(rng.randrange(60))]
        at, part = rng.randrange(len(own) + 1), rng.randrange(12)
        texts.append("\n".join(own[:at] + passage[part:part + rng.randrange(20)] * (n % 3) + own[at:]))
    docs = list(enumerate(texts)) + [(None, texts[4]), (3, texts[20])]
    return docs + docs[30:33]


def test_matches_brute_force(spark):
    docs = corpus()
    df = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, times int, kept string")
    got = window_dedup.remove_repeated_windows(df, window=8, part=3).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got), key=str) == brute_force(docs, 8)
    assert all(sum(b - a for a, b in r["spans"]) == r["n_removed"] for r in got)


def test_empty_table(spark):
    assert window_dedup.remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
