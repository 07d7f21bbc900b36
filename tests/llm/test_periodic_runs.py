"""Runs of repeated words against a search over all periods."""

import random

import numpy as np

from carbonlens.llm import periodic_runs


def brute_force(words):
    """Every maximal stretch of each period, unless a smaller period fits it too."""
    runs, n = [], len(words)
    for q in range(1, n // 3 + 1):
        a = 0
        while a + q < n:
            b = a
            while b + q < n and words[b] == words[b + q]:
                b += 1
            if b + q - a >= max(24, 3 * q) and not any(q % p == 0 and s <= a and b + q <= s + m for s, m, p in runs):
                runs.append((a, b + q - a, q))
            a = b + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(3)
    word = lambda k: "é漢a b".split()[rng.randrange(2)] + str(rng.randrange(k))
    made = [None, "", "one", "same " * 30, "\t\n a" * 23, "x" * 3000, "a b " * 700, "a a b " * 9 + "a a " * 20]
    for n in range(80):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            group = [word(2 + n % 5) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 70]))]
            parts += (group * 6)[:rng.randrange(len(group) * 6)]
        made.append(" ".join(parts))
    return made


def test_matches_search_over_all_periods(spark):
    made = texts()
    docs = [*enumerate(made), (None, made[6]), (7, made[7])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, runs int")
    got = sorted(periodic_runs.collapse_runs(df).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    assert len(got) == len(docs)
    for row, (_, text) in zip(got, sorted(docs, key=lambda d: (d[0] is None, d[0]))):
        words = (text or "").split()
        runs = brute_force(words)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {i for a, m, q in runs for i in range(a + q, a + m)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row["longest"] and tuple(row["longest"])) == best


def test_words_may_arrive_in_any_portions():
    rng = random.Random(5)
    for text in texts():
        words = np.array([hash(w) % 1009 for w in (text or "").split()], np.int64)
        catcher, at = periodic_runs.RunCatcher(), 0
        while at < len(words):
            step = rng.choice([1, 2, 5, 20, 90])
            catcher.append(words[at:at + step])
            at += step
        assert [(a, b - a, q) for a, b, q in catcher.runs()] == brute_force(words.tolist())


def test_long_text_and_empty_table(spark):
    group = [str(i) for i in range(30_000)]
    text = " ".join(["start"] + group * 4 + ["end"])
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 1, 120_000, 30_000, 4000)
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
