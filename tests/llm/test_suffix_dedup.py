"""Removal of earlier strings against brute force over all strings."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonlens.llm import suffix_dedup


@settings(max_examples=100, deadline=None)
@given(st.binary(min_size=19, max_size=80))
def test_sorted_like_python(data):
    at = np.arange(len(data) - 18)
    order, groups = suffix_dedup.sort_strings(data, at, 19)
    strings = [data[i:i + 19] for i in order]
    assert strings == sorted(strings)
    assert [i for i in range(len(strings)) if not i or strings[i] != strings[i - 1]] == groups.tolist()


def brute_force(docs, length):
    first = {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], doc_id)
    out = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - length + 1) if first[data[i:i + length]] < doc_id for j in range(i, i + length)}
        spans = sum(i - 1 not in gone for i in gone)
        out.append((doc_id, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORTED_STRETCHES", 40)
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abé 漢\0\n") for _ in range(n))
    passages = [noise(60), noise(25), "=" * 50]
    texts = [None, "", "short", "=" * 300, passages[0], passages[0], "ab" * 100]
    for _ in range(60):
        p, at = rng.choice(passages), rng.randrange(20)
        texts.append(noise(rng.randrange(40)) + p[at:at + rng.randrange(50)] + noise(rng.randrange(40)))
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_bytes long")
    got = suffix_dedup.remove_earlier_strings(df, length=20, part=6).collect()
    assert sorted((*r[:4], bytes(r["kept"])) for r in got) == brute_force(docs, 20)


def test_line_of_many_documents_is_not_sorted_at_once(spark, monkeypatch):
    sort = suffix_dedup.sort_strings

    def sort_few(data, at, length):
        assert len(at) < 2_000
        return sort(data, at, length)

    monkeypatch.setattr(suffix_dedup, "SORTED_STRETCHES", 40)
    monkeypatch.setattr(suffix_dedup, "sort_strings", sort_few)
    rng = random.Random(4)
    noise = lambda: "".join(rng.choice("abcdefghij") for _ in range(30))
    docs = [(i, noise() + "A line that many documents have" + noise()) for i in range(400)]
    got = suffix_dedup.remove_earlier_strings(spark.createDataFrame(docs, "doc_id long, text string"), 20, 6).collect()
    assert sorted((*r[:4], bytes(r["kept"])) for r in got) == brute_force(docs, 20)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_earlier_strings(none).count() == 0
    odd = spark.createDataFrame([(None, "a" * 60), (1, "a" * 60), (1, "a" * 60), (2, "b" * 60)], "doc_id long, text string")
    assert [r["n_removed"] for r in suffix_dedup.remove_earlier_strings(odd).collect()] == [0] * 4


def test_stretches_of_text_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, "a line that both have " * 4 + str(i)) for i in range(2)], "doc_id long, text string")
    plan = suffix_dedup.remove_earlier_strings(docs)._jdf.queryExecution().executedPlan().toString()
    assert [x.split("(")[1].split("#")[0] for x in plan.splitlines() if "Exchange" in x and "lead#" in x] == ["lead"]
