"""Benchmark decontamination against a plain search for every window."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonlens.llm import decontaminate
from carbonlens.llm.fm_index import FMIndex


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.lists(st.integers(1, 3), min_size=1, max_size=5))
def test_index_finds_every_occurrence(symbols, phrase):
    index = FMIndex(np.array(symbols), 3)
    low, high = index.search(np.array([phrase]), np.array([len(phrase)]))
    want = [i for i in range(len(symbols)) if symbols[i:i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want


def plain(text, items, width):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        w = split(item)
        for i in range(max(len(w) - width, 0) + 1 if w else 0):
            for j in range(len(words)):
                if words[j:j + width] and words[j:j + len(w[i:i + width])] == w[i:i + width]:
                    hit |= set(range(j, j + len(w[i:i + width])))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_matches_plain_search(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["A", "b1", "É", "漢", "d-d", "x"])
    items = [(n, " ".join(word() for _ in range(rng.randrange(9)))) for n in range(12)]
    items += [(12, None), (13, "..."), (None, "b1 b1 b1 b1"), (2, items[3][1])]
    texts = [None, "", "b1 " * 300, *(", ".join(word() for _ in range(rng.randrange(60))) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)] * 2,
                                 "doc_id long, text string, items string, item_id long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    ids = [("" if i is None else i, t) for i, t in items]
    for chars in (1_000_000, 60):
        got = decontaminate.find_contamination(docs, bench, window=4, block_chars=chars).collect()
        assert len(got) == 2 * len(texts)
        for r in got:
            n_hit = sum(b - a for a, b in r["spans"])
            assert (r["n_words"], n_hit, r["items"]) == plain(texts[r["doc_id"]], ids, 4)
    kept = decontaminate.remove_contaminated(docs, bench, window=4)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in enumerate(texts) if not plain(t, ids, 4)[1]}


def test_empty_tables(spark):
    docs, bench = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert decontaminate.find_contamination(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontaminate.find_contamination(one, bench).first()["spans"] == []


def test_texts_are_split_a_shard_at_a_time(monkeypatch):
    split, words_of = [], decontaminate.words_of
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", 4)
    monkeypatch.setattr(decontaminate, "words_of", lambda t: split.append(t) or words_of(t))
    shards = decontaminate._shards(["two words"] * 9)
    assert next(shards) == [[b"two", b"words"]] * 2 and len(split) == 3
    assert sum(map(len, shards)) == 7
