"""Spelling variants against edits tried one by one.  All misspellings are made up for the test."""

import random
import re
from collections import Counter

import pytest

from carbonlens.llm import spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 5 and k >= 3}
    letters = set("".join(n))
    near = {w: [x for x in edits(w, letters) if x in n] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def corpus():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(4, 9))) for _ in range(150)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "Straße", "ÉCOLE", "École", "x" * 400, "x" * 399 + "y", "carbon", "carbons", "karbon"]
    texts = [None, "", "1 2 3", "it's", "aaaaa " * 40, "aaaaab " * 18, "aaaabb " * 9, "aaabbb " * 4]
    for _ in range(400):
        chosen = [rng.choice(words) for _ in range(rng.randrange(1, 12))]
        texts.append(rng.choice([" ", "-", "\n", "7"]).join(w if rng.random() < 0.7 else rng.choice(sorted(edits(w, "aé"))) if len(w) < 99 else w
                                                              for w in chosen))
    return texts


@pytest.mark.parametrize("cell_words", [20_000, 40])
def test_matches_single_edits(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)  # few words a cell split the large halves
    texts = corpus()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_spellings(docs).collect()}
    expected = brute_force(texts)
    assert len(expected) > 100 and any(e[0] != e[1] for e in expected.values() if e[0])
    assert got == expected


def test_empty_table(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0
