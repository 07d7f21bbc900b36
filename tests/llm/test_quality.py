"""Quality classification: held-out accuracy on documents made up for the test."""

import random

from carbonlens.llm import quality

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score string"


def corpus(n):
    """Good prose, shouting, and prose with a marker word that stands for an insult."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice("river stone walk under light small green house often never".split()) for _ in range(80)]
        kind = rng.choice(["good", "good", "loud", "rude"])
        if kind == "loud":
            words = [w.upper() + "!!" for w in words]
        if kind == "rude":
            words[rng.randrange(80)] = "blockhead."
        text = " ".join(words)
        docs.append((i, text, f"s{i % 3}", "en", len(text), "clash"))
        labels.append((i, kind == "good"))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = corpus(2000)
    df = spark.createDataFrame(docs, SCHEMA)
    model = quality.fit_quality(df, spark.createDataFrame(labels[:1000] + [(5000, True), (3, None)], "doc_id long, good boolean"))
    got = {r["doc_id"]: r["keep"] for r in quality.score_quality(df, model).collect()}
    assert sum(got[i] == good for i, good in labels[1000:]) >= 980


def test_odd_rows_and_no_labels(spark):
    docs, labels = corpus(300)
    df = spark.createDataFrame(docs, SCHEMA)
    model = quality.fit_quality(df, spark.createDataFrame(labels, "doc_id long, good boolean"))
    odd = spark.createDataFrame([(None, None, None, None, None, None), (1, "", "new", "xx", 0, ""), (1, "a " * 99_999, "s1", "en", 9, "")], SCHEMA)
    assert quality.score_quality(odd, model).where("keep IS NOT NULL AND score BETWEEN 0 AND 1").count() == 3
    none = quality.fit_quality(df, spark.createDataFrame([], "doc_id long, good boolean"))
    assert none is None and quality.score_quality(df, none).where("keep").count() == 300
    assert quality.score_quality(df.where("doc_id < 0"), model).count() == 0


def test_rare_source_without_labels_takes_part(spark):
    docs, labels = corpus(3000)
    docs = [(i, text, "rare" if i >= 2960 else source, *rest) for i, text, source, *rest in docs]
    df = spark.createDataFrame(docs, SCHEMA)
    model = quality.fit_quality(df, spark.createDataFrame(labels[:600] + [(i, True) for i, _ in labels[:600]], "doc_id long, good boolean"))
    assert ("source", "rare") in model.metadata.names
    got = {r["doc_id"]: r["keep"] for r in quality.score_quality(df, model).collect()}
    assert sum(got[i] == good for i, good in labels[600:]) >= 2350
