"""Stages of the corpus pipeline on a few documents; all texts are made up for the test."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in texts], SCHEMA)


def _words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioumnrst", k=6)) for _ in range(n))


def test_one_of_each_group_stays(spark):
    docs = _docs(spark, [(1, _words(1)), (2, _words(1)), (3, _words(1) + " end"), (4, _words(2)), (5, None), (6, "")])
    out = pipeline.keep_distinct(spark, docs, "")
    assert sorted(r["doc_id"] for r in out.collect()) == [1, 4, 5, 6] and out.columns == docs.columns


def test_documents_with_benchmark_passages_go(spark, tmp_dir):
    item = _words(3, 12)
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = _docs(spark, [(1, f"{_words(4)} {item} {_words(5)}"), (2, _words(4)), (3, None)])
    out = pipeline.drop_benchmark(spark, docs, tmp_dir)
    assert sorted(r["doc_id"] for r in out.collect()) == [2, 3] and out.columns == docs.columns


def test_without_labels_every_document_stays(spark, tmp_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = _docs(spark, [(1, "a"), (2, None), (2, None)])
    assert pipeline.keep_good(spark, docs, tmp_dir).count() == 3


def test_secrets_are_cut_out(spark):
    docs = _docs(spark, [(1, "a password: hunter22 b"), (2, None)])
    rows = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.redact(spark, docs, "").collect()}
    assert rows == {1: ("a [SECRET] b", 12), 2: (None, None)}
