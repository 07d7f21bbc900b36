"""The salted join equals the plain join, for inner and left joins."""

from carbonlens.operators.join import find_hot_keys, salted_join


def test_salted_left_and_inner_equal_plain(spark):
    # made-up fact rows: key "h" holds most rows, "x" has no dimension row
    fact = spark.createDataFrame(
        [(i, "h" if i % 10 else ("x" if i % 20 else "a")) for i in range(400)], "row_ordinal long, k string")
    dim = spark.createDataFrame([("h", 1), ("h", 2), ("a", 3)], "k string, v int")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in fact.join(dim, "k", how).collect())
        salted = sorted(tuple(r) for r in salted_join(fact, dim, "k", how, hot_keys={"h": 7, "x": 3}).collect())
        assert salted == plain


def test_hot_key_detection_finds_the_heavy_key(spark):
    fact = spark.range(200_000).selectExpr("id as row_ordinal",
                                           "case when id % 3 = 0 then 'hot' else cast(id as string) end as k")
    hot = find_hot_keys(fact, "k", share=0.05)
    assert list(hot) == ["hot"]
    assert abs(hot["hot"] - 1 / 3) < 0.05
