"""Packing: complete, gapless, and as few sequences as brute force finds on small inputs."""

import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from carbonlens.llm import packing


def fewest(lengths, capacity):
    """Brute force over all ways to put the pieces, largest first, into sequences."""
    @cache
    def rest(i, rooms):
        if i == len(lengths):
            return 0
        n = lengths[i]
        options = [rest(i + 1, tuple(sorted(rooms[:j] + (r - n,) + rooms[j + 1:]))) for j, r in enumerate(rooms) if r >= n]
        return min([*options, 1 + rest(i + 1, tuple(sorted((*rooms, capacity - n))))])
    return rest(0, ())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_plan_is_optimal_on_small_inputs(lengths):
    lengths = sorted(lengths, reverse=True)
    plan = packing.plan_sequences({n: lengths.count(n) for n in lengths}, 12)
    assert sorted((n for times, filling in plan for n in filling * times), reverse=True) == lengths
    assert all(sum(filling) <= 12 for _, filling in plan)
    assert sum(times for times, _ in plan) == fewest(tuple(lengths), 12)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(90, 700), min_size=1, max_size=4).flatmap(lambda few: st.lists(st.sampled_from(few), max_size=10)))
@example([400, 400, 300, 300, 300, 300])
def test_plan_is_optimal_for_few_distinct_lengths(lengths):
    lengths = sorted(lengths, reverse=True)
    plan = packing.plan_sequences({n: lengths.count(n) for n in lengths})
    assert sorted((n for times, filling in plan for n in filling * times), reverse=True) == lengths
    assert all(sum(filling) <= 1024 for _, filling in plan)
    assert sum(times for times, _ in plan) == fewest(tuple(lengths), 1024)


def test_large_groups_of_equal_lengths():
    plan = packing.plan_sequences({400: 2_000, 300: 4_000})
    assert sum(times for times, _ in plan) == 2_000


def test_plan_of_many_pieces_meets_the_bound():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(5.5, 1, 50_000).astype(int) + 1, 1024)
    plan = packing.plan_sequences(dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True)))))
    assert sum(times for times, _ in plan) <= -(-int(lengths.sum()) // 1024) + 1


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


TEXTS = [None, "", "a", "Hello world, it's 10 o'clock.", "two  spaces\t tab \n", "lines\n\nand\nmore ", "é ü 漢字 😀 <|endoftext|>",
         "word " * 30, " odd spaces", "tail\n", " lead", "nul\0byte x",
         "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext |>"]


def test_documents_are_cut_and_placed(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(TEXTS)] * 2,
                                 "doc_id long, text string, length int, offset int")
    rows = packing.pack_documents(docs, capacity=16).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        own = sorted(pieces[i], key=lambda r: r["piece"])[::2]
        assert own[0]["start"] == 0 and sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 16 for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], dtype="<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 16


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
