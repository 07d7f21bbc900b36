"""Best-fit packing of tokenised documents into training sequences.

Every document is tokenised once; documents longer than a sequence are cut.
How pieces combine depends only on how many pieces there are of each length,
so the driver sees one count per length (at most `capacity` rows) and plans
the sequences by bin completion.  The plan, a short list of repeated
fillings, then goes back to the tasks, which give each piece its place.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from carbonlens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's one token that isn't merged from bytes; its id follows the ranks.
ADDED_TOKEN = "<|endoftext|>"

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bin completion gives up on proving a better plan after so many fillings.
SEARCH_NODES = 20_000


class WordTokens(dict):
    """Token ids (little-endian uint32 bytes) by space-delimited word.

    Single spaces between words are always token borders, so each word is
    encoded once and looked up afterwards.  Starts afresh when full, which
    bounds its memory and changes no result.
    """

    MOST = 700_000
    #: Where a space is not a sure border: white space beside white space or at the end, and rare kinds.
    UNSURE = re.compile(r"\s\s|[^\S \n]|[\x00\x1c-\x1f]|\s\Z")

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.added = np.array([len(ranks)], dtype="<u4").tobytes()
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self[word] = np.array(self.bpe.encode_ordinary(word), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if ADDED_TOKEN in text:
            return self.added.join(map(self.encode, text.split(ADDED_TOKEN)))
        if self.UNSURE.search(text):
            return np.array(self.bpe.encode_ordinary(text), dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


def cut_into_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise doc_id, text and cut documents that exceed `capacity` tokens.

    Each document's ids end with `end_id`; a null text is empty and gives that
    one token.  All pieces but a document's first are full.  Returns doc_id,
    piece, start, length and ids_crc32.
    """
    last = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text or "") + last
                n = len(ids) // 4
                end = (n - 1) % capacity + 1
                start = piece = 0
                while start < n:
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _fillings(counts: list[int], room: int) -> Iterator[tuple[int, ...]]:
    """All fillings of `room`, least waste first and then largest piece first.

    Sets of sums are bits of one number; they show which pieces can still
    reach a sum, so the search has no dead ends.
    """
    if counts[room]:  # dominates all others
        yield (room,)
        return
    have = [s for s in range(1, room) if counts[s]]
    reach = [1]  # sums of the smallest sizes: none, one, two and so on
    for s in have:
        sums, left, n = reach[-1], min(counts[s], room // s), 1
        while left:
            n = min(n, left)
            sums |= sums << s * n
            left, n = left - n, 2 * n
        reach.append(sums & (2 << room) - 1)

    def exact(total: int, k: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for j in range(min(k, bisect_right(have, total)), 0, -1):
            if not reach[j] >> total & 1:
                return
            s = have[j - 1]
            for n in range(min(counts[s], total // s), 0, -1):
                if reach[j - 1] >> total - n * s & 1:
                    for rest in exact(total - n * s, j - 1):
                        yield (s,) * n + rest

    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            yield from exact(total, len(have))


def _is_dominated(filling: tuple[int, ...], waste: int, left: int) -> bool:
    """Whether a piece that is left (bits of `left`) fits in addition, for a smaller piece or for two."""
    return (any(left >> a + 1 & (1 << waste) - 1 for a in {0, *filling})
            or any(left >> a + b & (2 << waste) - 1 for a, b in set(combinations(filling, 2))))


def _fewest(counts: np.ndarray, capacity: int) -> int:
    """A lower bound of the sequences: pieces over half a sequence never share one."""
    n, size = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half, small = capacity // 2, np.arange(1, capacity // 2 + 1)
    middle = n[capacity - small] - n[half]  # these have room for pieces of at least `small`
    free = middle * capacity - (size[capacity - small] - size[half])
    more = -(-(size[half] - size[small - 1] - free) // capacity)
    return int(max(n[-1] - n[half] + np.maximum(more, 0).max(initial=0), -(-size[-1] // capacity)))


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Largest piece first, then always the largest that still fits."""
    counts, plan = counts.copy(), []
    while counts.any():
        left, room, filling = counts.copy(), capacity, []
        while (fits := np.flatnonzero(left[:room + 1])).size:
            filling.append(int(fits[-1]))
            left[filling[-1]] -= 1
            room -= filling[-1]
        used = np.bincount(filling, minlength=len(counts))
        times = int((counts[used > 0] // used[used > 0]).min())
        counts -= times * used
        plan.append((times, tuple(filling)))
    return plan


def _close_fillings(sizes: np.ndarray, counts: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[int, ...]]:
    """Fillings of `room` by few pieces, least waste first.

    One piece dominates any set of smaller pieces with the same sum, and two
    dominate three, so more pieces are tried only where fewer don't fit.  If
    up to three pieces leave too much room, the largest that fits goes in and
    the rest is filled in the same way.
    """
    have = sizes[(counts[sizes] > 0) & (sizes <= room)][::-1]
    if not len(have):
        yield ()
        return
    for waste in range(min(most_waste, room - 1) + 1):
        target = room - waste
        if counts[target] > 0:
            yield (target,)
            continue
        found = False
        first = have[(have < target) & (2 * have >= target)]
        for a in first[counts[target - first] > (first * 2 == target)]:
            found = True
            yield int(a), int(target - a)
        if found:
            continue
        for a in have[(have < target) & (3 * have >= target)]:
            rest = target - a
            b = have[(have <= a) & (have < rest) & (2 * have >= rest)]
            c = rest - b
            fits = counts[c] > (c == b).astype(int) + (c == a)
            fits &= counts[b] > (b == a)
            if fits.any():
                b = int(b[fits][0])
                yield int(a), b, int(rest - b)
                break
    largest = int(have[0])
    counts[largest] -= 1
    rest = next(_close_fillings(sizes, counts, room - largest, most_waste))
    counts[largest] += 1
    yield (largest, *rest)


def _close_plan(counts: np.ndarray, capacity: int, least: int, nodes: int) -> list[tuple[int, tuple[int, ...]]]:
    """A good plan soon: bin completion with close fillings only, each repeated as often as it goes."""
    counts = counts.copy()
    total = int((counts * np.arange(capacity + 1)).sum())
    best = _best_fit(counts, capacity)
    size = lambda plan: sum(times for times, _ in plan)
    sizes = np.flatnonzero(counts)

    branches: list[Iterator[tuple[int, ...]]] = []
    path: list[tuple[int, tuple[int, ...]]] = []
    wasted = [0]

    def open_branch() -> None:
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        options = _close_fillings(sizes, counts.copy(), capacity - largest, 8)
        counts[largest] += 1
        branches.append((largest, *rest) for rest in options)

    if size(best) > least:
        open_branch()
    while branches and nodes > 0 and size(best) > least:
        nodes -= 1
        filling = next(branches[-1], None)
        if filling is None:
            branches.pop()
            if path:
                times, undone = path.pop()
                wasted.pop()
                counts += times * np.bincount(undone, minlength=capacity + 1)
            continue
        used = np.bincount(filling, minlength=capacity + 1)
        times = int((counts[used > 0] // used[used > 0]).min())
        waste = capacity - sum(filling)
        allowed = (size(best) - 1) * capacity - total - wasted[-1]
        if waste:  # repeat a wasteful filling only as far as the bound allows
            times = min(times, max(allowed, 0) // waste)
        if times == 0:
            if not (counts.sum() == used.sum() and (counts == used).all() and size(path) + 1 < size(best)):
                continue
            times = 1
        counts -= times * used
        path.append((times, filling))
        wasted.append(wasted[-1] + times * waste)
        if counts.any():
            open_branch()
            continue
        if size(path) < size(best):
            best = list(path)
        times, undone = path.pop()
        wasted.pop()
        counts += times * np.bincount(undone, minlength=capacity + 1)
    return best


def plan_sequences(pieces_by_length: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   nodes: int = SEARCH_NODES) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings that hold all pieces in as few sequences as found, each with its repetitions.

    Bin completion: the largest piece left opens a sequence, whose undominated
    fillings are tried from the least waste on, each as often as it goes and
    then less often.  A branch ends when its waste shows that it can't beat
    the best plan so far, which starts as `_close_plan`.  The search stops at a
    plan that meets the lower bound, or after `nodes` fillings; the best plan
    then stands.
    """
    start = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces_by_length.items():
        start[length] = n
    total = int((start * np.arange(capacity + 1)).sum())
    least = _fewest(start, capacity)
    best = _close_plan(start, capacity, least, nodes)
    fewest = sum(times for times, _ in best)
    counts = start.tolist()
    path: list[tuple[int, tuple[int, ...]]] = []
    branches: list[Iterator[tuple[int, ...]]] = []
    used = wasted = 0
    held = sum(1 << length for length, n in enumerate(counts) if n)  # bits of the lengths that are left

    def put(times: int, filling: tuple[int, ...]) -> None:
        nonlocal used, wasted, held
        for length in filling:
            counts[length] -= times
        for length in set(filling):
            held = held & ~(1 << length) | (counts[length] > 0) << length
        used += times
        wasted += times * (capacity - sum(filling))

    def open_branch() -> None:
        largest = held.bit_length() - 1
        counts[largest] -= 1
        options = _fillings(counts.copy(), capacity - largest) if largest < capacity else iter([()])
        counts[largest] += 1
        branches.append((largest, *rest) for rest in options)

    if fewest > least:
        open_branch()
    while branches and nodes > 0 and fewest > least:
        nodes -= 1
        filling = next(branches[-1], None)
        waste = capacity - sum(filling or ())
        allowed = (fewest - 1) * capacity - total - wasted
        if filling is None or waste > allowed:
            branches.pop()
            if path:
                times, filling = path.pop()
                put(-times, filling)
                if times > 1:
                    path.append((times - 1, filling))
                    put(*path[-1])
                    open_branch()
            continue
        last = path[-1][1] if path else ()
        if last[:1] == filling[:1] and (waste < capacity - sum(last) or filling == last):
            continue  # the same sequences in another order
        each = Counter(filling)
        left = held - sum(1 << length for length, n in each.items() if n == counts[length])
        if _is_dominated(filling[1:], waste, left):
            continue
        times = min(counts[length] // n for length, n in each.items())
        if waste:  # repeat a wasteful filling only as far as the bound allows
            times = min(times, allowed // waste)
        path.append((times, filling))
        put(times, filling)
        if held:
            open_branch()
            continue
        best, fewest = list(path), used
        path.pop()
        put(-times, filling)
    return best


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: first ordinal, first sequence, pieces a sequence and offset of each run of pieces."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            runs.setdefault(length, []).append((taken.get(length, 0), sequence, each, offset))
            taken[length] = taken.get(length, 0) + times * each
            offset += each * length
        sequence += times
    return {length: tuple(np.array(x, dtype=np.int64) for x in zip(*r)) for length, r in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces that have a length of 1 to `capacity`.

    Pieces of one length are interchangeable, so each gets an ordinal among
    its length: a count within its input partition plus the counts of the
    partitions before.  A common length is thus spread over many tasks.  All
    other columns pass through; repeated rows are separate pieces.
    """
    pieces = pieces.withColumn("part", F.spark_partition_id()).checkpoint()
    counted = pieces.groupBy("length", "part").count()
    plan = plan_sequences({r["length"]: r["n"] for r in
                           counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    places = _places(plan)
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = counted.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    local = W.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("nth", F.row_number().over(local)).join(bases, ["length", "part"])
                .withColumn("nth", F.col("nth") - 1 + F.col("base")).drop("part", "base")
                .select(*[c for c in pieces.columns if c != "part"], "nth"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, rows in batch.groupby("length").indices.items():
                first, start, each, at = places[length]
                nth = batch["nth"].to_numpy()[rows]
                run = np.searchsorted(first, nth, side="right") - 1
                sequence[rows] = start[run] + (nth - first[run]) // each[run]
                offset[rows] = at[run] + (nth - first[run]) % each[run] * length
            yield batch.drop(columns="nth").assign(sequence_id=sequence, offset=offset)

    out = numbered.drop("nth").schema.simpleString()[len("struct<"):-1]
    return numbered.mapInPandas(place, f"{out},sequence_id:bigint,offset:bigint")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most `capacity` tokens.

    `tokenizer_dir` holds the vocabulary file and defaults to the environment
    variable TOKENIZER_DIR.  Returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_pieces(cut_into_pieces(docs, ranks, capacity), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))
