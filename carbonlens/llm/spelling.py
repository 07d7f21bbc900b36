"""Spelling variants: words of a corpus that differ in one letter, grouped under their most frequent form.

Two words that differ by one edit share one half exactly.  Spark deals the
vocabulary by halves, so such words meet in a cell.  There an FM-index over
the delimited words matches the shared half exactly and extends across the
other half, allowing one error; the range of suffixes that is left names the
word.  A bidirectional index extends to either side: cells of equal endings
hold its direction to the left, cells of equal beginnings the one to the right
(an index over reversed words).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.fm_index import WaveletMatrix, sort_suffixes

LEAST_LETTERS = 5
LEAST_USES = 3
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 2

# Words that an index holds, about; a half that more words share gets several.
CELL_WORDS = 20_000

_LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class WordIndex:
    """FM-index over distinct words in code-point order, each between delimiters (symbol 0)."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, largest: int):
        text = np.insert(symbols, np.append(0, np.cumsum(lengths)), 0)
        suffixes = sort_suffixes(text)
        self.words = len(lengths)
        self.ranks = WaveletMatrix(text[suffixes - 1], largest)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        every = np.arange(largest + 1)
        self.leaves = self._descend(every, np.zeros_like(every))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, before in self.ranks.levels:
            at = np.where(symbol >> bit & 1, before[-1] + at - before[at], before[at])
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after one more symbol in front."""
        shift = self.before[symbol] - self.leaves[symbol]
        return self._descend(symbol, low) + shift, self._descend(symbol, high) + shift

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every symbol that stands before suffixes of each range: which range, the symbol, and the new range."""
        of, symbol = np.arange(len(low)), np.zeros(len(low), np.int64)
        for bit, before in self.ranks.levels:
            low0, high0 = before[low], before[high]
            low1, high1 = before[-1] + low - low0, before[-1] + high - high0
            zero, one = low0 < high0, low1 < high1
            of = np.concatenate([of[zero], of[one]])
            symbol = np.concatenate([symbol[zero], symbol[one] | 1 << bit])
            low, high = np.concatenate([low0[zero], low1[one]]), np.concatenate([high0[zero], high1[one]])
        shift = self.before[symbol] - self.leaves[symbol]
        return of, symbol, low + shift, high + shift

    def one_error(self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray, exact: np.ndarray,
                  shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word): words with a query's last `exact` symbols and one error before them.

        The error is a symbol that the word lacks for queries marked `shorter`,
        else one that it has replaced or added.
        """
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.words + 1)
        for k in range(1, exact.max(initial=0) + 1):
            live = np.flatnonzero((exact >= k) & (low < high))
            low[live], high[live] = self.extend(symbols[(start + length)[live] - k], low[live], high[live])
        who = np.flatnonzero(low < high)
        right = who, (length - exact)[who], low[who], high[who]
        wrong = tuple(np.empty(0, np.int64) for _ in range(4))
        found = []
        while len(right[0]) or len(wrong[0]):
            who, left, low, high = right
            ahead = np.where(left > 0, symbols[start[who] + np.maximum(left, 1) - 1], -1)
            # Of equal neighbours only the first may be missing, as the word is the same.
            lacks = shorter[who] & (left > 0) & ((left == 1) | (symbols[start[who] + np.maximum(left, 2) - 2] != ahead))
            of, symbol, low2, high2 = self.extensions(low, high)
            goes_on = symbol == ahead[of]
            other = ~goes_on & (symbol != 0) & ~shorter[who[of]]
            replaced = other & (left[of] > 0)
            pick = lambda rows, less: (who[of[rows]], left[of[rows]] - less, low2[rows], high2[rows])
            branches = [wrong, (who[lacks], left[lacks] - 1, low[lacks], high[lacks]), pick(replaced, 1), pick(other, 0)]
            right = pick(goes_on, 1)

            who, left, low, high = (np.concatenate(x) for x in zip(*branches))
            symbol = np.where(left > 0, symbols[start[who] + np.maximum(left, 1) - 1], 0)
            low, high = self.extend(symbol, low, high)
            live = low < high
            ends = live & (left == 0)
            found.append((who[ends], low[ends] - 1))  # the first suffix stands before all words
            live &= left > 0
            wrong = who[live], left[live] - 1, low[live], high[live]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        who, word = (np.concatenate(x) for x in zip(*found))
        return np.divmod(np.unique(who * self.words + word), max(self.words, 1))


def _near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Words of a cell that are one edit from its queries: word, near and near_n."""
    words = rows[rows["indexed"]].drop_duplicates("oriented").sort_values("oriented")
    queries = rows[~rows["indexed"]]
    if not len(words) or not len(queries):
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    points = [np.frombuffer("".join(side["oriented"]).encode("utf-32-le"), np.uint32) for side in (words, queries)]
    alphabet = np.unique(np.concatenate(points))
    held, asked = (np.searchsorted(alphabet, p) + 1 for p in points)
    length = queries["oriented"].str.len().to_numpy(np.int64)
    index = WordIndex(held, words["oriented"].str.len().to_numpy(np.int64), len(alphabet))
    who, word = index.one_error(asked, np.cumsum(length) - length, length, queries["exact"].to_numpy(np.int64),
                                queries["shorter"].to_numpy(bool))
    return pd.DataFrame({"word": queries["word"].to_numpy()[who], "near": words["word"].to_numpy()[word],
                         "near_n": words["n"].to_numpy()[word]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near and near_n: all pairs of words (word, n) with an edit distance of one, in both directions.

    Words are distinct and have at least two letters.  Pairs are dealt by the
    length of the shorter word and the half that they share.
    """
    letters = F.char_length("word")
    sides = []
    for shorter in (False, True):
        least = letters - int(shorter)
        first = F.floor(least / 2).cast("int")
        for side, exact in (("<", first), (">", least - first)):
            sides.append(vocabulary.where(least > 1).select(
                "word", "n", F.lit(shorter).alias("shorter"), exact.alias("exact"),
                (F.reverse("word") if side == "<" else F.col("word")).alias("oriented"),
                F.concat_ws(" ", F.lit(side), least, F.right("word", exact) if side == ">" else F.left("word", exact)).alias("half")))
    dealt = reduce(DataFrame.unionAll, sides)
    sizes = dealt.groupBy("half").agg(F.count("*").alias("size")).checkpoint()
    cells = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // CELL_WORDS
    large = sizes.where(F.col("size") > CELL_WORDS).select("half", F.ceil(F.col("size") / CELL_WORDS).alias("parts"))
    # A large half is split into parts, and each part of its queries meets each part of its words.
    dealt = (dealt.join(large, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("word"), "parts"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("indexed", F.explode(F.array(F.lit(True), F.lit(False)))))
    place = lambda a, b: F.concat_ws(" ", "half", a, b)
    cell = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("half"), F.lit(cells)).cast("string")).otherwise(
        F.when(F.col("indexed"), place("own", "part")).otherwise(place("part", "own")))
    # Reversed and plain words must not share an index.
    return (dealt.select("word", "n", "shorter", "exact", "oriented", "indexed", cell.alias("cell"), F.left("half", F.lit(1)).alias("side"))
            .groupBy("cell", "side").applyInPandas(_near_in_cell, "word string, near string, near_n bigint").distinct())


def count_words(docs: DataFrame) -> DataFrame:
    """word and n: runs of Latin letters in all texts, A-Z in lower case, of five letters and three uses at least."""
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    return (docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(_LETTERS), F.lit(0))).alias("word"))
            .where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_USES))


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every word of the texts with the form that it is a variant of.

    Takes text; other columns are ignored, repeated rows count each time and
    null texts have no words.  Returns word; form: the most frequent
    word one edit away (the first in code-point order of equals), if at least twice
    as frequent, else null; root: where following forms ends (the word itself
    without a form); n, n_near (words one edit away) and form_n.
    """
    words = count_words(docs).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()

    # Each round doubles how far a word sees along the forms, which at least double in frequency.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = step.drop("next")
        if step.where("next IS NOT NULL").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
