"""Runs: stretches of a text that repeat one group of words over and over.

Squares are caught online.  For every power of two a catcher guards the last
completed block of that many words.  Each appended word completes one window
per size and compares it with the catcher of that size: where they agree, the
block has come again at that distance, and comparing the words before and
after shows how far the repetition reaches.  Squares of one repetition merge
into one run, which goes on growing as words arrive.

A run repeats its period at least three times, so it holds a whole block
of a fitting size and that block's next copy: none is missed.  Comparisons of
windows use hashes; runs are measured on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm import rolling

LEAST_WORDS = 24
LEAST_REPEATS = 3

# The smallest blocks with a catcher; shorter periods come again within two of them.
_BLOCK = 8
# Words that a catcher takes at once, and short texts that share one, to make the arrays worth their while.
_STEP = 1 << 16
_GROUP = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


class RunCatcher:
    """Finds the runs of a word sequence that grows at its end."""

    def __init__(self) -> None:
        self.words = np.empty(0, np.int64)
        self.found: list[list[int]] = []  # start, end and period of each repetition
        self._windows: list[tuple[int, np.ndarray]] = []  # by size: the first window held, and hashes from there on

    def append(self, words: np.ndarray) -> None:
        """Take more words, given as numbers that are equal where the words are."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words])
        for run in self.found:
            if run[1] == old:
                run[1] += self._agree(old - run[2], old)
        n, size, lower_first, lower = len(self.words), 1, 0, np.empty(0, np.uint64)
        for level in range(n.bit_length()):
            start, half = max(old - size + 1, 0), size // 2
            if level == 0:
                fresh = rolling.mix(words.view(np.uint64) * _ODD)
            else:
                left = lower[start - lower_first:n - size + 1 - lower_first]
                fresh = rolling.mix(left * _ODD + lower[start + half - lower_first:n - half + 1 - lower_first])
            if level == len(self._windows):
                self._windows.append((start, fresh[:0]))
            first, held = self._windows[level]
            hashes = np.concatenate([held, fresh])
            if size >= _BLOCK:
                self._catch(size, start, first, hashes)
            keep = min(3 * size, len(hashes))
            self._windows[level] = first + len(hashes) - keep, hashes[len(hashes) - keep:]
            lower_first, lower, size = first, hashes, 2 * size
        self.found = [run for run in self.found if run[1] == n or self._is_run(*run)]

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, end and smallest period of every run so far, by start and period."""
        return sorted((a, b, q) for a, b, q in self.found if self._is_run(a, b, q))

    def _catch(self, size: int, start: int, first: int, hashes: np.ndarray) -> None:
        """Compare the windows from `start` on with the block before the one that they start in."""
        at = np.arange(start, first + len(hashes))
        own = at // size * size
        blocks, places = [own - size], [at]
        if size == _BLOCK:
            blocks, places = [own - size, own], [at, at]
        block, at = np.concatenate(blocks), np.concatenate(places)
        new = (block >= first) & (block < at)
        block, at = block[new], at[new]
        same = hashes[at - first] == hashes[block - first]
        block, apart = block[same], at[same] - block[same]
        if not len(block):
            return
        order = np.lexsort((block, apart))
        block, apart = block[order], apart[order]
        # Neighbouring blocks that recur at the same distance belong to one repetition.
        begins = np.append(True, (np.diff(apart) != 0) | (np.diff(block) != size))
        block, apart = block[begins], apart[begins]
        open_ = np.ones(len(block), bool)
        for run in self.found:
            open_ &= ~self._inside(run, block, apart, size)
        for k in range(len(block)):
            if open_[k]:
                a, q = int(block[k]), int(apart[k])
                run = [a - self._agree_before(a, a + q), a + q + self._agree(a, a + q), q]
                open_[k:] &= ~self._inside(run, block[k:], apart[k:], size)
                if run[1] == len(self.words) or self._is_run(*run):
                    self.found.append(run)

    @staticmethod
    def _inside(run: list[int], block: np.ndarray, apart: np.ndarray, size: int) -> np.ndarray:
        """Which squares only show a known repetition again, at a multiple of its period."""
        a, b, q = run
        return (block >= a) & (block + apart + size <= b) & (apart % q == 0)

    @staticmethod
    def _is_run(a: int, b: int, q: int) -> bool:
        return b - a >= max(LEAST_WORDS, LEAST_REPEATS * q)

    def _agree(self, a: int, b: int) -> int:
        """How many words from a on equal those from b on."""
        done, step = 0, 64
        while b + done < len(self.words):
            right = self.words[b + done:b + done + step]
            differ = np.flatnonzero(self.words[a + done:a + done + len(right)] != right)
            if len(differ):
                return done + int(differ[0])
            done, step = done + len(right), 2 * step
        return done

    def _agree_before(self, a: int, b: int) -> int:
        """How many words before a equal those before b."""
        done, step = 0, 64
        while done < a:
            left = self.words[max(a - done - step, 0):a - done]
            differ = np.flatnonzero(left != self.words[b - done - len(left):b - done])
            if len(differ):
                return done + len(left) - 1 - int(differ[-1])
            done, step = done + len(left), 2 * step
        return done


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text as start, length and period.  A number of its own after each text keeps them apart."""
    numbers = pd.factorize(np.array([w for words in texts for w in words], object))[0].astype(np.int64)
    ends = np.cumsum([len(words) for words in texts])
    stream = np.insert(numbers, ends, -1 - np.arange(len(texts)))
    catcher = RunCatcher()
    for at in range(0, len(stream), _GROUP if len(texts) > 1 else _STEP):
        catcher.append(stream[at:at + (_GROUP if len(texts) > 1 else _STEP)])
    begins = np.append(0, ends[:-1]) + np.arange(len(texts))
    found = [[] for _ in texts]
    for a, b, q in catcher.runs():
        k = int(np.searchsorted(begins, a, "right")) - 1
        found[k].append((a - int(begins[k]), b - a, q))
    return found


def _groups(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for words in texts:
        if group and size + len(words) > _GROUP:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and cut each down to its first period.

    Takes doc_id and text; other columns are ignored.  Words are what ASCII
    white space separates.  A run is a stretch with smallest period q, at
    least 24 words and 3 q long, that no neighbouring word continues.  Returns
    doc_id, runs (start, length and period in words, by start and period),
    longest (the run that repeats most often, the first of equals; null without runs)
    and collapsed (the words left, joined by one space).  Null and empty texts
    have no words; every row is judged alone, so repeated rows give equal results.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("start", "length", "period")
        for batch in batches:
            rows = []
            for group in _groups([(t or "").encode().split() for t in batch["text"]]):
                for words, runs in zip(group, _runs_of(group)):
                    most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                    if runs:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept).tolist()]
                    rows.append(([dict(zip(names, r)) for r in runs], most and dict(zip(names, most)), b" ".join(words).decode()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": [r[0] for r in rows], "longest": [r[1] for r in rows],
                                "collapsed": [r[2] for r in rows]})
    of_run = "struct<start: bigint, length: bigint, period: bigint>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        run, f"doc_id bigint, runs array<{of_run}>, longest {of_run}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most, and digests of all runs and of the text left."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
