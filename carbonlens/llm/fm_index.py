"""An FM-index over word sequences: finds every occurrence of a phrase in a shard of texts.

Words that no phrase contains are all alike to a search, so each occurrence
of such a word is a sentinel of its own.  That keeps the suffixes of copied
texts apart early and the suffix sort short.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; symbol 0 is a sentinel that differs at each position.

    Only suffixes that still tie take part in the next round.
    """
    n = len(symbols)
    zeros = np.flatnonzero(symbols == 0)
    key = symbols.astype(np.int64) + len(zeros)
    key[zeros] = np.arange(len(zeros))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    sizes = np.diff(first, append=n)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.repeat(first, sizes)
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
    step = 1
    while len(tied):
        at = order[tied]
        group = rank[at]
        follower = rank[np.minimum(at + step, n)]
        inner = np.argsort(group * (n + 1) + follower + 1, kind="stable")
        at, group, follower = at[inner], group[inner], follower[inner]
        order[tied] = at
        new = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(follower, prepend=-2) != 0))
        sizes = np.diff(new, append=len(at))
        rank[at] = np.repeat(tied[new], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    return order


class WaveletMatrix:
    """Occurrences of a symbol before a position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(max(int(largest).bit_length(), 1) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(~ones, out=before[1:], dtype=np.int32)
            self.levels.append((bit, before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start, at = np.zeros_like(at), at
        for bit, before in self.levels:
            one, zeros = (symbol >> bit & 1).astype(bool), before[-1]
            start = np.where(one, zeros + start - before[start], before[start])
            at = np.where(one, zeros + at - before[at], before[at])
        return at - start


class FMIndex:
    """Index of a sequence of symbols from 0 (sentinel, never searched) to `largest`."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray, largest: int):
        symbols = np.append(symbols, 0)  # without a sentinel at the end, steps back would be off by one
        suffixes = sort_suffixes(symbols)
        self.n = len(symbols)
        self.last = np.where(suffixes > 0, symbols[suffixes - 1], 0)  # the symbol before each suffix
        self.ranks = WaveletMatrix(self.last, largest)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        # Where the symbol before is a sentinel, a walk can't go on: those positions are samples too.
        self.sampled = (suffixes % self.SAMPLE == 0) | (self.last == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that start with each phrase, by backward search.

        `phrases` has one row per phrase, right-aligned.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for k in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= k) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -k]
            low[live] = self.before[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to a sampled position and count the steps."""
        at, steps, found = rows.copy(), np.zeros_like(rows), np.empty_like(rows)
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.sampled[at[open_]]
            done = open_[known]
            found[done] = self.samples[self.sample_rank[at[done]]] + steps[done]
            open_ = open_[~known]
            symbol = self.last[at[open_]]
            at[open_] = self.before[symbol] + self.ranks.rank(symbol, at[open_])
            steps[open_] += 1
        return found
