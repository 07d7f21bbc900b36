"""Rabin-Karp hashes of all windows of a byte string, and anchors that equal windows share.

Hashes are polynomials over 2^64 with a random value per byte, mixed at the
end.  Any two windows with equal content get equal hashes; unequal ones
agree by chance about once in 2^64 pairs.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


class Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                table = np.full(n, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        return self.up, self.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: bytes, powers: Powers) -> np.ndarray:
    """Hash sums of all prefixes, from which `span_hashes` reads any span."""
    values = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of data[start:end] for each pair of positions."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def _slide(h: np.ndarray, width: int, best) -> np.ndarray:
    """`best` over every run of `width` neighbours, by doubling."""
    done = 1
    while 2 * done <= width:
        h = best(h[:-done], h[done:])
        done *= 2
    return best(h[:len(h) - (width - done)], h[width - done:]) if done < width else h


def anchor_of_windows(h: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` part hashes, the smallest: equal runs have equal anchors."""
    return _slide(h, width, np.minimum)


def word_bounds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words in ``b" ".join(words)``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return ends - lengths, ends


def merge_windows(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of `width` at any of the starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n), -1)
    return np.cumsum(change[:n]) > 0
