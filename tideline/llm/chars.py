"""Texts as numpy arrays: code points, word spans and stable 64-bit hashes of words and word runs.

Python's own ``hash`` differs between worker processes, so everything that two tasks
must agree on is hashed here. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def code_points(text: str) -> np.ndarray:
    """The code points of ``text`` as uint32."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@lru_cache(1)
def word_characters() -> np.ndarray:
    """For each code point, whether it is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@lru_cache(1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 2**bits of each."""
    out = []
    for base in (BASE, BASE_INVERSE):
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, so that any part of them can serve as a key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words (runs of letters and digits, in lower case) of one text, with hashes of any part of them."""

    def __init__(self, text: str | None):
        codes = code_points((text or "").lower())
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = word_characters()[codes]
        edges = np.flatnonzero(np.diff(inside))
        self.start, self.end = edges[::2], edges[1::2]
        up, self._down = _powers(max(20, int(len(codes)).bit_length()))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        return mix((self._sums[self.end] - self._sums[self.start]) * self._down[self.start])

    def prefixes(self, n: int) -> np.ndarray:
        """One hash for each word longer than ``n`` characters, of its first ``n``."""
        start = self.start[self.end - self.start > n]
        return mix((self._sums[start + n] - self._sums[start]) * self._down[start] + np.uint64(n))

    def shingles(self, n: int) -> np.ndarray:
        """One hash for each run of ``n`` words; a shorter text is one run, an empty one none."""
        words = self.hashes()
        if not len(words):
            return words
        n = min(n, len(words))
        out = np.zeros(len(words) - n + 1, np.uint64)
        for k in range(n):
            out = out * np.uint64(BASE) + words[k: len(words) - n + 1 + k]
        return mix(out)

    def whole(self) -> int:
        """One signed hash of all words in their order; 0 if there are none."""
        words = self.hashes()
        up, _ = _powers(max(20, len(words).bit_length()))
        return int(mix(np.atleast_1d((words * up[: len(words)]).sum(dtype=np.uint64))).view(np.int64)[0]) if len(words) else 0
