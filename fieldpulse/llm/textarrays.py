"""Texts as NumPy code-point arrays: character classes, n-gram hashes, word bounds.

A batch of texts becomes one array of code points with the offset of each text, so that
every step below is a few array operations for the whole batch instead of a Python loop
over characters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# A text separator that no n-gram or word reaches across.
GAP = 0x20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)

# First and last code point of the letters of each script, by Unicode blocks.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x3FFFF)],
}


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its script (0: no letter, 1: another script, then SCRIPTS in order) and its lower case."""
    size = 0x110000
    letters = np.fromiter((chr(c).isalpha() for c in range(size)), bool, size)
    script = letters.astype(np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), start=2):
        for first, last in ranges:
            script[first : last + 1][letters[first : last + 1]] = number
    lower = np.arange(size, dtype=np.uint32)
    for c in np.flatnonzero(letters):
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return script, lower


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One array for all texts, each followed by a space, and where each text starts (one more entry for the end)."""
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    joined = " ".join(texts) + " " if texts else ""
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], np.cumsum(lengths)])


def grams(points: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket below ``2**bits`` for the n-gram that starts at each position; the last n - 1 positions wrap to 0."""
    mixed = np.zeros(len(points), np.uint64)
    wide = points.astype(np.uint64)
    end = max(0, len(points) - n + 1)
    for k in range(n):
        mixed[:end] = mixed[:end] * _STEP + wide[k : k + end]
    return buckets(mixed + np.uint64(n), bits)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    h = hashes * _MIX
    h ^= h >> np.uint64(29)
    return ((h * _MIX) >> np.uint64(64 - bits)).astype(np.int32)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: the sum of its code points' hashes weighted by their place in the word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = (np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint64)
    inside = np.repeat(starts, lengths) + place.astype(np.int64)
    term = (points[inside].astype(np.uint64) + np.uint64(1)) * _MIX
    term ^= term >> np.uint64(31)
    term *= place * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    term ^= term >> np.uint64(32)
    return np.add.reduceat(term * _MIX, np.cumsum(lengths) - lengths)


def slices(texts: list[str], most_chars: int = 2_000_000):
    """Index ranges of consecutive texts of about ``most_chars`` characters together, one text at least."""
    start, chars = 0, 0
    for i, t in enumerate(texts):
        if i > start and chars + len(t) > most_chars:
            yield start, i
            start, chars = i, 0
        chars += len(t)
    if texts:
        yield start, len(texts)
