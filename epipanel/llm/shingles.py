"""Hashed words and word shingles of many texts at once.

Words are runs of anything but ASCII white space, compared after lower-casing
A to Z. They are hashed to 64 bits straight from the UTF-8 bytes of a whole
batch, so no word becomes a Python object.
"""

from __future__ import annotations

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
# As BLANK, and ASCII punctuation also ends a word.
PUNCTUATED = np.array([BLANK[b] or 32 < b < 127 and not chr(b).isalnum() for b in range(256)])
CODES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
SEGMENT = 1 << 18  # bytes hashed at once, which take about 30 times their size


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_segment(data: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of the words of one segment."""
    edge = np.diff(np.concatenate(([True], blank[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    letters = data[~blank[data]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), STEP, np.uint64))
    return scramble(np.add.reduceat(CODES[letters] * powers[place], first)), starts


def hash_words(texts: list[str | None], blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words begin (one more entry than texts).

    ``blank`` tells for each byte whether it separates words.
    """
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data) and not BLANK[data[end - 1]]:  # a segment ends with a word
            end += 1
        found, starts = hash_segment(data[at:end], blank)
        hashes.append(found)
        places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words are one shingle, no words none."""
    if len(words) < size:
        size = max(1, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * STEP + words[k:k + count]
    return scramble(total + np.uint64(size))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for a text without words."""
    words, bounds = hash_words(texts)
    found = []
    for a, b in zip(bounds, bounds[1:]):
        hashes = np.sort(hash_shingles(words[a:b], size)) if b > a else words[:0]
        found.append(hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes)
    return found
