"""Hashes of words and of runs of words, for many texts at once.

Words are runs of letters and digits in lower case; every character beyond ASCII counts as a letter.
The hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 18  # every worker process holds two tables of eight times this size

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (1 << 64) - 1, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, CHUNK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order, and the number of words of each text."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    joined = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[joined], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        # As many whole words as fit in a chunk; a longer word is hashed alone, piece by piece.
        past = max(done + 1, int(np.searchsorted(ends, starts[done] + CHUNK_BYTES, "right")))
        first, last = starts[done], ends[past - 1]
        if last - first > CHUNK_BYTES:
            value = 0
            for i in range(first, last, CHUNK_BYTES):
                part = joined[i: min(last, i + CHUNK_BYTES)].astype(np.uint64) + np.uint64(1)
                value = hash((value, int((part * _UP[: len(part)]).sum(dtype=np.uint64)))) & (1 << 64) - 1
            hashes[done] = value
        else:
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum((joined[first:last].astype(np.uint64) + np.uint64(1)) * _UP[: last - first], out=sums[1:])
            begin, end = starts[done:past] - first, ends[done:past] - first
            hashes[done:past] = (sums[end] - sums[begin]) * _DOWN[begin]
        done = past
    bounds = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return mix(hashes), np.diff(np.searchsorted(starts, bounds))


def shingles(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and their number in each.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = left > k
        total += np.where(inside, padded[k: k + len(words)], np.uint64(0)) * _UP[k + 1]
    starts = ends - counts
    keep = left >= size
    keep[starts[counts > 0]] = True
    return mix(total[keep]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)


def occurrence_labelled(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each hash mixed with how often it came before in its text, so that repeats differ."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    place = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(same, 0, place))
    labelled = np.empty_like(hashes)
    labelled[order] = hashes[order] + (place - first).astype(np.uint64) * np.uint64(_BASE)
    return mix(labelled)
