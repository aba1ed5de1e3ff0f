"""Hashes of words and word shingles for whole blocks of texts at once (numpy)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Odd 64-bit multipliers (golden ratio and the finaliser constants of splitmix64).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

# Texts are handled in blocks of about this many characters, so memory stays flat.
BLOCK_CHARS = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character but letters and digits.
_IS_BREAK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * GOLDEN)


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(position of the first text, texts) for runs of about BLOCK_CHARS; null becomes ''."""
    start, size, block = 0, 0, []
    for i, text in enumerate(texts):
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield start, block
            start, size, block = i + 1, 0, []
    if block:
        yield start, block


def word_hashes(texts: Sequence[str], punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of its text).

    A word is a longest run without ASCII white space; A-Z count as a-z.  The hash of a
    word is a polynomial over its bytes, computed for all words together.  Without
    ``punctuation``, ASCII punctuation parts words like white space.
    """
    encoded = [t.encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    space = (_IS_SPACE if punctuation else _IS_BREAK)[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The power restarts with each word, so equal words have equal hashes anywhere.
    within = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)),
                                               np.diff(np.concatenate(([0], starts, [len(data)]))))
    powers = np.cumprod(np.full(int(within.max()) + 1, GOLDEN, np.uint64))
    terms = _BYTE_VALUE[data] * powers[within]
    terms[space] = 0
    hashes = mix(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(text_ends, starts, side="right")


def shingle_hashes(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of n words, index of its text), repeats included.

    A text with 1 to n-1 words has its whole word sequence as its one shingle.
    """
    if not len(words):
        return words, owner
    counts = np.bincount(owner)
    first = np.cumsum(counts) - counts
    length = np.minimum(counts, n)
    position = np.arange(len(words)) - first[owner]
    starts = np.flatnonzero(position <= (counts - length)[owner])
    size = length[owner[starts]]
    total = np.zeros(len(starts), np.uint64)
    for j in range(n):
        inside = size > j
        total[inside] = (total[inside] + words[starts[inside] + j]) * GOLDEN
    return mix(total + size.astype(np.uint64)), owner[starts]
