"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when most of the item's words can be covered by passages
that both share, in any order.  Seeds (short runs of words) shared with an item point to
candidates; Karp-Rabin hashing then finds the longest common passages one after another,
each marked so that no word counts twice (Wise 1993).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.words import GOLDEN, blocks, mix, word_hashes

# Shortest shared passage that counts, in words.
SHORTEST_TILE = 4
# Share of an item's words that a document must hold to leak it.
COVERAGE = 0.6
# Benchmark items sent to the tasks at once; more are handled in further passes.
ITEMS_PER_PASS = 50_000

_INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
_FILTER_BITS = np.uint64(22)


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``length`` words."""
    n = len(words)
    powers = np.cumprod(np.full(n, GOLDEN, np.uint64))
    undo = np.cumprod(np.full(n, _INVERSE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)))
    return mix((sums[length:] - sums[:n + 1 - length]) * undo[:n + 1 - length])


def greedy_tiles(item: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """(position in item, position in doc, length) of the tiles that cover ``item``.

    Takes the longest passage of unmarked words common to both, marks it on both sides, and
    repeats until none of ``shortest`` words is left.  Ties go to the earliest passage.
    """
    used = [np.zeros(len(x), bool) for x in (item, doc)]
    tiles: list[tuple[int, int, int]] = []

    def common(length: int) -> list[tuple[int, int]]:
        places: defaultdict[int, list[int]] = defaultdict(list)
        free = []
        for words, mark in zip((item, doc), used, strict=True):
            marked = np.concatenate(([0], np.cumsum(mark)))
            free.append(np.flatnonzero(marked[length:] == marked[:len(marked) - length]))
        for j, h in zip(free[1].tolist(), _window_hashes(doc, length)[free[1]].tolist(), strict=True):
            places[h].append(j)
        return [(i, j) for i, h in zip(free[0].tolist(), _window_hashes(item, length)[free[0]].tolist(), strict=True)
                for j in places.get(h, ())]

    longest = min(len(item), len(doc))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:  # a common passage of some length has one of every shorter length
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        if low < shortest:
            break
        for i, j in common(low):
            if not used[0][i:i + low].any() and not used[1][j:j + low].any():
                used[0][i:i + low] = used[1][j:j + low] = True
                tiles.append((i, j, low))
        longest = low - 1
    return tiles


class _Items:
    """Word hashes of a block of benchmark items, and where each seed occurs in them."""

    def __init__(self, rows: list[tuple[int, str]], shortest: int):
        texts = [text.lower() for _, text in rows]
        words, owner = word_hashes(texts, punctuation=False)
        self.ids = [i for i, _ in rows]
        self.words = np.split(words, np.searchsorted(owner, np.arange(1, len(rows))))
        self.windows = [_window_hashes(w, shortest) if len(w) >= shortest else np.zeros(0, np.uint64)
                        for w in self.words]
        seeds = [(h, n) for n, found in enumerate(self.windows) for h in np.unique(found).tolist()]
        self.items_of: defaultdict[int, list[int]] = defaultdict(list)
        for h, n in seeds:
            self.items_of[h].append(n)
        self.seeds = np.array(sorted(self.items_of), np.uint64)
        self.may_hold = np.zeros(1 << int(_FILTER_BITS), bool)
        self.may_hold[(self.seeds >> (np.uint64(64) - _FILTER_BITS)).astype(np.int64)] = True

    def hits(self, windows: np.ndarray) -> np.ndarray:
        """Positions of the windows that are a seed of some item."""
        maybe = np.flatnonzero(self.may_hold[(windows >> (np.uint64(64) - _FILTER_BITS)).astype(np.int64)])
        return maybe[np.isin(windows[maybe], self.seeds)]


def _leaks(words: np.ndarray, windows: np.ndarray, hits: np.ndarray, items: _Items, shortest: int,
           coverage: float) -> Iterator[tuple[int, float, int]]:
    """(item_id, coverage, tiles) for the items that one document leaks."""
    places: defaultdict[int, list[int]] = defaultdict(list)
    for at, seed in zip(hits.tolist(), windows[hits].tolist(), strict=True):
        for n in items.items_of[seed]:
            places[n].append(at)
    for n, at in places.items():
        item = items.words[n]
        shared = np.flatnonzero(np.isin(items.windows[n], windows[at]))
        if len(np.unique(np.add.outer(shared, np.arange(shortest)))) < coverage * len(item):
            continue  # tiles lie within the places of shared seeds, which cover too little
        # Only words inside a seed can be part of a tile; a unique word closes each gap.
        inside = np.unique(np.add.outer(at, np.arange(shortest)))
        gaps = np.flatnonzero(np.diff(inside) > 1) + 1
        region = np.insert(words[inside], gaps, np.arange(len(gaps), dtype=np.uint64))
        tiles = greedy_tiles(item, region, shortest)
        share = sum(length for _, _, length in tiles) / len(item)
        if share >= coverage:
            yield items.ids[n], share, len(tiles)


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST_TILE,
               coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles) for each document and the items it leaks.

    Words are compared without case and ASCII punctuation.  Null and empty texts, and items
    of fewer than ``shortest`` words, match nothing; copies of a document or item are each
    reported.  The benchmark is the query set: it goes to the tasks in blocks of
    ITEMS_PER_PASS items, and every document is read once for each block.
    """
    schema = "doc_id long, item_id long, coverage double, n_tiles int"
    found = docs.sparkSession.createDataFrame([], schema)
    rows = ((r["item_id"], r["text"]) for r in
            benchmark.select("item_id", "text").where("text is not null").toLocalIterator())
    while block := list(islice(rows, ITEMS_PER_PASS)):
        shared = docs.sparkSession.sparkContext.broadcast((block, shortest))

        def scan(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = _Items(*shared.value)
            for frame in frames:
                out = []
                for start, texts in blocks(frame["text"].tolist()):
                    words, owner = word_hashes([t.lower() for t in texts], punctuation=False)
                    if len(words) < shortest:
                        continue
                    windows = _window_hashes(words, shortest)
                    hits = items.hits(windows)
                    hits = hits[owner[hits] == owner[hits + shortest - 1]]
                    for n, group in pd.Series(hits).groupby(owner[hits]):
                        doc_id = frame["doc_id"].iloc[start + n]
                        out += [(doc_id, *leak) for leak in _leaks(words, windows, group.to_numpy(), items, shortest,
                                                                   coverage)]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "coverage", "n_tiles"])

        found = found.union(docs.select("doc_id", "text").mapInPandas(scan, schema))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
