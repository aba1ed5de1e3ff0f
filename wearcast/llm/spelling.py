"""Spelling variants: words that differ from a much more frequent word by a single edit.

Two words one edit apart agree in all but one of PARTS parts of the longer one, so a word only
meets words with the same remaining parts.  Within such a group, blocks of words become padded
matrices of code points, and pairs are compared by the length of their common prefix and suffix:
together these reach the longer length less one exactly if one code point was inserted, deleted
or replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.operators.common import stable_store

# Letters of the Latin alphabet with the accents of western European languages.
RUN = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PARTS = 4
# Rows of a block; a group of more words is compared block by block, in tasks of their own.
BLOCK = 1000
# Rows of small groups that are compared in one task.
TILE_ROWS = 40_000
# Code points that are compared at once.
BATCH_CELLS = 4_000_000


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every longest run of letters of each text, A-Z as a-z; null texts have none."""
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n): words of at least ``shortest`` code points and their occurrences, at least ``least``."""
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


def _part_bounds(longer: int | np.ndarray | Column, part: int | np.ndarray | Column) -> tuple:
    """First position of a part and of the next one, for words of that length."""
    if isinstance(longer, Column):
        return tuple(F.floor(longer * p / PARTS).cast("int") for p in (part, part + 1))
    return longer * part // PARTS, longer * (part + 1) // PARTS


def _keyed(words: DataFrame) -> DataFrame:
    """A row for each word, part left out, and length that the longer word of a pair may have."""
    roles = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    rows = roles.select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    low, high = _part_bounds(F.col("longer"), F.col("part"))
    kept = F.xxhash64("longer", "part", F.substring("word", F.lit(1), low), F.right("word", F.col("longer") - high))
    return rows.withColumn("key", kept)


def _tiled(words: DataFrame) -> DataFrame:
    """Keyed rows with the tile (home, block, other) they are compared in.

    Small groups share tiles.  A group of more than BLOCK words is cut into blocks, and each
    pair of its blocks is a tile.
    """
    keyed = _keyed(words)
    tiles = max(1, keyed.count() // TILE_ROWS)
    large = (keyed.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
             .select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    rows = keyed.join(large, "key", "left").withColumn("own", F.pmod(F.hash("word"), F.coalesce("blocks", F.lit(1))))
    partner = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    return rows.select("word", "n", "longer", "part", "key", "own", "blocks", partner.alias("partner")).select(
        "word", "n", "longer", "part", "key", "own",
        F.when(F.col("blocks").isNull(), F.pmod("key", F.lit(tiles))).otherwise(F.col("key")).alias("home"),
        F.when(F.col("blocks").isNull(), -1).otherwise(F.least("own", "partner")).alias("block"),
        F.greatest("own", "partner").alias("other"))


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows; rows end in at least one column of padding."""
    differs = left != right
    differs[:, -1] = True
    return differs.argmax(axis=1)


def _matrix(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(-1, width)


def _pairs(groups: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of equal neighbours in the sorted ``groups``, about ``limit`` at a time."""
    ends = np.searchsorted(groups, groups, "right")
    partners = ends - np.arange(len(groups)) - 1
    total = np.concatenate(([0], np.cumsum(partners)))
    first = 0
    while first < len(groups):
        after = max(int(np.searchsorted(total, total[first] + limit, "right")) - 1, first + 1)
        counts = partners[first:after]
        left = np.repeat(np.arange(first, after), counts)
        within = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        if len(left):
            yield left, left + 1 + within
        first = after


def _near_in_tile(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n) in both directions for the words of a tile that are one edit apart."""
    found = []
    crossing = rows["block"].iat[0] != rows["other"].iat[0] and rows["block"].iat[0] >= 0
    for longer, group in rows.groupby("longer"):
        group = group.sort_values("key", kind="stable")
        words, n = group["word"].to_numpy(), group["n"].to_numpy()
        parts, own = group["part"].to_numpy(), group["own"].to_numpy()
        width = int(longer) + 1
        for left, right in _pairs(group["key"].to_numpy(), max(BATCH_CELLS // width, 1)):
            if crossing:
                apart = own[left] != own[right]
                left, right = left[apart], right[apart]
            if not len(left):
                continue
            low, high = left[0], right.max() + 1
            block = words[low:high].tolist()
            forward, backward = _matrix(block, width), _matrix([word[::-1] for word in block], width)
            prefix = _common(forward[left - low], forward[right - low])
            suffix = _common(backward[left - low], backward[right - low])
            sizes = np.array([len(word) for word in block])
            near = (prefix + suffix >= longer - 1) & (np.maximum(sizes[left - low], sizes[right - low]) == longer)
            # A pair may meet in several groups; the first part that holds the edit counts.
            first = np.full(len(left), PARTS)
            for part in reversed(range(PARTS)):
                start, end = _part_bounds(int(longer), part)
                first[(prefix >= start) & (suffix >= longer - end)] = part
            near &= first == parts[left]
            one, two = left[near], right[near]
            found.append((np.concatenate((words[one], words[two])), np.concatenate((words[two], words[one])),
                          np.concatenate((n[two], n[one]))))
    columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("word", "near", "near_n"), columns, strict=True)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of distinct ``words`` that are exactly one edit apart."""
    return _tiled(words).groupBy("home", "block", "other").applyInPandas(
        _near_in_tile, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms.

    Each round replaces a word's target by the target's own, which halves all chains.
    """
    paths = stable_store(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stable_store(paths.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return paths
        paths = longer.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, n, form, root, n_near, form_n) for every word of the vocabulary of ``words`` (column word).

    ``form`` is the near word of largest n (of several the smallest in code-point order) if it is
    at least ``ratio`` times as frequent, else null; form_n is its n.  ``root`` follows the forms
    to the last, and is the word itself without one.  n_near counts the near words.  Null words are
    ignored; an empty table gives an empty result.
    """
    known = stable_store(vocabulary(words, shortest, least))
    best = near_words(known).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= F.col("n") * ratio
    formed = stable_store(known.join(best, "word", "left").select(
        "word", "n", F.when(frequent, F.col("best.near")).alias("form"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.n")).alias("form_n")))
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
