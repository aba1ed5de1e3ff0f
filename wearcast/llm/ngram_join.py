"""Groups of documents whose word-shingle sets are alike (Jaccard), found without misses.

PartEnum signatures (Arasu, Ganti, Kaushik 2006): two sets with a Jaccard similarity of at
least t differ in a bounded number of elements.  The shingle domain is cut by hash into
groups of parts; with enough groups, one group must hold at most ``SPARE`` of the
differences, so all but SPARE of its parts are equal in both sets.  One signature for each
choice of ``PARTS - SPARE`` parts of a group is therefore shared by every pair that is
similar enough, and an exact comparison of the sets confirms each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.linking import link_through_buckets
from wearcast.llm.words import GOLDEN, MIX_1, blocks, mix, shingle_hashes, word_hashes
from wearcast.operators.common import join_dimension, stable_store

# Parts of each group, and how many of them a signature may leave out.
PARTS, SPARE = 3, 1
# Largest set of a size band, relative to its smallest.
BAND_RATIO = 1.5


# Bits of the parity sketch that rules out most false candidates before their texts are fetched.
PARITY_BITS = 4096
# Bits of its short form, which travels with the rows of a bucket.
SHORT_BITS = 512
# Far above the number of shingles of any text.
LARGEST_SET = 1 << 40


@cache
def _bands(similarity: Fraction) -> list[tuple[int, int, int, int, int]]:
    """(smallest size, largest size, groups, parts left out, slack) of every size band.

    ``slack`` groups are more than the bound asks for: a set with at most that many groups
    in which a choice of parts is empty needs no signature for the empty ones, because a
    similar set still shares another.
    """
    bands, low = [], 1
    while low <= LARGEST_SET:
        high = max(low, int(low * BAND_RATIO))
        differences = int(2 * high * (1 - similarity) / (1 + similarity))
        spare = min(SPARE, differences)
        needed = differences // (spare + 1) + 1
        bands.append((low, high, needed + needed // 16, spare, needed // 16))
        low = high + 1
    return bands


def signatures(elements: np.ndarray, similarity: Fraction) -> np.ndarray:
    """PartEnum signatures of one set of 64-bit hashes, for every band it may have a partner in."""
    size, found = len(elements), []
    low32 = (elements & np.uint64(0xFFFFFFFF)).astype(float)
    high32 = (elements >> np.uint64(32)).astype(float)
    for number, (low, high, groups, spare, slack) in enumerate(_bands(similarity)):
        if size < similarity * low:
            break
        if size > high:
            continue
        cells = (elements % np.uint64(groups * PARTS)).astype(np.int64)
        # Sums of 32-bit halves are exact in a double for up to two million elements a part.
        sums = (mix(np.bincount(cells, low32, groups * PARTS).astype(np.uint64)) * GOLDEN
                + mix(np.bincount(cells, high32, groups * PARTS).astype(np.uint64) + np.uint64(1)))
        filled = (np.bincount(cells, minlength=groups * PARTS) > 0).reshape(groups, PARTS)
        sums = mix(sums + np.arange(groups * PARTS, dtype=np.uint64) * GOLDEN).reshape(groups, PARTS)
        keys, solid = [], []
        for i, parts in enumerate(combinations(range(PARTS), PARTS - spare)):
            keys.append(mix(sums[:, parts].sum(1, dtype=np.uint64) + np.uint64(number * 64 + i)))
            solid.append(filled[:, parts].any(1))
        keys, solid = np.stack(keys, 1), np.stack(solid, 1)
        found.append(keys[solid] if (~solid).any(1).sum() <= slack else keys.ravel())
    return np.concatenate(found)


def shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """The set of word-shingle hashes of each text, sorted; null and blank texts give an empty set."""
    for _, block in blocks(texts):
        hashes, owner = shingle_hashes(*word_hashes(block), words)
        for part in np.split(hashes, np.searchsorted(owner, np.arange(1, len(block)))):
            yield np.unique(part)


def parity(elements: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """Whether each of ``bits`` hash cells holds an odd number of elements, as 64-bit words.

    Two sets differ in at least as many elements as their sketches differ in bits.
    """
    cells = (mix(elements) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=bits) % 2).view(np.int64)


def _profiles(words: int):
    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(shingle_sets(frame["text"], words))
            yield pd.DataFrame({
                "id": frame["id"], "n_shingles": [len(s) for s in sets],
                "key_1": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "key_2": [int((mix(s ^ GOLDEN) * MIX_1).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "short": [parity(s, SHORT_BITS) for s in sets], "parity": [parity(s) for s in sets]})
    return profile


def _buckets(words: int, similarity: Fraction):
    def buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "buckets": [
                signatures(s, similarity).view(np.int64) for s in shingle_sets(frame["text"], words)]})
    return buckets


def _alike(words: int, similarity: Fraction):
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        """Whether the shingle sets of two texts are alike enough, decided in whole numbers."""
        common = [len(np.intersect1d(a, b, assume_unique=True)) * (similarity.numerator + similarity.denominator)
                  >= similarity.numerator * (len(a) + len(b))
                  for a, b in zip(shingle_sets(left, words), shingle_sets(right, words), strict=True)]
        return pd.Series(common, dtype=bool)
    return alike


def similar_groups(docs: DataFrame, words: int = 5, similarity: str = "0.8", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each document.

    Documents link when the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``similarity`` (a decimal as text, compared exactly); component_id is the
    smallest id reachable by links.  A document with fewer words has its word sequence as
    its one shingle.  Null, empty and blank texts have no shingles and link with nothing.
    Documents with equal sets are joined as one, so copies cost nothing further.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    share = Fraction(similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = stable_store(texts.mapInPandas(_profiles(words),
        "id long, n_shingles long, key_1 long, key_2 long, short array<long>, parity array<long>"))
    filled = profiles.where("n_shingles > 0")
    classes = stable_store(filled.groupBy("n_shingles", "key_1", "key_2").agg(F.min("id").alias("class")))
    representatives = join_dimension(texts, classes.select(F.col("class").alias("id")), "id", "left_semi")
    members = representatives.mapInPandas(_buckets(words, share), "id long, buckets array<long>").select(
        F.explode("buckets").alias("bucket"), "id")

    def may_be_alike(field: str, bits: int):
        """A bound on the differing elements of two sets that are alike, held against their sketches."""
        def near(a: Column, b: Column) -> Column:
            differing = sum(F.bit_count(F.get(a[field], i).bitwiseXOR(F.get(b[field], i))) for i in range(bits // 64))
            return (differing * (share.denominator + share.numerator)
                    <= (a["n_shingles"] + b["n_shingles"]) * (share.denominator - share.numerator))
        return near

    def verify(pairs: DataFrame) -> DataFrame:
        left, right = (profiles.select(F.col("id").alias(i), F.struct("n_shingles", "parity").alias(f"of_{i}"))
                       for i in ("a", "b"))
        near = may_be_alike("parity", PARITY_BITS)(F.col("of_a"), F.col("of_b"))
        pairs = stable_store(pairs.join(left, "a").join(right, "b").where(near).select("a", "b"))
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        found = join_dimension(texts, stable_store(wanted), "id", "left_semi")
        both = pairs.join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")
        return both.where(_alike(words, share)("left", "right")).select("a", "b")

    def sketches(ids: DataFrame) -> DataFrame:
        return profiles.join(ids, "id", "left_semi").select("id", F.struct("n_shingles", "short").alias("sketch"))

    components = link_through_buckets(members, verify, sketches, may_be_alike("short", SHORT_BITS)).toDF(
        "class", "component_id")
    of_class = classes.join(components, "class", "left").select(
        "n_shingles", "key_1", "key_2", F.coalesce("component_id", "class").alias("component_id"))
    placed = filled.drop("short", "parity").join(of_class, ["n_shingles", "key_1", "key_2"])
    blank = profiles.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return placed.select("id", "n_shingles", "component_id").union(blank).withColumnRenamed("id", id_col)


def keep_one_of_each_group(docs: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """The documents without near-duplicates: the smallest doc_id of each group stays.

    Documents without words stay.  All columns of ``docs`` are kept.
    """
    groups = similar_groups(docs, words, similarity).where("doc_id != component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti")
