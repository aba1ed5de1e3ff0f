"""Near-duplicate embeddings: cross-polytope hashing proposes pairs, exact cosines decide.

Vectors are rotated by fast Hadamard transforms with random signs; the largest coordinate
and its sign are the hash (Andoni et al. 2015).  Each table joins two such hashes, and each
vector is also entered under its next-best coordinates (multiprobe), so close vectors meet
in some bucket with near certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.linking import connected_components
from wearcast.operators.common import stable_store

SIMILARITY = 0.98
# Tables, hashes joined in each, and coordinates tried for each hash.
TABLES, HASHES, PROBES = 8, 2, 2
# Vectors compared at once; larger buckets are cut into blocks that are compared in pairs.
BLOCK = 1000
SEED = 7


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of x after three rounds of sign flips and a fast Walsh-Hadamard transform."""
    for flip in signs:
        x = x * flip
        half = 1
        while half < x.shape[1]:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), 2).reshape(len(x), -1)
            half *= 2
    return x


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each row: one for each table and combination of probed coordinates."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random, keys = np.random.default_rng(SEED), []
    for table in range(TABLES):
        probes = []
        for _ in range(HASHES):
            turned = _rotate(padded, random.choice([-1.0, 1.0], (3, size)))
            best = np.argsort(-np.abs(turned), 1, kind="stable")[:, :PROBES]
            probes.append(best * 2 + (np.take_along_axis(turned, best, 1) < 0))
        for choice in product(range(PROBES), repeat=HASHES):
            key = np.full(len(vectors), table, np.int64)
            for hashed, probe in zip(probes, choice, strict=True):
                key = key * (2 * size) + hashed[:, probe]
            keys.append(key)
    return np.stack(keys, 1)


def _prepare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        values = [np.array([np.nan if v is None else v for v in e], float) for e in frame["embedding"]]
        for size, rows in pd.Series(range(len(frame))).groupby([len(v) for v in values]):
            vectors = np.stack([values[i] for i in rows]) if size else np.zeros((len(rows), 0))
            top = np.abs(vectors).max(1, initial=0)
            usable = np.isfinite(top) & (top > 0)
            vectors = vectors[usable] / top[usable, None]  # keeps the squares of extreme values finite
            if len(vectors):
                unit = vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))
                yield pd.DataFrame({"vec_id": frame["vec_id"].iloc[rows[usable]].to_numpy(),
                                    "label": frame["label"].iloc[rows[usable]].to_numpy(),
                                    "unit": list(unit), "keys": list(bucket_keys(unit))})


def _compare(similarity: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links within each bucket of a parcel, counted in the first bucket that a pair shares."""
        group = group.sort_values(["label", "length", "bucket", "low", "high"], ignore_index=True)
        order = group[["label", "length", "bucket", "low", "high"]].to_numpy()
        edges = np.flatnonzero((order[1:] != order[:-1]).any(1)) + 1
        crossing, block = (group["low"] != group["high"]).to_numpy(), group["block"].to_numpy()
        pairs = [np.zeros((2, 0), np.int64)]
        for start, end in zip([0, *edges], [*edges, len(group)], strict=True):
            unit = np.stack(group["unit"].iloc[start:end])
            a, b = np.nonzero(np.triu(unit @ unit.T >= similarity, 1))
            if crossing[start]:
                apart = block[start + a] != block[start + b]
                a, b = a[apart], b[apart]
            pairs.append(np.stack([start + a, start + b]))
        a, b = np.hstack(pairs)
        keys, bucket = np.stack(group["keys"]), group["bucket"].to_numpy()
        first = np.full(len(a), np.iinfo(np.int64).max)
        for column in keys.T:
            shared = (column[a][:, None] == keys[b]).any(1)
            first = np.where(shared, np.minimum(first, column[a]), first)
        counted = first == bucket[a]
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links = (np.bincount(a[counted], copies[b[counted]], len(ids))
                 + np.bincount(b[counted], copies[a[counted]], len(ids))).astype(np.int64)
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
        return pd.DataFrame({"id": ids, "links": links, "root": root}).query("links > 0 or root != id")
    return compare


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and their cosine, in double precision, is at
    least ``similarity``.  n_links counts the others linked directly, component_id is the
    smallest vec_id reachable, and kept marks that one.  A vector that is null, empty, zero
    or not finite in any component, or whose label is null, links with nothing; so do
    vectors of different lengths.  Equal vectors are compared once and counted as often as
    they occur.
    """
    rows = vectors.select("vec_id", "embedding", "label").where("embedding is not null and label is not null")
    prepared = rows.mapInPandas(_prepare, "vec_id long, label long, unit array<double>, keys array<long>")
    prepared = stable_store(prepared.withColumn("same", F.sha2(F.to_json(F.struct("label", "unit")), 256)))
    classes = stable_store(prepared.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    distinct = prepared.join(classes, F.col("vec_id") == F.col("id")).select("id", "copies", "label", "unit", "keys")
    entries = distinct.withColumn("bucket", F.explode(F.array_distinct("keys")))
    entries = entries.withColumn("length", F.size("unit"))
    place = ["label", "length", "bucket"]
    sizes = (entries.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
             .select(*place, F.ceil(F.col("n") / BLOCK).alias("blocks")))
    blocked = (entries.join(sizes, place)
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    # Small buckets travel together in parcels of a few blocks; each pair of blocks of a large one is a parcel.
    parcels = 1 + distinct.count() * TABLES * PROBES ** HASHES // (4 * BLOCK)
    parcel = F.when(F.col("blocks") > 1, F.xxhash64(*place, "low", "high")).otherwise(
        F.pmod(F.xxhash64(*place), F.lit(parcels)))
    found = stable_store(blocked.groupBy(parcel.alias("parcel")).applyInPandas(
        _compare(similarity), "id long, links long, root long"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).toDF(
        "id", "component")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.join(linked, "id", "left").join(components, "id", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    placed = prepared.select("vec_id", "same").join(of_class, "same").drop("same")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
