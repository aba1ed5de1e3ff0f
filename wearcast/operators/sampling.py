"""Reproducible random samples, splits and folds, independent of partitioning.

Randomness comes from a 64-bit hash of the seed and the row key, so the same input and
seed give the same draw however the data is partitioned. Drawing "the first q rows in
hash order" of a group needs each row's rank, which ``hash_rank`` computes without a
global sort: rows are counted per hash bucket (the top bits of the hash, so buckets are
even whatever the keys), bucket counts become offsets in a small table, and rows are
numbered inside their bucket only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast import spec

KEY = list(spec.KEY)


def row_hash(keys, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def hash_rank(df: DataFrame, keys=KEY, seed: int = 42, by=(), bits: int = 20) -> DataFrame:
    """Add ``_rank``: 1-based position of the row within its ``by`` group in hash order."""
    by = list(by)
    x = df.withColumn("_h", row_hash(keys, seed)).withColumn("_hb", F.shiftright(F.col("_h"), 64 - bits))
    counts = x.groupBy(*by, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_hb", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    x = x.join(offsets, on=[*by, "_hb"], how="inner")
    inside = Window.partitionBy(*by, "_hb").orderBy("_h", *keys)
    return x.withColumn("_rank", (F.col("_off") + F.row_number().over(inside)).cast("long")).drop("_h", "_hb", "_off")


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: ceil(test_size * n) in all, split by largest remainder, the
    smaller class value first on ties."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    exact = {c: n_test * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _by_class(label: str, values: dict, default) -> Column:
    expr = None
    for c, v in values.items():
        cond = F.col(label).eqNullSafe(F.lit(c))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def stratified_split(df: DataFrame, label: str, test_size: float = 0.2, seed: int = 42, keys=KEY) -> DataFrame:
    """Add ``split`` 'train' / 'test' keeping class shares; the test rows of a class are
    the first ones of that class in hash order."""
    quota = stratified_quotas(class_counts(df, label), test_size)
    ranked = hash_rank(df, keys, seed, by=[label])
    return ranked.withColumn("split", F.when(F.col("_rank") <= _by_class(label, quota, 0), F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_rank")


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42, keys=KEY) -> DataFrame:
    """Add ``fold`` in 0..k-1: the class's hash order dealt round-robin, so fold sizes
    within a class differ by at most one."""
    ranked = hash_rank(df, keys, seed, by=[label])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % F.lit(k)).cast("int")).drop("_rank")


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, keys=KEY) -> DataFrame:
    """Exactly min(n, rows) rows without replacement: the first n in hash order.

    Each task passes on at most n rows, so the rest is neither shuffled nor ranked.
    """
    return df.withColumn("_h", row_hash(keys, seed)).orderBy("_h", *keys).limit(n).drop("_h")


class LabelError(ValueError):
    """A label other than 0 and 1 where a binary label is required."""


def undersample(df: DataFrame, label: str, ratio: float = 2.0, seed: int = 42, keys=KEY) -> DataFrame:
    """All positive rows and floor(ratio x positives) negatives drawn in hash order; all
    negatives when there are fewer."""
    counts = class_counts(df, label)
    other = [c for c in counts if c not in (0, 1)]
    if other:
        raise LabelError(f"label {label} must be 0 or 1, found {other}")
    p, q = counts.get(1, 0), counts.get(0, 0)
    if q < ratio * p:
        return df
    keep = math.floor(ratio * p)
    negatives = hash_rank(df.where(F.col(label) == 0), keys, seed).where(F.col("_rank") <= F.lit(keep)).drop("_rank")
    return df.where(F.col(label) == 1).unionByName(negatives)


def chronological_cut(df: DataFrame, test_size: float = 0.2, time_col: str = "datetime"):
    """T: the smallest datetime such that at least (1 - test_size) of the rows are at or before it."""
    from wearcast.functions import epoch_micros
    from wearcast.operators.quantiles import order_statistic

    n = df.count()
    if n == 0:
        return None
    k = math.ceil((1.0 - test_size) * n)
    micros = order_statistic(df.select(epoch_micros(F.col(time_col)).alias("_us")), "_us", max(k, 1) - 1, cast="long")
    return int(micros)


def split_at(features: DataFrame, cut: int | None) -> DataFrame:
    """Add ``split``: 'test' after the cut T; 'gap' for earlier rows whose label horizon
    reaches past T or is incomplete; 'train' otherwise. Needs ``_horizon_end`` and
    ``horizon_complete`` from the feature frame."""
    from wearcast.functions import epoch_micros

    t = epoch_micros(F.col("datetime"))
    end = epoch_micros(F.col("_horizon_end"))
    if cut is None:
        return features.withColumn("split", F.lit("train"))
    return features.withColumn(
        "split",
        F.when(t > F.lit(cut), F.lit("test"))
        .when(~F.col("horizon_complete") | (end > F.lit(cut)), F.lit("gap"))
        .otherwise(F.lit("train")))


def chronological_split(features: DataFrame, test_size: float = 0.2) -> DataFrame:
    """``features`` with ``split``, the latest ``test_size`` of the rows being the test rows."""
    return split_at(features, chronological_cut(features, test_size))
