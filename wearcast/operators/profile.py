"""Profiles of the timeline and the feature table: nulls, summaries, histograms, box
statistics, correlations, class comparisons and decile event rates.

Each profile is one or two aggregation passes returning a value per column, pair or
bin; wide one-row aggregates are turned into rows with ``explode`` over a small array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.operators.common import row_blocks
from wearcast.operators.quantiles import exact_quantiles


def _rows(one: DataFrame, structs) -> DataFrame:
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_profile(df: DataFrame, cols) -> DataFrame:
    one = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
    return _rows(one, [F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").cast("long").alias("n_null"),
                                F.try_divide(F.col(f"n_{c}").cast("double"), F.col("_n")).alias("null_share"))
                       for c in cols])


def numeric_summary(df: DataFrame, cols, approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column's non-null values."""
    spark = df.sparkSession
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    stats = x.agg(*[a for c in cols for a in (
        F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"),
        F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).collect()[0]
    probs = [0.25, 0.5, 0.75]
    if approx:
        row = x.agg(*[F.percentile_approx(c, probs, 10_000).alias(c) for c in cols]).collect()[0]
        qs = {c: (row[c] or [None] * 3) for c in cols}
    else:
        res = exact_quantiles(x, cols, probs)
        qs = {c: res[(c, None)]["q"] for c in cols}
    out = [(c, int(stats[f"n_{c}"]), stats[f"m_{c}"], stats[f"s_{c}"], stats[f"lo_{c}"], *qs[c], stats[f"hi_{c}"])
           for c in cols]
    return spark.createDataFrame(out, "column string, n bigint, mean double, std double, min double, q25 double, "
                                      "median double, q75 double, max double")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(col, F.col("n").cast("long").alias("n"), (F.col("n") / total).alias("share"))


def column_totals(df: DataFrame, cols) -> DataFrame:
    one = df.agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    return _rows(one, [F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("total"))
                       for c in cols])


def pearson(a: Column, b: Column) -> tuple[Column, Column]:
    """(correlation over rows where both are non-null, that row count); null for fewer than
    two rows or zero variance."""
    corr = F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
    return corr, F.regr_count(b, a)


def _pair_sums(cols, centres):
    """Per block of rows and pair of columns: the number of rows that have both values, and their sums and products."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = (x.ravel() for x in np.indices((len(cols), len(cols))))
        for block in row_blocks(batches):
            present = np.column_stack([np.asarray(block[c].is_valid(), float) for c in cols])
            x = np.column_stack([block[c].fill_null(m).to_numpy() - m for c, m in zip(cols, centres)])
            both, first, squares, products = (m.ravel() for m in (
                present.T @ present, x.T @ present, (x * x).T @ present, x.T @ x))
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (i, j, both, first, squares, products)],
                                             ["i", "j", "n", "x", "xx", "xy"])
    return sums


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Every ordered pair (col_a, col_b) with its pairwise-complete Pearson correlation.

    One pass sums the products of all pairs as matrices.  Values are taken relative to their column's
    minimum, so that large values with a small spread lose no digits.
    """
    spark = df.sparkSession
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    centres = [m or 0.0 for m in x.agg(*[F.min(c) for c in cols]).first()]
    sums = x.mapInArrow(_pair_sums(cols, centres), "i long, j long, n double, x double, xx double, xy double")
    total = {(r["i"], r["j"]): r for r in sums.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")]).collect()}

    def spread(pair) -> float:
        """Sum of squared deviations of the pair's first column; what is left of equal values by rounding is 0."""
        r = total[pair]
        left = r["xx"] - r["x"] ** 2 / r["n"]
        return 0.0 if left <= 1e-13 * r["xx"] else left

    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            n, corr = int(total[i, j]["n"]) if total else 0, None
            if n > 1 and (scale := spread((i, j)) * spread((j, i))):
                corr = (total[i, j]["xy"] - total[i, j]["x"] * total[j, i]["x"] / n) / scale ** 0.5
                corr = 1.0 if i == j else max(-1.0, min(1.0, corr))
            out.append((a, b, corr, n))
    return spark.createDataFrame(out, "col_a string, col_b string, corr double, n_pairs bigint")


def target_correlation(df: DataFrame, cols, label: str) -> DataFrame:
    one = df.agg(*[pearson(F.col(c).cast("double"), F.col(label).cast("double"))[0].alias(c) for c in cols])
    return _rows(one, [F.struct(F.lit(c).alias("feature"), F.col(c).alias("corr")) for c in cols])


def class_mean_difference(df: DataFrame, cols, label: str) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.avg(F.when(F.col(label) == 0, F.col(c))).alias(f"m0_{c}"),
                 F.avg(F.when(F.col(label) == 1, F.col(c))).alias(f"m1_{c}")]
    one = df.agg(*aggs)
    return _rows(one, [F.struct(F.lit(c).alias("feature"), F.col(f"m0_{c}").alias("mean_0"),
                                F.col(f"m1_{c}").alias("mean_1"),
                                (F.col(f"m1_{c}") - F.col(f"m0_{c}")).alias("diff")) for c in cols])


def top_differences(diffs: DataFrame, cols, k: int = 6) -> DataFrame:
    """The k largest signed differences, nulls last, ties by feature order."""
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    w = Window.orderBy(F.col("diff").desc_nulls_last(), order[F.col("feature")])
    ranked = diffs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "mean_0", "mean_1", "diff")


def histogram(df: DataFrame, cols, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] (a constant column spans [v - 0.5, v + 0.5]); bin k
    holds lower <= v < upper and the last bin also holds the maximum. Empty bins included."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("v"))
                                         for c in cols])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    rng = long.groupBy("sensor").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    rng = rng.select("sensor", F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)

    def edge(k):
        return F.col("lo") + width * k

    x = long.join(F.broadcast(rng), "sensor")
    b0 = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / width), F.lit(0)), F.lit(bins - 1))
    x = x.withColumn("_b", b0)
    x = x.withColumn("_b", F.when(F.col("v") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    x = x.withColumn("_b", F.when((F.col("_b") < bins - 1) & (F.col("v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
                     .otherwise(F.col("_b")))
    counts = x.groupBy("sensor", "_b").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("sensor", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_b"))
    out = grid.join(counts, ["sensor", "_b"], "left")
    return out.select("sensor", (F.col("_b") + 1).cast("int").alias("bin"), edge(F.col("_b")).alias("lower"),
                      F.when(F.col("_b") == bins - 1, F.col("hi")).otherwise(edge(F.col("_b") + 1)).alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, cols, by: str) -> DataFrame:
    """Per column and class: quartiles, IQR, whiskers within 1.5 IQR and outlier count."""
    spark = df.sparkSession
    x = df.select(by, *[F.col(c).cast("double").alias(c) for c in cols])
    res = exact_quantiles(x, cols, [0.25, 0.5, 0.75], group_col=by)
    rows = []
    for (c, g), r in res.items():
        if r["n"] == 0:
            continue
        q1, med, q3 = r["q"]
        rows.append((c, g, int(r["n"]), q1, med, q3, q3 - q1))
    quart = spark.createDataFrame(rows, f"sensor string, {by} int, n bigint, q1 double, median double, q3 double, "
                                        "iqr double")
    long = x.select(by, F.explode(F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).alias("v"))
                                            for c in cols])).alias("p")).select(by, "p.*").where(F.col("v").isNotNull())
    j = long.join(F.broadcast(quart), ["sensor", by])
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    wh = j.groupBy("sensor", by).agg(F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"),
                                      F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"))
    j2 = j.join(F.broadcast(wh), ["sensor", by])
    outl = j2.groupBy("sensor", by).agg(F.count_if((F.col("v") < F.col("lower_whisker"))
                                                   | (F.col("v") > F.col("upper_whisker"))).alias("n_outliers"))
    return (quart.join(wh, ["sensor", by]).join(outl, ["sensor", by])
            .select("sensor", by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    F.col("n_outliers").cast("long")))


def _bin_counts(cols, edges: dict, label: str):
    """Per block of rows, column and bin: rows, rows with a label, and the sum of their labels."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            labelled = np.asarray(block[label].is_valid(), float)
            events = block[label].fill_null(0).to_numpy()
            for c in cols:
                has = np.asarray(block[c].is_valid())
                bins = np.maximum(np.searchsorted(edges[c], block[c].drop_null().to_numpy()), 1)
                n = np.bincount(bins, minlength=1)
                filled = np.flatnonzero(n)
                sums = [np.bincount(bins, v[has], len(n))[filled] for v in (labelled, events)]
                yield pa.RecordBatch.from_arrays([pa.array([c] * len(filled), pa.string()), pa.array(filled, pa.int32()),
                                                  pa.array(n[filled], pa.int64()), *map(pa.array, sums)],
                                                 ["feature", "bin", "n", "labelled", "events"])
    return count


def decile_event_rate(df: DataFrame, cols, label: str, approx: bool = False) -> DataFrame:
    """Label rate per quantile bin (edges at 0, 0.1, ..., 1; repeated edges merged; bins
    right-closed, the first holding the minimum).  A constant column has one bin from its value to itself."""
    spark = df.sparkSession
    probs = [i / 10 for i in range(11)]
    x = df.select(F.col(label).cast("double").alias(label), *[F.col(c).cast("double").alias(c) for c in cols])
    if approx:
        row = x.agg(*[F.percentile_approx(c, probs, 10_000).alias(c) for c in cols]).collect()[0]
        edges = {c: sorted(set(row[c])) if row[c] else [] for c in cols}
    else:
        res = exact_quantiles(x, cols, probs)
        edges = {c: sorted({v for v in res[(c, None)]["q"] if v is not None}) for c in cols}
    etab = spark.createDataFrame([(c, [float(e) for e in edges[c]]) for c in cols if edges[c]],
                                 "feature string, edges array<double>")
    known = [c for c in cols if edges[c]]
    counted = x.mapInArrow(_bin_counts(known, edges, label),
                           "feature string, bin int, n long, labelled double, events double")
    agg = counted.groupBy("feature", "bin").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum("events"), F.sum("labelled")).alias("event_rate"),
    ).join(F.broadcast(etab), "feature")
    return agg.select("feature", "bin", F.try_element_at("edges", F.col("bin")).alias("lower"),
                      F.coalesce(F.try_element_at("edges", F.col("bin") + 1), F.element_at("edges", -1)).alias("upper"),
                      F.col("n").cast("long"), "event_rate")
