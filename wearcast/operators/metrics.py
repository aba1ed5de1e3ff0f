"""Ranking and threshold metrics of scored rows: ROC, KS, average precision, confusion.

Every curve metric reads one table of positive and negative counts per distinct score,
cumulated in score order. A global running sum would run in one task, so the scores are
laid out in ranges of even size, range totals become offsets in a small table, and the
running sums run inside each range. The metrics themselves are then aggregations over that table.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions import ratio_or_zero
from wearcast.operators.common import in_ranges, stable_store

SPLIT_ORDER = ("train", "gap", "test", "all")
UNB = Window.unboundedPreceding


def valid_scores(df: DataFrame, score: str = "proba") -> DataFrame:
    """Rows whose score is a number (not null, not NaN)."""
    return df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))


def with_all_group(df: DataFrame, group: str = "split", all_name: str = "all") -> DataFrame:
    """Each row once under its own group and once under 'all'."""
    return df.withColumn(group, F.explode(F.array(F.col(group), F.lit(all_name))))


def cumulative_counts(scored: DataFrame, group: str, label: str = "label", score: str = "proba") -> DataFrame:
    """One row per (group, distinct score): pos, neg at that score; cum_pos, cum_neg at or
    below it; and the group's totals P and N."""
    d = scored.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    d = in_ranges(d, [score], "_bk")
    totals = d.groupBy(group, "_bk").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(group).orderBy("_bk").rowsBetween(UNB, -1)
    whole = Window.partitionBy(group)
    offsets = totals.select(
        group, "_bk",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"),
    )
    d = d.join(offsets, on=[group, "_bk"], how="inner")
    run = Window.partitionBy(group, "_bk").orderBy(score).rowsBetween(UNB, 0)
    return d.select(
        group, score, "pos", "neg", "P", "N", "_bk",
        (F.col("_op") + F.sum("pos").over(run)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(run)).alias("cum_neg"),
    )


def quantiles_from_cumulative(cum: DataFrame, group: str, score: str, probs) -> dict:
    """Exact quantiles (linear interpolation at (n - 1) p) of the scores of each group, read
    from the cumulative table: each wanted rank is located to its score bucket on the
    driver (bucket bounds are a small table), then matched inside that bucket only."""
    spark = cum.sparkSession
    c = cum.withColumn("_le", F.col("cum_pos") + F.col("cum_neg")).withColumn(
        "_lt", F.col("_le") - F.col("pos") - F.col("neg"))
    bounds = c.groupBy(group, "_bk").agg(F.min("_lt").alias("lo"), F.max("_le").alias("hi"),
                                         F.first(F.col("P") + F.col("N")).alias("n")).collect()
    by_group: dict = {}
    for r in bounds:
        by_group.setdefault(r[group], []).append((r["lo"], r["hi"], r["_bk"], r["n"]))
    wanted, plan = [], {}
    for g, bks in by_group.items():
        n = bks[0][3]
        for i, p in enumerate(probs):
            pos = (n - 1) * p
            r0 = int(pos // 1)
            r1 = min(r0 + 1, n - 1)
            plan[(g, i)] = (r0, r1, pos - r0)
            for r in {r0, r1}:
                bk = next(b for lo, hi, b, _ in bks if lo <= r < hi)
                wanted.append((str(g), bk, int(r)))
    if not wanted:
        return {}
    tdf = spark.createDataFrame(sorted(set(wanted)), "_g string, _bk int, _r bigint")
    hits = c.withColumn("_g", F.col(group).cast("string")).join(F.broadcast(tdf), on=["_g", "_bk"]) \
        .where((F.col("_lt") <= F.col("_r")) & (F.col("_r") < F.col("_le"))) \
        .select("_g", "_r", F.col(score).alias("v")).collect()
    at = {(h["_g"], h["_r"]): h["v"] for h in hits}
    out: dict = {}
    for (g, i), (r0, r1, frac) in plan.items():
        v0, v1 = at[(str(g), r0)], at[(str(g), r1)]
        out.setdefault(g, [None] * len(probs))[i] = v0 + (v1 - v0) * frac if frac else v0
    return out


def roc_auc(cum: DataFrame, group: str = "split", score: str = "proba") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half."""
    pos_above = F.col("P") - F.col("cum_pos")
    return cum.groupBy(group).agg(
        F.sum(F.col("neg") * (pos_above + F.lit(0.5) * F.col("pos"))).alias("_s"),
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"),
    ).select(group, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("_s") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
             F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"))


def ks_statistic(cum: DataFrame, group: str = "split", score: str = "proba") -> DataFrame:
    """Largest gap between the class score CDFs, tied scores together; 0 for one class or
    scores all within 1e-8 + 1e-5 |min| of the minimum."""
    gap = F.abs(F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N"))
    agg = cum.groupBy(group).agg(
        F.max(F.when((F.col("P") > 0) & (F.col("N") > 0), gap)).alias("_ks"),
        F.min(score).alias("_mn"), F.max(score).alias("_mx"))
    flat = (F.col("_mx") - F.col("_mn")) <= (F.lit(1e-8) + F.lit(1e-5) * F.abs(F.col("_mn")))
    return agg.select(group, F.when(flat | F.col("_ks").isNull(), F.lit(0.0)).otherwise(F.col("_ks")).alias("ks"))


def average_precision(cum: DataFrame, group: str = "split") -> DataFrame:
    """Sum over distinct scores (descending) of recall step x precision at that score."""
    pos_ge = F.col("P") - F.col("cum_pos") + F.col("pos")
    neg_ge = F.col("N") - F.col("cum_neg") + F.col("neg")
    precision = F.try_divide(pos_ge, pos_ge + neg_ge)
    return cum.groupBy(group).agg(
        F.sum(F.try_divide("pos", "P") * precision).alias("_ap"), F.first("P").alias("_p")
    ).select(group, F.when(F.col("_p") > 0, F.col("_ap")).alias("ap"))


def roc_points(cum: DataFrame, score: str = "proba") -> DataFrame:
    pos_ge = F.col("P") - F.col("cum_pos") + F.col("pos")
    neg_ge = F.col("N") - F.col("cum_neg") + F.col("neg")
    return cum.select(F.col(score).alias("threshold"), ratio_or_zero(neg_ge, F.col("N")).alias("fpr"),
                      ratio_or_zero(pos_ge, F.col("P")).alias("tpr"))


def ks_curve(cum: DataFrame, score: str = "proba") -> DataFrame:
    cdf_pos = F.col("cum_pos") / F.greatest(F.col("P"), F.lit(1))
    cdf_neg = F.col("cum_neg") / F.greatest(F.col("N"), F.lit(1))
    return cum.select(F.col(score).alias("score"), cdf_pos.alias("cdf_pos"), cdf_neg.alias("cdf_neg"),
                      (cdf_neg - cdf_pos).alias("gap"))


def confusion_matrix(scored: DataFrame, threshold, group: str = "split", label: str = "label",
                     score: str = "proba") -> DataFrame:
    """tn, fp, fn, tp per group at `score >= threshold` (a number or a column)."""
    thr = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    pred = F.col(score) >= thr
    y = F.col(label) == 1
    return scored.groupBy(group).agg(
        F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"))


def binary_metrics(confusion: DataFrame, group: str = "split") -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    x = confusion.select(group, precision.alias("precision"), recall.alias("recall"))
    return x.withColumn("f1", ratio_or_zero(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall")))


def classification_report(confusion_row: DataFrame) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support from one confusion row."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    x = confusion_row.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (tn + fp).alias("s0"), (tp + fn).alias("s1"), total.alias("n"),
        ratio_or_zero(tn + tp, total).alias("acc"))
    x = x.withColumn("f0", ratio_or_zero(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))) \
         .withColumn("f1", ratio_or_zero(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))

    def w(a, b):
        return ratio_or_zero(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    )
    return x.select(F.explode(rows).alias("r")).select("r.*")


def ks_best_threshold(scored: DataFrame, n_bins: int = 200, group: str = "split", label: str = "label",
                      score: str = "proba", approx: bool = False, ranked: DataFrame | None = None) -> DataFrame:
    """Per group: the candidate threshold among score quantiles i / n_bins maximising
    TPR - FPR (positive when score >= threshold), lowest candidate on ties.

    Candidates are exact quantiles (or approximate ones with ``approx``), read from ``ranked``,
    the ``cumulative_counts`` of the same rows, if the caller has stored them. Rows are then
    bucketed once at all candidates and counted per (group, bucket, label); the gaps are
    read from that small table.
    """
    probs = [i / n_bins for i in range(n_bins + 1)]
    groups = [r[group] for r in scored.select(group).distinct().collect()]
    cands: dict = {}
    if approx:
        rows = scored.groupBy(group).agg(F.percentile_approx(F.col(score), probs, 10_000).alias("q")).collect()
        cands = {r[group]: [float(v) for v in r["q"]] for r in rows}
    else:
        ranked = ranked or stable_store(cumulative_counts(scored, group, label, score))
        cands = quantiles_from_cumulative(ranked, group, score, probs)
    edges = sorted({v for qs in cands.values() for v in qs if v is not None})
    splits = [-math.inf] + edges + [math.inf]
    b = Bucketizer(splits=splits, inputCol=score, outputCol="_bk", handleInvalid="keep").transform(scored)
    counts = b.groupBy(group, "_bk").agg(F.count_if(F.col(label) == 1).alias("p"),
                                         F.count_if(F.col(label) == 0).alias("n")).collect()
    spark = scored.sparkSession
    out = []
    for g in groups:
        rows = [(int(r["_bk"]), r["p"], r["n"]) for r in counts if r[group] == g]
        P = sum(r[1] for r in rows)
        N = sum(r[2] for r in rows)
        best = None
        for t in sorted(v for v in cands[g] if v is not None):
            k = edges.index(t) + 1  # bucket whose lower edge is t
            tp = sum(r[1] for r in rows if r[0] >= k)
            fp = sum(r[2] for r in rows if r[0] >= k)
            gap = (tp / P if P else 0.0) - (fp / N if N else 0.0)
            if best is None or gap > best[0]:
                best = (gap, t)
        out.append((g, float(best[0]) if best else None, float(best[1]) if best else None))
    return spark.createDataFrame(out, f"{group} string, ks double, threshold double")


def ordered_rank(df: DataFrame, score: str, key: str) -> DataFrame:
    """``_rank``: 1 for the highest score, ties by smaller key, without a one-task sort."""
    d = in_ranges(df, [score], "_bk")
    totals = d.groupBy("_bk").agg(F.count(F.lit(1)).alias("_c"))
    above = Window.orderBy(F.col("_bk").desc()).rowsBetween(UNB, -1)
    offsets = totals.select("_bk", F.coalesce(F.sum("_c").over(above), F.lit(0)).alias("_off"))
    d = d.join(offsets, on="_bk", how="inner")
    inside = Window.partitionBy("_bk").orderBy(F.col(score).desc(), F.col(key).asc())
    return d.withColumn("_rank", (F.col("_off") + F.row_number().over(inside)).cast("int")).drop("_bk", "_off")
