"""Feature screening, imputation, scaling, VIF pruning and class-0 winsorization.

Every fit is one or two aggregation passes that return one value per column (or per
column pair, for the covariance behind the VIF); the stepwise VIF search then runs on
that small matrix with no further scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions import finite_or_null
from wearcast.operators.common import row_blocks
from wearcast.operators.quantiles import exact_quantiles


def clean(c: str) -> Column:
    """A feature value with infinities treated as missing."""
    return finite_or_null(F.col(c).cast("double"))


def _doubles(df: DataFrame, cols) -> DataFrame:
    """The columns as they are stored: tasks clean them in blocks.  As expressions, the work on many
    columns would make one method of generated code, too long for the JVM to compile."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols])


def _values(block: pa.Table, c: str, fill: float | None = None) -> np.ndarray:
    """The clean values of a column; missing ones are NaN, or ``fill``."""
    v = block[c].to_numpy()
    return np.where(np.isfinite(v), v, np.nan if fill is None else fill)


def distinct_values(df: DataFrame, cols) -> DataFrame:
    """(f, v): the clean values of the column at index f of ``cols``, repeated ones joined within each block of rows."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            for i, c in enumerate(cols):
                v = _values(block, c)
                v = np.unique(v[~np.isnan(v)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), i, np.int32)), pa.array(v)], ["f", "v"])

    return _doubles(df, cols).mapInArrow(found, "f int, v double")


def distinct_counts(df: DataFrame, cols) -> dict:
    """Exact distinct non-null values per column: one shuffle of (column, value) pairs,
    combined map-side, instead of one expanded distinct aggregate per column."""
    values = distinct_values(df, cols)
    found = {r["f"]: r["n"] for r in values.distinct().groupBy("f").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {c: found.get(i, 0) for i, c in enumerate(cols)}


def _joined(a: tuple, b: tuple) -> tuple:
    """(count, means, sums of products of deviations) of two sets of rows together (Chan et al.)."""
    (n, mean, products), (m, other, more) = a, b
    if not n or not m:
        return a if n else b
    apart = other - mean
    return n + m, mean + apart * (m / (n + m)), products + more + np.multiply.outer(apart, apart) * (n * m / (n + m))


def _deviations(x: np.ndarray) -> tuple:
    """(count, means, sums of products of deviations) of the rows of x; exactly 0 for equal values."""
    if not len(x):
        return 0, np.zeros(x.shape[1:]), np.zeros(x.shape[1:] * 2)
    moved = x - x[0]
    mean = moved.mean(axis=0)
    moved -= mean
    return len(x), x[0] + mean, moved.T @ moved


def column_stats(df: DataFrame, cols, fill: dict | None = None) -> dict:
    """{column: n, n_null, least, most, mean, std and std_pop} of the clean values, missing ones filled from ``fill``.

    One pass; each task passes on one row per column.
    """
    fill = fill or {}
    names = ["f", "n", "n_null", "least", "most", "mean", "squares"]

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[i, 0, 0, math.inf, -math.inf, (0, np.zeros(()), np.zeros(()))] for i in range(len(cols))]
        for block in row_blocks(batches):
            for row, c in zip(rows, cols, strict=True):
                v = _values(block, c, fill.get(c))
                known = v[~np.isnan(v)]
                row[1] += len(v)
                row[2] += len(v) - len(known)
                if len(known):
                    row[3], row[4] = min(row[3], known.min()), max(row[4], known.max())
                    row[5] = _joined(row[5], _deviations(known))
        values = [[*row[:5], float(row[5][1]), float(row[5][2])] for row in rows if row[1]]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
            zip(*values, strict=True) if values else [[]] * len(names),
            [pa.int32(), pa.int64(), pa.int64(), *[pa.float64()] * 4], strict=True)], names)

    out = {c: {"n": 0, "n_null": 0, "least": None, "most": None, "mean": None, "std": None, "std_pop": None} for c in cols}
    if not cols:
        return out
    parts: dict = {}
    for r in _doubles(df, cols).mapInArrow(
            reduced, "f int, n long, n_null long, least double, most double, mean double, squares double").collect():
        parts.setdefault(cols[r["f"]], []).append(r)
    for c, rows in parts.items():
        total = (0, np.zeros(()), np.zeros(()))
        for r in rows:
            total = _joined(total, (r["n"] - r["n_null"], np.float64(r["mean"]), np.float64(r["squares"])))
        known = total[0]
        out[c] |= {"n": sum(r["n"] for r in rows), "n_null": sum(r["n_null"] for r in rows)}
        if known:
            out[c] |= {"least": min(r["least"] for r in rows), "most": max(r["most"] for r in rows),
                       "mean": float(total[1]), "std_pop": math.sqrt(total[2] / known),
                       "std": math.sqrt(total[2] / (known - 1)) if known > 1 else None}
    return out


def null_counts(df: DataFrame, cols) -> tuple[int, dict]:
    stats = column_stats(df, cols)
    return max(s["n"] for s in stats.values()), {c: s["n_null"] for c, s in stats.items()}


@dataclass
class Screen:
    n_rows: int
    uniform: dict
    n_null: dict
    max_null: float = 0.30
    stats: dict | None = None

    def constant(self, c):
        return self.uniform[c]

    def sparse(self, c):
        return self.n_rows > 0 and self.n_null[c] / self.n_rows > self.max_null

    def null_share(self, c):
        return self.n_null[c] / self.n_rows if self.n_rows else None

    def kept(self, cols):
        return [c for c in cols if not self.constant(c) and not self.sparse(c)]


def screen_columns(df: DataFrame, cols, max_null: float = 0.30) -> Screen:
    """Which columns have at most one value, and how many values each lacks, in one pass."""
    stats = column_stats(df, cols)
    return Screen(max((s["n"] for s in stats.values()), default=0), {c: s["least"] == s["most"] for c, s in stats.items()},
                  {c: s["n_null"] for c, s in stats.items()}, max_null, stats)


def fit_medians(df: DataFrame, cols, stats: dict | None = None) -> dict:
    """Median of each column's finite values (mean of the two middle ones when even).

    ``stats``, here and below, are the ``column_stats`` of the same rows, if they are known: no pass is
    made for what they tell.
    """
    spans = stats and {c: (stats[c]["n"] - stats[c]["n_null"], stats[c]["least"], stats[c]["most"]) for c in cols}
    res = exact_quantiles(df, cols, [0.5], finite=True, spans=spans)
    return {c: res[(c, None)]["q"][0] for c in cols}


def covariance_matrix(df: DataFrame, cols, medians) -> np.ndarray:
    """Correlation matrix of the median-filled columns, from one matrix product per block of rows.

    Each task passes on one matrix.  VIFs depend only on correlations.
    """
    k = len(cols)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = (0, np.zeros(k), np.zeros((k, k)))
        for block in row_blocks(batches):
            x = np.column_stack([_values(block, c, medians[c]) for c in cols])
            total = _joined(total, _deviations(x))
        yield pa.RecordBatch.from_arrays([pa.array([total[0]], pa.int64()), *[
            pa.array([v.ravel()], pa.list_(pa.float64())) for v in total[1:]]], ["n", "mean", "products"])

    if not cols:
        return np.zeros((0, 0))
    total = (0, np.zeros(k), np.zeros((k, k)))
    for r in _doubles(df, cols).mapInArrow(products, "n long, mean array<double>, products array<double>").collect():
        total = _joined(total, (r["n"], np.array(r["mean"]), np.array(r["products"]).reshape(k, k)))
    spread = np.sqrt(np.diag(total[2]))
    with np.errstate(divide="ignore", invalid="ignore"):
        m = total[2] / np.outer(spread, spread)
    np.fill_diagonal(m, 1.0)
    return np.nan_to_num(m, nan=0.0)


def vif_from_covariance(cov: np.ndarray, idx) -> list[float]:
    """VIF of each listed column regressed on the other listed columns (with intercept):
    1 / (1 - R^2), infinite when 1 - R^2 < 1e-10. Least squares handles singular sets."""
    idx = list(idx)
    sub = cov[np.ix_(idx, idx)]
    d = np.sqrt(np.clip(np.diag(sub), 0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = sub / np.outer(d, d)
    out = []
    for k in range(len(idx)):
        others = [i for i in range(len(idx)) if i != k]
        if not others:
            out.append(1.0)
            continue
        a = corr[np.ix_(others, others)]
        b = corr[others, k]
        beta, *_ = np.linalg.lstsq(a, b, rcond=None)
        r2 = float(b @ beta)
        resid = 1.0 - r2
        out.append(math.inf if resid < 1e-10 else 1.0 / resid)
    return out


@dataclass
class StepwiseResult:
    kept: list
    dropped: list = field(default_factory=list)   # (feature, round, vif)
    final_vif: dict = field(default_factory=dict)


def stepwise_vif(cov: np.ndarray, cols, threshold: float = 5.0) -> StepwiseResult:
    """Drop the largest VIF (earliest column on ties) until all are <= threshold or two remain."""
    current = list(range(len(cols)))
    dropped = []
    rnd = 0
    while True:
        v = vif_from_covariance(cov, current)
        top = max(v) if v else 0.0
        if top <= threshold or len(current) <= 2:
            return StepwiseResult([cols[i] for i in current], dropped,
                                  {cols[i]: v[k] for k, i in enumerate(current)})
        k = v.index(top)
        rnd += 1
        dropped.append((cols[current[k]], rnd, top))
        del current[k]


def low_variance(df: DataFrame, cols, min_unique: float = 0.01, min_std: float = 1e-3,
                 approx_rsd: float | None = None, stats: dict | None = None) -> dict:
    """Per column: (distinct share, sample std, flag) on un-imputed values."""
    stats = stats or column_stats(df, cols)
    if approx_rsd is not None:
        found = {r["f"]: r["n"] for r in distinct_values(df, cols).groupBy("f").agg(
            F.approx_count_distinct("v", approx_rsd).alias("n")).collect()}
        distinct = {c: found.get(i, 0) for i, c in enumerate(cols)}
    else:
        distinct = distinct_counts(df, cols)
    out = {}
    for c in cols:
        n, std = stats[c]["n"], stats[c]["std"]
        share = distinct[c] / n if n else 0.0
        out[c] = (share, std, share <= min_unique or std is None or std <= min_std)
    return out


def _filled(s: dict, fill: float | None) -> tuple:
    """(mean, population std) of a column with these stats once its missing values are ``fill``."""
    known = s["n"] - s["n_null"]
    if not known or not s["n_null"]:
        return s["mean"], s["std_pop"]
    n, mean, squares = _joined((known, np.float64(s["mean"]), np.float64(s["std_pop"] ** 2 * known)),
                               (s["n_null"], np.float64(fill), np.float64(0.0)))
    return float(mean), math.sqrt(squares / n)


def fit_scaler(df: DataFrame, cols, medians, stats: dict | None = None) -> dict:
    """(mean, population std or 1 when it is 0) of the median-filled columns."""
    filled = {c: _filled(stats[c], medians[c]) for c in cols} if stats else {
        c: (s["mean"], s["std_pop"]) for c, s in column_stats(df, cols, medians).items()}
    return {c: (mean, std or 1.0) for c, (mean, std) in filled.items()}


def standardized_array(cols, medians, scaler) -> Column:
    return F.array(*[((F.coalesce(clean(c), F.lit(medians[c])) - F.lit(scaler[c][0])) / F.lit(scaler[c][1]))
                     for c in cols])


def class0_caps(df: DataFrame, cols, label: str, q: float = 0.99, approx: bool = False) -> dict:
    """Upper cap per column: the q quantile of its finite values on rows with label 0."""
    neg = df.where(F.col(label) == 0)
    if approx:
        row = neg.agg(*[F.percentile_approx(clean(c), q, 10_000).alias(c) for c in cols]).collect()[0]
        return {c: row[c] for c in cols}
    res = exact_quantiles(neg, cols, [q], finite=True)
    return {c: res[(c, None)]["q"][0] for c in cols}


def capped_counts(df: DataFrame, cols, label: str, caps: dict) -> tuple[dict, dict]:
    """(values above the cap, finite values) per column among label-0 rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            values = [_values(block, c) for c in cols]
            above = [0 if caps[c] is None else int((v > caps[c]).sum()) for c, v in zip(cols, values, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cols)), pa.int32()), pa.array(above, pa.int64()), pa.array(
                [int((~np.isnan(v)).sum()) for v in values], pa.int64())], ["f", "above", "n"])

    counts = _doubles(df.where(F.col(label) == 0), cols).mapInArrow(count, "f int, above long, n long")
    found = {cols[r["f"]]: r for r in counts.groupBy("f").agg(F.sum("above").alias("above"), F.sum("n").alias("n")).collect()}
    return tuple({c: found[c][part] if c in found else 0 for c in cols} for part in ("above", "n"))


def winsorize(df: DataFrame, cols, label: str, caps: dict) -> DataFrame:
    """Cap the upper tail of label-0 rows; other rows and lower tails are untouched."""
    out = []
    for c in df.columns:
        if c in cols and caps.get(c) is not None:
            out.append(F.when((F.col(label) == 0) & (F.col(c) > F.lit(caps[c])), F.lit(caps[c]))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def ks_pvalue(stat: float, n: int) -> float:
    """Asymptotic two-sided p-value of the two-sample KS statistic between n values before
    and n values after capping: Q(lambda) with lambda = stat * sqrt(n / 2)."""
    if stat <= 0 or n <= 0:
        return 1.0
    lam = stat * math.sqrt(n / 2.0)
    if lam < 1.18:
        # Small lambda: the theta-function form converges where the alternating series does not.
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8.0 * lam * lam)) for k in range(1, 50))
        return min(max(1.0 - math.sqrt(2.0 * math.pi) / lam * s, 0.0), 1.0)
    total = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-18:
            break
    return min(max(total, 0.0), 1.0)
