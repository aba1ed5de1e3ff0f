import math

import numpy as np
import pytest

from wearcast.operators import selection as sel
from wearcast.plans import selection_queries as q


def test_vif_hand_case(spark):
    """a = 1,2,3,4 and b = 1,3,2,4 give 2.777778 each; with c = b - a all are infinite, a first."""
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "a double, b double")
    med = sel.fit_medians(df, ["a", "b"])
    cov = sel.covariance_matrix(df, ["a", "b"], med)
    assert [round(v, 6) for v in sel.vif_from_covariance(cov, [0, 1])] == [2.777778, 2.777778]
    df3 = df.selectExpr("a", "b", "b - a AS c")
    cov3 = sel.covariance_matrix(df3, ["a", "b", "c"], sel.fit_medians(df3, ["a", "b", "c"]))
    assert all(math.isinf(v) for v in sel.vif_from_covariance(cov3, [0, 1, 2]))
    step = sel.stepwise_vif(cov3, ["a", "b", "c"], 5.0)
    assert step.dropped[0][0] == "a" and step.kept == ["b", "c"]


def test_vif_agrees_with_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4))
    x[:, 3] = x[:, 0] * 0.7 + x[:, 1] * 0.2 + rng.normal(scale=0.3, size=500)
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    got = sel.vif_from_covariance(sel.covariance_matrix(df, cols, sel.fit_medians(df, cols)), range(4))
    for j in range(4):
        others = np.delete(x, j, axis=1)
        design = np.column_stack([np.ones(500), others])
        beta, *_ = np.linalg.lstsq(design, x[:, j], rcond=None)
        resid = x[:, j] - design @ beta
        r2 = 1 - resid.var() / x[:, j].var()
        assert abs(got[j] - 1 / (1 - r2)) < 1e-8


def test_impute_scale_winsor_hand_cases(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 0), (10.0, 0), (50.0, 1), (None, 0)], "x double, y int")
    med = sel.fit_medians(df.where("y = 0"), ["x"])
    assert med["x"] == 2.5
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    sc = sel.fit_scaler(small, ["x"], {"x": 2.5})
    assert sc["x"][0] == 4.0 and round(sc["x"][1], 6) == 3.535534
    caps = sel.class0_caps(df, ["x"], "y")
    assert round(caps["x"], 2) == 9.79
    above, n = sel.capped_counts(df, ["x"], "y", caps)
    assert above["x"] == 1 and n["x"] == 4 and above["x"] / n["x"] == 0.25
    out = {r.x for r in sel.winsorize(df, ["x"], "y", caps).collect()}
    assert 50.0 in out and 10.0 not in out


def test_ks_pvalue_matches_series():
    for stat, n in [(0.25, 4), (0.01, 10000), (0.05, 500)]:
        lam = stat * math.sqrt(n / 2)
        series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 200))
        if lam > 0.5:
            assert abs(sel.ks_pvalue(stat, n) - series) < 1e-9
    assert sel.ks_pvalue(0.0, 10) == 1.0


def test_selection_queries_are_consistent(spark, sf001):
    cs = {r.feature: r for r in q.constant_and_sparse_columns(spark, sf001).collect()}
    assert len(cs) == 29
    sf = {r.feature: r for r in q.select_features(spark, sf001).collect()}
    assert len(sf) == 29
    kept = [f for f in q.FEATURES if sf[f].kept]
    assert [sf[f].position for f in kept] == list(range(1, len(kept) + 1))
    for f, r in sf.items():
        if not cs[f].kept:
            assert r.reason in ("constant", "sparse")
    step = {r.feature: r for r in q.stepwise_vif_selection(spark, sf001).collect()}
    assert all((r.final_vif is None) == (not r.kept) for r in step.values())
    assert all(r.final_vif <= 5.0 for r in step.values() if r.kept) or sum(r.kept for r in step.values()) == 2
    std = q.standardize_features(spark, sf001).collect()
    assert [r.feature for r in std] == kept
    mi = q.model_inputs(spark, sf001).first()
    assert len(mi.features) == len(kept)
    w = {r.feature: r for r in q.winsorize_class0(spark, sf001).collect()}
    aw = {r.feature: r for r in q.approx_winsor_caps(spark, sf001).collect()}
    assert set(w) == set(aw) == set(kept)
    ks = q.winsor_ks_report(spark, sf001).collect()
    assert all(0 <= r.p_value <= 1 for r in ks)
