"""Statistics of many columns at once: exact, and in few passes whatever the number of columns or rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wearcast.operators import profile, quantiles
from wearcast.operators import selection as sel


def _jobs(spark, name, work):
    """What ``work`` returns, and the number of jobs it ran."""
    spark.sparkContext.setJobGroup(name, name)
    found = work()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    spark.sparkContext.setJobGroup("", "")
    return found, jobs


def test_correlations_of_many_columns_take_one_pass(spark):
    rng = np.random.default_rng(3)
    values = pd.DataFrame(rng.normal(1e6, 1.0, (500, 28)), columns=[f"c{i}" for i in range(28)])
    values["c1"] += values["c0"]
    values["same"] = 7.1
    values["gaps"] = values["c0"].where(values.index % 3 > 0)
    frame = spark.createDataFrame(values).withColumn("gaps", F.expr("if(isnan(gaps), null, gaps)"))
    found, jobs = _jobs(spark, "correlations", lambda: profile.correlation_matrix(frame, frame.columns).collect())
    wanted = values.corr()
    for r in found:
        n = int((values[r.col_a].notna() & values[r.col_b].notna()).sum())
        assert r.n_pairs == n
        if "same" in (r.col_a, r.col_b):
            assert r["corr"] is None
        else:
            assert r["corr"] == pytest.approx(wanted.loc[r.col_a, r.col_b], abs=1e-8)
    assert jobs <= 6


def test_each_pass_for_quantiles_sends_on_a_bounded_number_of_counts(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_GATHERED", 50)
    sent, count = [], quantiles._count_cells

    def counted(*args):
        sent.append(found := count(*args))
        return found

    monkeypatch.setattr(quantiles, "_count_cells", counted)
    wide = [(-1.0) ** i * 10.0 ** (i % 600 - 300) for i in range(3000)]
    rows = [(i % 2 if i % 7 else None, v, None) for i, v in enumerate(wide)]
    frame = spark.createDataFrame(rows, "g int, v double, none double")
    probs = [0.0, 0.1, 0.5, 1.0]
    found = quantiles.exact_quantiles(frame, ["v", "none"], probs, group_col="g", accuracy=64)
    for g in (0, 1, None):
        assert found["v", g]["q"] == pytest.approx(list(np.quantile([v for k, v, _ in rows if k == g], probs)), rel=1e-9)
        assert found["none", g] == {"n": 0, "q": [None] * 4}
    assert max(len(cells) for each in sent for cells in each.values()) <= 2 * 64


def test_screening_compares_no_distinct_values(spark, monkeypatch):
    """Whether a column has one value only is known from its smallest and largest."""
    monkeypatch.setattr(sel, "distinct_counts", lambda *_: pytest.fail("distinct values were counted"))
    frame = spark.createDataFrame([(1.0, None, 2.0), (1.0, None, 3.0), (None, None, 3.0)], "a double, b double, c double")
    screen = sel.screen_columns(frame, ["a", "b", "c"])
    assert [screen.constant(c) for c in "abc"] == [True, True, False] and screen.null_share("a") == pytest.approx(1 / 3)


def test_event_rates_of_bins(spark):
    frame = spark.createDataFrame([(float(i), 1.5, None if i == 7 else i // 50) for i in range(100)],
                                  "x double, same double, y int")
    found = {(r.feature, r.bin): r for r in profile.decile_event_rate(frame, ["x", "same"], "y").collect()}
    assert [found["x", k].n for k in range(1, 11)] == [10] * 10
    assert [found["x", k].event_rate for k in (1, 5, 6, 10)] == [0.0, 0.0, 1.0, 1.0]
    only = found["same", 1]
    assert (only.lower, only.upper, only.n, only.event_rate) == (1.5, 1.5, 100, pytest.approx(50 / 99))


def test_correlations_for_vif_take_one_pass(spark):
    """Missing values count as the median; one column here always has the same value."""
    rng = np.random.default_rng(5)
    values = pd.DataFrame(rng.normal(1e6, 1.0, (400, 3)), columns=["a", "b", "c"])
    values["c"] += values["a"]
    values["same"] = 7.1
    values.loc[::7, "b"] = np.inf
    medians = {"a": 0.0, "b": 1e6, "c": 0.0, "same": 0.0}
    frame = spark.createDataFrame(values)
    found, jobs = _jobs(spark, "vif", lambda: sel.covariance_matrix(frame, list(values), medians))
    wanted = values.replace(np.inf, 1e6).corr().fillna(0.0).to_numpy(copy=True)
    wanted[3, 3] = 1.0
    assert found == pytest.approx(wanted, abs=1e-9)
    assert jobs == 1
    stats = sel.column_stats(frame, list(values))
    assert stats["b"]["n_null"] == 58 and stats["a"]["std"] == pytest.approx(values["a"].std(), rel=1e-9)
    assert stats["same"]["std_pop"] == 0.0 and stats["same"]["mean"] == 7.1


def test_known_statistics_save_passes(spark, monkeypatch):
    values = pd.DataFrame({"a": [1.0, 2.0, 4.0, 8.0, np.inf], "same": [-3.0] * 5, "zeros": [-0.0, 0.0, 0.0, 5.0, 7.0]})
    frame = spark.createDataFrame(values).withColumn("none", F.lit(None).cast("double"))
    cols = frame.columns
    stats = sel.column_stats(frame, cols)
    medians = sel.fit_medians(frame, cols)
    assert medians == {"a": 3.0, "same": -3.0, "zeros": 0.0, "none": None}
    passes, count = [], quantiles._count_cells
    monkeypatch.setattr(quantiles, "_count_cells", lambda *args: passes.append(args) or count(*args))
    assert sel.fit_medians(frame, cols, stats) == medians and len(passes) == 1
    wanted = sel.fit_scaler(frame, cols[:3], medians)
    found, jobs = _jobs(spark, "scaler", lambda: sel.fit_scaler(frame, cols[:3], medians, stats))
    assert jobs == 0 and all(found[c] == pytest.approx(wanted[c], rel=1e-12) for c in cols[:3])
    assert found["same"] == (-3.0, 1.0)
