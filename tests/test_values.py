"""Profiles, samples, selection and metrics against numpy on small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.operators import metrics, profile, sampling
from wearcast.operators import selection as sel
from wearcast.plans import model_queries, profile_queries, selection_queries
from wearcast.plans.prepared import LABEL, split_features, training_rows

FEATURES = spec.feature_names()


@pytest.fixture(scope="module")
def rows(spark, tiny):
    return split_features(spark, tiny).toPandas()


def test_correlation_with_the_label(spark, tiny, rows):
    found = {r.feature: r for r in profile_queries.feature_target_correlation(spark, tiny).collect()}
    assert found.keys() == set(FEATURES)
    for feature in FEATURES:
        known = rows[[feature, LABEL]].dropna().astype(float)
        spread = len(known) > 1 and known[feature].std() > 0 and known[LABEL].std() > 0
        value = next(v for k, v in found[feature].asDict().items() if k not in ("feature", "n"))
        assert value == (pytest.approx(np.corrcoef(known[feature], known[LABEL])[0, 1], abs=1e-9) if spread else None)


def test_class_means_and_the_largest_rises(spark, tiny, rows):
    found = {r.feature: r for r in profile_queries.class_mean_difference(spark, tiny).collect()}
    means = rows.groupby(LABEL)[FEATURES].mean()
    for feature in FEATURES:
        assert found[feature].mean_0 == pytest.approx(means.loc[0, feature])
        assert found[feature].mean_1 == pytest.approx(means.loc[1, feature])
        assert found[feature]["diff"] == pytest.approx(means.loc[1, feature] - means.loc[0, feature])
    top = profile_queries.top_class_differences(spark, tiny).orderBy("rank").collect()
    order = sorted(FEATURES, key=lambda f: (-found[f]["diff"], FEATURES.index(f)))
    assert [(r["rank"], r.feature) for r in top] == [(i + 1, f) for i, f in enumerate(order[:6])]


def test_event_rate_per_decile(spark):
    values = [(float(v), int(v > 70)) for v in range(101)]
    table = spark.createDataFrame([(v, 5.0, None, y) for v, y in values], "a double, b double, c double, y int")
    found = {(r.feature, r.bin): r for r in profile.decile_event_rate(table, ["a", "b", "c"], "y").collect()}
    assert {k for k in found if k[0] != "a"} == {("b", 1)}
    constant = found["b", 1]
    assert (constant.lower, constant.upper, constant.n, constant.event_rate) == (5.0, 5.0, 101, pytest.approx(30 / 101))
    for k in range(1, 11):
        row = found["a", k]
        inside = [y for v, y in values if 10 * k - 10 < v <= 10 * k or v == 0 == k - 1]
        assert (row.lower, row.upper, row.n) == (10.0 * k - 10, 10.0 * k, len(inside))
        assert row.event_rate == pytest.approx(np.mean(inside))


def test_sample_is_exact_reproducible_and_even(spark):
    table = spark.range(20_000).selectExpr("id % 4 AS machineID", "id AS datetime")
    drawn = sampling.sample_rows(table, 2000)
    keys = {tuple(r) for r in drawn.collect()}
    assert len(keys) == 2000 and keys <= {(i % 4, i) for i in range(20_000)}
    assert keys == {tuple(r) for r in sampling.sample_rows(table.repartition(13), 2000).collect()}
    assert keys != {tuple(r) for r in sampling.sample_rows(table, 2000, seed=1).collect()}
    assert all(400 < sum(m == machine for m, _ in keys) < 600 for machine in range(4))
    assert abs(np.mean([t for _, t in keys]) - 10_000) < 600
    assert sampling.sample_rows(table, 30_000).count() == 20_000


def test_stratified_split_keeps_class_shares(spark, tiny, rows):
    split = profile_queries.stratified_split(spark, tiny).groupBy(LABEL, "split").count().collect()
    counts = {(r[LABEL], r.split): r["count"] for r in split}
    quotas = sampling.stratified_quotas(rows[LABEL].value_counts().to_dict(), 0.2)
    for label, n in rows[LABEL].value_counts().items():
        assert counts[label, "test"] == quotas[label] and abs(quotas[label] - 0.2 * n) <= 1
        assert counts[label, "test"] + counts[label, "train"] == n
    assert sum(quotas.values()) == math.ceil(0.2 * len(rows))


def test_constant_sparse_and_low_variance_columns(spark):
    table = spark.createDataFrame(
        [(1.0, None if i % 3 else float(i), float(i % 2), float(i), math.inf if i < 10 else 2.0 + i * 1e-6)
         for i in range(300)], "constant double, sparse double, two_values double, many double, narrow double")
    screen = sel.screen_columns(table, table.columns)
    assert [c for c in table.columns if screen.constant(c)] == ["constant"]
    assert [c for c in table.columns if screen.sparse(c)] == ["sparse"]
    assert screen.null_share("narrow") == pytest.approx(10 / 300)
    low = sel.low_variance(table, ["two_values", "many", "narrow"])
    assert low["two_values"][0] == pytest.approx(2 / 300) and low["many"][1] == pytest.approx(np.std(range(300), ddof=1))
    assert {c: flag for c, (_, _, flag) in low.items()} == {"two_values": True, "many": False, "narrow": True}


def test_screening_queries_match_pandas(spark, tiny, rows):
    train = rows[rows["split"] == "train"][FEATURES].astype(float).replace([np.inf, -np.inf], np.nan)
    for row in selection_queries.constant_and_sparse_columns(spark, tiny).collect():
        values = train[row.feature]
        assert (row.n_distinct, row.null_share) == (values.nunique(), pytest.approx(values.isna().mean()))
        assert (row.constant, row.sparse) == (values.nunique() <= 1, values.isna().mean() > 0.3)
    for row in selection_queries.low_variance_columns(spark, tiny).collect():
        values = train[row.feature]
        assert row.distinct_share == pytest.approx(values.nunique() / len(train))
        assert row.std == pytest.approx(values.std(), rel=1e-9)
        assert row.low_variance == (row.distinct_share <= 0.01 or row.std <= 1e-3)


def test_best_threshold_example(spark):
    scored = spark.createDataFrame([("test", 0.1, 0), ("test", 0.4, 0), ("test", 0.35, 1), ("test", 0.8, 1),
                                    ("test", None, 1)], "split string, proba double, label int")
    best = metrics.ks_best_threshold(metrics.valid_scores(scored), 4).first()
    assert (best.ks, best.threshold) == (pytest.approx(0.5), pytest.approx(0.2875))


def test_classification_report_values(spark):
    confusion = spark.createDataFrame([(50, 10, 5, 15)], "tn long, fp long, fn long, tp long")
    found = {r["row"]: (r.precision, r.recall, r.f1, r.support) for r in metrics.classification_report(confusion).collect()}
    zero, one = (50 / 55, 50 / 60, 100 / 115, 60), (15 / 25, 15 / 20, 30 / 45, 20)
    assert found["0"] == pytest.approx(zero) and found["1"] == pytest.approx(one)
    assert found["accuracy"] == (None, None, pytest.approx(65 / 80), 80)
    assert found["macro avg"][:3] == pytest.approx([(a + b) / 2 for a, b in zip(zero[:3], one[:3])])
    assert found["weighted avg"][:3] == pytest.approx([(3 * a + b) / 4 for a, b in zip(zero[:3], one[:3])])


def test_cross_validation_of_a_feature_that_tells(spark):
    # Made-up rows: one feature follows the label, the other is noise.
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 600)
    table = spark.createDataFrame(
        [(1, int(i), float(y + rng.normal(0, 0.7)), float(rng.normal()), int(y)) for i, y in enumerate(labels)],
        f"machineID long, datetime long, tells double, noise double, {LABEL} int")
    grid = (1e-5, 0.1)
    found, best = model_queries.cross_validate(table, ["tells", "noise"], grid)
    weak, strong = found
    assert best == 0.1 and [r[-1] for r in found] == [False, True]
    # The strong penalty leaves no coefficient, so all scores are equal.
    assert weak[1:5] == pytest.approx((0.5, 0, 0, 0)) and weak[5] == pytest.approx(labels.mean(), abs=0.01)
    assert 0.75 < strong[1] < 0.95 and 0 < strong[2] < 0.1 and strong[3] > 0.4


def test_training_rows_end_before_the_cut(spark, tiny, rows):
    train, test = training_rows(spark, tiny), rows[rows["split"] == "test"]
    last = train.agg(F.max("datetime"), F.max("_horizon_end")).first()
    assert last[0] < last[1] < test["datetime"].min()
