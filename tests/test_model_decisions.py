"""Calibrated scores and the comparison of two models, against plain versions."""

import itertools
import random

import pytest

from wearcast.operators import calibration, release
from wearcast.plans.prepared import split_features

SCORED = "proba double, label int"


def plain_steps(rows):
    """Pooled label means by score: neighbours are merged while a later mean is lower."""
    pools = []
    for score, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        labels = [label for _, label in group]
        pools.append([[score], sum(labels), len(labels)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            scores, total, n = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + total, pools[-1][2] + n]
    return {score: total / n for scores, total, n in pools for score in scores}


def test_calibration_between_and_beyond_known_scores(spark):
    known = spark.createDataFrame([(0.1, 1), (0.2, 0), (0.3, 1)], SCORED)
    asked = spark.createDataFrame([(x, 0) for x in (0.0, 0.1, 0.2, 0.25, 0.3, 0.9, None, float("nan"))], SCORED)
    found = [r.calibrated for r in calibration.calibrate(asked, known).collect()]
    assert found == [0.5, 0.5, 0.5, pytest.approx(0.75), 1.0, 1.0, None, None]
    assert {r.calibrated for r in calibration.calibrate(asked, known.limit(0)).collect()} == {None}
    assert calibration.calibrate(asked.limit(0), known).count() == 0


def test_calibration_equals_pooling_neighbours(spark):
    rng = random.Random(5)
    rows = [(round(p, 2), int(rng.random() < p * p)) for p in (rng.random() for _ in range(600))]
    known = spark.createDataFrame(rows, SCORED).repartition(7)
    expected = plain_steps(rows)
    found = calibration.calibrate(known, known).collect()
    assert all(r.calibrated == pytest.approx(expected[r.proba], abs=1e-12) for r in found)
    assert sum(r.calibrated for r in found) == pytest.approx(sum(label for _, label in rows))


def plain_auc(rows):
    """``rows``: (score, label)."""
    pos, neg = ([s for s, label in rows if label == want] for want in (1, 0))
    if not pos or not neg:
        return None
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_models_compared_without_each_machine(spark):
    rng = random.Random(8)
    rows = []
    for machine in range(6):
        for _ in range(rng.choice((1, 5, 40))):
            label = int(rng.random() < 0.3)
            rows.append((machine, label, round(rng.random() * 0.6 + label * 0.4, 1), round(rng.random(), 1)))
    scored = spark.createDataFrame(rows, "machineID long, label int, proba_new double, proba_serving double")
    found = release.compare_models(scored).orderBy("machineID").collect()
    assert [(r.machineID, r.n_rows) for r in found] == [
        (m, len(list(g))) for m, g in itertools.groupby(rows, key=lambda r: r[0])]
    gains = []
    for r in found:
        rest = [x for x in rows if x[0] != r.machineID]
        for name, place in (("new", 2), ("serving", 3)):
            assert r[f"auc_{name}"] == pytest.approx(plain_auc([(x[place], x[1]) for x in rows]))
            assert r[f"auc_{name}_without"] == pytest.approx(plain_auc([(x[place], x[1]) for x in rest]))
        gains.append(r.auc_new_without - r.auc_serving_without)
    mean = sum(gains) / 6
    assert found[0].se_diff == pytest.approx((5 / 6 * sum((g - mean) ** 2 for g in gains)) ** 0.5)
    assert {r.release for r in found} == {found[0].auc_new - found[0].auc_serving > 2 * found[0].se_diff} == {True}


def test_no_release_without_evidence(spark):
    schema = "machineID long, label int, proba_new double, proba_serving double"
    # All failures come from one machine: without it there is no AUC, and so no error of the difference.
    rows = [(1, 1, 0.9, 0.1), (1, 0, 0.1, 0.9), (2, 0, 0.2, 0.8)]
    found = release.compare_models(spark.createDataFrame(rows, schema)).orderBy("machineID").collect()
    assert [(r.auc_new_without, r.se_diff, r.release) for r in found] == [(None, None, False), (1.0, None, False)]
    one_class = release.compare_models(spark.createDataFrame([(1, 0, 0.5, 0.5), (2, 0, 0.5, 0.5)], schema)).collect()
    assert [(r.auc_new, r.release) for r in one_class] == [(None, False)] * 2
    assert release.compare_models(spark.createDataFrame([], schema)).count() == 0
