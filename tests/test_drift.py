"""Drift of received values against brute-force distributions."""

import math
import random

import pytest

from wearcast.operators import common, drift
from wearcast.plans import request_queries
from wearcast.plans.prepared import fixed_model, training_rows


def ks(a, b):
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


@pytest.mark.parametrize("range_rows", [3, 1_000_000])
def test_report_matches_brute_force(spark, monkeypatch, range_rows):
    monkeypatch.setattr(common, "RANGE_ROWS", range_rows)
    rng = random.Random(1)
    sent = [(month, f, rng.choice((None, 0.0, 0.0, rng.gauss(month, 1)))) for month in (1, 2, 3) for f in "ab" for _ in range(60)]
    sent += [(4, "a", 1.0), (4, "a", 2.0), (4, "b", None), (4, "c", 5.0)]
    known = [("a", 2.0), ("a", 3.0), ("a", None)] + [("b", rng.choice((0.0, rng.gauss(1, 2)))) for _ in range(200)]
    rows = drift.drift_report(spark.createDataFrame(sent, "month int, feature string, value double"),
                              spark.createDataFrame(known, "feature string, value double"), "month").collect()
    assert len(rows) == len({(m, f) for m, f, _ in sent})
    for row in rows:
        got = [v for m, f, v in sent if (m, f) == (row.month, row.feature)]
        values, expected = [v for v in got if v is not None], [v for f, v in known if f == row.feature and v is not None]
        assert (row.n, row.n_missing) == (len(values), len(got) - len(values))
        assert row["mean"] == (pytest.approx(math.fsum(values) / len(values)) if values else None)
        assert row.train_mean == (pytest.approx(math.fsum(expected) / len(expected)) if expected else None)
        assert row.ks == (pytest.approx(ks(values, expected)) if values and expected else None)
    assert {r.feature: r.ks for r in rows if r.month == 4} == {"a": 0.5, "b": None, "c": None}


def test_request_drift_report(spark, tiny):
    rows = request_queries.request_drift_report(spark, tiny).collect()
    features = fixed_model(spark, tiny).features
    by_month = {}
    for row in rows:
        assert row["month"].day == 1
        assert row.ks is None or 0 <= row.ks <= 1
        by_month.setdefault(row["month"], []).append(row)
    for month_rows in by_month.values():
        assert sorted(r.feature for r in month_rows) == sorted(features)
        assert len({r.n + r.n_missing for r in month_rows}) == 1
    records = request_queries.align_scoring_features(spark, tiny).count()
    assert sum(month_rows[0].n + month_rows[0].n_missing for month_rows in by_month.values()) == records
    means = {r.feature: r.train_mean for r in rows}
    expected = training_rows(spark, tiny).agg(dict.fromkeys(features, "avg")).first()
    for feature in features:
        value = expected[f"avg({feature})"]
        assert means[feature] == (None if value is None else pytest.approx(value))
