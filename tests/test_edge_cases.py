"""Odd requests, empty and one-sided score sets, worked metric examples, and bounded quantiles."""

import datetime as dt

import pytest

from wearcast.operators import metrics, quantiles, requests, sampling
from wearcast.operators.scoring import LinearModel, probability
from wearcast.plans import prepared
from wearcast.sources.tables import conform

MODEL = LinearModel(("x",), (1.0,), (0.0,), (1.0,), (1.0,), 0.0)
SCORED = "split string, label int, proba double"


@pytest.mark.parametrize(("body", "reason"), [
    ('{"records": [{"x": 1}]}', None), ('{"records": [{"x": " 1.5e0 "}], "threshold": 0.5} ', None),
    ("{'records': [{'x': 1}]}", "invalid json"), ('{"records": [{"x": 1}]} more', "invalid json"),
    ('{"records": [{"x": 1}]}, {"records": []}', "invalid json"), ('{"records": [{"x": NaN}]}', "invalid json"),
    ('{"records": [{"x": "NaN"}]}', "non-numeric field"), ('{"records": [{"x": "Infinity"}]}', "non-numeric field"),
    ('{"records": [{"x": "12d"}]}', "non-numeric field"), ('{"records": [{"x": "1e999"}]}', "non-numeric field"),
    ('{"records": []}', "no records"), ("", "invalid json")])
def test_requests_are_validated_strictly(spark, body, reason):
    # The bodies are made up for this test.
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), body)], "request_id long, received_at timestamp, body string")
    assert requests.parse_requests(rows, MODEL).first()["reason"] == reason


def test_metrics_of_empty_and_one_sided_sets(spark):
    empty = metrics.cumulative_counts(spark.createDataFrame([], SCORED), "split")
    assert [f(empty).count() for f in (metrics.roc_auc, metrics.ks_statistic, metrics.average_precision,
                                       metrics.roc_points, metrics.ks_curve)] == [0] * 5
    negatives = metrics.cumulative_counts(spark.createDataFrame([("a", 0, 0.2), ("a", 0, 0.7)], SCORED), "split")
    assert metrics.average_precision(negatives).first()["ap"] is None
    assert metrics.roc_auc(negatives).first()["auc"] is None


def test_worked_ranking_example(spark):
    rows = [("a", 0, 0.1), ("a", 0, 0.4), ("a", 1, 0.35), ("a", 1, 0.8)]
    cum = metrics.cumulative_counts(spark.createDataFrame(rows, SCORED), "split")
    assert metrics.roc_auc(cum).first()["auc"] == pytest.approx(0.75)
    assert metrics.ks_statistic(cum).first()["ks"] == pytest.approx(0.5)
    assert metrics.average_precision(cum).first()["ap"] == pytest.approx(5 / 6)


def test_quantiles_stay_exact_while_brackets_are_narrowed(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_GATHERED", 50)
    frame = spark.range(20_000).selectExpr("cast(pow(id, 2) as double) v", "cast(id div 7000 as double) tied")
    found = quantiles.exact_quantiles(frame, ["v", "tied"], [0.0, 0.25, 0.5, 0.999, 1.0], accuracy=100)
    values = {"v": [float(i * i) for i in range(20_000)], "tied": [float(i // 7000) for i in range(20_000)]}
    for name, ordered in values.items():
        for p, got in zip([0.0, 0.25, 0.5, 0.999, 1.0], found[(name, None)]["q"], strict=True):
            low, part = divmod(19_999 * p, 1)
            low = int(low)
            want = ordered[low] + (ordered[min(low + 1, 19_999)] - ordered[low]) * part
            assert got == pytest.approx(want)
    assert quantiles.order_statistic(frame, "v", 12_345, cast="double", accuracy=100) == 12_345.0 ** 2


def test_unparseable_dates_become_null(spark):
    rows = spark.createDataFrame([("2025-01-01 00:00:00", 1), ("soon", 2)], "datetime string, machineID long")
    assert [r["datetime"] for r in conform(rows, "errors").collect()] == [dt.datetime(2025, 1, 1), None]


def test_undersampling_and_folds_keep_their_shares(spark):
    rows = spark.range(1000).selectExpr("id machineID", "timestamp_ntz'2025-01-01' datetime", "int(id % 10 = 0) label")
    kept = {r["label"]: r["count"] for r in sampling.undersample(rows, "label", 2.0).groupBy("label").count().collect()}
    assert kept == {0: 200, 1: 100}
    folds = sampling.stratified_folds(rows, "label", 3, 42).groupBy("fold", "label").count().collect()
    assert all(abs(r["count"] - (100 if r["label"] else 900) / 3) <= 1 for r in folds)
    assert len(folds) == 6


def test_changed_input_gives_new_features(spark, tiny, tmp_path):
    for name in ("telemetry", "errors", "maint", "failures", "machines"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = prepared.split_features(spark, str(tmp_path)).count()
    machine = spark.read.parquet(f"{tiny}/telemetry.parquet").first()["machineID"]
    spark.read.parquet(f"{tiny}/telemetry.parquet").where(f"machineID != {machine}").write.mode("overwrite").parquet(
        f"{tmp_path}/telemetry.parquet")
    assert prepared.split_features(spark, str(tmp_path)).count() < before
