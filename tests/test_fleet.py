"""Alerts, component risk and component survival against plain versions."""

import datetime as dt
import random

import pytest
from oracle import assert_same, duck
from wearcast.operators import alerts, survival, tradeoff
from wearcast.operators.scoring import load_linear_model
from wearcast.operators.windows import SeriesLayout
from wearcast.plans import fleet_queries
from wearcast.plans.prepared import scored_features, split_features

START = dt.datetime(2025, 1, 1)


def plain_alerts(rows, horizon):
    """Alerts of one machine's rows (datetime, pred, proba, failure_event) in order."""
    found, i = [], 0
    while i < len(rows):
        if rows[i][1] != 1:
            i += 1
            continue
        end = i
        while end + 1 < len(rows) and rows[end + 1][1] == 1:
            end += 1
        failure = next((r[0] for r in rows[i + 1:i + 1 + horizon] if r[3] == 1), None)
        outcome = "failed" if failure else "open" if len(rows) - 1 - i < horizon else "false_alarm"
        hours = (failure - rows[i][0]).total_seconds() / 3600 if failure else None
        found.append((rows[i][0], rows[end][0], end - i + 1, max(r[2] for r in rows[i:end + 1]), failure, hours, outcome))
        i = end + 1
    return found


@pytest.mark.parametrize("chunk_rows", [5, 17, 65_536])
def test_alerts_join_across_chunks(spark, chunk_rows):
    rng = random.Random(3)
    series = {}
    for machine, size in ((1, 400), (2, 60), (3, 1), (4, 4)):
        pred, rows, at = 0, [], START
        for _ in range(size):
            pred = pred if rng.random() < 0.9 else 1 - pred
            at += dt.timedelta(hours=rng.choice((1, 1, 1, 50, 0.25)))
            rows.append((at, pred, rng.random(), int(rng.random() < 0.04)))
        series[machine] = rows
    series[5] = [(START + dt.timedelta(hours=i), 1, 0.5, 0) for i in range(100)]
    table = [(m, *row) for m, rows in series.items() for row in rows]
    rng.shuffle(table)
    scored = spark.createDataFrame(table, "machineID long, datetime timestamp_ntz, pred int, proba double, "
                                          "failure_event int")
    found = alerts.alert_episodes(scored, horizon=4, layout=SeriesLayout(chunk_rows=chunk_rows)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        (m, *alert) for m, rows in series.items() for alert in plain_alerts(rows, 4)]


def test_alerts_of_the_fixed_model(spark, sf001, odd):
    for folder in (sf001, odd):
        found = fleet_queries.alert_episodes(spark, folder)
        assert_same(found, duck(folder), fleet_queries.ALERT_EPISODES_SQL)
    scored = scored_features(spark, odd)
    assert found.agg({"n_rows": "sum"}).first()[0] == scored.where("pred = 1").count()
    starts = found.join(scored, [found.machineID == scored.machineID, found.alert_start == scored.datetime])
    assert starts.where("(outcome = 'failed') != (label = 1)").count() == 0


def test_survival_of_two_failures_and_an_open_life(spark):
    lives = spark.createDataFrame([("comp1", 1, True), ("comp1", 3, True), ("comp1", 2, False)],
                                  "component string, days int, failed boolean")
    rows = survival.survival_curve(lives).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.n_failed, r.n_censored) for r in rows] == [(1, 3, 1, 0), (2, 2, 0, 1), (3, 1, 1, 0)]
    assert [r.survival for r in rows] == pytest.approx([2 / 3, 2 / 3, 0])


def test_lives_end_at_the_next_event(spark):
    def events(rows, label):
        return spark.createDataFrame([(START + dt.timedelta(hours=h) if h is not None else None, m, c)
                                      for h, m, c in rows], f"datetime timestamp_ntz, machineID long, {label} string")

    maint = events([(0, 1, "comp1"), (0, 1, " COMP1 "), (5, 1, "comp1"), (80, 1, "comp1"), (0, 1, "comp9"), (None, 1, "comp1"),
                    (0, 2, "comp1"), (0, 3, "comp2"), (50, 4, "comp3")], "comp")
    failures = events([(80, 1, "Comp1"), (80, 1, "comp1"), (90, 2, "comp2"), (None, 2, "comp1")], "failure")
    telemetry = events([(200, 1, ""), (100, 2, ""), (50, 4, ""), (None, 3, "")], "x")
    lives = survival.component_lives(maint, failures, telemetry)
    assert sorted((r.machineID, r.component, int((r.start - START).total_seconds() // 3600), r.days, r.failed)
                  for r in lives.collect()) == [
        (1, "comp1", 0, 0, False), (1, "comp1", 5, 3, True), (1, "comp1", 80, 5, False), (2, "comp1", 0, 4, False)]


def test_component_survival_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(fleet_queries.component_survival(spark, folder), duck(folder), fleet_queries.COMPONENT_SURVIVAL_SQL)


def test_error_precursors_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        found = fleet_queries.error_precursors(spark, folder)
        assert found.count() == 20
        assert_same(found, duck(folder), fleet_queries.ERROR_PRECURSORS_SQL)


def test_threshold_tradeoff_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        found = fleet_queries.threshold_tradeoff(spark, folder)
        assert_same(found, duck(folder), fleet_queries.THRESHOLD_TRADEOFF_SQL)
        rows = found.orderBy("threshold_pct").collect()
        assert [r.threshold_pct for r in rows] == list(range(101))
        assert rows[0].n_alerts == split_features(spark, folder).select("machineID").distinct().count()
        assert all(a.n_rows >= b.n_rows and a.n_caught >= b.n_caught for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("chunk_rows", [4, 65_536])
def test_tradeoff_on_exact_thresholds(spark, chunk_rows):
    rng = random.Random(8)
    series = {m: [(rng.choice((k / 100, rng.random())), int(rng.random() < 0.5), int(rng.random() < 0.2), rng.random() < 0.7)
                  for k in rng.choices(range(101), k=size)] for m, size in ((1, 90), (2, 1), (3, 30))}
    table = [(m, START + dt.timedelta(hours=i), *row) for m, rows in series.items() for i, row in enumerate(rows)]
    scored = spark.createDataFrame(table, "machineID long, datetime timestamp_ntz, proba double, label int, "
                                          "failure_event int, horizon_complete boolean")
    for found in tradeoff.threshold_tradeoff(scored, 4, SeriesLayout(chunk_rows=chunk_rows)).collect():
        at = found.threshold_pct / 100
        starts, leads, positive = [], [], 0
        for rows in series.values():
            on = [row[0] >= at for row in rows]
            positive += sum(on)
            starts += [rows[i] for i in range(len(rows)) if on[i] and not (i and on[i - 1])]
            for i, row in enumerate(rows):
                seen = [i - j for j in range(max(i - 4, 0), i) if on[j]]
                leads += [max(seen)] if row[2] and seen else []
        assert (found.n_rows, found.n_alerts, found.n_caught) == (positive, len(starts), len(leads))
        assert found.n_false_alarms == sum(row[1] == 0 and row[3] for row in starts)
        assert found.mean_lead_hours == (pytest.approx(sum(leads) / len(leads)) if leads else None)
