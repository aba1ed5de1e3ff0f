import pytest

from oracle import assert_same, duck
from wearcast.plans import scored_queries as q

CASES = [
    ("score_feature_rows", q.score_feature_rows, q.SCORE_FEATURE_ROWS_SQL),
    ("roc_auc", q.roc_auc, q.ROC_AUC_SQL),
    ("ks_statistic", q.ks_statistic, q.KS_STATISTIC_SQL),
    ("average_precision", q.average_precision, q.AVERAGE_PRECISION_SQL),
    ("confusion_matrix", q.confusion_matrix, q.CONFUSION_MATRIX_SQL),
    ("binary_metrics", q.binary_metrics, q.BINARY_METRICS_SQL),
    ("roc_curve_points", q.roc_curve_points, q.ROC_CURVE_POINTS_SQL),
    ("ks_curve", q.ks_curve, q.KS_CURVE_SQL),
    ("fleet_risk_ranking", q.fleet_risk_ranking, q.FLEET_RISK_RANKING_SQL),
    ("coefficient_table", q.coefficient_table, q.COEFFICIENT_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, fn, sql):
    d = request.getfixturevalue(folder)
    assert_same(fn(spark, d), duck(d), sql)


def test_explanations_add_up(spark, sf001):
    import math

    contrib = q.linear_contributions(spark, sf001)
    scored = q.score_feature_rows(spark, sf001).where("split = 'test'")
    sums = {(r.machineID, r.datetime): (r.s, r.base) for r in
            contrib.groupBy("machineID", "datetime").agg({"contribution": "sum", "base": "first"})
            .withColumnRenamed("sum(contribution)", "s").withColumnRenamed("first(base)", "base").collect()}
    for r in scored.collect():
        s, base = sums[(r.machineID, r.datetime)]
        assert abs(base + s - math.log(r.proba / (1 - r.proba))) < 1e-9
    top = q.explain_top_risk(spark, sf001).collect()
    assert len(top) == 11 and sorted(x.abs_rank for x in top) == list(range(1, 12))
    best = scored.orderBy(scored.proba.desc(), "machineID", "datetime").first()
    assert top[0].machineID == best.machineID and top[0].datetime == best.datetime
    g = q.global_contributions(spark, sf001).collect()
    for r in g:
        assert abs(r.mean_positive + r.mean_negative - r.mean_contribution) < 1e-9


def test_ks_threshold_and_summary(spark, sf001):
    ks = {r.split: r for r in q.ks_best_threshold(spark, sf001).collect()}
    approx = {r.split: r for r in q.approx_ks_best_threshold(spark, sf001).collect()}
    assert set(ks) == {"train", "gap", "test", "all"}
    for k in ks:
        assert approx[k].ks >= ks[k].ks - 0.01
    summ = q.metrics_summary(spark, sf001).first()
    assert abs(summ.thr_ks_test - ks["test"].threshold) < 1e-12
    assert summ.n_features == 11
    rep = {r.row: r for r in q.classification_report(spark, sf001).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
