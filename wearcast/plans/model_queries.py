"""Model fitting, tuning, comparison and the training job."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import metrics, sampling
from wearcast.operators import model as mdl
from wearcast.operators import selection as sel
from wearcast.operators.common import rewritten, shared_folder, stable_store
from wearcast.operators.scoring import LinearModel
from wearcast.plans.prepared import LABEL, split_features
from wearcast.plans.selection_queries import Selection, select_on
from wearcast.sources.tables import SCORING_MODEL_SCHEMA

GRID = (0.001, 0.002, 0.005, 0.01, 0.02)
KEY = ["machineID", "datetime"]


@dataclass
class Preprocessing:
    """Medians, centres and scales of the selected features, fitted on some rows."""

    features: list
    medians: dict
    scaler: dict

    def inputs(self):
        return sel.standardized_array(self.features, self.medians, self.scaler)


def fit_preprocessing(rows: DataFrame, features) -> Preprocessing:
    stats = sel.column_stats(rows, features)
    medians = sel.fit_medians(rows, features, stats)
    return Preprocessing(list(features), medians, sel.fit_scaler(rows, features, medians, stats))


def _selected(spark, data_dir) -> tuple[DataFrame, Selection]:
    train = split_features(spark, data_dir).where(F.col("split") == "train")
    return train, select_on(train)


def _fit_on(rows: DataFrame, prep: Preprocessing, C: float, penalty: str):
    x = stable_store(rows.select(prep.inputs().alias("features"), LABEL))
    w = mdl.weight_column(x, LABEL)
    return mdl.fit_logistic(x, "features", LABEL, w, C=C, penalty=penalty), x, w


def _coef_frame(spark, prep, m) -> DataFrame:
    rows = [(f, float(b)) for f, b in zip(prep.features, m.coefficients)] + [("intercept", float(m.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_logistic(spark: SparkSession, data_dir: str, penalty: str = "l1", C: float = 1.0) -> DataFrame:
    train, s = _selected(spark, data_dir)
    prep = Preprocessing(s.selected, s.medians, s.scaler(train, s.selected))
    m, _, _ = _fit_on(train, prep, C, penalty)
    return _coef_frame(spark, prep, m)


def fit_logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_logistic(spark, data_dir, penalty="l2", C=1.0)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_features(spark, data_dir).where(F.col("split") == "train")
    return mdl.balanced_weights(train, LABEL)


def cross_validate(rows: DataFrame, features, grid=GRID, k: int = 3, seed: int = 42, penalty: str = "l1"):
    """Mean and population std over k stratified folds of AUC, KS and average precision per C.

    Preprocessing is refitted on each fold's training part; all scored folds of all C
    values are evaluated together in one metrics pass.
    """
    needed = dict.fromkeys([*KEY, *features, LABEL])
    folded = rewritten(sampling.stratified_folds(rows.select(*needed), LABEL, k, seed), "folds")
    scored_parts = []
    for f in range(k):
        fit_rows = folded.where(F.col("fold") != f)
        held = folded.where(F.col("fold") == f)
        prep = fit_preprocessing(fit_rows, features)
        x = stable_store(fit_rows.select(prep.inputs().alias("features"), LABEL))
        w = mdl.weight_column(x, LABEL)
        h = held.select(prep.inputs().alias("features"), F.col(LABEL).alias("label"))
        for C in grid:
            m = mdl.fit_logistic(x, "features", LABEL, w, C=C, penalty=penalty)
            scored_parts.append(h.select(F.lit(f"{C!r}|{f}").alias("split"), "label",
                                         m.probability(F.col("features")).alias("proba")))
    allp = scored_parts[0]
    for p in scored_parts[1:]:
        allp = allp.unionByName(p)
    allp = stable_store(allp)
    cum = stable_store(metrics.cumulative_counts(allp, "split"))
    auc = {r["split"]: r["auc"] for r in metrics.roc_auc(cum).collect()}
    ks = {r["split"]: r["ks"] for r in metrics.ks_statistic(cum).collect()}
    ap = {r["split"]: r["ap"] for r in metrics.average_precision(cum).collect()}
    out = []
    for C in grid:
        keys = [f"{C!r}|{f}" for f in range(k)]

        def stats(d):
            vals = [d.get(key) for key in keys if d.get(key) is not None]
            if not vals:
                return None, None
            mu = sum(vals) / len(vals)
            return mu, math.sqrt(sum((v - mu) ** 2 for v in vals) / len(vals))

        out.append((C, *stats(auc), *stats(ks), *stats(ap)))
    best = max(out, key=lambda r: (r[1] if r[1] is not None else -1, -r[0]))[0]
    return [(*r, r[0] == best) for r in out], best


CV_SCHEMA = ("C double, mean_auc double, std_auc double, mean_ks double, std_ks double, mean_ap double, "
             "std_ap double, best boolean")


def tune_regularization_cv(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Metrics of each C over the folds; the best C is refitted on all training rows and its
    model table written to ``model_dir`` (by default a new folder below the checkpoint folder)."""
    train, s = _selected(spark, data_dir)
    rows, best = cross_validate(train, s.selected)
    prep = fit_preprocessing(train, s.selected)
    refit, _, _ = _fit_on(train, prep, best, "l1")
    table = linear_model(s.selected, prep, refit).as_rows()
    spark.createDataFrame(table, SCORING_MODEL_SCHEMA).write.parquet(model_dir or shared_folder(spark, "tuned-model"))
    return spark.createDataFrame(rows, CV_SCHEMA)


def linear_model(features, prep: Preprocessing, fitted) -> LinearModel:
    """A fitted model as the parameters of each input, the form that requests are scored with."""
    return LinearModel(tuple(features), tuple(float(prep.medians[c]) for c in features),
                       tuple(float(prep.scaler[c][0]) for c in features),
                       tuple(float(prep.scaler[c][1]) for c in features),
                       tuple(float(v) for v in fitted.coefficients), float(fitted.intercept))


def _evaluate_on_test(test: DataFrame, prep: Preprocessing, m, n_bins: int) -> dict:
    scored = stable_store(test.select(F.lit("test").alias("split"), F.col(LABEL).alias("label"),
                                      m.probability(prep.inputs()).alias("proba")))
    cum = metrics.cumulative_counts(scored, "split")
    auc = metrics.roc_auc(cum).collect()[0]["auc"]
    best = metrics.ks_best_threshold(scored, n_bins).collect()[0]
    conf = metrics.confusion_matrix(scored, best["threshold"]).collect()[0]
    tn, fp, fn, tp = conf["tn"], conf["fp"], conf["fn"], conf["tp"]
    total = tn + fp + fn + tp
    return {"auc": auc, "ks": best["ks"], "threshold": best["threshold"],
            "recall": tp / (tp + fn) if tp + fn else 0.0, "precision": tp / (tp + fp) if tp + fp else 0.0,
            "accuracy": (tp + tn) / total if total else 0.0}


def compare_undersampling(spark: SparkSession, data_dir: str, ratio: float = 2.0) -> DataFrame:
    """Tune, refit and test on natural and on undersampled training rows."""
    frame = split_features(spark, data_dir)
    train, s = _selected(spark, data_dir)
    test = frame.where(F.col("split") == "test")
    out = []
    for name, rows in (("natural", train), ("undersampled", stable_store(sampling.undersample(train, LABEL, ratio)))):
        _, best = cross_validate(rows, s.selected)
        prep = fit_preprocessing(rows, s.selected)
        m, _, _ = _fit_on(rows, prep, best, "l1")
        ev = _evaluate_on_test(test, prep, m, 400)
        out.append((name, float(best), rows.count(), ev["auc"], ev["ks"], ev["threshold"], ev["recall"],
                    ev["precision"], ev["accuracy"]))
    return spark.createDataFrame(out, "sampling string, best_C double, n_train bigint, auc double, ks double, "
                                      "threshold double, recall double, precision double, accuracy double")
