"""Composite runs: the exploratory profile of the timeline and the tuned training run.

Both return one long table (section, item, metric, value) so that every number of the
run can be written and compared as rows; ``write_report`` saves it as Parquet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import finite_or_null
from wearcast.operators import explain, features as feat, metrics, quality, sampling, profile
from wearcast.operators import model as mdl
from wearcast.operators import selection as sel
from wearcast.operators.common import rewritten, stable_store
from wearcast.operators.scoring import LinearModel
from wearcast.operators.timeline import assemble_timeline_compat, collapse_duplicate_keys
from wearcast.plans.model_queries import Preprocessing, cross_validate, fit_preprocessing
from wearcast.plans.prepared import LABEL
from wearcast.plans.profile_queries import EVENT_COLUMNS, NUMERIC_TIMELINE
from wearcast.plans.selection_queries import select_on
from wearcast.sources.tables import load_maintenance_tables, read_tables

REPORT_SCHEMA = "section string, item string, metric string, value double"


def _long(df: DataFrame, section: str, item_col: str | None, metric_cols) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
    structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_cols]
    return df.select(F.lit(section).alias("section"), item.alias("item"),
                     F.explode(F.array(*structs)).alias("m")).select("section", "item", "m.metric", "m.value")


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def timeline_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes, repeats, nulls, numeric summaries, event totals, time span and consistency
    counts of the joined timeline, in one table.  NaN and infinite readings count as missing."""
    raw = read_tables(spark, data_dir)
    joined = assemble_timeline_compat(load_maintenance_tables(spark, data_dir))
    tl = stable_store(joined.withColumns({s: finite_or_null(F.col(s)) for s in spec.SENSORS}))
    clean = stable_store(feat_free_timeline(spark, data_dir))
    span = quality.time_span(raw).select(
        "table", F.expr("unix_micros(CAST(first_datetime AS TIMESTAMP)) / 1e6").alias("first_epoch_s"),
        F.expr("unix_micros(CAST(last_datetime AS TIMESTAMP)) / 1e6").alias("last_epoch_s"), "n_bad_datetime")
    parts = [
        _long(quality.table_shapes(raw), "shape", "table", ["n_rows", "n_columns"]),
        _long(quality.duplicate_key_report(raw), "repeats", "table",
              ["n_surplus", "n_rows_in_repeated", "n_repeated_keys", "n_exact_repeats"]),
        _long(profile.null_profile(tl, spec.TIMELINE_COLUMNS), "nulls", "column", ["n_null", "null_share"]),
        _long(profile.numeric_summary(tl, NUMERIC_TIMELINE), "summary", "column",
              ["n", "mean", "std", "min", "q25", "median", "q75", "max"]),
        _long(profile.column_totals(tl, EVENT_COLUMNS), "event_totals", "column", ["total"]),
        _long(span, "time_span", "table", ["first_epoch_s", "last_epoch_s", "n_bad_datetime"]),
        _long(quality.failure_consistency_report(clean), "consistency", None,
              ["n_failure_rows", "n_no_type", "n_no_error"]),
    ]
    return _union(parts)


def feat_free_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collapsed as-coded timeline the exploratory run works on."""
    return collapse_duplicate_keys(assemble_timeline_compat(load_maintenance_tables(spark, data_dir)))


def tuned_training_run(spark: SparkSession, data_dir: str, ratio: float = 2.0) -> DataFrame:
    """Collapse repeated keys, build features, winsorize class 0 of the training rows, tune C
    by three-fold validation, evaluate on the test rows, compare with undersampling, and
    summarise the fitted model's contributions."""
    tl = stable_store(feat_free_timeline(spark, data_dir))
    frame = rewritten(feat.feature_frame(tl, spec.DEFAULT_WINDOW), "collapsed-features")
    split = sampling.chronological_split(frame, 0.2)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    s = select_on(train)
    caps = sel.class0_caps(train, s.selected, LABEL, 0.99)
    wtrain = sel.winsorize(train, s.selected, LABEL, caps)
    parts = [spark.createDataFrame([("winsor_cap", f, "cap", float(caps[f])) for f in s.selected
                                    if caps[f] is not None], REPORT_SCHEMA)]
    for name, rows in (("natural", wtrain), ("undersampled", stable_store(sampling.undersample(wtrain, LABEL, ratio)))):
        cv, best = cross_validate(rows, s.selected)
        parts.append(spark.createDataFrame(
            [(f"cv_{name}", repr(r[0]), m, float(v)) for r in cv
             for m, v in zip(("mean_auc", "std_auc", "mean_ks", "std_ks", "mean_ap", "std_ap"), r[1:7]) if v is not None],
            REPORT_SCHEMA))
        prep = fit_preprocessing(rows, s.selected)
        x = stable_store(rows.select(prep.inputs().alias("features"), LABEL))
        m = mdl.fit_logistic(x, "features", LABEL, mdl.weight_column(x, LABEL), C=best)
        scored = stable_store(test.select(F.lit("test").alias("split"), F.col(LABEL).alias("label"),
                                          m.probability(prep.inputs()).alias("proba")))
        cum = metrics.cumulative_counts(scored, "split")
        auc = metrics.roc_auc(cum).collect()[0]["auc"]
        ks = metrics.ks_best_threshold(scored, 400).collect()[0]
        conf = metrics.confusion_matrix(scored, ks["threshold"]).collect()[0]
        tn, fp, fn, tp = conf["tn"], conf["fp"], conf["fn"], conf["tp"]
        vals = {"best_C": best, "n_train": rows.count(), "auc": auc, "ks": ks["ks"], "threshold": ks["threshold"],
                "recall": tp / (tp + fn) if tp + fn else 0.0, "precision": tp / (tp + fp) if tp + fp else 0.0,
                "accuracy": (tp + tn) / (tn + fp + fn + tp) if tn + fp + fn + tp else 0.0}
        parts.append(spark.createDataFrame([(f"test_{name}", None, k, float(v) if v is not None else None)
                                            for k, v in vals.items()], REPORT_SCHEMA))
        if name == "natural":
            lm = _as_linear_model(prep, m)
            means = explain.background_means(wtrain, lm)
            g = explain.global_contributions(test, lm, means)
            parts.append(_long(g, "contributions", "feature",
                               ["mean_contribution", "mean_positive", "mean_negative", "share_positive", "mean_abs"]))
    return _union(parts)


def _as_linear_model(prep: Preprocessing, m: mdl.FittedLogistic) -> LinearModel:
    f = prep.features
    return LinearModel(tuple(f), tuple(prep.medians[c] for c in f), tuple(prep.scaler[c][0] for c in f),
                       tuple(prep.scaler[c][1] for c in f), tuple(m.coefficients), m.intercept)


def write_report(report: DataFrame, path: str) -> None:
    report.coalesce(1).write.mode("overwrite").parquet(path)
