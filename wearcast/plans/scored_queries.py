"""Queries on the fixed model's scores of the feature rows: ranking metrics, thresholds,
confusion counts, explanations and the fleet risk ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.operators import calibration, explain, metrics, scoring
from wearcast.operators import features as feat
from wearcast.operators.common import shared_folder, stable_store
from wearcast.plans.feature_queries import feature_table_sql
from wearcast.plans.prepared import fixed_model, scored_features
from wearcast.plans.timeline_queries import assemble_timeline
from wearcast.sources.tables import read_table


def _scored_by_split(spark, data_dir) -> DataFrame:
    s = scored_features(spark, data_dir).select("split", "label", "proba")
    return stable_store(metrics.with_all_group(metrics.valid_scores(s)))


def score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_features(spark, data_dir).select("machineID", "datetime", "label", "split", "proba", "pred")


def calibrated_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row's score with the failure rate that the training rows show for such scores."""
    rows = scored_features(spark, data_dir).select("machineID", "datetime", "split", "label", "proba")
    return calibration.calibrate(rows, rows.where(F.col("split") == "train"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(metrics.cumulative_counts(_scored_by_split(spark, data_dir), "split"))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ks_statistic(metrics.cumulative_counts(_scored_by_split(spark, data_dir), "split"))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(metrics.cumulative_counts(_scored_by_split(spark, data_dir), "split"))


def _test_cum(spark, data_dir) -> DataFrame:
    s = metrics.valid_scores(scored_features(spark, data_dir).where(F.col("split") == "test"))
    return metrics.cumulative_counts(s.select("split", "label", "proba"), "split")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_points(_test_cum(spark, data_dir))


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ks_curve(_test_cum(spark, data_dir))


def ks_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ks_best_threshold(_scored_by_split(spark, data_dir), n_bins=200)


def approx_ks_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ks_best_threshold(_scored_by_split(spark, data_dir), n_bins=200, approx=True)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    c = metrics.confusion_matrix(_scored_by_split(spark, data_dir), threshold)
    return c.select("split", F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.binary_metrics(metrics.confusion_matrix(_scored_by_split(spark, data_dir), threshold))


def classification_report(spark: SparkSession, data_dir: str,
                          threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    test = _scored_by_split(spark, data_dir).where(F.col("split") == "test")
    return metrics.classification_report(metrics.confusion_matrix(test, threshold))


def metrics_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test AUC and KS, the KS thresholds, and test confusion counts at the test threshold.

    The same figures are written as one JSON document to ``out_dir`` (by default a new
    folder below the checkpoint folder)."""
    s = _scored_by_split(spark, data_dir).where(F.col("split").isin("train", "test"))
    auc = {r["split"]: r["auc"] for r in metrics.roc_auc(metrics.cumulative_counts(s, "split")).collect()}
    ks = {r["split"]: (r["ks"], r["threshold"]) for r in metrics.ks_best_threshold(s, 200).collect()}
    thr = ks.get("test", (None, None))[1]
    test = s.where(F.col("split") == "test")
    conf = metrics.confusion_matrix(test, thr if thr is not None else spec.DEFAULT_THRESHOLD)
    bm = metrics.binary_metrics(conf)
    row = conf.join(bm, on="split").collect()
    r = row[0] if row else None
    spark_rows = [(
        auc.get("train"), auc.get("test"), ks.get("train", (None,))[0], ks.get("test", (None,))[0],
        ks.get("train", (None, None))[1], thr,
        r["precision"] if r else 0.0, r["recall"] if r else 0.0, r["f1"] if r else 0.0,
        r["tn"] if r else 0, r["fp"] if r else 0, r["fn"] if r else 0, r["tp"] if r else 0,
        len(fixed_model(spark, data_dir).features),
    )]
    summary = spark.createDataFrame(spark_rows, METRICS_SUMMARY_SCHEMA)
    matrix = F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix_test")
    document = F.struct(*[c for c in summary.columns if c not in ("tn", "fp", "fn", "tp")], matrix)
    summary.select(F.to_json(document, {"ignoreNullFields": "false"}).alias("value")).coalesce(1).write.text(
        out_dir or shared_folder(spark, "metrics"))
    return summary


METRICS_SUMMARY_SCHEMA = (
    "auc_train double, auc_test double, ks_train double, ks_test double, thr_ks_train double, "
    "thr_ks_test double, precision_test double, recall_test double, f1_test double, tn bigint, fp bigint, "
    "fn bigint, tp bigint, n_features int")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "scoring_model")
    from pyspark.sql import Window

    rank = Window.orderBy(F.abs(F.col("coefficient")).desc(), F.col("input_order"))
    return m.select("feature", "coefficient", F.abs(F.col("coefficient")).alias("abs_coefficient"),
                    F.row_number().over(rank).cast("int").alias("rank"), "intercept")


def _explained(spark, data_dir):
    model = fixed_model(spark, data_dir)
    s = stable_store(scored_features(spark, data_dir))
    means = explain.background_means(s.where(F.col("split") == "train"), model)
    return model, s, means


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, s, means = _explained(spark, data_dir)
    return explain.linear_contributions(s.where(F.col("split") == "test"), model, means)


def explain_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    model, s, means = _explained(spark, data_dir)
    return explain.explain_top_risk(s.where(F.col("split") == "test"), model, means)


def global_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, s, means = _explained(spark, data_dir)
    return explain.global_contributions(s.where(F.col("split") == "test"), model, means)


def fleet_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine's latest features scored by the fixed model and ranked by risk."""
    model = fixed_model(spark, data_dir)
    latest = feat.latest_machine_features(assemble_timeline(spark, data_dir))
    scored = scoring.score_rows(latest, model)
    return scoring.rank_by_risk(scored).select("machineID", "datetime", "proba", "pred", "risk_rank")


# ---------------------------------------------------------------- reference SQL

SCORING_INPUTS = (
    # The fixed model's inputs, in model order.
    "volt_mean_14d", "volt_range_14d", "volt_rstd_14d", "rotate_mean_14d", "rotate_std_14d",
    "rotate_range_14d", "pressure_mean_14d", "pressure_range_14d", "vibration_mean_14d",
    "vibration_range_14d", "vibration_rstd_14d",
)


def _split_sql() -> str:
    base = feature_table_sql(336).replace(
        "(_n - 1 - _idx) >= 336 AS horizon_complete",
        "(_n - 1 - _idx) >= 336 AS horizon_complete, "
        "lead(datetime, 336) OVER (PARTITION BY machineID ORDER BY datetime) AS _hend")
    return f"""
WITH f AS ({base}),
cnt AS (SELECT count(*) AS n FROM f),
cum AS (SELECT datetime, count(*) OVER (ORDER BY datetime RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
        FROM f),
cut AS (SELECT min(datetime) AS t FROM cum, cnt WHERE c >= ceil(0.8 * n))
SELECT f.*, CASE WHEN f.datetime > cut.t THEN 'test'
                 WHEN NOT f.horizon_complete OR f._hend > cut.t THEN 'gap' ELSE 'train' END AS split
FROM f, cut"""


SPLIT_FEATURES_SQL = _split_sql()

_VALUES = ", ".join(f"('{c}', s.{c})" for c in SCORING_INPUTS)

SCORE_FEATURE_ROWS_SQL = f"""
WITH s AS ({SPLIT_FEATURES_SQL}),
z AS (
  SELECT s.machineID, s.datetime, s.fail_next_14d AS label, s.split,
         max(m.intercept) + sum(m.coefficient * (COALESCE(CASE WHEN isfinite(v.x) THEN v.x END, m.impute_value)
                                                  - m.center) / m.scale) AS lo
  FROM s, (VALUES {_VALUES}) v(feature, x) JOIN scoring_model m ON m.feature = v.feature
  GROUP BY s.machineID, s.datetime, s.fail_next_14d, s.split)
SELECT machineID, datetime, label, split, 1 / (1 + exp(-lo)) AS proba,
       CASE WHEN 1 / (1 + exp(-lo)) >= 0.393 THEN 1 ELSE 0 END AS pred
FROM z
"""

_GROUPED = f"""(SELECT split, label, proba FROM ({SCORE_FEATURE_ROWS_SQL}) WHERE proba IS NOT NULL AND NOT isnan(proba)
  UNION ALL SELECT 'all', label, proba FROM ({SCORE_FEATURE_ROWS_SQL}) WHERE proba IS NOT NULL AND NOT isnan(proba))"""

_DISTINCT = f"""(SELECT split, proba, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM {_GROUPED} GROUP BY split, proba)"""

_CUM = f"""(SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
      sum(pos) OVER (PARTITION BY split) AS P, sum(neg) OVER (PARTITION BY split) AS N
  FROM {_DISTINCT} WINDOW w AS (PARTITION BY split ORDER BY proba ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

ROC_AUC_SQL = f"""
SELECT split, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (P - cum_pos + 0.5 * pos)) / (max(P) * max(N)) END
  AS auc, CAST(max(P) AS BIGINT) AS n_pos, CAST(max(N) AS BIGINT) AS n_neg
FROM {_CUM} GROUP BY split
"""

KS_STATISTIC_SQL = f"""
SELECT split, CASE WHEN max(P) = 0 OR max(N) = 0 OR max(proba) - min(proba) <= 1e-8 + 1e-5 * abs(min(proba)) THEN 0.0
  ELSE max(abs(cum_pos / P - cum_neg / N)) END AS ks
FROM {_CUM} GROUP BY split
"""

AVERAGE_PRECISION_SQL = f"""
SELECT split, CASE WHEN max(P) > 0 THEN sum(pos / P * (P - cum_pos + pos) / ((P - cum_pos + pos) + (N - cum_neg + neg)))
  END AS ap
FROM {_CUM} GROUP BY split
"""

CONFUSION_MATRIX_SQL = f"""
SELECT split, CAST(0.393 AS DOUBLE) AS threshold,
  CAST(count(*) FILTER (WHERE label = 0 AND proba < 0.393) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE label = 0 AND proba >= 0.393) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND proba < 0.393) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 1 AND proba >= 0.393) AS BIGINT) AS tp
FROM {_GROUPED} GROUP BY split
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
p AS (SELECT split, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT split, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM p
"""

ROC_CURVE_POINTS_SQL = f"""
SELECT proba AS threshold, CASE WHEN N > 0 THEN (N - cum_neg + neg) / N ELSE 0 END AS fpr,
  CASE WHEN P > 0 THEN (P - cum_pos + pos) / P ELSE 0 END AS tpr
FROM {_CUM} WHERE split = 'test'
"""

KS_CURVE_SQL = f"""
SELECT proba AS score, cum_pos / greatest(P, 1) AS cdf_pos, cum_neg / greatest(N, 1) AS cdf_neg,
  cum_neg / greatest(N, 1) - cum_pos / greatest(P, 1) AS gap
FROM {_CUM} WHERE split = 'test'
"""

def _fleet_sql() -> str:
    latest = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY machineID ORDER BY datetime DESC) AS _rn
                 FROM ({feature_table_sql(336)})) s WHERE _rn = 1"""
    return f"""
WITH s AS ({latest}),
z AS (SELECT s.machineID, s.datetime,
        max(m.intercept) + sum(m.coefficient * (COALESCE(CASE WHEN isfinite(v.x) THEN v.x END, m.impute_value)
                                                 - m.center) / m.scale) AS lo
      FROM s, (VALUES {_VALUES}) v(feature, x) JOIN scoring_model m ON m.feature = v.feature
      GROUP BY s.machineID, s.datetime)
SELECT machineID, datetime, 1 / (1 + exp(-lo)) AS proba,
  CASE WHEN 1 / (1 + exp(-lo)) >= 0.393 THEN 1 ELSE 0 END AS pred,
  CAST(row_number() OVER (ORDER BY 1 / (1 + exp(-lo)) DESC, machineID) AS INTEGER) AS risk_rank
FROM z
"""


FLEET_RISK_RANKING_SQL = _fleet_sql()

COEFFICIENT_TABLE_SQL = """
SELECT feature, coefficient, abs(coefficient) AS abs_coefficient,
  CAST(row_number() OVER (ORDER BY abs(coefficient) DESC, input_order) AS INTEGER) AS rank, intercept
FROM scoring_model
"""
