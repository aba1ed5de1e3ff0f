"""Profiles of the timeline and the feature table, and the sampling and split queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.operators import profile, sampling
from wearcast.plans.prepared import LABEL, split_features
from wearcast.plans.timeline_queries import assemble_timeline

FEATURES = spec.feature_names(spec.DEFAULT_WINDOW)
NUMERIC_TIMELINE = [*spec.SENSORS, "failure_event", *spec.ERROR_COLUMNS, "error_count", *spec.MAINT_COLUMNS,
                    "maint_count", "age"]
EVENT_COLUMNS = ["failure_event", *spec.ERROR_COLUMNS, "error_count", *spec.MAINT_COLUMNS, "maint_count"]
KEY = ["machineID", "datetime"]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(assemble_timeline(spark, data_dir), spec.TIMELINE_COLUMNS)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(assemble_timeline(spark, data_dir), NUMERIC_TIMELINE)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(assemble_timeline(spark, data_dir), NUMERIC_TIMELINE, approx=True)


def failure_component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(assemble_timeline(spark, data_dir), "failure")


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_totals(assemble_timeline(spark, data_dir), EVENT_COLUMNS)


def sensor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(assemble_timeline(spark, data_dir), spec.SENSORS, 50)


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(assemble_timeline(spark, data_dir), spec.SENSORS, "failure_event")


def sensor_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(assemble_timeline(spark, data_dir), [*spec.SENSORS, "failure_event"])


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    vc = profile.value_counts(split_features(spark, data_dir), LABEL)
    return vc.select(F.col(LABEL).cast("int").alias(LABEL), "n", "share")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(split_features(spark, data_dir), [*FEATURES, LABEL])


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_correlation(split_features(spark, data_dir), FEATURES, LABEL)


def class_mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_mean_difference(split_features(spark, data_dir), FEATURES, LABEL)


def top_class_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_differences(class_mean_difference(spark, data_dir), FEATURES, 6)


def decile_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.decile_event_rate(split_features(spark, data_dir), FEATURES, LABEL)


def approx_decile_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.decile_event_rate(split_features(spark, data_dir), FEATURES, LABEL, approx=True)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return sampling.sample_rows(assemble_timeline(spark, data_dir), n, seed).select(*spec.TIMELINE_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_features(spark, data_dir).select(*KEY, LABEL)
    return sampling.stratified_split(rows, LABEL, 0.2, 42).select(*KEY, LABEL, "split")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_features(spark, data_dir).select(*KEY, LABEL, "split")


def _train_keys(spark, data_dir) -> DataFrame:
    return split_features(spark, data_dir).where(F.col("split") == "train").select(*KEY, LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(_train_keys(spark, data_dir), LABEL, 3, 42).select(*KEY, LABEL, "fold")


def undersample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.undersample(_train_keys(spark, data_dir), LABEL, 2.0, 42).select(*KEY, LABEL)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    from wearcast.operators.model import balanced_weights

    return balanced_weights(_train_keys(spark, data_dir), LABEL)


# ---------------------------------------------------------------- reference SQL

def _tl() -> str:
    from wearcast.plans.timeline_queries import ASSEMBLE_TIMELINE_SQL

    return ASSEMBLE_TIMELINE_SQL


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM ({_tl()})" for c in spec.TIMELINE_COLUMNS)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM ({_tl()})" for c in NUMERIC_TIMELINE)

FAILURE_COMPONENT_COUNTS_SQL = f"""
SELECT failure, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({_tl()}) WHERE failure IS NOT NULL GROUP BY failure
"""

EVENT_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(COALESCE(sum({c}), 0) AS BIGINT) AS total FROM ({_tl()})" for c in EVENT_COLUMNS)

SENSOR_FAILURE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 THEN 1.0 END"
       if a == b else
       f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
       f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END")
    + f" AS corr, CAST(regr_count({b}, {a}) AS BIGINT) AS n_pairs FROM ({_tl()})"
    for a in [*spec.SENSORS, "failure_event"] for b in [*spec.SENSORS, "failure_event"])


def _hist_sql() -> str:
    parts = []
    for s in spec.SENSORS:
        parts.append(f"""SELECT '{s}' AS sensor, v FROM (SELECT CAST({s} AS DOUBLE) AS v FROM ({_tl()})) WHERE v IS NOT NULL""")
    long = " UNION ALL ".join(parts)
    return f"""
WITH l AS ({long}),
r AS (SELECT sensor, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY sensor),
g AS (SELECT sensor, lo, hi, b FROM r, range(0, 50) t(b)),
e AS (SELECT sensor, b, lo + (hi - lo) / 50 * b AS lower,
             CASE WHEN b = 49 THEN hi ELSE lo + (hi - lo) / 50 * (b + 1) END AS upper FROM g)
SELECT e.sensor, CAST(e.b + 1 AS INTEGER) AS bin, e.lower, e.upper,
  CAST((SELECT count(*) FROM l WHERE l.sensor = e.sensor AND l.v >= e.lower
        AND (l.v < e.upper OR (e.b = 49 AND l.v <= e.upper))) AS BIGINT) AS n
FROM e
"""


SENSOR_HISTOGRAM_SQL = _hist_sql()


def _box_sql() -> str:
    parts = []
    for s in spec.SENSORS:
        parts.append(f"SELECT '{s}' AS sensor, failure_event, CAST({s} AS DOUBLE) AS v FROM ({_tl()}) WHERE {s} IS NOT NULL")
    long = " UNION ALL ".join(parts)
    return f"""
WITH l AS ({long}),
q AS (SELECT sensor, failure_event, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY sensor, failure_event),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT min(v) FROM l WHERE l.sensor = q.sensor AND l.failure_event = q.failure_event
           AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT max(v) FROM l WHERE l.sensor = q.sensor AND l.failure_event = q.failure_event
           AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT w.*, CAST((SELECT count(*) FROM l WHERE l.sensor = w.sensor AND l.failure_event = w.failure_event
   AND (v < lower_whisker OR v > upper_whisker)) AS BIGINT) AS n_outliers FROM w
"""


BOX_STATS_BY_CLASS_SQL = _box_sql()
