"""What the fleet's maintenance needs to know: alerts and their outcome, risk and survival of components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import normalize_label
from wearcast.operators import alerts, metrics, precursors, scoring, survival, tradeoff
from wearcast.operators import model as mdl
from wearcast.operators import selection as sel
from wearcast.operators import windows as W
from wearcast.operators.common import shared_folder, stable_store
from wearcast.plans.model_queries import Preprocessing, linear_model
from wearcast.plans.prepared import LABEL, fixed_model, scored_features, split_features
from wearcast.plans.scored_queries import SCORE_FEATURE_ROWS_SQL
from wearcast.plans.selection_queries import select_on
from wearcast.plans.timeline_queries import ASSEMBLE_TIMELINE_SQL, assemble_timeline
from wearcast.sources.tables import SCORING_MODEL_SCHEMA, read_table


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of failure calls of the fixed model, and whether a failure followed within 336 readings."""
    scored = scored_features(spark, data_dir).select("machineID", "datetime", "pred", "proba")
    flags = assemble_timeline(spark, data_dir).select("machineID", "datetime", "failure_event")
    return alerts.alert_episodes(scored.join(flags, ["machineID", "datetime"]))


ALERT_EPISODES_SQL = f"""
WITH rows AS (
  SELECT machineID, datetime, pred, proba, failure_event,
    row_number() OVER m AS i, count(*) OVER (PARTITION BY machineID) AS n,
    min(CASE WHEN failure_event = 1 THEN datetime END)
      OVER (m ROWS BETWEEN 1 FOLLOWING AND 336 FOLLOWING) AS next_failure
  FROM ({SCORE_FEATURE_ROWS_SQL}) JOIN ({ASSEMBLE_TIMELINE_SQL}) USING (machineID, datetime)
  WINDOW m AS (PARTITION BY machineID ORDER BY datetime)),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY machineID ORDER BY datetime) AS run FROM rows WHERE pred = 1),
alerts AS (
  SELECT machineID, min(datetime) AS alert_start, max(datetime) AS alert_end, count(*) AS n_rows, max(proba) AS max_proba,
    arg_min(n - i, i) AS n_after, min(i) AS i FROM runs GROUP BY machineID, run)
SELECT a.machineID, alert_start, alert_end, n_rows, max_proba, next_failure,
  date_diff('microsecond', alert_start, next_failure) / 3.6e9 AS lead_hours,
  CASE WHEN next_failure IS NOT NULL THEN 'failed' WHEN n_after < 336 THEN 'open' ELSE 'false_alarm' END AS outcome
FROM alerts a JOIN rows r ON a.machineID = r.machineID AND a.i = r.i
"""


def component_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of serviced components still working after each number of days, per component."""
    maint, failures, telemetry = (read_table(spark, data_dir, name) for name in ("maint", "failures", "telemetry"))
    return survival.survival_curve(survival.component_lives(maint, failures, telemetry))


_EVENT_SQL = """SELECT machineID, lower(regexp_replace({label}, '^\\s+|\\s+$', '', 'g')) AS component, datetime, {failed} AS failed
    FROM {table} WHERE datetime IS NOT NULL"""

COMPONENT_SURVIVAL_SQL = f"""
WITH events AS (
  SELECT machineID, component, datetime, bool_or(NOT failed) AS serviced, bool_or(failed) AS failed
  FROM ({_EVENT_SQL.format(table="maint", label="comp", failed="false")}
    UNION ALL {_EVENT_SQL.format(table="failures", label="failure", failed="true")})
  WHERE component IN ('comp1', 'comp2', 'comp3', 'comp4') GROUP BY ALL),
followed AS (
  SELECT *, lead(datetime) OVER s AS next_time, lead(failed) OVER s AS next_failed
  FROM events WINDOW s AS (PARTITION BY machineID, component ORDER BY datetime)),
lives AS (
  SELECT component, coalesce(next_failed, false) AS failed,
    date_diff('microsecond', datetime, coalesce(next_time, reported)) // 86400000000 AS days
  FROM followed LEFT JOIN (SELECT machineID, max(datetime) AS reported FROM telemetry GROUP BY machineID) USING (machineID)
  WHERE serviced AND (next_time IS NOT NULL OR reported > datetime)),
ends AS (
  SELECT component, days, count(*) FILTER (WHERE failed) AS n_failed, count(*) FILTER (WHERE NOT failed) AS n_censored
  FROM lives GROUP BY ALL),
curve AS (SELECT *, sum(n_failed + n_censored) OVER (PARTITION BY component ORDER BY days DESC) AS at_risk FROM ends)
SELECT component, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, n_failed, n_censored,
  product(1 - n_failed / at_risk) OVER (PARTITION BY component ORDER BY days) AS survival
FROM curve
"""


def component_labels(keys: DataFrame, failures: DataFrame, horizon: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """For each row of a machine series, one 0/1 column per component: does it fail at one of the next
    ``horizon`` rows of the machine?"""
    label = normalize_label(F.col("failure"))
    named = failures.where(F.col("datetime").isNotNull()).groupBy(*spec.KEY).agg(
        *[F.max((label == c).cast("int")).alias(f"_{c}") for c in spec.COMPONENTS])
    rows = keys.select(*spec.KEY).join(named, list(spec.KEY), "left").withColumn("failure_event", F.lit(0))
    flags = [f"_{c}" for c in spec.COMPONENTS]
    chunks = W.chunk_series(W.index_series(rows.fillna(0, flags)), back=0, ahead=horizon)
    labelled = W.running_sums(chunks, flags)
    return W.natives(labelled.select("*", *[W.forward_any(f"_{c}", horizon).alias(c) for c in spec.COMPONENTS])).select(
        *spec.KEY, *spec.COMPONENTS)


def component_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each machine's current chance that each component fails within its next 336 readings.

    One regression per component, on features selected and scaled once for all of them.  The models
    are written to ``component_models`` in ``out_dir`` (by default a new folder below the checkpoint
    folder) and their test metrics to ``component_metrics``.  A component whose failures the training
    rows lack, or that fails in all of them, gets no model and a null chance.
    """
    out_dir = out_dir or shared_folder(spark, "component-risk")
    features = split_features(spark, data_dir)
    train = features.where(F.col("split") == "train")
    selection = select_on(train)
    chosen = selection.selected
    prep = Preprocessing(chosen, selection.medians, selection.scaler(train, chosen))
    labels = component_labels(features, read_table(spark, data_dir, "failures"))
    rows = stable_store(features.select(*spec.KEY, "split", prep.inputs().alias("features")).join(labels, list(spec.KEY)))
    fit_rows = rows.where(F.col("split") == "train")
    n = fit_rows.agg(F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in spec.COMPONENTS]).first()
    models = {c: mdl.fit_logistic(fit_rows, "features", c, mdl.weight_column(fit_rows, c))
              for c in spec.COMPONENTS if 0 < (n[c] or 0) < n["rows"]}

    parameters = [(c, *row) for c, model in models.items() for row in linear_model(chosen, prep, model).as_rows()]
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SCORING_MODEL_SCHEMA)
    spark.createDataFrame(parameters, f"component string, {columns}").coalesce(1).write.parquet(
        f"{out_dir}/component_models")

    def chances(label: bool) -> Column:
        return F.explode(F.array(*[F.struct(
            F.lit(c).alias("component"),
            (models[c].probability(F.col("features")) if c in models else F.lit(None).cast("double")).alias("proba"),
            *([F.col(c).alias("label")] if label else [])) for c in spec.COMPONENTS])).alias("r")

    tested = metrics.valid_scores(rows.where(F.col("split") == "test").select(chances(True)).select("r.*"))
    ranked = stable_store(metrics.cumulative_counts(tested, "component"))
    metrics.roc_auc(ranked, "component").join(metrics.ks_statistic(ranked, "component"), "component").coalesce(
        1).write.parquet(f"{out_dir}/component_metrics")

    latest = rows.groupBy("machineID").agg(F.max_by(F.struct("datetime", "features"), "datetime").alias("last"))
    order = Window.partitionBy("machineID").orderBy(F.desc_nulls_last("proba"), "component")
    return (latest.select("machineID", "last.*").select("machineID", "datetime", chances(False))
            .select("machineID", "r.component", "datetime", "r.proba")
            .withColumn("risk_rank", F.row_number().over(order)))


def error_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each component fails within 14 days of each logged error, against any other hour."""
    return precursors.error_precursors(*(read_table(spark, data_dir, name) for name in ("errors", "failures", "telemetry")))


_LABEL_SQL = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

ERROR_PRECURSORS_SQL = f"""
WITH failed AS (
  SELECT DISTINCT machineID, datetime AS at, {_LABEL_SQL.format(c="failure")} AS component FROM failures WHERE datetime IS NOT NULL),
reported AS (SELECT machineID, max(datetime) AS last FROM telemetry GROUP BY machineID),
instants AS (
  SELECT DISTINCT machineID, datetime AS t, {_LABEL_SQL.format(c="errorID")} AS errorID FROM errors WHERE datetime IS NOT NULL
  UNION ALL
  SELECT DISTINCT machineID, date_trunc('hour', datetime), 'base' FROM telemetry WHERE datetime IS NOT NULL),
followed AS (
  SELECT i.errorID, c.component, (
    SELECT min(f.at) FROM failed f WHERE f.machineID = i.machineID AND f.component = c.component
      AND f.at > i.t AND f.at <= i.t + INTERVAL 336 HOUR) AS next, i.t
  FROM instants i JOIN reported r ON r.machineID = i.machineID AND i.t + INTERVAL 336 HOUR <= r.last
  CROSS JOIN (SELECT unnest(['comp1', 'comp2', 'comp3', 'comp4']) AS component) c),
counted AS (
  SELECT errorID, component, count(*) AS n, count(next) AS n_followed,
    avg(date_diff('microsecond', t, next) / 3.6e9) AS lead FROM followed GROUP BY ALL)
SELECT e.errorID, c.component, coalesce(x.n, 0) AS n_errors, coalesce(x.n_followed, 0) AS n_followed,
  x.lead AS mean_lead_hours, x.n_followed / nullif(x.n, 0) AS error_rate, b.n_followed / nullif(b.n, 0) AS base_rate,
  x.n_followed / nullif(x.n, 0) / nullif(b.n_followed / nullif(b.n, 0), 0) AS lift
FROM (SELECT unnest(['error1', 'error2', 'error3', 'error4', 'error5']) AS errorID) e
CROSS JOIN (SELECT unnest(['comp1', 'comp2', 'comp3', 'comp4']) AS component) c
LEFT JOIN counted x ON x.errorID = e.errorID AND x.component = c.component
LEFT JOIN counted b ON b.errorID = 'base' AND b.component = c.component
"""


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, false alarms and failures caught by the fixed model at each threshold from 0 to 1."""
    scored = scoring.score_rows(split_features(spark, data_dir), fixed_model(spark, data_dir)).select(
        *spec.KEY, "proba", F.col(LABEL).alias("label"), "horizon_complete")
    flags = assemble_timeline(spark, data_dir).select(*spec.KEY, "failure_event")
    return tradeoff.threshold_tradeoff(scored.join(flags, list(spec.KEY)))


THRESHOLD_TRADEOFF_SQL = f"""
WITH rows AS MATERIALIZED (
  SELECT machineID, datetime, proba, label, failure_event, row_number() OVER m AS i,
    count(*) OVER (PARTITION BY machineID) AS n, lag(proba, 1, -1) OVER m AS before
  FROM ({SCORE_FEATURE_ROWS_SQL}) JOIN ({ASSEMBLE_TIMELINE_SQL}) USING (machineID, datetime)
  WINDOW m AS (PARTITION BY machineID ORDER BY datetime)),
steps AS (SELECT CAST(range AS INTEGER) AS pct, range / 100 AS t FROM range(101)),
alerts AS (
  SELECT pct, count(*) AS n_rows, count(*) FILTER (WHERE before < t) AS n_alerts,
    count(*) FILTER (WHERE before < t AND label = 0 AND n - i >= 336) AS n_false_alarms
  FROM steps JOIN rows ON proba >= t GROUP BY pct),
announced AS (
  SELECT pct, f.machineID, f.i, date_diff('microsecond', min(r.datetime), any_value(f.datetime)) / 3.6e9 AS lead
  FROM rows f JOIN rows r ON f.failure_event = 1 AND r.machineID = f.machineID AND r.i BETWEEN f.i - 336 AND f.i - 1
  JOIN steps ON r.proba >= t GROUP BY ALL),
caught AS (SELECT pct, count(*) AS n_caught, avg(lead) AS mean_lead_hours FROM announced GROUP BY pct)
SELECT pct AS threshold_pct, coalesce(n_rows, 0) AS n_rows, coalesce(n_alerts, 0) AS n_alerts,
  coalesce(n_false_alarms, 0) AS n_false_alarms, (SELECT count(*) FROM rows WHERE failure_event = 1) AS n_failures,
  coalesce(n_caught, 0) AS n_caught, mean_lead_hours
FROM steps LEFT JOIN alerts USING (pct) LEFT JOIN caught USING (pct)
"""
