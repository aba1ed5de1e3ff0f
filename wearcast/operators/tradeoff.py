"""What each decision threshold would cost and catch: alerts, false alarms and failures announced.

A row's level is the highest threshold, in hundredths, at which it still raises an alert.  Each event
then holds for a range of thresholds, so it is counted where that range begins and taken off
where it ends; sums over at most 102 thresholds give the report, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.operators.common import stable_store
from wearcast.operators.windows import HOUR_MICROS, UNB, M, SeriesLayout, T, chunk_series, index_series, natives


def level(proba: Column) -> Column:
    """The largest k of 0..100 with proba >= k / 100; -1 without a probability."""
    near = F.floor(proba * 100).cast("int")
    exact = F.when(proba >= (near + 1) / 100, near + 1).when(proba < near / 100, near - 1).otherwise(near)
    return F.coalesce(F.least(exact, F.lit(100)), F.lit(-1))


def _changes(rows: DataFrame, first: Column, last: Column, **amounts: Column) -> DataFrame:
    """(pct, amounts): what begins to count at each threshold and, negative, what no longer does."""
    ends = F.explode(F.array(F.struct(first.alias("pct"), F.lit(1).alias("sign")),
                             F.struct((last + 1).alias("pct"), F.lit(-1).alias("sign"))))
    signed = rows.select(ends.alias("e"), *[amount.cast("long").alias(name) for name, amount in amounts.items()])
    return signed.groupBy(F.col("e.pct").alias("pct")).agg(
        *[F.sum(F.col(name) * F.col("e.sign")).alias(name) for name in amounts])


def _announced(rows: DataFrame, horizon: int) -> DataFrame:
    """(first, last, lead): for each failure, ranges of thresholds and the time since the earliest alert row
    among the ``horizon`` rows before it."""
    failures = rows.where("failure_event = 1 AND _idx > 0").select(
        M, F.col("_idx").alias("failure"), F.col("_us").alias("failed_at"),
        F.explode(F.sequence(F.greatest(F.col("_idx") - horizon, F.lit(0)), F.col("_idx") - 1)).alias("_idx"))
    seen = failures.join(rows.select(M, "_idx", "_us", "level"), [M, "_idx"]).where("level >= 0")
    earliest = seen.groupBy(M, "failure", "level").agg(F.min("_us").alias("at"), F.first("failed_at").alias("failed_at"))
    lower = F.lag("level", 1, -1).over(Window.partitionBy(M, "failure").orderBy("level"))
    higher = Window.partitionBy(M, "failure").orderBy(F.desc("level")).rowsBetween(UNB, 0)
    return earliest.select((lower + 1).alias("first"), F.col("level").alias("last"),
                           (F.col("failed_at") - F.min("at").over(higher)).alias("lead"))


def threshold_tradeoff(scored: DataFrame, horizon: int = spec.DEFAULT_WINDOW,
                       layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """One row per threshold 0, 0.01, ... 1 (threshold_pct): alert rows, alerts, false alarms and failures caught.

    ``scored`` has one row per machineID and datetime, with proba, label, failure_event and
    horizon_complete.  An alert is a longest run of rows at or above the threshold.  It is a false alarm
    if its first row has label 0 and a complete horizon.  A failure is caught if one of the ``horizon``
    rows before it is at or above the threshold.
    """
    x = index_series(scored.select(M, T, "proba", "label", "failure_event", "horizon_complete"), layout)
    x = chunk_series(x.withColumn("level", level(F.col("proba"))), back=1, ahead=0, layout=layout)
    before = F.lag("level", 1, -1).over(Window.partitionBy(M, "_chunk").orderBy("_idx"))
    rows = stable_store(natives(x.withColumn("before", before)).select(
        M, "_idx", "_us", "level", "before", "failure_event", (F.col("horizon_complete") & (F.col("label") == 0)).alias("false")))
    one = F.lit(1)
    positive = _changes(rows.where("level >= 0"), F.lit(0), F.col("level"), n_rows=one)
    starts = _changes(rows.where("level > before"), F.col("before") + 1, F.col("level"),
                      n_alerts=one, n_false_alarms=F.col("false"))
    caught = _changes(_announced(rows, horizon), F.col("first"), F.col("last"), n_caught=one, lead=F.col("lead"))

    changes = scored.sparkSession.range(101).select(F.col("id").cast("int").alias("pct"))
    for part in (positive, starts, caught):
        changes = changes.join(part, "pct", "left")
    up_to = Window.orderBy("pct").rowsBetween(UNB, 0)
    names = ("n_rows", "n_alerts", "n_false_alarms", "n_caught", "lead")
    totals = changes.select("pct", *[F.sum(F.coalesce(name, F.lit(0))).over(up_to).alias(name) for name in names])
    failures = rows.where("failure_event = 1").count()
    return totals.select(
        F.col("pct").alias("threshold_pct"), "n_rows", "n_alerts", "n_false_alarms",
        F.lit(failures).cast("long").alias("n_failures"), "n_caught",
        F.try_divide("lead", F.col("n_caught") * float(HOUR_MICROS)).alias("mean_lead_hours"))
