"""Alerts: runs of consecutive failure calls of a machine, and what came of them.

Series are handled in chunks (see ``windows``).  Runs that lie inside a chunk are complete.
Runs that touch a border are pieces; there are at most two of them in a chunk, so joining them
up is work on a small table however long a machine's history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import epoch_micros
from wearcast.operators.common import stable_store
from wearcast.operators.windows import HOUR_MICROS, UNB, M, SeriesLayout, T, chunk_series, index_series


def hours_between(start: Column, end: Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(HOUR_MICROS))


def _run_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per run: its first row's columns, the end, the size and the highest probability."""
    return rows.groupBy(*keys).agg(
        F.min_by("first", F.col("first._idx")).alias("first"), F.max("end").alias("end"),
        F.sum("n_rows").alias("n_rows"), F.max("max_proba").alias("max_proba"),
        F.bool_or("from_before").alias("from_before"), F.bool_or("goes_on").alias("goes_on"))


def _pieces(scored: DataFrame, horizon: int, layout: SeriesLayout) -> DataFrame:
    """The runs of every chunk, with whether they come from the chunk before or go on in the next."""
    x = chunk_series(index_series(scored, layout), back=1, ahead=horizon, layout=layout)
    forward = Window.partitionBy(M, "_chunk").orderBy("_idx")
    later = Window.partitionBy(M, "_chunk").orderBy(F.desc("_idx")).rowsBetween(UNB, -1)
    called, before, after = F.col("pred") == 1, F.lag("pred").over(forward) == 1, F.lead("pred").over(forward) == 1
    x = x.select(
        "*", F.coalesce(before, F.lit(False)).alias("_before"), F.coalesce(after, F.lit(False)).alias("_after"),
        (~F.coalesce(F.lag("_native").over(forward), F.lit(False))).alias("_opens"),
        (~F.coalesce(F.lead("_native").over(forward), F.lit(False))).alias("_closes"),
        F.last(F.when(F.col("failure_event") == 1, F.struct(F.col(T).alias("at"), F.col("_idx").alias("idx"))),
               ignorenulls=True).over(later).alias("_failure"))
    x = x.where(F.col("_native") & called)
    starts = F.when(~F.col("_before") | F.col("_opens"), 1).otherwise(0)
    return _run_totals(x.select(
        M, "_chunk", F.sum(starts).over(forward.rowsBetween(UNB, 0)).alias("_run"),
        F.struct("_idx", F.col(T).alias("start"), "_n", F.when(
            F.col("_failure.idx") <= F.col("_idx") + horizon, F.col("_failure.at")).alias("next_failure")).alias("first"),
        F.col(T).alias("end"), F.lit(1).cast("long").alias("n_rows"), F.col("proba").alias("max_proba"),
        (F.col("_opens") & F.col("_before")).alias("from_before"), (F.col("_closes") & F.col("_after")).alias("goes_on")),
        M, "_chunk", "_run")


def alert_episodes(scored: DataFrame, horizon: int = spec.DEFAULT_WINDOW,
                   layout: SeriesLayout = SeriesLayout()) -> DataFrame:
    """One row per alert: a longest run of rows of one machine with pred 1, whatever the time between them.

    ``scored`` has one row per machineID and datetime, with pred, proba and failure_event.
    next_failure is the first failure among the ``horizon`` rows after the alert's first row.
    outcome is 'failed' with such a failure, 'open' while the machine has fewer rows than that, and
    else 'false_alarm'.  A row without pred ends an alert like one with pred 0.
    """
    pieces = stable_store(_pieces(scored.select(M, T, "pred", "proba", "failure_event"), horizon, layout))
    at_border = F.col("from_before") | F.col("goes_on")
    order = Window.partitionBy(M).orderBy("first._idx").rowsBetween(UNB, 0)
    joined = _run_totals(pieces.where(at_border).withColumn(
        "_alert", F.sum(F.when(F.col("from_before"), 0).otherwise(1)).over(order)), M, "_alert")
    columns = [M, "first", "end", "n_rows", "max_proba"]
    alerts = pieces.where(~at_border).select(*columns).unionByName(joined.select(*columns))
    start, failure = F.col("first.start"), F.col("first.next_failure")
    outcome = (F.when(failure.isNotNull(), "failed")
               .when(F.col("first._n") - 1 - F.col("first._idx") < horizon, "open").otherwise("false_alarm"))
    return alerts.select(M, start.alias("alert_start"), F.col("end").alias("alert_end"), "n_rows", "max_proba",
                         failure.alias("next_failure"), hours_between(start, failure).alias("lead_hours"),
                         outcome.alias("outcome"))
