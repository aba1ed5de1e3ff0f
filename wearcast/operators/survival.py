"""How long serviced components last: lives from service to failure, and the share that survives.

A life ends at the next event of its machine and component.  That event is looked up within the
day first, and else among the first events of later days, so no task sorts a machine's whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import epoch_micros, normalize_label
from wearcast.operators.windows import DAY_MICROS, UNB

SERIES = ["machineID", "component"]


def component_events(maint: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per machine, known component and datetime: whether it was serviced, and whether it failed."""
    def named(rows: DataFrame, label: str, failed: bool) -> DataFrame:
        return rows.select("machineID", normalize_label(F.col(label)).alias("component"), "datetime",
                           F.lit(failed).alias("failed"))

    events = named(maint, "comp", False).unionByName(named(failures, "failure", True))
    known = F.col("component").isin(*spec.COMPONENTS) & F.col("datetime").isNotNull()
    return events.where(known).groupBy(*SERIES, "datetime").agg(
        F.bool_or(~F.col("failed")).alias("serviced"), F.bool_or("failed").alias("failed"))


def with_next_event(events: DataFrame) -> DataFrame:
    """``events`` with ``next`` (datetime, failed): the next later event of the same machine and component."""
    dated = events.withColumn("day", F.to_date("datetime"))
    event = F.struct("datetime", "failed")
    days = dated.groupBy(*SERIES, "day").agg(F.min(event).alias("first"))
    following = days.select(*SERIES, "day", F.lead("first").over(Window.partitionBy(*SERIES).orderBy("day")).alias("later"))
    same_day = F.lead(event).over(Window.partitionBy(*SERIES, "day").orderBy("datetime"))
    return (dated.withColumn("soon", same_day).join(following, [*SERIES, "day"])
            .withColumn("next", F.coalesce("soon", "later")).drop("day", "soon", "later"))


def component_lives(maint: DataFrame, failures: DataFrame, telemetry: DataFrame) -> DataFrame:
    """(machineID, component, start, days, failed): one row per service, repeated ones once.

    A life that no service or failure ended is cut off at the machine's latest reading, and left
    out if there is no later one.  ``days`` counts whole periods of 24 hours.
    """
    reported = telemetry.groupBy("machineID").agg(F.max("datetime").alias("reported"))
    lives = with_next_event(component_events(maint, failures)).where("serviced").join(reported, "machineID", "left")
    open_end = F.when(F.col("reported") > F.col("datetime"), F.col("reported"))
    end = F.coalesce("next.datetime", open_end)
    length = F.floor((epoch_micros(end) - epoch_micros(F.col("datetime"))) / F.lit(DAY_MICROS)).cast("int")
    return lives.where(end.isNotNull()).select(
        *SERIES, F.col("datetime").alias("start"), length.alias("days"),
        F.coalesce("next.failed", F.lit(False)).alias("failed"))


def survival_curve(lives: DataFrame) -> DataFrame:
    """Per component and length at which lives end: lives at risk, failed and cut off, and the share that
    survives that length (Kaplan-Meier)."""
    ends = lives.groupBy("component", "days").agg(
        F.count_if("failed").alias("n_failed"), F.count_if(~F.col("failed")).alias("n_censored"))
    longest_first = Window.partitionBy("component").orderBy(F.desc("days")).rowsBetween(UNB, 0)
    shortest_first = Window.partitionBy("component").orderBy("days").rowsBetween(UNB, 0)
    curve = ends.withColumn("at_risk", F.sum(F.col("n_failed") + F.col("n_censored")).over(longest_first))
    return curve.select("component", "days", "at_risk", "n_failed", "n_censored", F.product(
        F.lit(1.0) - F.col("n_failed") / F.col("at_risk")).over(shortest_first).alias("survival"))
