"""Which logged errors come before which component failures, compared with any other hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import epoch_micros, normalize_label
from wearcast.operators.windows import HOUR_MICROS, UNB, M

LATER = [f"next_{component}" for component in spec.COMPONENTS]


def with_next_failures(instants: DataFrame, failures: DataFrame, hours: int) -> DataFrame:
    """``instants`` (machineID, us, ...) with, per component, the time of its first failure after us.

    The failure is found if it is at most ``hours`` later, and else null.  Time is cut into blocks of
    that length, and each failure is copied into the block before its own, so a task sees two
    blocks of one machine at most and passes over them once.
    """
    span = hours * HOUR_MICROS
    block = F.floor(F.col("us") / F.lit(span)).cast("long")
    named = failures.select(M, epoch_micros(F.col("datetime")).alias("us"),
                            normalize_label(F.col("failure")).alias("component"))
    named = named.where(F.col("us").isNotNull() & F.col("component").isin(*spec.COMPONENTS)).distinct()
    marks = named.select(M, "us", F.lit(1).alias("is_failure"), "component",
                         F.explode(F.array(block, block - 1)).alias("block"))
    rows = instants.withColumns({"is_failure": F.lit(0), "block": block}).unionByName(marks, allowMissingColumns=True)
    # A failure at the very instant doesn't follow it, so instants come first among equal times.
    later = Window.partitionBy(M, "block").orderBy(F.desc("us"), "is_failure").rowsBetween(UNB, -1)
    found = rows.select("*", *[F.last(F.when(F.col("component") == c, F.col("us")), ignorenulls=True).over(later).alias(name)
                               for c, name in zip(spec.COMPONENTS, LATER, strict=True)]).where("is_failure = 0")
    return found.select(*instants.columns, *[F.when(F.col(name) - F.col("us") <= span, F.col(name)).alias(name)
                                             for name in LATER])


def error_precursors(errors: DataFrame, failures: DataFrame, telemetry: DataFrame,
                     hours: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Per known error and component: how often the component fails within ``hours`` after the error.

    ``base_rate`` is the same share over all hours in which the machine reported, and ``lift``
    compares the two.  Times whose following ``hours`` the machine's readings don't cover are left
    out, and so are rows without a datetime; repeated errors count once.  All pairs have a row.
    """
    span = hours * HOUR_MICROS
    readings = telemetry.where("datetime IS NOT NULL").select(M, epoch_micros(F.col("datetime")).alias("us"))
    reported = readings.groupBy(M).agg(F.max("us").alias("reported"))

    def observed(instants: DataFrame) -> DataFrame:
        covered = instants.distinct().join(reported, M).where(F.col("us") + span <= F.col("reported")).drop("reported")
        return with_next_failures(covered, failures, hours)

    labelled = errors.select(M, epoch_micros(F.col("datetime")).alias("us"), normalize_label(F.col("errorID")).alias("errorID"))
    logged = observed(labelled.where(F.col("us").isNotNull() & F.col("errorID").isin(*spec.ERROR_TYPES)))
    whole_hours = observed(readings.select(M, (F.floor(F.col("us") / F.lit(HOUR_MICROS)) * HOUR_MICROS).alias("us")))

    counts = [F.count(name).alias(name) for name in LATER]
    leads = [F.avg((F.col(name) - F.col("us")) / F.lit(float(HOUR_MICROS))).alias(f"lead_{name}") for name in LATER]
    per_error = logged.groupBy("errorID").agg(F.count("*").alias("n_errors"), *counts, *leads)
    base = whole_hours.agg(F.count("*").alias("hours"), *counts).first()
    known = reduce(DataFrame.union, [errors.sparkSession.range(1).select(F.lit(e).alias("errorID")) for e in spec.ERROR_TYPES])
    pairs = known.join(per_error, "errorID", "left").select(
        "errorID", F.coalesce("n_errors", F.lit(0)).alias("n_errors"), F.explode(F.array(*[F.struct(
            F.lit(c).alias("component"), F.coalesce(name, F.lit(0)).alias("n_followed"),
            F.col(f"lead_{name}").alias("mean_lead_hours"), F.lit(base[name]).alias("n_base"))
            for c, name in zip(spec.COMPONENTS, LATER, strict=True)])).alias("c")).select("*", "c.*")
    rates = pairs.withColumn("error_rate", F.try_divide("n_followed", "n_errors")).withColumn(
        "base_rate", F.try_divide("n_base", F.lit(base["hours"])))
    return rates.select("errorID", "component", "n_errors", "n_followed", "mean_lead_hours", "error_rate", "base_rate",
                        F.try_divide("error_rate", "base_rate").alias("lift"))
