"""Joining readings, event logs and machine attributes into one timeline per machine.

Every event side is reduced to one row per (machineID, datetime) before it meets the
readings, so no join fans out. All keyed aggregates hash-partition on the same key,
so the three event joins reuse one partitioning of the readings; the machine dimension
is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.functions import in_guard, normalize_label
from wearcast.operators.common import join_dimension
from wearcast.sources.tables import require_columns

KEY = list(spec.KEY)


def event_pivot(events: DataFrame, label_col: str, categories, prefix: str, total: str) -> DataFrame:
    """Count events per key and known label, one column per label plus their total.

    Labels are compared trimmed and lower-cased. Rows with a null datetime are ignored;
    a key whose labels are all unknown or null still appears, with zeros.
    """
    e = events.where(F.col("datetime").isNotNull()).withColumn("_label", normalize_label(F.col(label_col)))
    counts = [
        F.sum(F.when(F.col("_label") == F.lit(c), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(f"{prefix}{c}")
        for c in categories
    ]
    out = e.groupBy(*KEY).agg(*counts)
    tot = None
    for c in categories:
        tot = F.col(f"{prefix}{c}") if tot is None else tot + F.col(f"{prefix}{c}")
    return out.withColumn(total, tot.cast("long"))


def error_pivot(errors: DataFrame) -> DataFrame:
    return event_pivot(errors, "errorID", spec.ERROR_TYPES, "error_", "error_count")


def maint_pivot(maint: DataFrame) -> DataFrame:
    return event_pivot(maint, "comp", spec.COMPONENTS, "maint_", "maint_count")


def failure_flags(failures: DataFrame) -> DataFrame:
    """One row per failure key: the flag and the smallest known component label."""
    f = failures.where(F.col("datetime").isNotNull()).withColumn("_label", normalize_label(F.col("failure")))
    known = F.when(F.col("_label").isin(*spec.COMPONENTS), F.col("_label"))
    return f.groupBy(*KEY).agg(F.lit(1).alias("failure_event"), F.min(known).alias("failure"))


def clean_readings(telemetry: DataFrame) -> DataFrame:
    """One row per reading key; each sensor is the mean of the key's valid readings.

    A null, NaN or infinite value, or one outside the sensor's inclusive guard range,
    counts as missing.
    """
    t = telemetry.where(F.col("datetime").isNotNull())
    aggs = [F.avg(in_guard(F.col(s), *spec.GUARD_RANGES[s])).alias(s) for s in spec.SENSORS]
    return t.groupBy(*KEY).agg(*aggs)


def machine_attributes(machines: DataFrame) -> DataFrame:
    """One row per machine; repeated rows of a machine are copies."""
    return machines.groupBy("machineID").agg(F.min("model").alias("model"), F.min("age").alias("age"))


def _attach_counts(base: DataFrame, errors: DataFrame, maint: DataFrame) -> DataFrame:
    out = base.join(error_pivot(errors), on=KEY, how="left").join(maint_pivot(maint), on=KEY, how="left")
    counts = list(spec.ERROR_COLUMNS) + ["error_count"] + list(spec.MAINT_COLUMNS) + ["maint_count"]
    return out.fillna(0, subset=counts)


def _finish(df: DataFrame, machines: DataFrame) -> DataFrame:
    out = join_dimension(df, machine_attributes(machines), on="machineID", how="left")
    casts = {
        "failure_event": "int", "age": "int",
        **{c: "long" for c in (*spec.ERROR_COLUMNS, "error_count", *spec.MAINT_COLUMNS, "maint_count")},
    }
    return out.select(*[
        F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in spec.TIMELINE_COLUMNS
    ])


def assemble_timeline(tables: dict[str, DataFrame]) -> DataFrame:
    """The clean timeline: one row per distinct (machineID, datetime) with a reading.

    Events count only at a reading of the same machine at exactly the same datetime.
    """
    require_columns(tables)
    base = clean_readings(tables["telemetry"])
    base = base.join(failure_flags(tables["failures"]), on=KEY, how="left").fillna(0, subset=["failure_event"])
    base = _attach_counts(base, tables["errors"], tables["maint"])
    return _finish(base, tables["machines"])


def assemble_timeline_compat(tables: dict[str, DataFrame]) -> DataFrame:
    """The timeline as the legacy training computation built it (compatibility mode).

    Telemetry rows are kept as given (repeats, invalid values). A row whose key has k
    failure rows with d distinct labels appears k x d times, once per pair, carrying that
    label; the fan-out is produced from one pre-aggregated row per key.
    """
    require_columns(tables)
    tel = tables["telemetry"].where(F.col("datetime").isNotNull()).select(*KEY, *spec.SENSORS)
    f = tables["failures"].where(F.col("datetime").isNotNull()).withColumn(
        "_label", normalize_label(F.col("failure")))
    per_key = f.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_k"),
        F.collect_set(F.struct(F.col("_label").alias("label"))).alias("_labels"),
    )
    x = tel.join(per_key, on=KEY, how="left")
    x = (x.withColumn("_copy", F.explode_outer(F.when(F.col("_k").isNotNull(), F.sequence(F.lit(1), F.col("_k")))))
          .withColumn("_lab", F.explode_outer(F.col("_labels")))
          .withColumn("failure_event", F.when(F.col("_k").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
          .withColumn("failure", F.col("_lab.label"))
          .drop("_k", "_labels", "_copy", "_lab"))
    x = _attach_counts(x, tables["errors"], tables["maint"])
    return _finish(x, tables["machines"])


def collapse_duplicate_keys(timeline: DataFrame) -> DataFrame:
    """One row per key of an as-coded timeline, the way the exploratory analysis collapses it.

    Sensors: mean of values that are neither null nor NaN (infinities kept). Counts add
    up over the key's rows, fanned-out copies included. Flag: largest. Type: smallest label.
    """
    counts = [*spec.ERROR_COLUMNS, "error_count", *spec.MAINT_COLUMNS, "maint_count"]
    aggs = (
        [F.avg(F.when(~F.isnan(F.col(s)), F.col(s))).alias(s) for s in spec.SENSORS]
        + [F.max("failure_event").alias("failure_event"), F.min("failure").alias("failure")]
        + [F.sum(c).cast("long").alias(c) for c in counts]
        + [F.min("model").alias("model"), F.min("age").alias("age")]
    )
    return timeline.groupBy(*KEY).agg(*aggs).select(*spec.TIMELINE_COLUMNS)
