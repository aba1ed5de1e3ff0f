"""Checks on the raw tables: shapes, bad timestamps, guard ranges, repeats and lost events.

Each report is one aggregation pass per table; nothing is collected but the report rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast import spec
from wearcast.sources.tables import EVENT_TABLES, REQUIRED_COLUMNS, TIMED_TABLES, missing_columns


class RangeViolationError(ValueError):
    """Sensor readings fall outside their guard range in strict mode."""


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats and nulls included) and columns of each table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.col("n_rows").cast("long"), F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ])


def missing_required_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column) pairs required but absent, read from the tables' schemas."""
    schema = T.StructType([T.StructField("table", T.StringType()), T.StructField("column", T.StringType())])
    return spark.createDataFrame(missing_columns(tables), schema)


def null_timestamp_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows and rows with a null (unparseable) datetime, per timed table."""
    return _union([
        tables[name].agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("datetime").isNull()).alias("n_bad_datetime"),
        ).select(F.lit(name).alias("table"), F.col("n_rows").cast("long"), F.col("n_bad_datetime").cast("long"))
        for name in TIMED_TABLES if name in tables
    ])


def quarantine_bad_timestamps(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows without a readable datetime, each tagged with its table, as JSON text of the row.

    Given tables as stored, the text of an unreadable date is kept.
    """
    return _union([
        tables[name].where(F.col("datetime").try_cast("timestamp_ntz").isNull()).select(
            F.lit(name).alias("table"), F.to_json(F.struct(*tables[name].columns)).alias("row"))
        for name in TIMED_TABLES if name in tables
    ])


def sensor_range_violations(telemetry: DataFrame) -> DataFrame:
    """Per sensor: values below, above, missing (null or NaN) against the inclusive guard range."""
    aggs = []
    for s in spec.SENSORS:
        lo, hi = spec.GUARD_RANGES[s]
        c = F.col(s)
        aggs += [
            F.count_if(c < F.lit(lo)).alias(f"{s}__below"),
            F.count_if((c > F.lit(hi)) & ~F.isnan(c)).alias(f"{s}__above"),
            F.count_if(c.isNull() | F.isnan(c)).alias(f"{s}__missing"),
        ]
    one = telemetry.agg(*aggs)
    rows = [
        F.struct(F.lit(s).alias("sensor"), F.lit(spec.GUARD_RANGES[s][0]).alias("low"),
                 F.lit(spec.GUARD_RANGES[s][1]).alias("high"),
                 F.col(f"{s}__below").alias("n_below"), F.col(f"{s}__above").alias("n_above"),
                 F.col(f"{s}__missing").alias("n_missing"))
        for s in spec.SENSORS
    ]
    out = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("n_bad", F.col("n_below") + F.col("n_above") + F.col("n_missing"))


def check_sensor_ranges(telemetry: DataFrame, strict: bool = False) -> DataFrame:
    """The violation report; in strict mode any bad value stops the job."""
    report = sensor_range_violations(telemetry)
    if strict:
        bad = [r for r in report.collect() if r["n_bad"] > 0]
        if bad:
            detail = ", ".join(f"{r['sensor']}={r['n_bad']}" for r in bad)
            raise RangeViolationError(f"sensor readings outside guard ranges: {detail}")
    return report


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and exact repeats per table; a null datetime is a key value like any other."""
    frames = []
    for name, df in tables.items():
        key = ["machineID"] if name == "machines" else list(spec.KEY)
        # Distinct rows with their multiplicity, then keys with their row count: two
        # map-side-combined aggregations, so a hot key or a heavily repeated row is
        # reduced before it is shuffled.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = per_row.groupBy(*key).agg(F.sum("_c").alias("n"), F.sum(F.col("_c") - 1).alias("_rep"))
        frames.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long").alias("n_surplus"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("n_rows_in_repeated"),
            F.count_if(F.col("n") > 1).cast("long").alias("n_repeated_keys"),
            F.coalesce(F.sum("_rep"), F.lit(0)).cast("long").alias("n_exact_repeats"),
        ).select(F.lit(name).alias("table"), "n_surplus", "n_rows_in_repeated", "n_repeated_keys", "n_exact_repeats"))
    return _union(frames)


def orphan_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Events the timeline join loses: no reading at their exact key, or an unknown machine."""
    reading_keys = (tables["telemetry"].where(F.col("datetime").isNotNull())
                    .select(*spec.KEY).distinct().withColumn("_reading", F.lit(True)))
    known = tables["machines"].select("machineID").distinct().withColumn("_known", F.lit(True))
    frames = []
    for name in EVENT_TABLES:
        ev = tables[name].select(*spec.KEY)
        x = ev.join(reading_keys, on=list(spec.KEY), how="left").join(known, on="machineID", how="left")
        frames.append(x.agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.count_if(F.col("datetime").isNull()).cast("long").alias("n_bad_datetime"),
            F.count_if(F.col("datetime").isNotNull() & F.col("_reading").isNull()).cast("long").alias("n_unmatched"),
            F.count_if(F.col("_known").isNull()).cast("long").alias("n_unknown_machine"),
        ).select(F.lit(name).alias("table"), "n_rows", "n_bad_datetime", "n_unmatched", "n_unknown_machine"))
    return _union(frames)


def failure_consistency_report(timeline: DataFrame) -> DataFrame:
    """Failure rows of the timeline, those without a type and those with no error that hour."""
    fail = F.col("failure_event") == 1
    return timeline.agg(
        F.count_if(fail).cast("long").alias("n_failure_rows"),
        F.count_if(fail & F.col("failure").isNull()).cast("long").alias("n_no_type"),
        F.count_if(fail & (F.col("error_count") == 0)).cast("long").alias("n_no_error"),
    )


def time_span(tables: dict[str, DataFrame]) -> DataFrame:
    """Earliest and latest non-null datetime and the null count, per timed table."""
    return _union([
        tables[name].agg(
            F.min("datetime").alias("first_datetime"), F.max("datetime").alias("last_datetime"),
            F.count_if(F.col("datetime").isNull()).cast("long").alias("n_bad_datetime"),
        ).select(F.lit(name).alias("table"), "first_datetime", "last_datetime", "n_bad_datetime")
        for name in TIMED_TABLES if name in tables
    ])


__all__ = [
    "REQUIRED_COLUMNS", "RangeViolationError", "check_sensor_ranges", "duplicate_key_report",
    "failure_consistency_report", "missing_required_columns", "null_timestamp_rows", "orphan_events",
    "quarantine_bad_timestamps", "sensor_range_violations", "table_shapes", "time_span",
]
