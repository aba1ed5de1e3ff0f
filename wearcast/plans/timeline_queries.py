"""Timeline, data-quality and pivot queries over a folder of maintenance tables.

Each query takes (spark, data_dir) and returns a DataFrame. The *_SQL constants state
the same result in DuckDB SQL over views named like the tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators import quality, timeline
from wearcast.operators.common import shared_folder
from wearcast.sources.tables import TIMED_TABLES, load_maintenance_tables, read_raw, read_table, read_tables

_LABEL = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_maintenance_tables(spark, data_dir)


def assemble_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.assemble_timeline(_tables(spark, data_dir))


def assemble_timeline_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.assemble_timeline_compat(_tables(spark, data_dir))


def collapse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.collapse_duplicate_keys(assemble_timeline_compat(spark, data_dir))


def error_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.error_pivot(read_table(spark, data_dir, "errors"))


def maint_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.maint_pivot(read_table(spark, data_dir, "maint"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shapes(read_tables(spark, data_dir))


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_required_columns(spark, read_tables(spark, data_dir))


def null_timestamp_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows without a readable datetime per table; the rows themselves are written to ``set_aside``.

    ``out_dir`` is by default a new folder below the checkpoint folder.
    """
    stored = {name: read_raw(spark, data_dir, name) for name in TIMED_TABLES}
    quality.quarantine_bad_timestamps(stored).write.parquet(
        f"{out_dir or shared_folder(spark, 'bad-timestamps')}/set_aside")
    return quality.null_timestamp_rows(read_tables(spark, data_dir))


def sensor_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sensor_range_violations(read_table(spark, data_dir, "telemetry"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_report(read_tables(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_events(read_tables(spark, data_dir))


def failure_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.failure_consistency_report(assemble_timeline(spark, data_dir))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.time_span(read_tables(spark, data_dir))


def _pivot_sql(table: str, label: str, cats, prefix: str, total: str) -> str:
    norm = _LABEL.format(c=label)
    cols = ", ".join(f"CAST(count(*) FILTER (WHERE {norm} = '{c}') AS BIGINT) AS {prefix}{c}" for c in cats)
    tot = " + ".join(f"count(*) FILTER (WHERE {norm} = '{c}')" for c in cats)
    return (f"SELECT machineID, datetime, {cols}, CAST({tot} AS BIGINT) AS {total} "
            f"FROM {table} WHERE datetime IS NOT NULL GROUP BY machineID, datetime")


ERROR_PIVOT_SQL = _pivot_sql("errors", "errorID", [f"error{i}" for i in range(1, 6)], "error_", "error_count")
MAINT_PIVOT_SQL = _pivot_sql("maint", "comp", [f"comp{i}" for i in range(1, 5)], "maint_", "maint_count")

_GUARDED = {"volt": (90, 270), "rotate": (100, 800), "pressure": (40, 200), "vibration": (0, 100)}
_READINGS_SQL = (
    "SELECT machineID, datetime, "
    + ", ".join(f"avg(CASE WHEN isfinite({s}) AND {s} BETWEEN {lo} AND {hi} THEN {s} END) AS {s}"
                for s, (lo, hi) in _GUARDED.items())
    + " FROM telemetry WHERE datetime IS NOT NULL GROUP BY machineID, datetime"
)
_FAIL_NORM = _LABEL.format(c="failure")
_TIMELINE_TAIL = """
  COALESCE(e.error_error1, 0) AS error_error1, COALESCE(e.error_error2, 0) AS error_error2,
  COALESCE(e.error_error3, 0) AS error_error3, COALESCE(e.error_error4, 0) AS error_error4,
  COALESCE(e.error_error5, 0) AS error_error5, COALESCE(e.error_count, 0) AS error_count,
  COALESCE(m.maint_comp1, 0) AS maint_comp1, COALESCE(m.maint_comp2, 0) AS maint_comp2,
  COALESCE(m.maint_comp3, 0) AS maint_comp3, COALESCE(m.maint_comp4, 0) AS maint_comp4,
  COALESCE(m.maint_count, 0) AS maint_count, d.model, d.age"""

ASSEMBLE_TIMELINE_SQL = f"""
WITH r AS ({_READINGS_SQL}),
f AS (SELECT machineID, datetime, min(CASE WHEN {_FAIL_NORM} IN ('comp1','comp2','comp3','comp4')
             THEN {_FAIL_NORM} END) AS failure
      FROM failures WHERE datetime IS NOT NULL GROUP BY machineID, datetime),
e AS ({ERROR_PIVOT_SQL}),
m AS ({MAINT_PIVOT_SQL}),
d AS (SELECT machineID, min(model) AS model, min(age) AS age FROM machines GROUP BY machineID)
SELECT r.machineID, r.datetime, r.volt, r.rotate, r.pressure, r.vibration,
  CAST(CASE WHEN f.machineID IS NULL THEN 0 ELSE 1 END AS INTEGER) AS failure_event, f.failure,
  {_TIMELINE_TAIL}
FROM r LEFT JOIN f USING (machineID, datetime) LEFT JOIN e USING (machineID, datetime)
LEFT JOIN m USING (machineID, datetime) LEFT JOIN d USING (machineID)
"""

ASSEMBLE_TIMELINE_COMPAT_SQL = f"""
WITH f AS (SELECT machineID, datetime, {_FAIL_NORM} AS label FROM failures WHERE datetime IS NOT NULL),
fk AS (SELECT machineID, datetime FROM f),
fl AS (SELECT DISTINCT machineID, datetime, label FROM f),
e AS ({ERROR_PIVOT_SQL}),
m AS ({MAINT_PIVOT_SQL}),
d AS (SELECT machineID, min(model) AS model, min(age) AS age FROM machines GROUP BY machineID),
t AS (SELECT *, row_number() OVER () AS _rid FROM telemetry WHERE datetime IS NOT NULL),
x AS (
  SELECT t.machineID, t.datetime, t.volt, t.rotate, t.pressure, t.vibration,
         CAST(1 AS INTEGER) AS failure_event, fl.label AS failure
  FROM t JOIN fk ON t.machineID = fk.machineID AND t.datetime = fk.datetime
         JOIN fl ON t.machineID = fl.machineID AND t.datetime = fl.datetime
  UNION ALL
  SELECT t.machineID, t.datetime, t.volt, t.rotate, t.pressure, t.vibration,
         CAST(0 AS INTEGER), CAST(NULL AS VARCHAR)
  FROM t WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.machineID = t.machineID AND fk.datetime = t.datetime))
SELECT x.machineID, x.datetime, x.volt, x.rotate, x.pressure, x.vibration, x.failure_event, x.failure,
  {_TIMELINE_TAIL}
FROM x LEFT JOIN e USING (machineID, datetime) LEFT JOIN m USING (machineID, datetime)
LEFT JOIN d USING (machineID)
"""

COLLAPSE_DUPLICATE_KEYS_SQL = f"""
WITH c AS ({ASSEMBLE_TIMELINE_COMPAT_SQL})
SELECT machineID, datetime,
  avg(CASE WHEN NOT isnan(volt) THEN volt END) AS volt,
  avg(CASE WHEN NOT isnan(rotate) THEN rotate END) AS rotate,
  avg(CASE WHEN NOT isnan(pressure) THEN pressure END) AS pressure,
  avg(CASE WHEN NOT isnan(vibration) THEN vibration END) AS vibration,
  max(failure_event) AS failure_event, min(failure) AS failure,
  CAST(sum(error_error1) AS BIGINT) AS error_error1, CAST(sum(error_error2) AS BIGINT) AS error_error2,
  CAST(sum(error_error3) AS BIGINT) AS error_error3, CAST(sum(error_error4) AS BIGINT) AS error_error4,
  CAST(sum(error_error5) AS BIGINT) AS error_error5, CAST(sum(error_count) AS BIGINT) AS error_count,
  CAST(sum(maint_comp1) AS BIGINT) AS maint_comp1, CAST(sum(maint_comp2) AS BIGINT) AS maint_comp2,
  CAST(sum(maint_comp3) AS BIGINT) AS maint_comp3, CAST(sum(maint_comp4) AS BIGINT) AS maint_comp4,
  CAST(sum(maint_count) AS BIGINT) AS maint_count, min(model) AS model, min(age) AS age
FROM c GROUP BY machineID, datetime
"""

TABLE_SHAPES_SQL = """
SELECT 'telemetry' AS "table", CAST(count(*) AS BIGINT) AS n_rows, 6 AS n_columns FROM telemetry
UNION ALL SELECT 'errors', count(*), 3 FROM errors
UNION ALL SELECT 'maint', count(*), 3 FROM maint
UNION ALL SELECT 'failures', count(*), 3 FROM failures
UNION ALL SELECT 'machines', count(*), 3 FROM machines
"""

NULL_TIMESTAMP_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE datetime IS NULL) AS BIGINT) AS n_bad_datetime FROM {t}"
    for t in ("telemetry", "errors", "maint", "failures")
)

SENSOR_RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS sensor, CAST({lo} AS DOUBLE) AS low, CAST({hi} AS DOUBLE) AS high, "
    f"CAST(count(*) FILTER (WHERE {s} < {lo}) AS BIGINT) AS n_below, "
    f"CAST(count(*) FILTER (WHERE {s} > {hi} AND NOT isnan({s})) AS BIGINT) AS n_above, "
    f"CAST(count(*) FILTER (WHERE {s} IS NULL OR isnan({s})) AS BIGINT) AS n_missing, "
    f"CAST(count(*) FILTER (WHERE {s} < {lo}) + count(*) FILTER (WHERE {s} > {hi} AND NOT isnan({s})) "
    f"+ count(*) FILTER (WHERE {s} IS NULL OR isnan({s})) AS BIGINT) AS n_bad FROM telemetry"
    for s, (lo, hi) in _GUARDED.items()
)


def _dup_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS "table",
      CAST(COALESCE(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_surplus,
      CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_rows_in_repeated,
      CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_repeated_keys,
      CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)
        AS n_exact_repeats
    FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    [_dup_sql(t, "machineID, datetime") for t in ("telemetry", "errors", "maint", "failures")]
    + [_dup_sql("machines", "machineID")]
)

ORPHAN_EVENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
      CAST(count(*) FILTER (WHERE datetime IS NULL) AS BIGINT) AS n_bad_datetime,
      CAST(count(*) FILTER (WHERE datetime IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM telemetry tt WHERE tt.machineID = e.machineID AND tt.datetime = e.datetime)) AS BIGINT)
          AS n_unmatched,
      CAST(count(*) FILTER (WHERE machineID NOT IN (SELECT machineID FROM machines)) AS BIGINT) AS n_unknown_machine
    FROM {t} e"""
    for t in ("errors", "maint", "failures")
)

FAILURE_CONSISTENCY_REPORT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE failure_event = 1) AS BIGINT) AS n_failure_rows,
  CAST(count(*) FILTER (WHERE failure_event = 1 AND failure IS NULL) AS BIGINT) AS n_no_type,
  CAST(count(*) FILTER (WHERE failure_event = 1 AND error_count = 0) AS BIGINT) AS n_no_error
FROM ({ASSEMBLE_TIMELINE_SQL})
"""

TIME_SPAN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", min(datetime) AS first_datetime, max(datetime) AS last_datetime, "
    f"CAST(count(*) FILTER (WHERE datetime IS NULL) AS BIGINT) AS n_bad_datetime FROM {t}"
    for t in ("telemetry", "errors", "maint", "failures")
)


def run_timeline_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     strict_ranges: bool = False) -> DataFrame:
    """Check the inputs, write the timeline, and return it as written.

    Beside it go the rows set aside for a bad datetime (with their table), their counts and the
    guard-range report.  ``out_dir`` is by default a new folder below the checkpoint folder.
    """
    out_dir = out_dir or shared_folder(spark, "timeline")
    tables = _tables(spark, data_dir)
    quality.check_sensor_ranges(tables["telemetry"], strict=strict_ranges).write.parquet(
        f"{out_dir}/sensor_range_violations")
    null_timestamp_rows(spark, data_dir, out_dir).write.parquet(f"{out_dir}/null_timestamp_rows")
    timeline.assemble_timeline(tables).write.parquet(f"{out_dir}/timeline")
    return spark.read.parquet(f"{out_dir}/timeline")
