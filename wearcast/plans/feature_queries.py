"""Rolling-window feature, label and history queries over the clean timeline."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from wearcast import spec
from wearcast.operators import features as feat
from wearcast.operators import time_frames, windows
from wearcast.operators.common import shared_folder
from wearcast.plans.timeline_queries import ASSEMBLE_TIMELINE_SQL, assemble_timeline


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_feature_table(assemble_timeline(spark, data_dir), spec.DEFAULT_WINDOW)


def latest_machine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.latest_machine_features(assemble_timeline(spark, data_dir))


def rolling_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_sensor_stats(assemble_timeline(spark, data_dir), 24)


def rolling_sensor_stats_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_sensor_stats_time(assemble_timeline(spark, data_dir), hours=336)


def rolling_sensor_stats_hours_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """As rolling_sensor_stats_hours, for machines with very long or dense histories."""
    return time_frames.rolling_sensor_stats_chunked(assemble_timeline(spark, data_dir), hours=336)


def rolling_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_event_counts(assemble_timeline(spark, data_dir), spec.DEFAULT_WINDOW)


def rolling_event_counts_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_event_counts(assemble_timeline(spark, data_dir), spec.DEFAULT_WINDOW, compat=True)


def machine_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.machine_age_days(assemble_timeline(spark, data_dir))


def past_failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.past_failure_count(assemble_timeline(spark, data_dir))


def past_failure_count_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.past_failure_count_compat(assemble_timeline(spark, data_dir))


def label_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_as_coded(assemble_timeline(spark, data_dir), spec.DEFAULT_WINDOW)


def label_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_forward(assemble_timeline(spark, data_dir), spec.DEFAULT_WINDOW)


def label_horizon_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_horizon_balance(assemble_timeline(spark, data_dir), (24, 168, 336))


# ---------------------------------------------------------------- reference SQL

def _sensor_sql(w: int, frame: str = "w") -> str:
    sfx = spec.window_suffix(w)
    parts = []
    for s in spec.SENSORS:
        mean = f"avg({s}) OVER {frame}"
        std = f"COALESCE(stddev_pop({s}) OVER {frame}, 0)"
        parts += [
            f"min({s}) OVER {frame} AS {s}_min_{sfx}", f"max({s}) OVER {frame} AS {s}_max_{sfx}",
            f"{mean} AS {s}_mean_{sfx}", f"{std} AS {s}_std_{sfx}",
            f"max({s}) OVER {frame} - min({s}) OVER {frame} AS {s}_range_{sfx}",
            f"CASE WHEN abs({mean}) > 1e-8 THEN {std} / {mean} ELSE 0 END AS {s}_rstd_{sfx}",
        ]
    return ",\n  ".join(parts)


def _indexed(timeline_sql: str) -> str:
    return f"""SELECT *, row_number() OVER (PARTITION BY machineID ORDER BY datetime) - 1 AS _idx,
      count(*) OVER (PARTITION BY machineID) AS _n, min(datetime) OVER (PARTITION BY machineID) AS _first
    FROM ({timeline_sql})"""


def feature_table_sql(w: int = spec.DEFAULT_WINDOW, timeline_sql: str = ASSEMBLE_TIMELINE_SQL) -> str:
    sfx = spec.window_suffix(w)
    return f"""
SELECT machineID, datetime,
  {_sensor_sql(w)},
  CAST(sum(error_count) OVER w AS DOUBLE) AS error_count_{sfx},
  CAST(sum(maint_count) OVER w AS DOUBLE) AS maint_count_{sfx},
  CAST(floor(date_diff('microsecond', _first, datetime) / 86400000000) AS DOUBLE) AS age_days,
  CAST(COALESCE(sum(failure_event) OVER (PARTITION BY machineID ORDER BY datetime
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS past_failures,
  CAST(sum(error_count) OVER w AS DOUBLE) / (CAST(sum(maint_count) OVER w AS DOUBLE) + 1) AS error_per_maint_{sfx},
  CAST(COALESCE(max(failure_event) OVER (PARTITION BY machineID ORDER BY datetime
       ROWS BETWEEN 1 FOLLOWING AND {w} FOLLOWING), 0) AS INTEGER) AS fail_next_{sfx},
  (_n - 1 - _idx) >= {w} AS horizon_complete
FROM ({_indexed(timeline_sql)})
WINDOW w AS (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)
"""


BUILD_FEATURE_TABLE_SQL = feature_table_sql(spec.DEFAULT_WINDOW)

LATEST_MACHINE_FEATURES_SQL = f"""
SELECT * EXCLUDE (fail_next_14d, horizon_complete, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY machineID ORDER BY datetime DESC) AS _rn
  FROM ({BUILD_FEATURE_TABLE_SQL})) WHERE _rn = 1
"""

ROLLING_SENSOR_STATS_SQL = f"""
SELECT machineID, datetime, {_sensor_sql(24)}
FROM ({ASSEMBLE_TIMELINE_SQL})
WINDOW w AS (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

ROLLING_SENSOR_STATS_HOURS_SQL = f"""
SELECT machineID, datetime, {_sensor_sql(336)}
FROM ({ASSEMBLE_TIMELINE_SQL})
WINDOW w AS (PARTITION BY machineID ORDER BY datetime
             RANGE BETWEEN INTERVAL '335 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)
"""


def _event_counts_sql(factor: int) -> str:
    return f"""
SELECT machineID, datetime,
  {factor} * CAST(sum(error_count) OVER w AS DOUBLE) AS error_count_14d,
  {factor} * CAST(sum(maint_count) OVER w AS DOUBLE) AS maint_count_14d,
  {factor} * CAST(sum(error_count) OVER w AS DOUBLE) / ({factor} * CAST(sum(maint_count) OVER w AS DOUBLE) + 1)
    AS error_per_maint_14d
FROM ({ASSEMBLE_TIMELINE_SQL})
WINDOW w AS (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN 335 PRECEDING AND CURRENT ROW)
"""


ROLLING_EVENT_COUNTS_SQL = _event_counts_sql(1)
ROLLING_EVENT_COUNTS_COMPAT_SQL = _event_counts_sql(2)

MACHINE_AGE_DAYS_SQL = f"""
SELECT machineID, datetime,
  CAST(floor(date_diff('microsecond', min(datetime) OVER (PARTITION BY machineID), datetime) / 86400000000)
       AS DOUBLE) AS age_days
FROM ({ASSEMBLE_TIMELINE_SQL})
"""

PAST_FAILURE_COUNT_SQL = f"""
SELECT machineID, datetime, CAST(COALESCE(sum(failure_event) OVER (PARTITION BY machineID ORDER BY datetime
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS past_failures
FROM ({ASSEMBLE_TIMELINE_SQL})
"""

PAST_FAILURE_COUNT_COMPAT_SQL = f"""
WITH tl AS ({ASSEMBLE_TIMELINE_SQL}),
tot AS (SELECT machineID, CAST(sum(failure_event) AS DOUBLE) AS total FROM tl GROUP BY machineID),
carry AS (SELECT machineID, COALESCE(lag(total) OVER (ORDER BY machineID), 0) AS carry FROM tot),
x AS (SELECT tl.*, row_number() OVER (PARTITION BY machineID ORDER BY datetime) AS rn,
        CAST(COALESCE(sum(failure_event) OVER (PARTITION BY machineID ORDER BY datetime
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS pf FROM tl)
SELECT x.machineID, x.datetime, CASE WHEN rn = 1 THEN carry.carry ELSE pf END AS past_failures
FROM x JOIN carry USING (machineID)
"""


def _coded_sql(h: int) -> str:
    return f"""CAST(COALESCE(max(CASE WHEN _idx >= 1 THEN failure_event END) OVER (PARTITION BY machineID
        ORDER BY _idx ROWS BETWEEN {h - 2} PRECEDING AND 1 FOLLOWING), 0) AS INTEGER)"""


def _forward_sql(h: int) -> str:
    return f"""CAST(COALESCE(max(failure_event) OVER (PARTITION BY machineID ORDER BY _idx
        ROWS BETWEEN 1 FOLLOWING AND {h} FOLLOWING), 0) AS INTEGER)"""


LABEL_AS_CODED_SQL = f"""
SELECT machineID, datetime, {_coded_sql(336)} AS label FROM ({_indexed(ASSEMBLE_TIMELINE_SQL)})
"""

LABEL_FORWARD_SQL = f"""
SELECT machineID, datetime, {_forward_sql(336)} AS label, (_n - 1 - _idx) >= 336 AS horizon_complete
FROM ({_indexed(ASSEMBLE_TIMELINE_SQL)})
"""

LABEL_HORIZON_BALANCE_SQL = f"""
WITH x AS (SELECT {', '.join(f'{_forward_sql(h)} AS f{h}, {_coded_sql(h)} AS c{h}' for h in (24, 168, 336))}
           FROM ({_indexed(ASSEMBLE_TIMELINE_SQL)}))
""" + " UNION ALL ".join(
    f"SELECT {h} AS horizon, CAST(count(*) AS BIGINT) AS n_rows, avg(f{h}) AS share_forward, "
    f"avg(c{h}) AS share_as_coded FROM x" for h in (24, 168, 336))


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        window: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Write the feature table and, beside it, its ordered feature list as JSON; return the table as written.

    ``out_dir`` is by default a new folder below the checkpoint folder.
    """
    out_dir = out_dir or shared_folder(spark, "feature-table")
    feat.build_feature_table(assemble_timeline(spark, data_dir), window).write.parquet(f"{out_dir}/features")
    names = json.dumps({"features": spec.feature_names(window), "label": spec.label_name(window)})
    spark.createDataFrame([(names,)], "value string").coalesce(1).write.text(f"{out_dir}/feature_list")
    return spark.read.parquet(f"{out_dir}/features")
