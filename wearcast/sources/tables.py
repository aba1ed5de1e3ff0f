"""Reading the five maintenance tables with declared schemas, and the required-column guard."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TELEMETRY_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("volt", T.DoubleType()),
    T.StructField("rotate", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
])
ERRORS_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("errorID", T.StringType()),
])
MAINT_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("comp", T.StringType()),
])
FAILURES_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("failure", T.StringType()),
])
MACHINES_SCHEMA = T.StructType([
    T.StructField("machineID", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("age", T.IntegerType()),
])
SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
SCORING_MODEL_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("input_order", T.IntegerType()),
    T.StructField("impute_value", T.DoubleType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
])

SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "errors": ERRORS_SCHEMA,
    "maint": MAINT_SCHEMA,
    "failures": FAILURES_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "scoring_model": SCORING_MODEL_SCHEMA,
}

# Columns each input must carry, checked in this table order before any other work.
REQUIRED_COLUMNS = {
    "machines": ("machineID", "model", "age"),
    "failures": ("machineID", "failure", "datetime"),
    "errors": ("machineID", "errorID", "datetime"),
    "maint": ("machineID", "comp", "datetime"),
    "telemetry": ("machineID", "datetime", "volt", "rotate", "pressure", "vibration"),
}

MAINTENANCE_TABLES = ("telemetry", "errors", "maint", "failures", "machines")
TIMED_TABLES = ("telemetry", "errors", "maint", "failures")
EVENT_TABLES = ("errors", "maint", "failures")


class MissingColumnsError(ValueError):
    """An input table lacks a required column."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """The table's path as a pattern, for file streams: these take a single file only by a pattern, and a folder too."""
    return os.path.join(data_dir, f"{name}[.]parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as stored, columns and types from the file footer."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast the declared columns to their declared types, by name; extra columns stay after them.

    A value that its type cannot hold, such as an unparseable date, becomes null.
    """
    schema = SCHEMAS[name]
    declared = [f.name for f in schema.fields]
    present = set(df.columns)
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extras)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform(read_raw(spark, data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, names=MAINTENANCE_TABLES) -> dict[str, DataFrame]:
    """Read tables by name with declared schemas. Missing required columns are left for the guard."""
    return {n: read_table(spark, data_dir, n) for n in names}


def missing_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """(table, column) pairs that are required but absent, in guard order. Names match exactly."""
    out = []
    for name, required in REQUIRED_COLUMNS.items():
        if name not in tables:
            continue
        have = set(tables[name].columns)
        out.extend((name, c) for c in required if c not in have)
    return out


def require_columns(tables: dict[str, DataFrame]) -> None:
    """Raise naming the first table, in guard order, that lacks a required column."""
    for name, required in REQUIRED_COLUMNS.items():
        if name not in tables:
            continue
        have = set(tables[name].columns)
        lacking = [c for c in required if c not in have]
        if lacking:
            raise MissingColumnsError(f"table '{name}' lacks required columns: {', '.join(lacking)}")


def load_maintenance_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five maintenance tables and check their required columns."""
    tables = read_tables(spark, data_dir)
    require_columns(tables)
    return tables
