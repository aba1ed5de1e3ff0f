"""Importing the maintenance tables from CSV files into typed Parquet tables.

Columns are found by their name in each file's header line, so files may order them
differently.  Values may hold line breaks, so each file is read by one task: spread large tables
over many files.  A row that can't be read with the declared types is set aside with its original
text instead of stopping the import or losing the value.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast import spec
from wearcast.sources.tables import MAINTENANCE_TABLES, SCHEMAS, read_table, require_columns

# Quotes are doubled inside quoted values, which may hold commas and line breaks.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": "_malformed"}

# The text column of each table that has one.
TEXT_COLUMN = {"errors": "errorID", "maint": "comp", "failures": "failure", "machines": "model"}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files below ``path``, those with the same header line together."""
    lines = spark.read.text(path)
    files = sorted(lines.inputFiles())
    if len(files) == 1:
        return [files]
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line"), "value")
    headers = (lines.select(F.col("_metadata.file_path").alias("file"), place.alias("at"))
               .groupBy("file").agg(F.min("at").alias("first")))
    grouped = headers.groupBy("first.value").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [row["files"] for row in grouped.orderBy("files").collect()]


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the CSV files below ``path`` as text, columns by header name.

    An empty value is null.  ``_malformed`` holds the whole line of a row with too many or too few
    values.  A column that only some of the files have is null for the others.
    """
    parts = []
    for files in _files_by_header(spark, path):
        names = spark.read.options(**CSV_OPTIONS).csv(files[0]).columns
        schema = T.StructType([T.StructField(name, T.StringType()) for name in (*names, "_malformed")])
        parts.append(spark.read.options(**CSV_OPTIONS).schema(schema).csv(files))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in rows.columns])


def unreadable(name: str) -> Column:
    """Why a text row of table ``name`` can't be typed: the first bad column, or null for a good row.

    A datetime must be given; any other value may be missing, but not be of another type.
    """
    reason = F.when(F.col("_malformed").isNotNull(), F.lit("number of values"))
    for field in SCHEMAS[name].fields:
        typed = F.col(field.name).try_cast(field.dataType)
        given = F.lit(True) if field.name == "datetime" else F.col(field.name).isNotNull()
        reason = reason.when(given & typed.isNull(), F.lit(field.name))
    return reason


def import_table(spark: SparkSession, source: str, name: str, out_dir: str) -> tuple[int, int]:
    """Import one table from the CSV files at ``source``; returns the rows imported and set aside.

    Typed rows go to ``<name>.parquet`` in ``out_dir``, the others as text, with the reason, to
    ``set_aside/<name>``.
    """
    text = read_csv_text(spark, source)
    require_columns({name: text})
    counted = Observation()
    rows = text.withColumn("reason", unreadable(name)).observe(
        counted, F.count("*").alias("rows"), F.count("reason").alias("bad"))
    typed = [F.col(field.name).cast(field.dataType) for field in SCHEMAS[name].fields]
    rows.where("reason IS NULL").select(*typed).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    n, bad = counted.get["rows"], counted.get["bad"]
    text.withColumn("reason", unreadable(name)).where("reason IS NOT NULL").write.parquet(
        os.path.join(out_dir, "set_aside", name))
    return n - bad, bad


def import_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Import ``<table>.csv`` (a file or a folder of files) for all five tables, and return their rows.

    ``out_dir`` can then be read like any folder of tables.  ``import_counts`` in it lists the rows
    imported and set aside of each table.  A missing required column stops the import before
    anything is written, naming the table.
    """
    sources = {name: os.path.join(csv_dir, f"{name}.csv") for name in MAINTENANCE_TABLES}
    require_columns({name: read_csv_text(spark, source) for name, source in sources.items()})
    counts = [(name, *import_table(spark, source, name, out_dir)) for name, source in sources.items()]
    spark.createDataFrame(counts, "table string, n_imported long, n_set_aside long").coalesce(1).write.parquet(
        os.path.join(out_dir, "import_counts"))
    return all_rows(spark, out_dir)


def all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all five tables in one: columns that a table lacks are null, and its text is ``label``."""
    measures = {**dict.fromkeys(spec.SENSORS, "double"), "age": "int"}

    def part(name: str) -> DataFrame:
        rows = read_table(spark, data_dir, name)

        def column(source: str | None, kind: str, alias: str) -> Column:
            return (F.col(source) if source in rows.columns else F.lit(None)).cast(kind).alias(alias)

        return rows.select(F.lit(name).alias("table"), "machineID", column("datetime", "timestamp_ntz", "datetime"),
                           column(TEXT_COLUMN.get(name), "string", "label"),
                           *[column(c, kind, c) for c, kind in measures.items()])

    first, *rest = map(part, MAINTENANCE_TABLES)
    for rows in rest:
        first = first.unionByName(rows)
    return first
