"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension side is broadcast only when its row count is at most this.
BROADCAST_MAX_ROWS = 2_000_000

# Rows in one range of values.
RANGE_ROWS = 1_000_000

# Rows that a task works on at once in Python.
BLOCK_ROWS = 100_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a dimension to a fact table, broadcasting it only after checking its size.

    Beyond the limit the join stays a shuffle join, where adaptive execution can still
    split a skewed fact key.
    """
    n = dim.count()
    side = F.broadcast(dim) if n <= max_rows else dim
    return fact.join(side, on=on, how=how)


def stable_store(df: DataFrame) -> DataFrame:
    """Materialise a reused intermediate result so later stages do not recompute it.

    With a checkpoint directory set on the cluster the lineage is cut there (the data
    survives executor loss); otherwise the frame is persisted to memory and disk.
    """
    spark: SparkSession = df.sparkSession
    directory = spark.sparkContext.getCheckpointDir()
    if directory is None:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if directory:
        return df.checkpoint(eager=True)
    return df.persist()


def in_ranges(df: DataFrame, columns, name: str) -> DataFrame:
    """``df``, stored, with ``name`` (int): the range of ``columns`` that the row falls in, in ascending order.

    Ranges hold about RANGE_ROWS rows each, so their number grows with the table and work on one
    range stays small.  Rows with equal values share a range.
    """
    ranges = max(1, -(-df.count() // RANGE_ROWS))
    return stable_store(df.repartitionByRange(ranges, *columns).withColumn(name, F.spark_partition_id()))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder, which the driver and all executors share.

    Only a local session without such a folder gets a temporary one; a cluster without one
    is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local["):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="wearcast-")
        context.setCheckpointDir(folder)
    return f"{context.getCheckpointDir()}/{name}-{uuid4().hex}"


def rewritten(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again: later steps start from the files.

    Unlike ``stable_store`` it suits wide rows of which each later step needs a few columns.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unpivot_one_row(df: DataFrame, columns, name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate into one row per column."""
    return df.unpivot([], list(columns), name_col, value_col)


def row_blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``rows`` rows: partial results are then few, and memory stays flat."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)
