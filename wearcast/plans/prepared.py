"""Shared intermediate results: the feature table with its chronological split, and the
fixed model's scores on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import spec
from wearcast.operators import features as feat
from wearcast.operators import sampling, scoring
from wearcast.operators.common import shared_folder
from wearcast.plans.timeline_queries import assemble_timeline
from wearcast.sources.tables import MAINTENANCE_TABLES, read_table, table_path

LABEL = spec.label_name(spec.DEFAULT_WINDOW)


# Stored feature tables, reused by every query of the same session over the same input
# files (keyed on their paths, sizes and modification times).
_STORED: dict = {}


def _signature(spark: SparkSession, data_dir: str) -> tuple:
    """Path, size and modification time of every input file, from the file listing alone."""
    paths = [table_path(data_dir, name) for name in MAINTENANCE_TABLES]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return tuple(row)


def clear_stored() -> None:
    """Forget stored tables; the next query computes them anew."""
    _STORED.clear()


def split_features(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Feature rows (W = 336) with ``split`` from the chronological cut.

    The feature table is written once per session and input, as Parquet in the shared folder, so
    each later pass reads only the columns it needs.  Every call reads it anew, so that frames made
    from two calls can be joined by their columns.
    """
    key = (spark.sparkContext.applicationId, data_dir, _signature(spark, data_dir))
    if key not in _STORED:
        path = shared_folder(spark, "features")
        feat.feature_frame(assemble_timeline(spark, data_dir), spec.DEFAULT_WINDOW).write.parquet(path)
        _STORED[key] = {"path": path, "schema": spark.read.parquet(path).schema}
    stored = _STORED[key]
    rows = spark.read.schema(stored["schema"]).parquet(stored["path"])
    if test_size not in stored:
        stored[test_size] = sampling.chronological_cut(rows, test_size)
    return sampling.split_at(rows, stored[test_size])


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_features(spark, data_dir).where(F.col("split") == "train")


def fixed_model(spark: SparkSession, data_dir: str) -> scoring.LinearModel:
    return scoring.load_linear_model(read_table(spark, data_dir, "scoring_model"))


def scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the fixed model, with label and split."""
    model = fixed_model(spark, data_dir)
    rows = split_features(spark, data_dir)
    scored = scoring.score_rows(rows, model)
    return scored.select("machineID", "datetime", F.col(LABEL).alias("label"), "split", "proba", "pred",
                         *model.features)
