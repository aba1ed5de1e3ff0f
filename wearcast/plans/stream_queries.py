"""The streaming jobs run to completion over the tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from wearcast.plans.prepared import fixed_model
from wearcast.sources.tables import read_table, table_pattern
from wearcast.streaming import machine_risk, request_stream


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's sinks and checkpoints under the session's checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming sinks and checkpoints")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "request-stream")
    q = request_stream.start_request_stream(spark, table_pattern(data_dir, "score_requests"),
                                            fixed_model(spark, data_dir), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return request_stream.read_scored(spark, out)


def stream_machine_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "machine-risk")
    tables = ("telemetry", "errors", "maint", "failures")
    q = machine_risk.start_machine_risk_stream(spark, {t: table_pattern(data_dir, t) for t in tables},
                                               read_table(spark, data_dir, "machines"), fixed_model(spark, data_dir),
                                               out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return machine_risk.read_risk(spark, out)
