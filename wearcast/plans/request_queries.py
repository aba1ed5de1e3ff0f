"""Batch scoring of raw requests with the fixed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import drift
from wearcast.operators import requests as rq
from wearcast.operators.common import shared_folder, stable_store
from wearcast.plans.prepared import fixed_model, training_rows
from wearcast.sources.tables import read_table


def _parsed(spark, data_dir):
    model = fixed_model(spark, data_dir)
    return model, rq.parse_requests(read_table(spark, data_dir, "score_requests"), model)


def align_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    model, parsed = _parsed(spark, data_dir)
    return rq.align_records(parsed, model).drop("threshold")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    model, parsed = _parsed(spark, data_dir)
    return rq.score_aligned(rq.align_records(parsed, model), model).select("request_id", "record_no", "proba")


def decide_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    model, parsed = _parsed(spark, data_dir)
    return rq.score_aligned(rq.align_records(parsed, model), model).select(
        "request_id", "record_no", "threshold", "pred", "message")


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    model, parsed = _parsed(spark, data_dir)
    return rq.score_aligned(rq.align_records(parsed, model), model).select(
        "request_id", "record_no", "proba", "pred", "message")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    _, parsed = _parsed(spark, data_dir)
    return rq.rejected(parsed)


def run_request_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scored records and the rejected requests with their reason; return the former as written.

    ``out_dir`` is by default a new folder below the checkpoint folder.
    """
    out_dir = out_dir or shared_folder(spark, "scored-requests")
    model, parsed = _parsed(spark, data_dir)
    parsed = stable_store(parsed)
    rq.score_aligned(rq.align_records(parsed, model), model).select(
        "request_id", "record_no", "proba", "pred", "message").write.parquet(f"{out_dir}/scored")
    rq.rejected(parsed).write.parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/scored")


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and model input: the values sent for scoring against those of the training rows."""
    model, parsed = _parsed(spark, data_dir)
    sent = rq.align_records(parsed, model, keep=("received_at",)).withColumn(
        "month", F.trunc(F.to_date("received_at"), "month"))
    return drift.drift_report(drift.long_values(sent, model.features, "month"),
                              drift.long_values(training_rows(spark, data_dir), model.features), "month")
