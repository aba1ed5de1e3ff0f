"""Score requests as they arrive, with the batch job's rules and results.

Redelivered request ids are dropped across the whole stream by a streaming
``dropDuplicates`` on request_id (its state keeps every id seen; use a state store that
spills, such as RocksDB, for long-running streams). Each micro-batch writes its scored
and rejected rows under its own batch id, overwriting on retry, so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearcast.operators import requests as rq
from wearcast.operators.scoring import LinearModel
from wearcast.sources.tables import SCORE_REQUESTS_SCHEMA


def _batch_writer(model: LinearModel, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = rq.parse_requests(batch, model, dedupe=False).persist()
        scored = rq.score_aligned(rq.align_records(parsed, model), model).select(
            "request_id", "record_no", "proba", "pred", "message")
        scored.write.mode("overwrite").parquet(os.path.join(out_dir, "scored", f"batch={batch_id}"))
        rq.rejected(parsed).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected", f"batch={batch_id}"))
        parsed.unpersist()

    return write


def start_request_stream(spark: SparkSession, source: str, model: LinearModel, out_dir: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> StreamingQuery:
    """Start the scoring stream over Parquet files of raw requests in folder ``source``
    (only files matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source).dropDuplicates(["request_id"])
    writer = stream.writeStream.foreachBatch(_batch_writer(model, out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "scored")).select(
        "request_id", F.col("record_no").cast("int"), "proba", "pred", "message")
