"""Keep every reading's failure risk current while readings and events stream in.

The four logs arrive as streams.  Each micro-batch lands its rows, partitioned by machine bucket,
and finds the earliest new row of each machine in it.  Only a machine's rows from that time on can
change, so only these are scored again, from the machine's landed rows, and appended to the risk
table under the batch's number.  Readers take the latest score of each row.  A late reading or
event thus revises the rows it affects, and arrival order does not change the result.  A batch that
is repeated after a restart replaces its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wearcast import spec
from wearcast.operators import features as feat
from wearcast.operators import scoring, timeline
from wearcast.operators.common import stable_store
from wearcast.operators.scoring import LinearModel
from wearcast.sources.tables import SCHEMAS

N_BUCKETS = 64
LANDED = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()), *[T.StructField(s, T.DoubleType()) for s in spec.SENSORS],
    T.StructField("label", T.StringType()),
])
LABEL_COLUMN = {"errors": "errorID", "maint": "comp", "failures": "failure"}


def _landed(stream: DataFrame, table: str) -> DataFrame:
    cols = [F.lit(table).alias("table"), F.col("datetime"), F.col("machineID")]
    cols += [F.col(s) if table == "telemetry" else F.lit(None).cast("double").alias(s) for s in spec.SENSORS]
    cols.append(F.col(LABEL_COLUMN[table]).alias("label") if table in LABEL_COLUMN else F.lit(None).cast("string")
                .alias("label"))
    return stream.select(*cols)


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(F.col("machineID")), F.lit(N_BUCKETS)).cast("int")


def _tables_from_landed(landed: DataFrame, machines: DataFrame) -> dict:
    def part(t, cols):
        return landed.where(F.col("table") == t).select(*cols)

    return {
        "telemetry": part("telemetry", ["datetime", "machineID", *spec.SENSORS]),
        "errors": part("errors", ["datetime", "machineID", F.col("label").alias("errorID")]),
        "maint": part("maint", ["datetime", "machineID", F.col("label").alias("comp")]),
        "failures": part("failures", ["datetime", "machineID", F.col("label").alias("failure")]),
        "machines": machines,
    }


def risk_since(landed: DataFrame, since: DataFrame, machines: DataFrame, model: LinearModel) -> DataFrame:
    """proba and pred of the rows that machines have from the datetime in ``since`` (machineID, since) on."""
    rows = timeline.assemble_timeline(_tables_from_landed(landed.join(since.select("machineID"), "machineID"), machines))
    changed = feat.feature_frame(rows, spec.DEFAULT_WINDOW, since=since)
    return scoring.score_rows(changed, model).select("machineID", "datetime", "proba", "pred")


def _batch_writer(spark: SparkSession, machines: DataFrame, model: LinearModel, out_dir: str):
    landing = os.path.join(out_dir, "landing")
    risk = os.path.join(out_dir, "risk")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(landing, f"batch={batch_id}")
        (batch.withColumn("bucket", _bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(path))
        arrived = spark.read.schema(f"{LANDED.toDDL()}, bucket int").parquet(path)
        since = stable_store(arrived.where("datetime IS NOT NULL").groupBy("bucket", "machineID")
                             .agg(F.min("datetime").alias("since")))
        touched = [row["bucket"] for row in since.select("bucket").distinct().collect()]
        landed = spark.read.schema(f"{LANDED.toDDL()}, batch long, bucket int").parquet(landing)
        scored = risk_since(landed.where(F.col("bucket").isin(touched)).drop("bucket", "batch"), since.drop("bucket"),
                            machines, model)
        scored.write.mode("overwrite").parquet(os.path.join(risk, f"batch={batch_id}"))

    return write


def start_machine_risk_stream(spark: SparkSession, sources: dict, machines: DataFrame, model: LinearModel,
                              out_dir: str, checkpoint: str, available_now: bool = True,
                              files_per_trigger: int | None = None, globs: dict | None = None) -> StreamingQuery:
    """Start the job over Parquet file streams: ``sources`` maps telemetry, errors, maint and
    failures to a folder, ``globs`` optionally to a file-name pattern inside it."""
    streams = []
    for table in ("telemetry", "errors", "maint", "failures"):
        reader = spark.readStream.schema(SCHEMAS[table])
        if globs and globs.get(table):
            reader = reader.option("pathGlobFilter", globs[table])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        streams.append(_landed(reader.parquet(sources[table]), table))
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    writer = union.writeStream.foreachBatch(_batch_writer(spark, machines, model, out_dir)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    """(machineID, datetime, proba, pred): the latest score of every reading."""
    scores = spark.read.parquet(os.path.join(out_dir, "risk"))
    latest = scores.groupBy("machineID", "datetime").agg(F.max_by(F.struct("proba", "pred"), "batch").alias("latest"))
    return latest.select("machineID", "datetime", "latest.*")
