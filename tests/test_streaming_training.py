import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wearcast.operators import features as feat
from wearcast.operators import scoring
from wearcast.plans import request_queries, stream_queries
from wearcast.plans.prepared import fixed_model, split_features
from wearcast.plans.timeline_queries import assemble_timeline
from wearcast.sources.tables import read_table
from wearcast.streaming import machine_risk, request_stream


def _split_reversed(src, dst_dir, name, parts=3):
    """Write a table as several files, the last holding its earliest rows (late arrivals)."""
    t = pq.read_table(src)
    n = t.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    bounds = [n * i // parts for i in range(parts + 1)]
    for k in range(parts):
        lo, hi = bounds[parts - 1 - k], bounds[parts - k]
        pq.write_table(t.slice(lo, hi - lo), os.path.join(dst_dir, f"{name}-{k:02d}.parquet"))


def test_machine_risk_stream_revises_late_rows(spark, tiny, tmp_path):
    src = {}
    for t in ("telemetry", "errors", "maint", "failures"):
        _split_reversed(os.path.join(tiny, f"{t}.parquet"), str(tmp_path / "in" / t), t)
        src[t] = str(tmp_path / "in" / t)
    model = fixed_model(spark, tiny)
    machines = read_table(spark, tiny, "machines")
    out = str(tmp_path / "out")
    q = machine_risk.start_machine_risk_stream(spark, src, machines, model, out, str(tmp_path / "ck"),
                                               files_per_trigger=1)
    q.awaitTermination()
    got = machine_risk.read_risk(spark, out)
    exp = scoring.score_rows(feat.build_feature_table(assemble_timeline(spark, tiny)), model).select(
        "machineID", "datetime", "proba", "pred")
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0


def test_machine_risk_batch_scores_only_what_it_can_change(spark, tiny, tmp_path):
    """The last day of one machine arrives in a second run: only its rows are scored again."""
    telemetry = spark.read.parquet(f"{tiny}/telemetry.parquet").where("datetime IS NOT NULL")
    machine, last = telemetry.groupBy("machineID").agg(F.max("datetime")).orderBy("machineID").first()
    late = (F.col("machineID") == machine) & (F.col("datetime") > F.lit(last) - F.expr("INTERVAL 1 DAY"))
    sources = {t: str(tmp_path / t) for t in ("telemetry", "errors", "maint", "failures")}
    for name, folder in sources.items():
        rows = telemetry.where(~late) if name == "telemetry" else spark.read.parquet(f"{tiny}/{name}.parquet")
        rows.coalesce(1).write.parquet(folder)
    model, machines = fixed_model(spark, tiny), read_table(spark, tiny, "machines")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    machine_risk.start_machine_risk_stream(spark, sources, machines, model, out, checkpoint).awaitTermination()
    telemetry.where(late).coalesce(1).write.mode("append").parquet(sources["telemetry"])
    machine_risk.start_machine_risk_stream(spark, sources, machines, model, out, checkpoint).awaitTermination()
    found = machine_risk.read_risk(spark, out)
    expected = scoring.score_rows(feat.build_feature_table(assemble_timeline(spark, tiny)), model).select(found.columns)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    batches = spark.read.parquet(f"{out}/risk").groupBy("batch").count().orderBy("batch").collect()
    assert batches[-1]["count"] == telemetry.where(late).select("datetime").distinct().count()


def test_request_stream_drops_redeliveries_and_resumes(spark, sf001, tmp_path):
    folder = tmp_path / "req"
    _split_reversed(os.path.join(sf001, "score_requests.parquet"), str(folder), "req", parts=2)
    # A third file repeats earlier requests: redelivered copies must add no rows.
    t = pq.read_table(os.path.join(sf001, "score_requests.parquet")).slice(0, 40)
    model = fixed_model(spark, sf001)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    request_stream.start_request_stream(spark, str(folder), model, out, ck, files_per_trigger=1).awaitTermination()
    pq.write_table(t, str(folder / "req-99.parquet"))
    request_stream.start_request_stream(spark, str(folder), model, out, ck, files_per_trigger=1).awaitTermination()
    got = request_stream.read_scored(spark, out)
    exp = request_queries.score_request_batch(spark, sf001)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0


def _as_folders(spark, source, target, names):
    """Copies of tables in which each is a folder of two files."""
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_request_stream_reads_tables_stored_as_folders(spark, tiny, tmp_path):
    folder = _as_folders(spark, tiny, tmp_path, ["score_requests", "scoring_model"])
    found = stream_queries.score_request_stream(spark, folder)
    expected = request_queries.score_request_batch(spark, tiny)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()


def test_machine_risk_stream_reads_tables_stored_as_folders(spark, tiny, tmp_path):
    folder = _as_folders(spark, tiny, tmp_path,
                         ["telemetry", "errors", "maint", "failures", "machines", "scoring_model"])
    found = stream_queries.stream_machine_risk(spark, folder)
    expected = scoring.score_rows(feat.build_feature_table(assemble_timeline(spark, tiny)),
                                  fixed_model(spark, tiny)).select(found.columns)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()
