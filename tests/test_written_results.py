"""What the queries write beside the rows they return."""

import json

from pyspark.sql import functions as F

from wearcast import spec
from wearcast.plans import feature_queries, request_queries, scored_queries, selection_queries, timeline_queries
from wearcast.plans.prepared import LABEL, training_rows


def test_timeline_job_sets_unreadable_dates_aside(spark, tiny, tmp_path):
    # A copy of the tables with dates as text, one of them made unreadable for this test.
    for name in ("telemetry", "errors", "maint", "failures", "machines"):
        rows = spark.read.parquet(f"{tiny}/{name}.parquet")
        if name == "errors":
            bad = rows.limit(1).withColumn("datetime", F.lit("31/01/2025 7h"))
            rows = rows.withColumn("datetime", F.col("datetime").cast("string")).unionByName(bad)
        rows.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    timeline = timeline_queries.run_timeline_job(spark, tables, out)
    assert timeline.exceptAll(timeline_queries.assemble_timeline(spark, tiny)).isEmpty()
    counts = {r["table"]: r for r in spark.read.parquet(f"{out}/null_timestamp_rows").collect()}
    aside = spark.read.parquet(f"{out}/set_aside").collect()
    for name, row in counts.items():
        stored = spark.read.parquet(f"{tiny}/{name}.parquet")
        assert sum(r["table"] == name for r in aside) == stored.where("datetime is null").count() + (name == "errors")
    assert any(json.loads(r.row).get("datetime") == "31/01/2025 7h" for r in aside)
    assert spark.read.parquet(f"{out}/sensor_range_violations").count() == len(spec.SENSORS)


def test_feature_table_with_its_feature_list(spark, tiny, tmp_path):
    rows = feature_queries.write_feature_table(spark, tiny, str(tmp_path))
    listed = json.loads(spark.read.text(str(tmp_path / "feature_list")).first()[0])
    assert listed == {"features": spec.feature_names(), "label": LABEL}
    assert rows.columns == ["machineID", "datetime", *listed["features"], LABEL, "horizon_complete"]
    assert rows.count() == timeline_queries.assemble_timeline(spark, tiny).count()


def test_request_batch(spark, tiny, tmp_path):
    scored = request_queries.run_request_batch(spark, tiny, str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert scored.exceptAll(request_queries.score_request_batch(spark, tiny)).isEmpty()
    assert rejected.where("reason is null").isEmpty()
    requests = {r[0] for r in spark.read.parquet(f"{tiny}/score_requests.parquet").select("request_id").collect()}
    kept, refused = ({r[0] for r in rows.select("request_id").collect()} for rows in (scored, rejected))
    assert kept | refused == requests and not kept & refused


def test_selection_reports_and_capped_rows(spark, tiny, tmp_path):
    rows = selection_queries.select_features(spark, tiny, str(tmp_path)).collect()
    def report(name):
        return spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / name)).collect()

    kept = [r.feature for r in sorted((r for r in rows if r.kept), key=lambda r: r.position)]
    assert [r.selected_feature for r in report("selected_features")] == kept
    assert {r.feature: r.VIF for r in report("final_vif")} == {r.feature: r.vif for r in rows if r.vif is not None}
    assert {r.feature for r in report("dropped_by_vif")} == {r.feature for r in rows if r.reason == "vif"}

    caps = selection_queries.winsorize_class0(spark, tiny, str(tmp_path)).collect()
    assert {r.feature: r.cap for r in report("winsor_caps")} == {r.feature: r.cap for r in caps}
    before, after = training_rows(spark, tiny), spark.read.parquet(str(tmp_path / "capped_training_rows"))
    assert after.count() == before.count()
    for row in caps:
        raised = before.where(F.col(LABEL) == 0).where(F.col(row.feature) > row.cap).count()
        assert raised == row.n_capped
        assert after.where(F.col(LABEL) == 0).where(F.col(row.feature) > row.cap).isEmpty()
        assert after.where(F.col(LABEL) == 1).agg(F.sum(row.feature)).first() == before.where(
            F.col(LABEL) == 1).agg(F.sum(row.feature)).first()


def test_metrics_document(spark, tiny, tmp_path):
    row = scored_queries.metrics_summary(spark, tiny, str(tmp_path / "metrics")).first()
    document = json.loads(spark.read.text(str(tmp_path / "metrics")).first()[0])
    assert document.pop("confusion_matrix_test") == [[row.tn, row.fp], [row.fn, row.tp]]
    assert document == {k: v for k, v in row.asDict().items() if k not in ("tn", "fp", "fn", "tp")}
