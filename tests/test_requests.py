"""Request scoring against a plain-Python reading of the same bodies."""

import json
import math

import pyarrow.parquet as pq

from wearcast.operators import requests
from wearcast.operators.scoring import LinearModel
from wearcast.plans import request_queries as q


def _plain_python_scores(data_dir):
    model = sorted(pq.read_table(f"{data_dir}/scoring_model.parquet").to_pylist(), key=lambda r: r["input_order"])
    seen, out = set(), {}
    for r in pq.read_table(f"{data_dir}/score_requests.parquet").to_pylist():
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        recs = body.get("records") if isinstance(body, dict) else None
        if not recs:
            continue
        thr = body.get("threshold")
        if thr is not None:
            thr = float(thr)
            if not 0 <= thr <= 1:
                continue
        else:
            thr = 0.393
        bad = False
        rows = []
        for rec in recs:
            lo = model[0]["intercept"]
            for m in model:
                v = rec.get(m["feature"])
                if v is not None:
                    try:
                        v = float(v)
                    except (TypeError, ValueError):
                        bad = True
                        break
                x = m["impute_value"] if v is None else v
                lo += m["coefficient"] * (x - m["center"]) / m["scale"]
            if bad:
                break
            rows.append(1 / (1 + math.exp(-lo)))
        if bad:
            continue
        for i, p in enumerate(rows):
            out[(r["request_id"], i)] = (p, int(p >= thr))
    return out


def test_batch_matches_python(spark, sf001, odd):
    for d in (sf001, odd):
        exp = _plain_python_scores(d)
        got = {(r.request_id, r.record_no): (r.proba, r.pred, r.message) for r in q.score_request_batch(spark, d).collect()}
        assert set(got) == set(exp)
        for k, (p, pred) in exp.items():
            assert abs(got[k][0] - p) < 1e-12 and got[k][1] == pred
            assert got[k][2] == ("It will probably fail in the next 14 days." if pred else
                                 "It is unlikely to fail in the next 14 days.")
    rej = q.rejected_requests(spark, odd).collect()
    assert all(r.reason for r in rej)


def test_aligned_columns(spark, sf001):
    df = q.align_scoring_features(spark, sf001)
    assert df.columns[:2] == ["request_id", "record_no"] and len(df.columns) == 13
    dec = q.decide_failure_risk(spark, sf001)
    assert dec.where("threshold < 0 OR threshold > 1").count() == 0


def test_bodies_that_are_not_one_json_value_are_rejected(spark):
    model = LinearModel(("x",), (0.0,), (0.0,), (1.0,), (1.0,), 0.0)
    record = '{"records": [{"x": 1}]'
    # Bodies made up for this test; only the first two are valid.
    bodies = [record + "}", ' {"threshold": 0.5, "records": [{"x": "2", "other": [1, {"a": null}]}]}\n', record + "}] more",
              record + "}],[1", record + "},1", record + "}, 0] x", record + "} {}", record, record + "}]", "", "null", "[]",
              "1", '{"records": []}', "{'records': [{'x': 1}]}", None]
    table = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "request_id long, body string")
    parsed = requests.parse_requests(table.selectExpr("*", "current_timestamp() AS received_at"), model)
    reasons = {r.request_id: r.reason for r in parsed.collect()}
    assert [i for i, reason in reasons.items() if reason is None] == [0, 1]
    assert len(reasons) == len(bodies)
