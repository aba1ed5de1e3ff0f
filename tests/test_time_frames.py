"""Sensor statistics over a time frame for long and dense series."""

import datetime as dt
import random
import statistics

import pytest
from oracle import assert_same, duck

from wearcast.operators import time_frames
from wearcast.plans import feature_queries


def test_frames_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(feature_queries.rolling_sensor_stats_hours_chunked(spark, folder), duck(folder),
                    feature_queries.ROLLING_SENSOR_STATS_HOURS_SQL, key=["machineID", "datetime"])


@pytest.mark.parametrize("buckets", [1, 4, 60])
def test_frames_of_any_bucket_size(spark, buckets):
    rng = random.Random(1)
    rows = []
    for machine in (1, 2, 3):
        at = dt.datetime(1969, 12, 31, 20)
        for _ in range(150):
            at += dt.timedelta(minutes=rng.choice((1, 1, 15, 60, 300)))
            rows.append((machine, at, rng.choice((None, 200.0, 1e9 + rng.random())) if machine < 3 else 0.1))
    series = spark.createDataFrame(rows, "machineID long, datetime timestamp_ntz, volt double").repartition(5)
    found = time_frames.rolling_sensor_stats_chunked(series, hours=5, buckets=buckets, sensors=["volt"]).collect()
    assert len(found) == len(rows)
    for r in found:
        seen = [v for m, at, v in rows if m == r.machineID and v is not None
                and r.datetime - dt.timedelta(hours=5) < at <= r.datetime]
        assert (r.volt_min_5h, r.volt_max_5h) == (min(seen, default=None), max(seen, default=None))
        if seen:
            assert r.volt_mean_5h == pytest.approx(statistics.fmean(seen), rel=1e-12)
        assert r.volt_std_5h == pytest.approx(statistics.pstdev(seen) if seen else 0, rel=1e-9, abs=1e-6)
    assert {round(r.volt_std_5h, 12) for r in found if r.machineID == 3} == {0.0}


def test_frame_must_hold_whole_buckets(spark):
    with pytest.raises(ValueError, match="whole number"):
        time_frames.rolling_sensor_stats_chunked(spark.range(1), hours=1, buckets=7)
