import pytest

from oracle import assert_same, duck
from wearcast.operators import features as feat
from wearcast.operators.windows import DAY_MICROS, SeriesLayout
from wearcast.plans import feature_queries as q
from wearcast.plans.timeline_queries import assemble_timeline

KEY = ["machineID", "datetime"]

CASES = [
    ("build_feature_table", q.build_feature_table, q.BUILD_FEATURE_TABLE_SQL),
    ("latest_machine_features", q.latest_machine_features, q.LATEST_MACHINE_FEATURES_SQL),
    ("rolling_sensor_stats", q.rolling_sensor_stats, q.ROLLING_SENSOR_STATS_SQL),
    ("rolling_sensor_stats_hours", q.rolling_sensor_stats_hours, q.ROLLING_SENSOR_STATS_HOURS_SQL),
    ("rolling_event_counts", q.rolling_event_counts, q.ROLLING_EVENT_COUNTS_SQL),
    ("rolling_event_counts_compat", q.rolling_event_counts_compat, q.ROLLING_EVENT_COUNTS_COMPAT_SQL),
    ("machine_age_days", q.machine_age_days, q.MACHINE_AGE_DAYS_SQL),
    ("past_failure_count", q.past_failure_count, q.PAST_FAILURE_COUNT_SQL),
    ("past_failure_count_compat", q.past_failure_count_compat, q.PAST_FAILURE_COUNT_COMPAT_SQL),
    ("label_as_coded", q.label_as_coded, q.LABEL_AS_CODED_SQL),
    ("label_forward", q.label_forward, q.LABEL_FORWARD_SQL),
    ("label_horizon_balance", q.label_horizon_balance, q.LABEL_HORIZON_BALANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, fn, sql):
    d = request.getfixturevalue(folder)
    assert_same(fn(spark, d), duck(d), sql)


@pytest.mark.parametrize("window,chunk", [(24, 24), (24, 61), (336, 400)])
def test_chunked_layout_matches_plain_windows(spark, odd, window, chunk):
    """Small chunks and coarse buckets split every series; results must not change."""
    layout = SeriesLayout(bucket_micros=DAY_MICROS, chunk_rows=chunk)
    tl = assemble_timeline(spark, odd)
    got = feat.build_feature_table(tl, window, layout=layout)
    assert_same(got, duck(odd), q.feature_table_sql(window))


def test_labels_hand_case(spark):
    """Flags 1,0,0,0,1,0,0,0 with W = 3: as coded 0,0,0,1,1,1,0,0; forward 0,1,1,1,0,0,0,0."""
    import datetime as dt

    rows = [(1, dt.datetime(2025, 1, 1, h), f) for h, f in enumerate([1, 0, 0, 0, 1, 0, 0, 0])]
    tl = spark.createDataFrame(rows, "machineID long, datetime timestamp_ntz, failure_event int")
    for chunk in (3, 4, 100):
        layout = SeriesLayout(chunk_rows=chunk)
        coded = [r.label for r in feat.label_as_coded(tl, 3, layout).orderBy("datetime").collect()]
        fwd = [r.label for r in feat.label_forward(tl, 3, layout).orderBy("datetime").collect()]
        assert coded == [0, 0, 0, 1, 1, 1, 0, 0]
        assert fwd == [0, 1, 1, 1, 0, 0, 0, 0]


def test_rolling_hand_case(spark):
    """1, 2, 3, 10 with W = 3."""
    import datetime as dt

    rows = [(1, dt.datetime(2025, 1, 1, h), float(v), 0) for h, v in enumerate([1, 2, 3, 10])]
    tl = spark.createDataFrame(rows, "machineID long, datetime timestamp_ntz, volt double, failure_event int")
    got = feat.rolling_sensor_stats(tl, 3, sensors=("volt",)).orderBy("datetime").collect()
    assert [r.volt_min_3h for r in got] == [1, 1, 1, 2]
    assert [r.volt_max_3h for r in got] == [1, 2, 3, 10]
    assert [round(r.volt_mean_3h, 6) for r in got] == [1, 1.5, 2, 5]
    assert [round(r.volt_std_3h, 6) for r in got] == [0, 0.5, 0.816497, 3.559026]
    assert [round(r.volt_rstd_3h, 6) for r in got] == [0, 0.333333, 0.408248, 0.711805]


def test_past_failures_compat_hand_case(spark):
    import datetime as dt

    rows = [(m, dt.datetime(2025, 1, 1, h), f) for m, flags in ((1, [0, 1, 1]), (2, [0, 1, 0]))
            for h, f in enumerate(flags)]
    tl = spark.createDataFrame(rows, "machineID long, datetime timestamp_ntz, failure_event int")
    plain = [r.past_failures for r in feat.past_failure_count(tl).orderBy("machineID", "datetime").collect()]
    compat = [r.past_failures for r in feat.past_failure_count_compat(tl).orderBy("machineID", "datetime").collect()]
    assert plain == [0, 0, 1, 0, 0, 1]
    assert compat == [0, 0, 1, 2, 0, 1]


def test_sensor_windows_of_a_chunk_are_worked_out_together(spark):
    """No window expression per sensor and statistic; gaps, large values and chunk borders change nothing."""
    import datetime as dt

    import numpy as np

    values = [None if i % 5 == 0 or 20 < i < 26 else 1e6 + i * i % 7 for i in range(40)]
    rows = [(1, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), v, 0) for i, v in enumerate(values)]
    tl = spark.createDataFrame(rows, "machineID long, datetime timestamp_ntz, volt double, failure_event int")
    for chunk in (4, 9, 100):
        found = feat.rolling_sensor_stats(tl, 4, sensors=("volt",), layout=SeriesLayout(chunk_rows=chunk))
        assert "var_pop" not in found._jdf.queryExecution().toString()
        for i, r in enumerate(found.orderBy("datetime").collect()):
            seen = [v for v in values[max(0, i - 3):i + 1] if v is not None]
            wanted = [min(seen), max(seen), np.mean(seen), np.std(seen)] if seen else [None, None, None, 0.0]
            assert [r.volt_min_4h, r.volt_max_4h, r.volt_mean_4h, r.volt_std_4h] == pytest.approx(wanted, abs=1e-6)


def test_numbering_goes_by_a_table_shorter_than_the_readings():
    """Hourly readings share their time buckets."""
    assert SeriesLayout().bucket_micros >= DAY_MICROS
